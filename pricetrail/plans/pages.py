"""Page-level jobs over the fetch log: gates, outcomes, coverage and extraction views.

Decisions about pages are taken on metadata (status, error, attempt, time
and position); the HTML is only opened where a gate needs something inside
the page (a container, a heading), in one Arrow-batched pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetrail.functions.text import utc_date
from pricetrail.operators import outcomes as oc
from pricetrail.operators.extract import PAGE_TITLE, parse_pages
from pricetrail.operators.extract import extract_cards as _extract_cards
from pricetrail.operators.htmltree import step
from pricetrail.plans.layouts import CARD_ONLY, LAYOUTS, OMBU, YERBAL_CONTAINER
from pricetrail.plans.profiles import PROFILES, failed_seed_runs, layout_key
from pricetrail.session import new_work_dir
from pricetrail.sources.tables import read_table

NOT_FOUND_HEADING = "Página no encontrada"


def pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_fetches")


def skip_failed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Fetch attempts that returned 200 without raising; later pages are kept after a failure."""
    p = pages(spark, root)
    return p.where((F.col("status") == 200) & F.col("error").isNull()).select(
        "fetch_id", "run_id", "source", "url", "page_idx")


def _has_container(doc) -> list[tuple[bool]]:
    return [(doc.find(doc.root, step("ol", cls_exact=YERBAL_CONTAINER)) is not None,)]


def require_container(spark: SparkSession, root: str) -> DataFrame:
    """Flag list-markup pages whose product container is missing, so they are skipped."""
    p = pages(spark, root).where(
        (F.col("source") == "yerbal") & (F.col("status") == 200) & F.col("html").isNotNull())
    return parse_pages(p, ["fetch_id", "run_id", "source", "url", "page_idx"], _has_container,
                       [T.StructField("has_container", T.BooleanType())])


def _heading(doc) -> list[tuple[str | None]]:
    return [(doc.text(doc.find(doc.root, PAGE_TITLE)),)]


def page_headings(p: DataFrame, keep: list[str]) -> DataFrame:
    return parse_pages(p, keep, _heading, [T.StructField("heading", T.StringType())])


def drop_soft_404(spark: SparkSession, root: str) -> DataFrame:
    """Successful pages whose heading exists and is not the not-found text."""
    p = pages(spark, root).where((F.col("status") == 200) & F.col("html").isNotNull())
    heads = page_headings(p, ["fetch_id", "run_id", "source", "url", "page_idx"])
    return heads.where(F.col("heading").isNotNull() & (F.col("heading") != NOT_FOUND_HEADING))


def flag_not_found(spark: SparkSession, root: str) -> DataFrame:
    """Mark 404 pages, and every page of a run whose source stops on a failed seed page."""
    p = pages(spark, root)
    failed_runs = failed_seed_runs(p).withColumn("_run_failed", F.lit(True))
    return p.select("fetch_id", "run_id", "source", "url", "status").join(failed_runs, "run_id", "left").select(
        "fetch_id", "run_id", "source", "url",
        F.coalesce(F.col("status") == 404, F.lit(False)).alias("not_found"),
        F.coalesce(F.col("_run_failed"), F.lit(False)).alias("run_failed"),
    )


TRUNCATING_SOURCES = ("tacuru", "quillay", "ombu")


def truncate_at_first_failure(spark: SparkSession, root: str) -> DataFrame:
    """Per category of a run, the pages before its first failed page (outcomes only)."""
    p = oc.meta(pages(spark, root)).where(
        F.col("source").isin(*TRUNCATING_SOURCES) & (F.col("role") == "listing"))
    kept = oc.truncate_at_first_failure(oc.outcomes(p))
    return kept.select("fetch_id", "run_id", "source", "url", "page_idx")


def error_budget(spark: SparkSession, root: str, limit: int = 6) -> DataFrame:
    """Raised fetch errors per run; a run fails once its errors reach ``limit``."""
    outs = oc.outcomes(oc.meta(pages(spark, root)))
    per_run = outs.groupBy("run_id", "source").agg(F.count_if(F.col("error").isNotNull()).alias("errors"))
    return per_run.select("run_id", "source", "errors", (F.col("errors") >= limit).alias("failed"))


def latest_page_per_url(spark: SparkSession, root: str) -> DataFrame:
    """Repeated fetches of a URL in a run collapsed to the latest, at the URL's first position."""
    return oc.latest_page_per_url(oc.meta(pages(spark, root)))


def _filled_template(template, page_no):
    return F.when(template.contains("{}"), F.replace(template, F.lit("{}"), page_no.cast("string"))) \
        .otherwise(template)


def _host(c):
    return F.regexp_extract(c, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", 0)


def attach_store(spark: SparkSession, root: str) -> DataFrame:
    """Each shared-platform page labelled with the store of the catalogue row that produced its URL.

    The catalogue is a small lookup,
    joined on the URL's host and then matched exactly on the filled template.
    """
    p = pages(spark, root).where(F.col("source") == "vitrina").select("fetch_id", "url", "page_no")
    cat = read_table(spark, root, "shop_catalog").where(F.col("source") == "vitrina").select(
        "store", "url_template").distinct()
    cat = cat.withColumn("_host", _host(F.col("url_template")))
    keys = p.select("url", "page_no").distinct()
    matched = (
        keys.join(cat, _host(keys.url) == cat._host, "inner")
        .where(_filled_template(F.col("url_template"), F.col("page_no")) == F.col("url"))
        .groupBy("url", "page_no").agg(F.min("store").alias("catalog_store"))
    )
    matched = matched.withColumnRenamed("url", "_m_url").withColumnRenamed("page_no", "_m_page_no")
    cond = (p.url == matched._m_url) & p.page_no.eqNullSafe(matched._m_page_no)
    return p.join(matched, cond, "left").select("fetch_id", "url", "catalog_store")


GATE_RULES = {
    "status_exempt": ("vitrina", "tornasol"),
    "truncate": TRUNCATING_SOURCES,
    "container": ("yerbal",),
    "soft_404": ("tornasol",),
}


def page_gates(spark: SparkSession, root: str) -> DataFrame:
    """Every listing page outcome with the first gate that removes it, or ``kept``."""
    p = pages(spark, root)
    outs = oc.outcomes(oc.meta(p).where(F.col("role") == "listing"))
    fails = oc.first_failure(outs.where(F.col("source").isin(*GATE_RULES["truncate"])))
    outs = oc.null_safe_join(outs, fails, oc.CATEGORY_SCOPE, "left")
    bodies = p.where(
        (F.col("role") == "listing") & F.col("source").isin(*GATE_RULES["container"], *GATE_RULES["soft_404"])
        & F.col("html").isNotNull())
    inside = parse_pages(bodies, ["fetch_id"], _inside_checks,
                         [T.StructField("_has_container", T.BooleanType()), T.StructField("_heading", T.StringType())]
                         ).dropDuplicates(["fetch_id"])
    joined = outs.join(inside, "fetch_id", "left")
    gate = (
        F.when(F.col("error").isNotNull(), "raised")
        .when(~F.col("source").isin(*GATE_RULES["status_exempt"]) & oc.failed(), "status")
        .when(F.col("source").isin(*GATE_RULES["truncate"]) & F.col("_first_fail").isNotNull()
              & (F.col("page_idx") >= F.col("_first_fail")), "after_failure")
        .when(F.col("source").isin(*GATE_RULES["container"]) & ~F.coalesce(F.col("_has_container"), F.lit(False)),
              "no_container")
        .when(F.col("source").isin(*GATE_RULES["soft_404"])
              & (F.col("_heading").isNull() | (F.col("_heading") == NOT_FOUND_HEADING)), "soft_404")
        .otherwise("kept")
    )
    return joined.select("run_id", "source", "url", "fetch_id", gate.alias("gate"), "status")


def _inside_checks(doc):
    has = doc.find(doc.root, step("ol", cls_exact=YERBAL_CONTAINER)) is not None
    return [(has, doc.text(doc.find(doc.root, PAGE_TITLE)))]


def page_gate_report(spark: SparkSession, root: str, rejects_path: str | None = None) -> DataFrame:
    """Apply all page gates at once; write the removed pages to rejects with the gate as reason."""
    gates = page_gates(spark, root)
    target = rejects_path or f"{new_work_dir(spark, 'page-gates')}/rejects"
    gates.where(F.col("gate") != "kept").select(
        "run_id", "source", "url", F.lit(None).cast("int").alias("card_idx"), F.col("gate").alias("reason"),
        F.col("status").cast("string").alias("raw"),
    ).write.mode("overwrite").parquet(target)
    return gates.select("run_id", "source", "url", "fetch_id", "gate")


def crawl_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per run and category: pages fetched, pages that succeeded, furthest page and retried URLs."""
    listing = oc.meta(pages(spark, root)).where(F.col("role") == "listing")
    per_url = listing.groupBy("run_id", "url").agg(
        F.max_by(F.struct("source", "part_idx", "menu_idx", "category_idx", "status", "error", "page_no"),
                 F.struct("attempt", "fetched_at", "fetch_id")).alias("o"),
        F.count_distinct("attempt").alias("_attempts"),
    )
    ok = (F.col("o.status") == 200) & F.col("o.error").isNull()
    return per_url.groupBy(
        "run_id", F.col("o.source").alias("source"), F.col("o.part_idx").alias("part_idx"),
        F.col("o.menu_idx").alias("menu_idx"), F.col("o.category_idx").alias("category_idx"),
    ).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(ok).alias("ok_pages"),
        F.max(F.when(ok, F.col("o.page_no"))).alias("max_page_no"),
        F.count_if(F.col("_attempts") > 1).alias("retried"),
    )


def fetch_error_rates(spark: SparkSession, root: str) -> DataFrame:
    """Attempts and failures per source and UTC day, raised errors apart from bad statuses."""
    p = oc.meta(pages(spark, root)).dropDuplicates(["fetch_id"])
    raised = F.col("error").isNotNull()
    bad = F.col("error").isNull() & F.coalesce(F.col("status") != 200, F.lit(True))
    return p.groupBy("source", utc_date(F.col("fetched_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(raised).alias("raised"),
        F.count_if(bad).alias("bad_status"),
    ).withColumn("failure_rate", (F.col("raised") + F.col("bad_status")) / F.col("attempts"))


# Statuses worth another attempt.
RETRY_STATUSES = (400, 401, 403, 404, 406, 408, 429, 451, 500, 502, 503, 504, 522, 524)
DEFAULT_MAX_ATTEMPTS = 5
# The discovery crawl tries a page three times in all and only after a raised fetch.
RAISED_ONLY_SOURCES = {"ombu": 3}


def retry_frontier(spark: SparkSession, root: str) -> DataFrame:
    """URLs whose last fetch failed in a retryable way and that still have attempts left."""
    p = oc.meta(pages(spark, root))
    last = oc.outcomes(p, order=[F.col("attempt").desc_nulls_last(), F.col("fetched_at").desc_nulls_last(),
                                 F.col("fetch_id").desc_nulls_last()])
    raised = F.col("error").isNotNull()
    retryable_status = F.col("status").isin(*RETRY_STATUSES) & ~raised
    allowed = F.lit(DEFAULT_MAX_ATTEMPTS)
    raised_only = F.lit(False)
    for src, n in RAISED_ONLY_SOURCES.items():
        allowed = F.when(F.col("source") == src, F.lit(n)).otherwise(allowed)
        raised_only = raised_only | (F.col("source") == src)
    candidate = (raised | (retryable_status & ~raised_only)) & (F.col("attempt") < allowed)
    return last.where(candidate).select(
        "run_id", "source", "url", F.col("attempt").alias("last_attempt"),
        F.when(~raised, F.col("status")).alias("last_status"),
        (F.col("attempt") + 1).alias("next_attempt"),
    )


def extract_cards(spark: SparkSession, root: str) -> DataFrame:
    """Cards of every listing page by its source's card selector, with a marker row per empty page."""
    p = pages(spark, root).where((F.col("role") == "listing") & F.col("html").isNotNull())
    cards = _extract_cards(p, CARD_ONLY, keep=["fetch_id", "run_id", "source", "url"], with_text=True)
    return cards.select("fetch_id", "run_id", "source", "url", "card_idx", "has_container", "card_text")


def extract_fields(spark: SparkSession, root: str) -> DataFrame:
    """Raw name, link, amounts and currency of every shared-platform card (missing NULL, empty '')."""
    p = pages(spark, root).where((F.col("source") == "vitrina") & F.col("html").isNotNull())
    cards = _extract_cards(p, {"vitrina": LAYOUTS["vitrina"]}, keep=["fetch_id"]).where(
        F.col("card_idx").isNotNull())
    fv = F.col("fields")
    return cards.select(
        "fetch_id", "card_idx", fv["name"].alias("name"), fv["href"].alias("href"), fv["amount"].alias("amount"),
        fv["currency"].alias("currency"), fv["old_amount"].alias("old_amount"),
        (fv["has_discount"] == "true").alias("has_discount"),
    )


def fallback_selector(spark: SparkSession, root: str) -> DataFrame:
    """Which price layout each discovered-category card uses: main box, its AB variant, or neither."""
    p = pages(spark, root).where(
        (F.col("source") == "ombu") & (F.col("role") == "listing") & (F.col("status") == 200))
    cards = _extract_cards(p, {"ombu": OMBU}, keep=["fetch_id"]).where(F.col("card_idx").isNotNull())
    fv, lv = F.col("fields"), F.col("lists")
    layout = F.when(fv["has_main"] == "true", "main").when(fv["has_main_ab"] == "true", "main AB")
    list_layout = F.when(lv["sub"].isNotNull(), "sub").when(lv["sub_ab"].isNotNull(), "sub AB")
    return cards.select("fetch_id", "card_idx", layout.alias("layout"), list_layout.alias("list_layout"))


def route_selector_by_url(spark: SparkSession, root: str) -> DataFrame:
    """Per listing page: the card layout its URL routes to and how many cards that layout finds.

    Profiles declare (URL substring, layout) rules; a page takes the first
    rule of its source whose substring occurs in its URL, else the source's
    own layout, before any card is extracted. Both fetch logs with such rules are read.
    """
    p = pages(spark, root).unionByName(read_table(spark, root, "grid_fetches")).where((F.col("role") == "listing") & F.col("html").isNotNull()).withColumn(
        "route", layout_key(list(PROFILES.values())))
    cards = _extract_cards(p, CARD_ONLY, keep=["fetch_id", "run_id", "source", "url", "route"],
                           layout_col="route")
    return cards.groupBy("fetch_id", "run_id", "source", "url", "route").agg(
        F.count("card_idx").alias("cards"), F.bool_and("has_container").alias("has_container"))


# ---- DuckDB statements of the same results (used by the tests) ----------------------------------

_OUTCOMES = (
    "(SELECT * FROM page_fetches QUALIFY row_number() OVER (PARTITION BY run_id, url "
    "ORDER BY attempt DESC NULLS LAST, fetched_at DESC NULLS LAST, fetch_id DESC) = 1)"
)
_FAILED = "(error IS NOT NULL OR status IS NULL OR status <> 200)"

SKIP_FAILED_PAGES_SQL = (
    "SELECT fetch_id, run_id, source, url, page_idx FROM page_fetches WHERE status = 200 AND error IS NULL"
)
ERROR_BUDGET_SQL = (
    "SELECT run_id, source, count(*) FILTER (WHERE error IS NOT NULL) AS errors, "
    f"count(*) FILTER (WHERE error IS NOT NULL) >= 6 AS failed FROM {_OUTCOMES} GROUP BY run_id, source"
)
FETCH_ERROR_RATES_SQL = (
    "SELECT source, CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS attempts, "
    "count(*) FILTER (WHERE error IS NOT NULL) AS raised, "
    "count(*) FILTER (WHERE error IS NULL AND (status IS NULL OR status <> 200)) AS bad_status, "
    "(count(*) FILTER (WHERE error IS NOT NULL) + count(*) FILTER (WHERE error IS NULL AND "
    "(status IS NULL OR status <> 200))) / count(*) AS failure_rate "
    "FROM (SELECT * FROM page_fetches QUALIFY row_number() OVER (PARTITION BY fetch_id) = 1) GROUP BY ALL"
)
RETRY_FRONTIER_SQL = (
    "SELECT run_id, source, url, attempt AS last_attempt, CASE WHEN error IS NULL THEN status END AS last_status, "
    f"attempt + 1 AS next_attempt FROM {_OUTCOMES} WHERE "
    "(error IS NOT NULL OR (source <> 'ombu' AND status IN (400, 401, 403, 404, 406, 408, 429, 451, 500, 502, "
    "503, 504, 522, 524))) AND attempt < CASE WHEN source = 'ombu' THEN 3 ELSE 5 END"
)
LATEST_PAGE_PER_URL_SQL = (
    "SELECT run_id, source, url, arg_max(fetch_id, (fetched_at, attempt, fetch_id)) AS fetch_id, "
    "arg_max(status, (fetched_at, attempt, fetch_id)) AS status, max(fetched_at) AS fetched_at, "
    "min(page_idx) AS page_idx, count(DISTINCT fetch_id) AS attempts FROM page_fetches GROUP BY run_id, source, url"
)
TRUNCATE_AT_FIRST_FAILURE_SQL = (
    "WITH o AS (SELECT * FROM (SELECT * FROM page_fetches WHERE source IN ('tacuru', 'quillay', 'ombu') "
    "AND role = 'listing') QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY attempt DESC, "
    "fetched_at DESC, fetch_id DESC) = 1), "
    f"f AS (SELECT *, min(CASE WHEN {_FAILED} THEN page_idx END) OVER (PARTITION BY run_id, source, part_idx, "
    "menu_idx, category_idx) AS ff FROM o) "
    "SELECT fetch_id, run_id, source, url, page_idx FROM f WHERE ff IS NULL OR page_idx < ff"
)
CRAWL_COVERAGE_SQL = (
    "WITH a AS (SELECT run_id, url, count(DISTINCT attempt) AS n_att FROM page_fetches WHERE role = 'listing' "
    "GROUP BY run_id, url), o AS (SELECT * FROM (SELECT * FROM page_fetches WHERE role = 'listing') "
    "QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY attempt DESC, fetched_at DESC, "
    "fetch_id DESC) = 1) "
    "SELECT o.run_id, source, part_idx, menu_idx, category_idx, count(*) AS pages, "
    "count(*) FILTER (WHERE status = 200 AND error IS NULL) AS ok_pages, "
    "max(page_no) FILTER (WHERE status = 200 AND error IS NULL) AS max_page_no, "
    "count(*) FILTER (WHERE n_att > 1) AS retried FROM o JOIN a ON o.run_id = a.run_id AND o.url = a.url "
    "GROUP BY o.run_id, source, part_idx, menu_idx, category_idx"
)
