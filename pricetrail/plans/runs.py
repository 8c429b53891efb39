"""End-to-end runs: fetch log in; observations, rejects, history, CSVs and a report out.

A run computes its cards once: the extracted pages and then the shaped card rows are
written to staging tables in the job's work folder (under the session's shared checkpoint
folder), which both keeps the HTML from being parsed again for each output
and cuts the lineage, so a lost executor re-reads staged rows instead of
re-parsing pages. Every output is then derived from the staged rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetrail import schemas
from pricetrail.operators import outcomes as oc
from pricetrail.operators.dedup import arrival_index, dedup_first
from pricetrail.plans.history import apply_store_names, latest_price_per_product, latest_rows, store_style_lookup
from pricetrail.plans.profiles import PROFILES, failed_runs, shaped_cards
from pricetrail.session import new_work_dir
from pricetrail.sinks import destination as sink
from pricetrail.sinks.csv import csv_frame, write_csv
from pricetrail.sources.tables import read_table

HTML_SOURCES = tuple(PROFILES)
OBS_KEY = ("run_id", "product", "price", "price_no_discount", "_url_key")


@dataclass
class RunOutputs:
    """What a run produced, each read back from what was written."""

    work: str
    observations: DataFrame   # run_id, ten columns, source, arrival_index
    rejects: DataFrame        # run_id, source, url, card_idx, reason, raw
    cards_in: DataFrame       # run_id, source, rows_in (cards read, rejects excluded)
    pages: DataFrame          # the fetch log the run read


def enabled_pages(spark: SparkSession, root: str) -> DataFrame:
    """Fetch records of sources enabled in the catalogue (a semi-join on the small source list)."""
    return enabled_pages_from(spark, root, read_table(spark, root, "page_fetches"))


def enabled_pages_from(spark: SparkSession, root: str, pages: DataFrame) -> DataFrame:
    """``pages`` restricted to sources enabled in the catalogue of ``root``."""
    enabled = read_table(spark, root, "shop_catalog").where(F.col("enabled")).select("source").distinct()
    return pages.join(enabled, "source", "left_semi")


def platform_pages(spark: SparkSession, root: str) -> DataFrame:
    """Shared-platform records whose store and category match an enabled catalogue entry."""
    keys = ["source", "store", "part_idx", "category_idx"]
    cat = read_table(spark, root, "shop_catalog").where(F.col("enabled") & (F.col("source") == "vitrina")).select(
        *keys).distinct()
    p = read_table(spark, root, "page_fetches").where(F.col("source") == "vitrina")
    return p.join(cat, keys, "left_semi")


def _dedup_order() -> list[Column]:
    return [F.col(f"_o{i}").asc_nulls_first() for i in range(4)] + [F.col("page_url"), F.col("card_idx")]


def compute_run(spark: SparkSession, root: str, pages: DataFrame, sources=HTML_SOURCES,
                work: str | None = None, withhold_failed: bool = True, cards: DataFrame | None = None) -> RunOutputs:
    """Gate, extract, shape, number, deduplicate; stage cards and write observations and rejects.

    Runs that failed as a whole deliver no observations, unless ``withhold_failed`` is false.
    With ``cards``, taken from the pages before, ``pages`` needs no HTML.
    """
    work = work or new_work_dir(spark, "run")
    styles = store_style_lookup(spark, root)
    parts = shaped_cards(pages, styles, sources, stage=f"{work}/extracted", cards=cards)
    # Numbering, deduplication, rejects and counts all start from these rows.
    parts.shaped.write.mode("overwrite").parquet(f"{work}/shaped")
    shaped = spark.read.schema(parts.shaped.schema).parquet(f"{work}/shaped")
    good = shaped.where(F.col("reject_reason").isNull()).withColumn("_page_key", F.struct("_o0", "_o1", "_o2"))
    numbered = arrival_index(good, "run_id", "_page_key", [F.col("_o3"), F.col("page_url")])
    kept = dedup_first(numbered, list(OBS_KEY), _dedup_order())
    obs = kept.select("run_id", *schemas.OBSERVATION_COLUMNS, "source", "arrival_index")
    if any(PROFILES[s].styled_store for s in sources if s in PROFILES):
        obs = apply_store_names(obs, styles)
    if withhold_failed:
        obs = obs.join(failed_runs(pages), "run_id", "left_anti")
    obs.write.mode("overwrite").parquet(f"{work}/observations")
    rejects = shaped.where(F.col("reject_reason").isNotNull()).select(
        "run_id", "source", F.col("page_url").alias("url"), "card_idx", F.col("reject_reason").alias("reason"),
        F.col("reject_raw").alias("raw"),
    ).unionByName(parts.page_rejects)
    rejects.write.mode("overwrite").parquet(f"{work}/rejects")
    cards_in = good.groupBy("run_id", "source").agg(F.count(F.lit(1)).alias("rows_in"))
    return RunOutputs(work, spark.read.parquet(f"{work}/observations"), spark.read.parquet(f"{work}/rejects"),
                      cards_in, pages)


def report(out: RunOutputs) -> DataFrame:
    """One row per run and source of the fetch log: pages, failures, cards in and out, rejects, time."""
    meta = oc.meta(out.pages).dropDuplicates(["fetch_id"])
    outs = oc.outcomes(meta)
    per_url = outs.groupBy("run_id", "source").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(oc.failed()).alias("failed_pages"))
    per_run = meta.groupBy("run_id", "source").agg(
        F.max("attempt").alias("max_attempt"),
        ((F.unix_micros(F.max("fetched_at")) - F.unix_micros(F.min("fetched_at"))) / 60e6).alias("minutes"))
    rows_out = out.observations.groupBy("run_id", "source").agg(F.count(F.lit(1)).alias("rows_out"))
    rejected = out.rejects.groupBy("run_id", "source").agg(F.count(F.lit(1)).alias("rejected"))
    failed = failed_runs(out.pages).withColumn("_failed", F.lit(True))
    keys = ["run_id", "source"]
    rep = (
        per_url.join(per_run, keys, "inner").join(out.cards_in, keys, "left").join(rows_out, keys, "left")
        .join(rejected, keys, "left").join(failed, "run_id", "left")
    )
    rows_in = F.coalesce(F.col("rows_in"), F.lit(0)).cast("bigint")
    rows_out_c = F.coalesce(F.col("rows_out"), F.lit(0)).cast("bigint")
    return rep.select(
        "run_id", "source", "pages", "failed_pages", F.col("max_attempt").cast("int"),
        rows_in.alias("rows_in"), rows_out_c.alias("rows_out"),
        F.greatest(rows_in - rows_out_c, F.lit(0)).cast("bigint").alias("dropped"),
        F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
        F.coalesce(F.col("_failed"), F.lit(False)).alias("failed"),
        F.col("minutes").cast("double"),
    )


def _run_rows(obs: DataFrame) -> DataFrame:
    return obs.select(*schemas.RUN_OBSERVATION_COLUMNS)


def write_run_csv(obs: DataFrame, path: str) -> None:
    """All observations in arrival order (run, then position before dedup) as spreadsheet CSV.

    Range partitioning on the order keeps files ordered by part number and
    lets one large run spread over many writers.
    """
    body = obs.repartitionByRange("run_id", "arrival_index").sortWithinPartitions("run_id", "arrival_index")
    write_csv(csv_frame(body, "arrival_index", schemas.OBSERVATION_COLUMNS), path)


def platform_price_run(spark: SparkSession, root: str) -> DataFrame:
    """The default run: shared-platform pages in; observations, CSV, rejects and a run report out."""
    out = compute_run(spark, root, platform_pages(spark, root), ("vitrina",), withhold_failed=False)
    write_run_csv(out.observations, f"{out.work}/observations_csv")
    report(out).write.mode("overwrite").parquet(f"{out.work}/run_report")
    return _run_rows(out.observations)


def all_sources_run(spark: SparkSession, root: str, destination: str | None = None) -> DataFrame:
    """Every enabled source through its profile; history, dated CSVs, rejects and report go to ``destination``."""
    out = compute_run(spark, root, enabled_pages(spark, root))
    publish(spark, out, destination or f"{out.work}/published")
    return _run_rows(out.observations)


def run_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run and source: pages, failed pages, attempts, cards in and out, drops, rejects, minutes."""
    out = compute_run(spark, root, enabled_pages(spark, root))
    rep = report(with_all_pages(spark, root, out))
    rep.write.mode("overwrite").parquet(f"{out.work}/run_report")
    return spark.read.parquet(f"{out.work}/run_report")


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Pages and cards the run set aside, counted per run, source and reason."""
    out = compute_run(spark, root, enabled_pages(spark, root))
    return out.rejects.groupBy("run_id", "source", "reason").agg(F.count(F.lit(1)).alias("rejected"))


def with_all_pages(spark: SparkSession, root: str, out: RunOutputs) -> RunOutputs:
    """The same outputs, reported against every run of the fetch log (disabled sources included)."""
    return RunOutputs(out.work, out.observations, out.rejects, out.cards_in, read_table(spark, root, "page_fetches"))


# ---- publishing ---------------------------------------------------------------------------------

def publish(spark: SparkSession, out: RunOutputs, destination: str, load: int = 0) -> None:
    """Put the runs' rows, rejects, report and dated CSVs in place of what the destination held of these runs."""
    runs = out.pages.select("run_id").distinct()
    sink.add(destination, runs, load, history=out.observations, rejects=out.rejects, reports=report(out))
    sink.write_csv_outputs(spark, destination, runs)


def load_runs(spark: SparkSession, root: str, arrived: DataFrame, delivered: DataFrame, destination: str, load: int) -> None:
    """Compute the runs of newly ``delivered`` fetch records from all records that have ``arrived``, and publish them."""
    # Written first, so that the planner knows how short the list is and need not shuffle page bodies for it.
    runs = f"{new_work_dir(spark, 'delivery')}/runs"
    delivered.select("run_id").distinct().write.parquet(runs)
    pages = arrived.join(spark.read.schema("run_id string").parquet(runs), "run_id", "left_semi")
    publish(spark, compute_run(spark, root, enabled_pages_from(spark, root, pages)), destination, load)


def history_append(spark: SparkSession, root: str, destination: str | None = None) -> DataFrame:
    """The existing history rows, copies kept, and those of all runs at ``destination`` after adding this one."""
    out = compute_run(spark, root, enabled_pages(spark, root))
    destination = destination or f"{out.work}/published"
    sink.add(destination, out.pages, history=out.observations)
    added = sink.current(spark, destination, "history").select(*schemas.OBSERVATION_COLUMNS)
    return read_table(spark, root, "price_history").select(*schemas.OBSERVATION_COLUMNS).unionByName(added)


def dated_csv_export(spark: SparkSession, root: str, destination: str | None = None) -> DataFrame:
    """One CSV per source and day of observations; returns each output with its row count."""
    out = compute_run(spark, root, enabled_pages(spark, root))
    destination = destination or f"{out.work}/published"
    publish(spark, out, destination)
    return sink.csv_outputs(spark, destination).select("source", "stamp", "rows")


def publish_run(spark: SparkSession, root: str, destination: str | None = None) -> DataFrame:
    """History and dated CSVs from one computation; per run, the rows that each holds."""
    out = compute_run(spark, root, enabled_pages(spark, root))
    destination = destination or f"{out.work}/published"
    publish(spark, out, destination)
    keys = ["run_id", "source"]
    table = sink.current(spark, destination, "history").groupBy(*keys).agg(F.count("*").alias("table_rows"))
    files = sink.csv_runs(spark, destination).groupBy(*keys).agg(F.sum("rows").alias("csv_rows"))
    return table.join(files, keys, "full").select(*keys, F.coalesce("table_rows", F.lit(0)).alias("table_rows"), F.coalesce("csv_rows", F.lit(0)).alias("csv_rows"))


def source_status_board(spark: SparkSession, root: str) -> DataFrame:
    """Whether the latest crawl of each store in the catalogue still gives prices, and since when not."""
    found = compute_run(spark, root, enabled_pages(spark, root)).observations.groupBy("run_id").agg(F.count("*").alias("n"))
    crawls = read_table(spark, root, "page_fetches").groupBy("source", "run_id").agg(F.min("store").alias("store"), F.max("fetched_at").alias("at"))
    crawls = crawls.join(found, "run_id", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    place = F.struct("at", "run_id")
    crawls = crawls.withColumn("working", F.max(F.when(F.col("n") > 0, place)).over(Window.partitionBy("source", "store")))
    boards = crawls.groupBy("source", "store").agg(
        F.max(F.struct("at", "run_id", "n")).alias("last"), F.max("working.at").alias("last_working_at"),
        F.count_if(F.col("working").isNull() | (place > F.col("working"))).alias("broken_runs"))
    stores = read_table(spark, root, "shop_catalog").where("enabled").select("source", "store").distinct()
    status = F.when(F.col("last").isNull(), "no_run").when(F.col("last.n") > 0, "working").otherwise("broken")
    return oc.null_safe_join(stores, boards, ["source", "store"], "left").select(
        "source", "store", status.alias("status"), F.col("last.run_id").alias("last_run_id"), F.col("last.at").alias("last_run_at"),
        F.coalesce("last.n", F.lit(0)).alias("observations"), "last_working_at", F.coalesce("broken_runs", F.lit(0)).alias("broken_runs"))


LISTING = ["store", "product", "url"]


def merge_current(current: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert: each listing's newest new row replaces the current one if it is as new or newer.

    A full outer join on the listing (NULLs equal); listings absent from the
    new rows keep their row, new listings are inserted. Merging the same rows
    again changes nothing.
    """
    newest = latest_rows(new_rows.select(*schemas.OBSERVATION_COLUMNS))
    cur = current.select(*[F.col(c).alias(f"c_{c}") for c in current.columns])
    cond = None
    for k in LISTING:
        c = F.col(k).eqNullSafe(F.col(f"c_{k}"))
        cond = c if cond is None else cond & c
    joined = newest.withColumn("_new", F.lit(True)).join(cur.withColumn("_cur", F.lit(True)), cond, "full")
    take_new = F.col("_new").isNotNull() & (F.col("_cur").isNull() | (F.col("timestamp") >= F.col("c_timestamp")))
    cols = ["store", "product", "url", "price", "price_no_discount", "price_currency", "timestamp"]
    return joined.select(*[F.when(take_new, F.col(c)).otherwise(F.col(f"c_{c}")).alias(c) for c in cols])


def current_price_merge(spark: SparkSession, root: str) -> DataFrame:
    """The current-price table after merging the run's observations into the history's latest prices.

    Versions are written side by side (``v=0`` the start, ``v=1`` after the
    merge), so the merge never overwrites the table it reads.
    """
    out = compute_run(spark, root, enabled_pages(spark, root))
    base = f"{out.work}/current_prices"
    latest_price_per_product(spark, root).write.mode("overwrite").parquet(f"{base}/v=0")
    merged = merge_current(spark.read.parquet(f"{base}/v=0"), out.observations)
    merged.write.mode("overwrite").parquet(f"{base}/v=1")
    return spark.read.parquet(f"{base}/v=1")
