"""Analytics over the warehouse price history.

A *listing* is ``(store, product, url)`` with NULLs equal and text compared
exactly. Reloads of a run leave identical copies in the history; most reports
count a distinct row once, and say so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetrail import schemas
from pricetrail.functions.amounts import trim_unicode
from pricetrail.functions.text import utc_date
from pricetrail.operators.dedup import dedup_first
from pricetrail.plans import duck
from pricetrail.session import new_work_dir
from pricetrail.sinks.csv import BOM, csv_frame
from pricetrail.sinks.joined_csv import write_and_read
from pricetrail.sources.tables import distinct_history, read_table

LISTING = ("store", "product", "url")
HOUSE_CURRENCIES = ("$", "U$S")
# Newest first; among equal times the lowest price, then the lowest list price,
# then the currency label in code-point order.


def latest_order() -> list[F.Column]:
    return [
        F.col("timestamp").desc(), F.col("price").asc_nulls_last(),
        F.col("price_no_discount").asc_nulls_last(), F.col("price_currency").asc_nulls_last(),
    ]


LATEST_COLUMNS = ["store", "product", "url", "price", "price_no_discount", "price_currency", "timestamp"]


def history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_history")


def latest_rows(rows: DataFrame) -> DataFrame:
    """The newest row of each listing (rows with no time are ignored)."""
    return dedup_first(rows.where(F.col("timestamp").isNotNull()), list(LISTING), latest_order()).select(
        *LATEST_COLUMNS)


def latest_price_per_product(spark: SparkSession, root: str) -> DataFrame:
    """The most recent observed price of every listing."""
    return latest_rows(distinct_history(spark, root))


def change_events(rows: DataFrame) -> DataFrame:
    """Price changes between consecutive points of each listing and currency series.

    A point is one distinct time of a series holding its lowest price there;
    the aggregate shrinks reloaded copies map-side before the series window.
    """
    series = ["store", "product", "url", "price_currency"]
    points = (
        rows.where(F.col("price").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(*series, "timestamp").agg(F.min("price").alias("new_price"))
    )
    w = Window.partitionBy(*series).orderBy("timestamp")
    return (
        points.withColumn("old_price", F.lag("new_price").over(w))
        .where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("new_price")))
        .select(
            *series, F.col("timestamp").alias("changed_at"), "old_price", "new_price",
            F.when(F.col("old_price") != 0,
                   (F.col("new_price") - F.col("old_price")) / F.col("old_price") * 100).alias("change_pct"),
        )
    )


def price_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a listing's price from one observation to the next."""
    return change_events(history(spark, root))


def discount_depth_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Per store, how many observations are discounted and by how much."""
    rows = distinct_history(spark, root).where((F.col("price") > 0) & (F.col("price_no_discount") > 0))
    disc = F.col("price") < F.col("price_no_discount")
    pct = F.when(disc, (1 - F.col("price") / F.col("price_no_discount")) * 100)
    return rows.groupBy("store").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(disc).alias("discounted"),
        (F.count_if(disc) / F.count(F.lit(1))).alias("discounted_share"),
        F.avg(pct).alias("avg_discount_pct"),
        F.max(pct).alias("max_discount_pct"),
    )


def product_key(c) -> F.Column:
    """Product name trimmed, inner white space collapsed, lower-cased; accents kept."""
    return F.lower(F.regexp_replace(trim_unicode(c), r"(?U)\s+", " "))


def cross_store_price_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The latest price of one product name across stores, and its cheapest store."""
    latest = latest_price_per_product(spark, root).where(
        (F.col("price") > 0) & F.col("price_currency").isin(*HOUSE_CURRENCIES) & F.col("store").isNotNull())
    per_store = latest.groupBy(product_key(F.col("product")).alias("product_key"), "price_currency", "store").agg(
        F.min("price").alias("store_price"), F.max("price").alias("store_max"))
    return (
        per_store.groupBy("product_key", "price_currency").agg(
            F.count(F.lit(1)).alias("n_stores"),
            F.min("store_price").alias("min_price"),
            F.max("store_max").alias("max_price"),
            F.min_by("store", F.struct("store_price", "store")).alias("cheapest_store"),
        ).where(F.col("n_stores") >= 2)
    )


def listing_lifespan(spark: SparkSession, root: str) -> DataFrame:
    """First and last sighting, sightings and distinct prices of each listing."""
    rows = distinct_history(spark, root).where(F.col("timestamp").isNotNull())
    return rows.groupBy(*LISTING).agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count_distinct("timestamp").alias("sightings"),
        F.count_distinct("price").alias("distinct_prices"),
    )




def delisted_products(spark: SparkSession, root: str) -> DataFrame:
    """Listings a store showed on an earlier day but not on its latest crawl day."""
    rows = history(spark, root).where(F.col("store").isNotNull() & F.col("timestamp").isNotNull())
    listings = rows.groupBy(*LISTING).agg(F.max("timestamp").alias("last_seen"))
    stores = rows.groupBy("store").agg(F.max(utc_date(F.col("timestamp"))).alias("last_day"))
    return (
        listings.join(stores, "store", "inner")
        .where(utc_date(F.col("last_seen")) < F.col("last_day"))
        .select(*LISTING, "last_seen", "last_day")
    )


def new_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings a store showed for the first time on its latest crawl day (the mirror of delisted)."""
    rows = history(spark, root).where(F.col("store").isNotNull() & F.col("timestamp").isNotNull())
    listings = rows.groupBy(*LISTING).agg(F.min("timestamp").alias("first_seen"))
    stores = rows.groupBy("store").agg(F.max(utc_date(F.col("timestamp"))).alias("last_day"))
    return (
        listings.join(stores, "store", "inner")
        .where(utc_date(F.col("first_seen")) == F.col("last_day"))
        .select(*LISTING, "first_seen", "last_day")
    )


def price_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """History rows whose price is missing, zero, or above the list price."""
    rows = distinct_history(spark, root)
    reason = (
        F.when(F.col("price").isNull(), "missing")
        .when(F.col("price") == 0, "zero")
        .when(F.col("price_no_discount").isNotNull() & (F.col("price") > F.col("price_no_discount")), "above_list")
    )
    return rows.select("store", "product", "url", "price", "price_no_discount", "timestamp",
                       reason.alias("reason")).where(F.col("reason").isNotNull())


def currency_mix_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Observations and listings per store and currency label (empty and NULL labels kept apart).

    One aggregate per listing and label, then one per label: both combine
    map-side and NULL groups stay groups.
    """
    rows = distinct_history(spark, root)
    per_listing = rows.groupBy("store", "price_currency", "product", "url").agg(F.count(F.lit(1)).alias("_n"))
    return per_listing.groupBy("store", "price_currency").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("listings"))


def daily_store_median_price(spark: SparkSession, root: str) -> DataFrame:
    """Each store's median price per UTC day and currency (linear interpolation).

    The exact percentile keeps one count per distinct price in its buffer and
    merges buffers map-side, so a busy store-day costs its distinct prices,
    not its rows.
    """
    rows = distinct_history(spark, root).where(
        (F.col("price") > 0) & F.col("timestamp").isNotNull() & F.col("price_currency").isin(*HOUSE_CURRENCIES))
    return rows.groupBy("store", utc_date(F.col("timestamp")).alias("day"), "price_currency").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile(F.col("price"), F.lit(0.5)).alias("median_price"),
    )


def history_reload_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct history row once, with how many copies reloads left of it."""
    return history(spark, root).groupBy(*schemas.OBSERVATION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))




def store_style_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Logo style -> agency name, one row per style (copies collapse)."""
    return read_table(spark, root, "store_styles").dropDuplicates(["raw"])


def map_store_names(spark: SparkSession, root: str) -> DataFrame:
    """Raw logo style strings in ``store`` replaced by agency names; others unchanged."""
    return apply_store_names(history(spark, root), store_style_lookup(spark, root))


def apply_store_names(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join to the style lookup."""
    styles = lookup.select(F.col("raw").alias("_raw"), F.col("name").alias("_name"))
    cols = [F.coalesce(F.col("_name"), F.col("store")).alias("store") if c == "store" else F.col(c)
            for c in rows.columns]
    return rows.join(styles, rows.store == styles._raw, "left").select(*cols)


def approx_distinct_products(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct product names per store (HyperLogLog++, ``rsd`` relative error)."""
    rows = history(spark, root).where(F.col("product").isNotNull())
    return rows.groupBy("store").agg(
        F.approx_count_distinct("product", rsd).cast("double").alias("distinct_products"))


def approx_price_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile price per store and currency (rank error ~1/accuracy)."""
    rows = history(spark, root).where((F.col("price") > 0) & F.col("price_currency").isin(*HOUSE_CURRENCIES))
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("store", "price_currency").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "store", "price_currency", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def approx_top_products(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most observed product names with their counts.

    Counts are exact (a combining aggregate, safe under a hot name) and the
    top ``k`` is a distributed take-ordered, so the estimate error is zero.
    """
    rows = history(spark, root).where(F.col("product").isNotNull())
    counts = rows.groupBy("product").agg(F.count(F.lit(1)).cast("double").alias("observations"))
    return counts.orderBy(F.col("observations").desc(), F.col("product")).limit(k)


def stored_order_index(rows: DataFrame) -> DataFrame:
    """Zero-based position of each row in stored order (file, then row within the file).

    Each file's rows are counted, file offsets are summed over the (small)
    file table, and a row's index is its file offset plus its row index in
    the file; no window ever spans the table.
    """
    located = rows.select("*", F.col("_metadata.file_path").alias("_file"),
                          F.col("_metadata.row_index").alias("_row"))
    files = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = files.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0))).drop("_n")
    return located.join(F.broadcast(offsets), "_file", "inner").withColumn(
        "idx", (F.col("_offset") + F.col("_row")).cast("bigint")).drop("_file", "_row", "_offset")


def export_csv(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The price history as one spreadsheet-ready CSV file (overwritten), read back as text."""
    work = new_work_dir(spark, "export")
    body = csv_frame(stored_order_index(history(spark, root)), "idx", schemas.OBSERVATION_COLUMNS)
    return write_and_read(
        spark, body, F.col(BOM).cast("bigint"), path or f"{work}/price_history_csv", work, schemas.OBSERVATION_COLUMNS)


# ---- DuckDB statements of the same results (used by the tests) ----------------------------------

_DH = duck.DISTINCT_HISTORY
_UTC_DAY = "CAST(timezone('UTC', \"timestamp\") AS DATE)"

LATEST_PRICE_PER_PRODUCT_SQL = (
    "SELECT store, product, url, price, price_no_discount, price_currency, \"timestamp\" "
    f"FROM {_DH} WHERE \"timestamp\" IS NOT NULL QUALIFY row_number() OVER (PARTITION BY store, product, url "
    "ORDER BY \"timestamp\" DESC, price ASC NULLS LAST, price_no_discount ASC NULLS LAST, "
    "price_currency ASC NULLS LAST) = 1"
)
PRICE_CHANGE_EVENTS_SQL = (
    "SELECT store, product, url, price_currency, \"timestamp\" AS changed_at, old_price, new_price, "
    "CASE WHEN old_price <> 0 THEN (new_price - old_price) / old_price * 100 END AS change_pct FROM ("
    "SELECT *, lag(new_price) OVER (PARTITION BY store, product, url, price_currency ORDER BY \"timestamp\") "
    "AS old_price FROM (SELECT store, product, url, price_currency, \"timestamp\", min(price) AS new_price "
    "FROM price_history WHERE price IS NOT NULL AND \"timestamp\" IS NOT NULL "
    "GROUP BY store, product, url, price_currency, \"timestamp\")) "
    "WHERE old_price IS NOT NULL AND old_price <> new_price"
)
DISCOUNT_DEPTH_BY_STORE_SQL = (
    "SELECT store, count(*) AS rows, count(*) FILTER (WHERE price < price_no_discount) AS discounted, "
    "count(*) FILTER (WHERE price < price_no_discount) / count(*) AS discounted_share, "
    "avg((1 - price / price_no_discount) * 100) FILTER (WHERE price < price_no_discount) AS avg_discount_pct, "
    "max((1 - price / price_no_discount) * 100) FILTER (WHERE price < price_no_discount) AS max_discount_pct "
    f"FROM {_DH} WHERE price > 0 AND price_no_discount > 0 GROUP BY store"
)
LISTING_LIFESPAN_SQL = (
    "SELECT store, product, url, min(\"timestamp\") AS first_seen, max(\"timestamp\") AS last_seen, "
    "count(DISTINCT \"timestamp\") AS sightings, count(DISTINCT price) AS distinct_prices "
    f"FROM {_DH} WHERE \"timestamp\" IS NOT NULL GROUP BY store, product, url"
)
DELISTED_PRODUCTS_SQL = (
    "WITH r AS (SELECT * FROM price_history WHERE store IS NOT NULL AND \"timestamp\" IS NOT NULL), "
    "l AS (SELECT store, product, url, max(\"timestamp\") AS last_seen FROM r GROUP BY store, product, url), "
    f"s AS (SELECT store, max({_UTC_DAY}) AS last_day FROM r GROUP BY store) "
    "SELECT l.store, l.product, l.url, l.last_seen, s.last_day FROM l JOIN s USING (store) "
    "WHERE CAST(timezone('UTC', l.last_seen) AS DATE) < s.last_day"
)
NEW_LISTINGS_SQL = (
    "WITH r AS (SELECT * FROM price_history WHERE store IS NOT NULL AND \"timestamp\" IS NOT NULL), "
    "l AS (SELECT store, product, url, min(\"timestamp\") AS first_seen FROM r GROUP BY store, product, url), "
    f"s AS (SELECT store, max({_UTC_DAY}) AS last_day FROM r GROUP BY store) "
    "SELECT l.store, l.product, l.url, l.first_seen, s.last_day FROM l JOIN s USING (store) "
    "WHERE CAST(timezone('UTC', l.first_seen) AS DATE) = s.last_day"
)
PRICE_ANOMALIES_SQL = (
    "SELECT store, product, url, price, price_no_discount, \"timestamp\", CASE WHEN price IS NULL THEN 'missing' "
    "WHEN price = 0 THEN 'zero' WHEN price_no_discount IS NOT NULL AND price > price_no_discount THEN 'above_list' "
    f"END AS reason FROM {_DH} WHERE price IS NULL OR price = 0 OR "
    "(price_no_discount IS NOT NULL AND price > price_no_discount)"
)
CURRENCY_MIX_BY_STORE_SQL = (
    "SELECT store, price_currency, count(*) AS rows, count(DISTINCT (product, url)) AS listings "
    f"FROM {_DH} GROUP BY store, price_currency"
)
DAILY_STORE_MEDIAN_PRICE_SQL = (
    f"SELECT store, {_UTC_DAY} AS day, price_currency, count(*) AS rows, "
    f"quantile_cont(price, 0.5) AS median_price FROM {_DH} WHERE price > 0 AND \"timestamp\" IS NOT NULL "
    "AND price_currency IN ('$', 'U$S') GROUP BY ALL"
)
HISTORY_RELOAD_DEDUP_SQL = "SELECT *, count(*) AS copies FROM price_history GROUP BY ALL"
MAP_STORE_NAMES_SQL = (
    "SELECT coalesce(s.name, h.store) AS store, h.product, h.price, h.price_no_discount, h.price_currency, "
    "h.installments, h.installment_payment, h.installment_currency, h.url, h.\"timestamp\" FROM price_history h "
    "LEFT JOIN (SELECT raw, min(name) AS name FROM store_styles GROUP BY raw) s ON h.store = s.raw"
)
CROSS_STORE_PRICE_COMPARISON_SQL = (
    f"WITH latest AS ({LATEST_PRICE_PER_PRODUCT_SQL}), "
    "k AS (SELECT lower(regexp_replace(" + duck.trim_sql("product") + ", '[\\s\\p{Z}\\x{0B}\\x{85}]+', ' ', 'g')) "
    "AS product_key, price_currency, store, min(price) AS p, max(price) AS pmax FROM latest WHERE price > 0 AND "
    "price_currency IN ('$', 'U$S') AND store IS NOT NULL GROUP BY ALL) "
    "SELECT product_key, price_currency, count(*) AS n_stores, min(p) AS min_price, max(pmax) AS max_price, "
    "arg_min(store, (p, store)) AS cheapest_store FROM k GROUP BY product_key, price_currency "
    "HAVING count(*) >= 2"
)
DISTINCT_HISTORY_SQL = f"SELECT * FROM {_DH}"
