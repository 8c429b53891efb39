"""Reports on how prices move, and a history fit for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetrail import schemas
from pricetrail.functions.text import utc_date
from pricetrail.plans.history import HOUSE_CURRENCIES, apply_store_names, history, store_style_lookup
from pricetrail.session import new_work_dir

SERIES = ("store", "product", "url", "price_currency")
#: Stores whose prices were read without their decimal comma.
HUNDREDFOLD_STORES = ("YERBAL",)


def clean_price_history(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The history without copies, with stores named and inflated prices corrected.

    Rows that no report can use go to ``{output}/rejects`` as they were, with a reason and their number of copies.
    """
    output = output or new_work_dir(spark, "clean-history")
    product = F.trim(F.regexp_replace("product", r"(?U)\s+", " "))
    reason = (
        F.when(F.col("store").isNull(), "no_store")
        .when(F.coalesce(product, F.lit("")) == "", "no_product")
        .when(F.col("timestamp").isNull(), "no_time")
        .when(~F.coalesce(F.col("price") > 0, F.lit(False)), "no_price")
        .when(~F.coalesce(F.col("price_currency").isin(*HOUSE_CURRENCIES), F.lit(False)), "no_currency")
    )
    judged = history(spark, root).withColumn("reason", reason)
    unusable = judged.where("reason is not null").groupBy(*schemas.OBSERVATION_COLUMNS, "reason").agg(F.count("*").alias("copies"))
    unusable.write.mode("errorifexists").parquet(f"{output}/rejects")
    scale = F.when(F.col("store").isin(*HUNDREDFOLD_STORES), 100.0).otherwise(1.0)
    corrected = judged.where("reason is null").withColumns({
        "product": product, "price": F.col("price") / scale, "price_no_discount": F.coalesce("price_no_discount", "price") / scale})
    named = apply_store_names(corrected, store_style_lookup(spark, root))
    named.select(*schemas.OBSERVATION_COLUMNS).distinct().write.mode("errorifexists").parquet(f"{output}/history")
    return spark.read.parquet(f"{output}/history")


def price_drop_watchlist(spark: SparkSession, root: str, min_drop: float = 0.10) -> DataFrame:
    """Listings whose latest price is at least ``min_drop`` below their median of the last 30 days."""
    rows = history(spark, root)
    end = rows.select(F.max("timestamp")).scalar()
    points = rows.where((F.col("price") > 0) & (F.col("timestamp") > end - F.expr("interval 720 hours"))).groupBy(*SERIES, "timestamp").agg(
        F.min("price").alias("price"))
    listings = points.groupBy(*SERIES).agg(
        F.max("timestamp").alias("last_seen"), F.max_by("price", "timestamp").alias("latest_price"), F.median("price").alias("median_price"),
        F.count("*").alias("points"))
    dropped = listings.withColumn("drop_share", 1 - F.col("latest_price") / F.col("median_price"))
    # The tolerance lets a drop of exactly the least share count despite rounding.
    return dropped.where((F.col("points") > 1) & (F.col("drop_share") >= min_drop - 1e-9)).drop("points")


def store_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Mean price ratio between consecutive crawl days of a store, over the listings seen on both."""
    rows = history(spark, root).where("store is not null and timestamp is not null").withColumn("day", utc_date(F.col("timestamp")))
    days = rows.select("store", "day").distinct().withColumn("previous_day", F.lag("day").over(Window.partitionBy("store").orderBy("day")))
    # The latest price of a day; of several at that time, the lowest.
    newest = F.max(F.struct("timestamp", (-F.col("price")).alias("negative")))
    prices = rows.where("price > 0").groupBy(*SERIES, "day").agg((-newest["negative"]).alias("price"))
    before = Window.partitionBy(*SERIES).orderBy("day")
    moves = prices.withColumns({"seen": F.lag("day").over(before), "old_price": F.lag("price").over(before)})
    shared = moves.join(days, ["store", "day"]).where("seen = previous_day")
    return shared.groupBy("store", "day", "previous_day").agg(
        F.count("*").alias("listings"), F.avg(F.col("price") / F.col("old_price")).alias("price_index"))


CLEAN_PRICE_HISTORY_SQL = r"""
WITH named AS (
    SELECT h.*, coalesce(s.name, h.store) AS named,
           trim(regexp_replace(product, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS name,
           CASE WHEN store = 'YERBAL' THEN 100.0 ELSE 1.0 END AS scale
    FROM price_history h LEFT JOIN (SELECT DISTINCT raw, name FROM store_styles) s ON h.store = s.raw)
SELECT DISTINCT named AS store, name AS product, price / scale::DOUBLE AS price,
       coalesce(price_no_discount, price) / scale::DOUBLE AS price_no_discount,
       price_currency, installments, installment_payment, installment_currency, url, "timestamp"
FROM named
WHERE store IS NOT NULL AND name <> '' AND "timestamp" IS NOT NULL AND price > 0 AND price_currency IN ('$', 'U$S')
"""

PRICE_DROP_WATCHLIST_SQL = """
WITH points AS (
    SELECT store, product, url, price_currency, "timestamp", min(price) AS price
    FROM price_history
    WHERE price > 0 AND "timestamp" > (SELECT max("timestamp") FROM price_history) - INTERVAL 720 HOURS
    GROUP BY ALL),
listings AS (
    SELECT store, product, url, price_currency, max("timestamp") AS last_seen, arg_max(price, "timestamp") AS latest_price,
           quantile_cont(price, 0.5) AS median_price, count(*) AS points
    FROM points GROUP BY store, product, url, price_currency)
SELECT * EXCLUDE (points), 1 - latest_price / median_price AS drop_share
FROM listings WHERE points > 1 AND 1 - latest_price / median_price >= 0.1 - 1e-9
"""

STORE_PRICE_INDEX_SQL = """
WITH r AS (SELECT *, CAST("timestamp" AS DATE) AS day FROM price_history WHERE store IS NOT NULL AND "timestamp" IS NOT NULL),
days AS (SELECT store, day, lag(day) OVER (PARTITION BY store ORDER BY day) AS previous_day FROM (SELECT DISTINCT store, day FROM r)),
prices AS (
    SELECT * FROM r WHERE price > 0
    QUALIFY row_number() OVER (PARTITION BY store, product, url, price_currency, day ORDER BY "timestamp" DESC, price) = 1)
SELECT d.store, d.day, d.previous_day, count(*) AS listings, avg(b.price / a.price) AS price_index
FROM days d JOIN prices b ON b.store = d.store AND b.day = d.day
JOIN prices a ON a.store = d.store AND a.day = d.previous_day AND a.product IS NOT DISTINCT FROM b.product
    AND a.url IS NOT DISTINCT FROM b.url AND a.price_currency IS NOT DISTINCT FROM b.price_currency
GROUP BY ALL
"""
