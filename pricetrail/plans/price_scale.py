"""Times in which a store's prices were ten, a hundred or more times off, found from the data.

A misread decimal separator multiplies all prices of a store by a power of ten until it is mended. Two
things show it: prices of the same products jump between two crawl days, and they differ as much from
those of other stores. Sales and price rises move single products, and not that far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetrail.functions.text import utc_date
from pricetrail.plans.history import HOUSE_CURRENCIES, history

SERIES = ("store", "price_currency")
#: Half a power of ten: from here on a ratio is nearer to ten than to one.
JUMP = 10**0.5


def usable_prices(rows: DataFrame) -> DataFrame:
    """Distinct rows with a store, product, time, known currency and a finite price above zero, with ``key`` and ``day``.

    ``key`` is the product name in lower case, with single spaces.
    """
    priced = (F.col("price") > 0) & (F.col("price") < float("inf")) & F.col("price_currency").isin(*HOUSE_CURRENCIES)
    key = F.lower(F.trim(F.regexp_replace("product", r"(?U)\s+", " ")))
    return rows.where("store is not null and product is not null and timestamp is not null").where(priced).distinct().select(
        *SERIES, key.alias("key"), utc_date(F.col("timestamp")).alias("day"), "price")


def _periods(prices: DataFrame) -> DataFrame:
    """``period``, the number of earlier jumps, of every series and day."""
    by_day = Window.partitionBy(*SERIES).orderBy("day")
    days = prices.select(*SERIES, "day").distinct().withColumn("previous_day", F.lag("day").over(by_day))
    daily = prices.groupBy(*SERIES, "key", "day").agg(F.median("price").alias("price"))
    before = Window.partitionBy(*SERIES, "key").orderBy("day")
    moves = daily.withColumns({"seen": F.lag("day").over(before), "old_price": F.lag("price").over(before)})
    jumps = moves.join(days, [*SERIES, "day"]).where("seen = previous_day").groupBy(*SERIES, "day").agg(
        F.median(F.col("price") / F.col("old_price")).alias("ratio"))
    jumps = jumps.where((F.col("ratio") >= JUMP) | (F.col("ratio") <= 1 / JUMP)).select(*SERIES, "day", F.lit(1).alias("jump"))
    return days.join(jumps, [*SERIES, "day"], "left").select(*SERIES, "day", F.coalesce(F.sum("jump").over(by_day), F.lit(0)).alias("period"))


def _elsewhere(prices: DataFrame) -> DataFrame:
    """For every product of a series, the median price in other stores. Equal prices are counted before they meet."""
    counted = prices.groupBy("price_currency", "key", "store", "price").agg(F.count("*").alias("n")).withColumnRenamed("store", "other")
    asked = prices.select(*SERIES, "key").distinct()
    return asked.join(counted, ["price_currency", "key"]).where("store != other").groupBy(*SERIES, "key").agg(
        F.percentile("price", F.lit(0.5), F.col("n")).alias("usual"))


def scale_periods(rows: DataFrame, min_products: int = 30) -> DataFrame:
    """One row for each stretch of days without a jump, with the power of ten by which its prices are off.

    ``products`` are those that other stores have too, ``ratio`` is the median of the prices against
    theirs. ``scale`` is 1 unless two thirds of the products are off in the same direction, and missing
    if there are fewer than ``min_products`` to judge by.
    """
    prices = usable_prices(rows)
    placed = prices.join(_periods(prices), [*SERIES, "day"])
    spans = placed.groupBy(*SERIES, "period").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    own = placed.groupBy(*SERIES, "period", "key").agg(F.median("price").alias("price"))
    quotient = F.col("price") / F.col("usual")
    compared = own.join(_elsewhere(prices), [*SERIES, "key"]).groupBy(*SERIES, "period").agg(
        F.count("*").alias("products"), F.median(quotient).alias("ratio"),
        F.greatest(F.count_if(quotient >= JUMP), F.count_if(quotient <= 1 / JUMP)).alias("off"))
    products = F.coalesce("products", F.lit(0))
    scale = F.when(products < min_products, None).when(3 * F.col("off") >= 2 * products, F.pow(F.lit(10.0), F.round(F.log10("ratio")))).otherwise(1.0)
    return spans.join(compared, [*SERIES, "period"], "left").select(
        *SERIES, "first_day", "last_day", products.alias("products"), "ratio", scale.alias("scale"))


def price_scale_periods(spark: SparkSession, root: str) -> DataFrame:
    """Scale faults in the price history."""
    return scale_periods(history(spark, root))


PRICE_SCALE_PERIODS_SQL = r"""
WITH p AS (
    SELECT store, price_currency, CAST("timestamp" AS DATE) AS day, price,
           lower(trim(regexp_replace(product, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS key
    FROM (SELECT DISTINCT * FROM price_history)
    WHERE store IS NOT NULL AND product IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(price) AND price > 0 AND price_currency IN ('$', 'U$S')),
days AS (
    SELECT store, price_currency, day, lag(day) OVER (PARTITION BY store, price_currency ORDER BY day) AS previous_day
    FROM (SELECT DISTINCT store, price_currency, day FROM p)),
daily AS (SELECT store, price_currency, key, day, median(price) AS price FROM p GROUP BY ALL),
moved AS (
    SELECT d.store, d.price_currency, d.day, median(b.price / a.price) AS ratio
    FROM days d JOIN daily b USING (store, price_currency, day)
    JOIN daily a ON a.store = d.store AND a.price_currency = d.price_currency AND a.day = d.previous_day AND a.key = b.key
    GROUP BY ALL),
periods AS (
    SELECT d.store, d.price_currency, d.day,
           count(*) FILTER (ratio >= sqrt(10) OR ratio <= 1 / sqrt(10)) OVER (PARTITION BY d.store, d.price_currency ORDER BY d.day) AS period
    FROM days d LEFT JOIN moved m USING (store, price_currency, day)),
own AS (
    SELECT store, price_currency, period, key, median(price) AS price FROM p JOIN periods USING (store, price_currency, day) GROUP BY ALL),
quotients AS (
    SELECT o.store, o.price_currency, o.period, o.price / u.price AS q FROM own o JOIN (
        SELECT a.store, a.price_currency, a.key, median(b.price) AS price FROM (SELECT DISTINCT store, price_currency, key FROM p) a
        JOIN p b ON a.price_currency = b.price_currency AND a.key = b.key AND a.store <> b.store GROUP BY ALL) u USING (store, price_currency, key)),
judged AS (
    SELECT store, price_currency, period, count(*) AS products, median(q) AS ratio, count(*) FILTER (q >= sqrt(10)) AS above,
           count(*) FILTER (q <= 1 / sqrt(10)) AS below FROM quotients GROUP BY ALL)
SELECT store, price_currency, min(day) AS first_day, max(day) AS last_day, coalesce(any_value(products), 0) AS products, any_value(ratio) AS ratio,
       CASE WHEN coalesce(any_value(products), 0) < 30 THEN NULL
            WHEN 3 * any_value(above) >= 2 * any_value(products) OR 3 * any_value(below) >= 2 * any_value(products)
            THEN pow(10.0, round(log10(any_value(ratio)))) ELSE 1.0 END AS scale
FROM periods LEFT JOIN judged USING (store, price_currency, period) GROUP BY store, price_currency, period
"""
