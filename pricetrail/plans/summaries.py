"""Daily summaries of the price history that can be put together for any range of days.

A summary holds a day's number of observations and two sketches per store and currency: one that estimates
distinct products, and one for price quantiles. Sketches merge without losing accuracy, so a month or a
year is answered from its days, and the history is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions.text import utc_date
from pricetrail.plans.history import HOUSE_CURRENCIES, history
from pricetrail.session import new_work_dir

SERIES = ("store", "price_currency")
#: Estimates of distinct products are off by about 1%, ranks of quantiles by about 0.3%.
PRODUCT_BITS, PRICE_SIZE = 14, 1000


def summarise_days(rows: DataFrame) -> DataFrame:
    """``observations``, ``products`` and ``prices`` of every store, currency and UTC ``day``."""
    priced = (F.col("price") > 0) & (F.col("price") < float("inf")) & F.col("price_currency").isin(*HOUSE_CURRENCIES)
    days = rows.where("store is not null and timestamp is not null").where(priced).withColumn("day", utc_date(F.col("timestamp")))
    return days.groupBy(*SERIES, "day").agg(
        F.count("*").alias("observations"), F.hll_sketch_agg("product", PRODUCT_BITS).alias("products"),
        F.kll_sketch_agg_double("price", PRICE_SIZE).alias("prices"))


def over_ranges(days: DataFrame, ranges: DataFrame) -> DataFrame:
    """Answers from daily summaries for ``ranges`` of ``SERIES``, ``first_day`` and ``last_day``; days without rows don't count."""
    asked = ranges.select(*SERIES, "first_day", "last_day").distinct().withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    merged = days.join(asked, [*SERIES, "day"]).groupBy(*SERIES, "first_day", "last_day").agg(
        F.sum("observations").alias("observations"), F.hll_union_agg("products").alias("products"), F.kll_merge_agg_double("prices").alias("prices"))
    quantiles = (F.kll_sketch_get_quantile_double("prices", F.lit(share)).alias(name) for share, name in ((0.5, "p50"), (0.9, "p90")))
    return merged.select(
        *SERIES, "first_day", "last_day", "observations", F.coalesce(F.hll_sketch_estimate("products"), F.lit(0)).cast("double").alias("products"), *quantiles)


def trailing_month_summary(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """What each store offered over the 30 days up to every day; the daily summaries stay in ``output``."""
    output = output or new_work_dir(spark, "daily-summaries")
    summarise_days(history(spark, root)).write.parquet(f"{output}/days")
    days = spark.read.parquet(f"{output}/days")
    months = days.select(*SERIES, F.date_sub("day", 29).alias("first_day"), F.col("day").alias("last_day"))
    return over_ranges(days, months).withColumnRenamed("last_day", "day").drop("first_day")
