"""How often to visit each product page again.

A page's price changes at some rate. Visits only tell whether it changed in between, not how often, so the
rate is the likeliest one given the lengths of the gaps with and without a change, and a weak expectation
of slow change. A budget of visits is then shared out so that the known prices are right for as much of the
time as possible: pages that change too fast to keep up with get few visits or none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetrail.plans.history import history
from pricetrail.session import new_work_dir

DAY = 86_400_000_000
#: Multipliers that are tried at once, and how often the interval between two of them is searched again.
_TRIED, _ROUNDS = 33, 9


def likeliest_rates(stayed: np.ndarray, owners: np.ndarray, gaps: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Changes per day of each page: ``stayed`` days without a change, and ``gaps`` in days with one, ``counts`` times.

    The likelihood has one maximum, which lies between two bounds that follow from the sums.
    """
    changes = np.bincount(owners, counts, len(stayed))
    low, high = changes / (1 + stayed + np.bincount(owners, counts * gaps, len(stayed))), changes / (1 + stayed)
    for _ in range(60):
        rate = (low + high) / 2
        slope = np.bincount(owners, counts * gaps / np.expm1(np.maximum(rate[owners] * gaps, 1e-300)), len(stayed)) - 1 - stayed
        low, high = np.where(slope > 0, rate, low), np.where(slope > 0, high, rate)
    return np.where(changes > 0, (low + high) / 2, 0.0)


def visits(rates: np.ndarray, worth: np.ndarray | float) -> np.ndarray:
    """Visits per day at which one more would add ``worth`` to the time that a price is right; 0 if none adds as much."""
    wanted = np.minimum(rates * worth, 1.0)
    low, high = np.zeros(wanted.shape), np.full(wanted.shape, 750.0)
    for _ in range(60):
        x = (low + high) / 2
        # 1 - exp(-x) (1 + x), without losing digits for small x.
        more = -np.expm1(-x) - x * np.exp(-x) < wanted
        low, high = np.where(more, x, low), np.where(more, high, x)
    return np.where((wanted > 0) & (wanted < 1), rates / np.maximum((low + high) / 2, 1e-300), 0.0)


def change_rates(rows: DataFrame) -> DataFrame:
    """``url``, ``visits``, ``changes`` and ``rate`` of every page with at least two visits."""
    usable = rows.where((F.col("price") > 0) & (F.col("price") < float("inf")) & F.col("url").isNotNull() & F.col("timestamp").isNotNull())
    seen = usable.groupBy("url", F.unix_micros("timestamp").alias("time")).agg(F.min("price").alias("price"))
    before = Window.partitionBy("url").orderBy("time")
    gaps = seen.select("url", (F.col("time") - F.lag("time").over(before)).alias("gap"), (F.col("price") != F.lag("price").over(before)).alias("changed"))
    # Equal gaps are counted first, so that a page has one entry for each length.
    counted = gaps.where("gap is not null").groupBy("url", "gap", "changed").agg(F.count("*").alias("n"))
    days, changed = F.col("gap") / DAY, F.col("changed")
    pages = counted.groupBy("url").agg(
        (F.sum("n") + 1).alias("visits"), F.coalesce(F.sum(F.when(changed, F.col("n"))), F.lit(0)).alias("changes"),
        F.coalesce(F.sum(F.when(~changed, days * F.col("n"))), F.lit(0.0)).alias("stayed"),
        F.collect_list(F.when(changed, F.struct(days.alias("gap"), F.col("n").cast("double").alias("n")))).alias("gaps"))

    @F.arrow_udf("double")
    def rate(stayed: pa.Array, gaps: pa.Array) -> pa.Array:
        owners = np.repeat(np.arange(len(gaps)), gaps.value_lengths().to_numpy(zero_copy_only=False))
        held = gaps.flatten()
        return pa.array(likeliest_rates(stayed.to_numpy(), owners, *(held.field(name).to_numpy(zero_copy_only=False) for name in ("gap", "n"))))

    return pages.select("url", "visits", "changes", rate("stayed", "gaps").alias("rate"))


def _worth(pages: DataFrame, budget: float) -> float:
    """What the last visit adds when all pages together get ``budget`` visits per day.

    Every round adds up the visits for many values in one pass, and goes on between the two that enclose the budget.
    """
    slowest = pages.agg(F.min("rate")).first()[0]
    low, high = 1e-12 / slowest, 1 / slowest
    for _ in range(_ROUNDS):
        tried = np.geomspace(low, high, _TRIED)

        def add(batches: Iterator[pa.RecordBatch], tried: np.ndarray = tried) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(tried))
            for batch in batches:
                total += visits(batch["rate"].to_numpy()[:, None], tried).sum(axis=0)
            yield pa.record_batch([pa.array(range(len(tried))), pa.array(total)], ["place", "visits"])

        sums = pages.select("rate").mapInArrow(add, "place long, visits double").groupBy("place").agg(F.sum("visits").alias("visits")).toPandas()
        over = int((sums["visits"] > budget).sum())
        low, high = tried[max(over - 1, 0)], tried[min(over, _TRIED - 1)]
    return (low + high) / 2


def plan_rechecks(rows: DataFrame, budget: float = 0.1) -> DataFrame:
    """Change rates with ``visits_per_day``, which add up to ``budget`` for each page; pages that never changed get none."""
    spark = rows.sparkSession
    path = f"{new_work_dir(spark, 'rechecks')}/rates"
    change_rates(rows).write.parquet(path)
    pages = spark.read.parquet(path)
    changing = pages.where("rate > 0")
    if changing.isEmpty():
        return pages.withColumn("visits_per_day", F.lit(0.0))
    worth = _worth(changing, budget * pages.count())

    @F.arrow_udf("double")
    def share(rates: pa.Array) -> pa.Array:
        return pa.array(visits(rates.to_numpy(), worth))

    return pages.withColumn("visits_per_day", share("rate"))


def recheck_plan(spark: SparkSession, root: str) -> DataFrame:
    """Visits per day for every product page of the price history."""
    return plan_rechecks(history(spark, root))
