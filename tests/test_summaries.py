"""Merged daily summaries against exact answers from the history."""

from __future__ import annotations

import bisect
import datetime as dt

from pyspark.sql import functions as F

from pricetrail import schemas
from pricetrail.plans import summaries
from pricetrail.plans.history import history


def test_months_stay_within_their_bounds(spark, sf001):
    rows = history(spark, sf001).where("store is not null and timestamp is not null and price > 0 and price_currency in ('$', 'U$S')")
    held: dict = {}
    for row in rows.select("store", "price_currency", F.to_date("timestamp").alias("day"), "product", "price").collect():
        held.setdefault((row.store, row.price_currency), {}).setdefault(row.day, []).append((row.price, row.product))
    got = summaries.trailing_month_summary(spark, sf001).collect()
    assert len(got) == sum(map(len, held.values())) > 100
    for row in got:
        days = held[row.store, row.price_currency]
        month = [item for back in range(30) for item in days.get(row.day - dt.timedelta(days=back), [])]
        assert row.observations == len(month)
        products = {product for _, product in month if product is not None}
        assert abs(row.products - len(products)) <= 0.05 * len(products)
        prices = sorted(price for price, _ in month)
        for share, value in ((0.5, row.p50), (0.9, row.p90)):
            low, high = bisect.bisect_left(prices, value), bisect.bisect_right(prices, value)
            slack = max(0.01 * len(month), 1)
            assert high > low and low + 1 - slack <= share * len(month) <= high + slack


def test_empty_and_unnamed(spark):
    rows = spark.createDataFrame([("S", None, 5.0, None, "$", None, 0.0, "", None, dt.datetime(2025, 3, 1))], schemas.OBSERVATION)
    days = summaries.summarise_days(rows)
    asked = days.select("store", "price_currency", F.lit(dt.date(2025, 2, 1)).alias("first_day"), F.lit(dt.date(2025, 4, 1)).alias("last_day"))
    assert [tuple(row)[4:] for row in summaries.over_ranges(days, asked).collect()] == [(1, 0.0, 5.0, 5.0)]
    assert summaries.summarise_days(rows.where("false")).count() == 0
