"""Scale faults planted in made-up prices are found; sales and rare products yield none."""

from __future__ import annotations

import datetime as dt

from pricetrail import schemas
from pricetrail.plans import price_scale

DAYS = [dt.datetime(2025, 4, day, 12) for day in (1, 8, 15, 22)]


def rows(spark, factors: dict[str, list[float]], products: int = 40):
    """Prices of three stores or more on four days, times each store's factors."""
    data = []
    for number, (store, by_day) in enumerate(factors.items()):
        for day, factor in zip(DAYS, by_day, strict=True):
            for k in range(products):
                price = (100.0 + 7 * k) * (1 + 0.05 * number) * factor
                data.append((store, f"Item  {k}" if number else f"item {k} ", price, price, "$", None, 0.0, "", f"/{store}/{k}", day))
    return spark.createDataFrame(data, schemas.OBSERVATION)


def found(df) -> dict:
    return {(r.store, r.first_day.day, r.last_day.day): r.scale for r in df.collect()}


def test_planted_factors(spark):
    same = [1.0] * 4
    got = found(price_scale.scale_periods(rows(spark, {"A": same, "B": same, "C": [1.0, 100.0, 100.0, 1.0], "D": [1.0, 1.0, 0.1, 0.1], "E": [1000.0] * 4})))
    assert got == {
        ("A", 1, 22): 1.0, ("B", 1, 22): 1.0, ("C", 1, 1): 1.0, ("C", 8, 15): 100.0, ("C", 22, 22): 1.0,
        ("D", 1, 8): 1.0, ("D", 15, 22): 0.1, ("E", 1, 22): 1000.0,
    }


def test_sales_and_too_few_products(spark):
    sale = {"A": [1.0, 0.5, 0.4, 1.0], "B": [1.0] * 4, "C": [1.0, 1.3, 1.6, 2.0]}
    assert set(found(price_scale.scale_periods(rows(spark, sale))).values()) == {1.0}
    assert set(found(price_scale.scale_periods(rows(spark, sale, products=29))).values()) == {None}
    assert price_scale.scale_periods(rows(spark, sale).where("false")).count() == 0
