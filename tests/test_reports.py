"""Sketch accuracy against exact answers, CSV round trip, and merge repeatability."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from pricetrail import schemas
from pricetrail.plans import history, runs
from pricetrail.sinks import joined_csv
from pricetrail.sinks.csv import BOM, read_csv


def test_distinct_product_estimates_are_within_five_percent(spark, sf001):
    est = {r.store: r.distinct_products for r in history.approx_distinct_products(spark, sf001).collect()}
    rows = history.history(spark, sf001).where(F.col("product").isNotNull())
    exact = {r.store: r.n for r in rows.groupBy("store").agg(F.count_distinct("product").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for store, n in exact.items():
        assert abs(est[store] - n) <= 0.05 * n


def test_price_quantiles_are_present_prices_within_one_percent_of_rank(spark, sf001):
    got = history.approx_price_quantiles(spark, sf001).collect()
    rows = history.history(spark, sf001).where((F.col("price") > 0) & F.col("price_currency").isin("$", "U$S"))
    groups: dict = {}
    for r in rows.select("store", "price_currency", "price").collect():
        groups.setdefault((r.store, r.price_currency), []).append(r.price)
    for g in got:
        prices = sorted(groups[(g.store, g.price_currency)])
        n = len(prices)
        assert g.rows == n
        for q, value in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            assert value in prices
            lo = sum(p < value for p in prices)
            hi = sum(p <= value for p in prices)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_top_products_counts_are_exact(spark, sf001):
    top = history.approx_top_products(spark, sf001).collect()
    rows = history.history(spark, sf001).where(F.col("product").isNotNull())
    exact = {r.product: r["count"] for r in rows.groupBy("product").count().collect()}
    assert len(top) == 20
    for r in top:
        assert r.observations == exact[r.product]
    twentieth = sorted(exact.values(), reverse=True)[19]
    assert all(c <= twentieth or p in {r.product for r in top} for p, c in exact.items())


def test_export_csv_round_trips_the_history_in_stored_order(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "history_csv")
    back = history.export_csv(spark, sf001, path).orderBy("idx").collect()
    stored = history.history(spark, sf001).collect()
    assert len(back) == len(stored) and [r.idx for r in back] == list(range(len(stored)))
    for b, s in zip(back, stored):
        assert b.product == (s.product or "") and b.url == (s.url or "")
        assert b.price == ("" if s.price is None else repr(float(s.price)))
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as fh:
        assert fh.readline() == BOM + "," + ",".join(schemas.OBSERVATION_COLUMNS) + "\n"
    again = history.export_csv(spark, sf001, path).count()
    assert again == len(stored)


def test_one_csv_is_written_and_read_by_many_tasks(spark, tmp_path, monkeypatch):
    """Made-up names with quotes, commas and line breaks, and an earlier export that is overwritten."""
    monkeypatch.setattr(joined_csv, "ROWS_IN_PART", 100)
    names = ['plain', 'a "b", c', "two\nlines", "x\r\ny", "z\rz", " ñandú ", "", None, '"', "tail\n"]
    product = F.array(*map(F.lit, names))[(F.col("id") % 10).cast("int")]
    rows = spark.range(0, 2500, 1, 3).select(*(
        {"product": product, "price": F.col("id") * 1e6}.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.OBSERVATION.fields))
    for n in (2500, 1200, 0):
        rows.limit(n).coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/price_history.parquet")
        back = history.export_csv(spark, str(tmp_path), f"{tmp_path}/out")
        stored = history.history(spark, str(tmp_path)).collect()
        found = sorted(back.collect())
        assert [(r.idx, r.product, r.price) for r in found] == [(i, r["product"] or "", repr(r.price) if r.price < 1e10 else f"{r.price:.1f}") for i, r in enumerate(stored)]
        assert n == 0 or back.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] <= 100
        assert len([f for f in os.listdir(f"{tmp_path}/out") if f.endswith(".csv")]) == 1
        # Any other reader finds the same rows in the file.
        assert sorted(read_csv(spark, f"{tmp_path}/out", schemas.OBSERVATION_COLUMNS).select("idx").collect()) == [(r.idx,) for r in found]


def test_current_price_merge_is_repeatable(spark, sf0001):
    current = history.latest_price_per_product(spark, sf0001)
    new_rows = runs.all_sources_run(spark, sf0001)
    once = runs.merge_current(current, new_rows)
    twice = runs.merge_current(once, new_rows)
    key = ["store", "product", "url"]
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert once.count() == once.select(*key).distinct().count()
