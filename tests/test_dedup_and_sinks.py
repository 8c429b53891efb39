"""First-wins dedup laws, arrival numbering, and repeatable writes."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetrail import schemas
from pricetrail.operators.dedup import arrival_index, dedup_first
from pricetrail.plans import runs
from pricetrail.sinks import destination as sink
from pricetrail.sinks.csv import BOM
from tests.compare import canon
from tests.tables import T0

ROWS = [
    # (run, page, card, name, price)
    ("r1", 0, 0, "a", 1.0), ("r1", 0, 1, "a", 1.0), ("r1", 1, 0, "b", None), ("r1", 1, 1, "b", None),
    ("r1", 1, 2, None, 2.0), ("r1", 2, 0, None, 2.0), ("r2", 0, 0, "a", 1.0), ("r2", 3, 5, "c", 3.0),
]


def _frame(spark):
    return spark.createDataFrame(ROWS, "run string, page int, card int, name string, price double")


def _dedup(df):
    return sorted(tuple(r) for r in dedup_first(df, ["run", "name", "price"], ["page", "card"]).collect())


def test_dedup_keeps_first_with_nulls_equal_and_is_stable(spark):
    df = _frame(spark)
    first = _dedup(df)
    assert first == [("r1", 0, 0, "a", 1.0), ("r1", 1, 0, "b", None), ("r1", 1, 2, None, 2.0),
                     ("r2", 0, 0, "a", 1.0), ("r2", 3, 5, "c", 3.0)]
    assert _dedup(df.repartition(7)) == first
    assert _dedup(df.orderBy(F.rand(3)).repartition(3, "card")) == first
    assert _dedup(dedup_first(df, ["run", "name", "price"], ["page", "card"])) == first


def test_arrival_index_is_dense_per_run_with_gaps_after_dedup(spark):
    df = _frame(spark)
    numbered = arrival_index(df, "run", "page", ["card"])
    got = sorted((r.run, r.page, r.card, r.arrival_index) for r in numbered.collect())
    assert [g[3] for g in got if g[0] == "r1"] == [0, 1, 2, 3, 4, 5]
    assert [g[3] for g in got if g[0] == "r2"] == [0, 1]
    kept = dedup_first(numbered, ["run", "name", "price"], ["page", "card"])
    assert sorted(r.arrival_index for r in kept.where("run = 'r1'").collect()) == [0, 2, 4]


def _obs(spark, run_id, n, day):
    ts = T0.replace(day=day)
    rows = [(run_id, "S", f"p{i}", float(i), float(i), "$", None, 0.0, "", f"u{i}", ts, "src", i) for i in range(n)]
    schema = T.StructType(schemas.RUN_OBSERVATION.fields + [T.StructField("source", T.StringType()),
                                                            T.StructField("arrival_index", T.LongType())])
    return spark.createDataFrame(rows, schema)


def _runs(spark, *names):
    return spark.createDataFrame([(name,) for name in names], "run_id string")


def _held(spark, path, name="history"):
    return sorted((r.run_id, r.load, r.timestamp.day) for r in sink.current(spark, path, name).collect())


def test_history_replaces_a_run_as_a_whole(spark):
    path = tempfile.mkdtemp(prefix="hist-")
    sink.add(path, _runs(spark, "old", "r9"), 1, history=_obs(spark, "old", 2, 1).union(_obs(spark, "r9", 3, 2)))
    for _ in range(2):
        # The run's rows fall on another day now, and are fewer.
        sink.add(path, _runs(spark, "r9"), 2, history=_obs(spark, "r9", 2, 5))
        assert _held(spark, path) == [("old", 1, 1)] * 2 + [("r9", 2, 5)] * 2
    # An earlier load, repeated, does not undo a later one.
    sink.add(path, _runs(spark, "old", "r9"), 1, history=_obs(spark, "old", 2, 1).union(_obs(spark, "r9", 3, 2)))
    assert _held(spark, path) == [("old", 1, 1)] * 2 + [("r9", 2, 5)] * 2
    # A late failure leaves the run without rows.
    sink.add(path, _runs(spark, "r9"), 3, history=_obs(spark, "r9", 0, 5))
    assert _held(spark, path) == [("old", 1, 1)] * 2


def test_late_success_clears_rejects(spark):
    path = tempfile.mkdtemp(prefix="rejects-")
    rejected = spark.createDataFrame([("r1", "src", "u", None, "status", "500")], schemas.REJECTS)
    sink.add(path, _runs(spark, "r1"), 1, rejects=rejected)
    assert sink.current(spark, path, "rejects").count() == 1
    sink.add(path, _runs(spark, "r1"), 2, rejects=rejected.where("false"))
    assert sink.current(spark, path, "rejects").count() == 0


def test_dated_csv_rewrites_only_days_of_the_run(spark):
    path = tempfile.mkdtemp(prefix="dated-")

    def load(run_id, n, day):
        sink.add(path, _runs(spark, run_id), history=_obs(spark, run_id, n, day))
        sink.write_csv_outputs(spark, path, _runs(spark, run_id))
        return {(r.source, r.stamp): (r.rows, r.version) for r in sink.csv_outputs(spark, path).collect()}

    first = load("r1", 3, 7)
    load("r2", 2, 8)
    found = load("r2", 1, 8)
    assert {key: rows for key, (rows, _) in found.items()} == {("src", "03072025"): 3, ("src", "03082025"): 1}
    assert found["src", "03072025"] == first["src", "03072025"]
    # Moved to the other run's day, it leaves no output behind.
    found = load("r2", 2, 7)
    assert {key: rows for key, (rows, _) in found.items()} == {("src", "03072025"): 5}
    assert sink.read_csv_outputs(spark, path).count() == 5
    folders = [os.path.join(path, "csv", f"version={version}", "source=src", "stamp=03072025") for version in (found["src", "03072025"][1], first["src", "03072025"][1])]
    assert len(glob.glob(f"{folders[0]}/*.csv")) == 1, "two runs on one day share one file"
    files = glob.glob(f"{folders[1]}/*.csv")
    text = open(files[0], encoding="utf-8").read()
    assert text.startswith(BOM + ",store,product,price,")
    assert "\n0,S,p0,0.0,0.0,$,,0.0,,u0,2025-03-07 10:00:00\n" in text


def test_deliveries_accumulate_to_the_run_over_the_whole_log(spark, sf0001):
    log = spark.read.parquet(os.path.join(sf0001, "page_fetches.parquet"))
    path = tempfile.mkdtemp(prefix="deliveries-")
    retries = log.where("attempt > 1")
    runs.load_runs(spark, sf0001, log.where("attempt = 1"), log.where("attempt = 1"), path, 1)
    runs.load_runs(spark, sf0001, log, retries, path, 2)
    expected = canon(runs.all_sources_run(spark, sf0001).collect())
    held = sink.current(spark, path, "history")
    assert canon(held.select(*schemas.RUN_OBSERVATION_COLUMNS).collect()) == expected
    assert sink.csv_outputs(spark, path).agg(F.sum("rows")).first()[0] == len(expected)


def test_reject_summary_adds_up_to_the_run_report(spark, sf001):
    summary: dict = {}
    for r in runs.reject_summary(spark, sf001).collect():
        summary[(r.run_id, r.source)] = summary.get((r.run_id, r.source), 0) + r.rejected
    reported = {(r.run_id, r.source): r.rejected for r in runs.run_report(spark, sf001).collect() if r.rejected}
    assert summary == reported
