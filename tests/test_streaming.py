"""Streams resume from their checkpoints without loss or repeats and end equal to the batch jobs."""

from __future__ import annotations

import os
import shutil
import tempfile

from pricetrail.plans import history
from pricetrail.sinks import destination
from pricetrail.streaming import jobs
from tests.compare import canon


def _split(spark, src_root: str, name: str, parts: int) -> list[str]:
    """Made-up arrival: the table cut into ``parts`` files (a copy of the real rows)."""
    df = spark.read.parquet(os.path.join(src_root, f"{name}.parquet"))
    out = tempfile.mkdtemp(prefix="split-")
    df.repartition(parts).write.parquet(out + "/t")
    return sorted(p for p in os.listdir(out + "/t") if p.endswith(".parquet") and p.startswith("part-")), out + "/t"


def test_history_dedup_survives_a_restart(spark, sf001):
    files, folder = _split(spark, sf001, "price_history", 3)
    root = tempfile.mkdtemp(prefix="stream-in-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    shutil.copy(os.path.join(folder, files[0]), os.path.join(root, "price_history-0.parquet"))
    jobs.run_history_dedup(spark, root, work)
    for i, f in enumerate(files[1:], start=1):
        shutil.copy(os.path.join(folder, f), os.path.join(root, f"price_history-{i}.parquet"))
    # Restart from the saved progress: only the new files are read.
    out = jobs.run_history_dedup(spark, root, work)
    got = spark.read.parquet(out)
    assert got.count() == got.distinct().count()
    assert canon(got.collect()) == canon(spark.read.parquet(os.path.join(sf001, "price_history.parquet"))
                                         .distinct().collect())


def test_price_change_alerts_match_the_batch_report_after_out_of_order_arrival(spark, sf001):
    files, folder = _split(spark, sf001, "price_history", 4)
    root = tempfile.mkdtemp(prefix="stream-in-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    for i, f in enumerate(reversed(files)):
        shutil.copy(os.path.join(folder, f), os.path.join(root, f"price_history-{i}.parquet"))
        path = jobs.run_price_change_alerts(spark, root, work, files_per_batch=1)
    cols = jobs.SERIES + ["changed_at", "old_price", "new_price", "change_pct"]
    got = spark.read.parquet(path).where("NOT _marker").select(*cols)
    expected = history.price_change_events(spark, sf001)
    assert canon(got.collect()) == canon(expected.collect())


def test_fetch_health_counts_each_record_once(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-work-")
    out = spark.read.parquet(jobs.run_fetch_health(spark, sf001, work))
    pf = spark.read.parquet(os.path.join(sf001, "page_fetches.parquet"))
    assert sum(r.attempts for r in out.collect()) == pf.select("fetch_id").distinct().count()


def test_ingest_survives_a_restart_and_late_pages(spark, sf001):
    from pricetrail.plans import runs as run_jobs
    files, folder = _split(spark, sf001, "page_fetches", 3)
    root = tempfile.mkdtemp(prefix="stream-in-")
    for name in ("shop_catalog", "store_styles", "price_history", "raw_cards"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    work = tempfile.mkdtemp(prefix="stream-work-")
    shutil.copy(os.path.join(folder, files[2]), os.path.join(root, "page_fetches-0.parquet"))
    jobs.run_price_ingest(spark, root, work)
    for i, f in enumerate(files[:2], start=1):
        shutil.copy(os.path.join(folder, f), os.path.join(root, f"page_fetches-{i}.parquet"))
    # The same records delivered again in another file (made-up redelivery).
    shutil.copy(os.path.join(folder, files[0]), os.path.join(root, "page_fetches-9.parquet"))
    out = jobs.run_price_ingest(spark, root, work, files_per_batch=1)
    cols = ["run_id", "store", "product", "price", "price_no_discount", "price_currency", "installments",
            "installment_payment", "installment_currency", "url", "timestamp"]
    got = destination.current(spark, out, "history").select(*cols)
    expected = run_jobs.all_sources_run(spark, sf001)
    assert canon(got.collect()) == canon(expected.collect())


def _as_folders(spark, src_root: str, *names: str) -> str:
    """The tables as folders of part files, the way Spark writes them."""
    root = tempfile.mkdtemp(prefix="stream-in-")
    for name in names:
        spark.read.parquet(os.path.join(src_root, f"{name}.parquet")).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def test_streams_read_tables_that_are_folders(spark, sf0001):
    root = _as_folders(spark, sf0001, "page_fetches", "price_history")
    health = jobs.streaming_fetch_health(spark, root)
    assert health.count() and canon(health.collect()) == canon(jobs.streaming_fetch_health(spark, sf0001).collect())
    distinct = spark.read.parquet(f"{root}/price_history.parquet").distinct()
    assert canon(jobs.streaming_history_dedup(spark, root).collect()) == canon(distinct.collect())


def test_ingest_reads_tables_that_are_folders(spark, sf0001):
    from pricetrail.plans import runs as run_jobs
    root = _as_folders(spark, sf0001, "page_fetches", "shop_catalog", "store_styles")
    found = jobs.streaming_price_ingest(spark, root)
    assert canon(found.collect()) == canon(run_jobs.all_sources_run(spark, sf0001).collect())
