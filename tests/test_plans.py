"""Plan checks: filters reach the scan, columns are pruned, HTML never crosses a shuffle,
Python runs only in the one extraction step, and first-wins dedup limits rows before its shuffle."""

from __future__ import annotations

import contextlib
import io
import re

from pricetrail.plans import cards, pages, profiles, runs
from pricetrail.sources.tables import read_table


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def blocks(text: str, operator: str) -> list[str]:
    parts = re.split(r"\n(?=\(\d+\) )", text)
    return [p for p in parts if re.match(rf"\(\d+\) {operator}\b", p)]


def no_keyed_html_shuffle(text: str) -> None:
    """HTML may only be dealt round-robin to spread a small input over the cores, never hashed on a key."""
    carrying = [b for b in blocks(text, "Exchange") if "html" in b.split("\n")[1]]
    assert all("RoundRobinPartitioning" in b for b in carrying)
    assert len(carrying) <= 1


def test_amount_reader_prunes_to_two_columns(spark, sf001):
    text = plan(cards.parse_comma_decimal(spark, sf001))
    scan = blocks(text, "Scan parquet")[0]
    assert "ReadSchema: struct<card_id:bigint,amount_text:string>" in scan


def test_profile_pushes_filters_and_keeps_html_out_of_shuffles(spark, sf001):
    text = plan(profiles.run_profiles(spark, sf001, ["vitrina"]).observations)
    scan = blocks(text, "Scan parquet")[0]
    assert "EqualTo(source,vitrina)" in scan and "IsNotNull(html)" in scan
    no_keyed_html_shuffle(text)
    assert len(blocks(text, "MapInArrow")) == 1
    assert not blocks(text, "BatchEvalPython") and not blocks(text, "ArrowEvalPython")
    assert blocks(text, "WindowGroupLimit")


def test_gated_profile_decides_pages_on_metadata(spark, sf001):
    text = plan(profiles.tacuru_observations(spark, sf001))
    no_keyed_html_shuffle(text)


def test_dedup_limits_rows_before_the_shuffle(spark, sf001):
    text = plan(cards.dedup_first(spark, sf001))
    partial = [b for b in blocks(text, "WindowGroupLimit") if "Partial" in b]
    assert partial


def test_page_gates_run_without_row_udfs(spark, sf001):
    text = plan(pages.crawl_coverage(spark, sf001))
    assert not blocks(text, "BatchEvalPython") and not blocks(text, "MapInArrow")


def test_outputs_of_a_run_start_from_cards_shaped_once(spark, sf0001):
    out = runs.compute_run(spark, sf0001, runs.enabled_pages(spark, sf0001))
    assert all("/shaped/" in path for path in out.cards_in.inputFiles())


def test_a_short_list_of_delivered_runs_never_shuffles_page_bodies(spark, sf001, monkeypatch, tmp_path):
    """The planner may broadcast 20 KB: more than the written list has, less than it assumes for an unwritten one."""
    found = []
    monkeypatch.setattr(runs, "compute_run", lambda spark, root, pages: found.append(pages))
    monkeypatch.setattr(runs, "publish", lambda *args: None)
    log = read_table(spark, sf001, "page_fetches")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        runs.load_runs(spark, sf001, log, log.where("attempt > 1"), str(tmp_path), 1)
        text = plan(found[0])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
