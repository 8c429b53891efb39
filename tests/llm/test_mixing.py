"""The mix against its targets, computed here by resharing step by step."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pricetrail.llm import mixing


def reshared(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    total, target, free = sum(sizes.values()), {}, set(order)
    while True:
        left = total - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return target | share
        target |= {s: 3.0 * sizes[s] for s in over}
        free -= over


def test_documents_reach_their_targets(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = mixing.source_mixture(spark, sf001).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or ""))
        assert 0 <= r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    expected = reshared(sizes)
    for r in rows:
        assert r.target == pytest.approx(expected[r.source])
        assert r.source_size == sizes[r.source]
    for source, target in expected.items():
        assert taken[source] == pytest.approx(target, rel=0.02)
    again = mixing.source_mixture(spark, sf001).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, again), key=str)


def test_every_stretch_of_the_mix_is_balanced(spark):
    sized = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("source"), F.lit(100).cast("long").alias("size"))
    mix = mixing.mixture(spark, sized, block_words=500).where("slot is not null")
    last = mix.agg(F.max("slot")).first()[0]
    thirds = mix.groupBy(F.least(F.floor(F.col("slot") * 3 / (last + 1)), F.lit(2)).alias("third")).agg(
        (F.sum(F.when(F.col("source") == "a", F.col("words"))) / F.sum("words")).alias("share")).collect()
    assert [row.share for row in thirds] == pytest.approx([5 / 7] * 3, abs=0.02)


def test_odd_rows(spark):
    """Made up: missing ids, texts and sources, a repeated row, one long text and columns with taken names."""
    rows = [(1, "a b c", "x", 9), (1, "a b c", "x", 9), (2, None, "x", 1), (None, "q " * 5000, None, 2), (3, "", "y", 0), (4, "z", "y", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot int")
    sized = mixing.with_sizes(spark, docs)
    taken = mixing.mixture(spark, sized).groupBy("doc_id", "place", "source", "size").agg(F.sum("words").alias("taken")).collect()
    assert len(taken) == 6
    assert all(0 <= row.taken <= 3 * row["size"] for row in taken)
    kept = mixing.repeat_documents(spark, docs)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} <= {1, None, 4}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mixture(spark, mixing.with_sizes(spark, docs)).count() == 0
    assert mixing.repeat_documents(spark, docs).count() == 0
