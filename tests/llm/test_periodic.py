"""Periodic runs against a search over all periods."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetrail.llm import periodic


def runs_by_brute_force(words: list) -> set[tuple[int, int, int]]:
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        start = 0
        while start + lag < len(words):
            end = start + lag
            while end < len(words) and words[end] == words[end - lag]:
                end += 1
            if end - start >= max(periodic.LEAST_WORDS, 2 * lag):
                found.setdefault((start, end - start), lag)
            start = end - lag + 1
    return {(start, length, lag) for (start, length), lag in found.items()}


def made_up_texts(seed: int) -> list[list[int]]:
    """Few different words, copied stretches, loops in loops, and long texts of one word."""
    rng = np.random.default_rng(seed)
    texts: list[list[int]] = [[], [1], [1] * 11, [1] * 12, [1] * 300]
    for _ in range(60):
        words = rng.integers(0, rng.choice([2, 3, 30, 500]), rng.integers(0, 120)).tolist()
        for _ in range(rng.integers(0, 4)):
            start, size = rng.integers(0, len(words) + 1), rng.integers(1, 70)
            words[start:start] = words[start : start + size] * int(rng.integers(1, 5))
        texts.append(words[:600])
    return texts


@pytest.mark.parametrize("seed", range(6))
def test_runs_equal_brute_force(seed):
    texts = made_up_texts(seed)
    values = np.random.default_rng(1).integers(0, 2**63, 500, dtype=np.uint64)
    offsets = np.cumsum([0, *map(len, texts)])
    found = periodic.find_runs(values[np.array(sum(texts, []), np.int64)], offsets)
    for number, words in enumerate(texts):
        own = [tuple(run) for run in found[found[:, 0] == number, 1:].tolist()]
        assert own == sorted(own, key=lambda run: (run[0], run[2]))
        assert set(own) == runs_by_brute_force(words) and len(own) == len(set(own)), words


def test_collapsed_texts(spark):
    """Made-up loops, odd white space, empty and missing texts, and a very long text."""
    line = "one two x three\tfour five six\n"
    rows = [(1, line * 3 + "end"), (2, None), (3, ""), (4, " a  b\x0bc "), (None, "w " * 200_000), (1, line * 3 + "end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit(7))
    got = {row.text: row.repeats for row in periodic.with_runs(docs).collect()}
    assert got[rows[0][1]].collapsed == "one two x three four five six end"
    assert [tuple(run) for run in got[rows[0][1]].runs] == [(0, 18, 6)]
    assert got[None].collapsed == got[""].collapsed == "" and got[None].runs == []
    assert got[" a  b\x0bc "].collapsed == "a b c"
    assert got["w " * 200_000].collapsed == "w" and [tuple(run) for run in got["w " * 200_000].runs] == [(0, 200_000, 1)]


def test_empty_table_and_clashing_name(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert periodic.with_runs(docs).count() == 0
    with pytest.raises(ValueError, match="repeats"):
        periodic.with_runs(docs.withColumnRenamed("doc_id", "repeats"))
