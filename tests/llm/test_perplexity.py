"""Model scores against a plain computation of the same formulas."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetrail.llm import perplexity


def tokens(text: str | None) -> list[str]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "</s>"]


def plain_model(texts: list):
    words, pairs = Counter(), Counter()
    for text in texts:
        found = tokens(text)
        words.update(found)
        pairs.update(zip(["<s>", *found], found, strict=False))
    before, after, total = Counter(w for _, w in pairs), defaultdict(list), Counter()
    for (u, _), n in pairs.items():
        after[u].append(n)
        total[u] += n

    def discounts(counts: list[int]) -> list[float]:
        n = [0, *(counts.count(k) for k in (1, 2, 3, 4))]
        if not all(n[1:]):
            return [0, 0.5, 1.0, 1.5]
        y = n[1] / (n[1] + 2 * n[2])
        return [0, *(min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.1), k - 1 + 0.9) for k in (1, 2, 3))]

    high, low = discounts([*pairs.values()]), discounts([*before.values()])
    left = sum(low[min(n, 3)] for n in before.values()) / len(pairs)

    def score(text: str | None) -> tuple:
        found, base, model = tokens(text), 0.0, 0.0
        for u, w in zip(["<s>", *found], found, strict=False):
            base += math.log10((words[w] + 1) / (words.total() + len(words) + 1))
            p = (before[w] - low[min(before[w], 3)]) / len(pairs) + left / (len(words) + 1)
            if total[u]:
                n = pairs[u, w]
                p = (n - high[min(n, 3)] + sum(high[min(k, 3)] for k in after[u]) * p) / total[u]
            model += math.log10(p)
        return len(found), sum(words[w] > 0 for w in found), base, model

    return score


def test_equals_plain_computation(spark):
    """Made up: skewed random texts, a pair that occurs often, missing, empty and unseen ones."""
    rng = random.Random(2)
    texts = [" ".join(f"W{int(rng.paretovariate(0.6)) % 400}" for _ in range(rng.randrange(60))) for _ in range(200)]
    texts += [None, "", "so it " * 600, "é\x0b x"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3)
    model = perplexity.train(spark, docs.where("doc_id % 7 != 2"))
    plain = plain_model([text for i, text in enumerate(texts) if i % 7 != 2])
    for row in perplexity.score(docs, model).collect():
        assert tuple(row.fit) == pytest.approx(plain(texts[row.doc_id]), rel=1e-6), texts[row.doc_id]


def test_counts_beyond_32_bits():
    keys, counts = perplexity._summed(np.array([7, 5, 7], np.uint64), np.array([4_000_000_000, 1, 3_000_000_000], np.uint32))
    assert keys.tolist() == [5, 7] and counts.tolist() == [1, 7_000_000_000]


def test_all_entries_of_a_key_are_looked_at():
    known, checks = np.array([2, 4, 4, 4, 9], np.uint32), np.array([1, 7, 5, 6, 3], np.uint8)
    found = perplexity._entries(known, checks, np.array([4, 4, 4, 9, 9, 1, 10], np.uint32), np.array([6, 7, 8, 3, 1, 1, 3], np.uint8))
    assert found.tolist() == [3, 1, -1, 4, -1, -1, -1]


def test_better_than_single_words_on_held_out_documents(spark, sf001):
    rows = perplexity.document_scores(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert rows[0] > rows[1]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    model = perplexity.train(spark, docs)
    assert perplexity.score(docs, model).count() == 0
    assert perplexity.score(spark.createDataFrame([(1, "a")], docs.schema), model).first().fit.score < 0 or model.words == 0
