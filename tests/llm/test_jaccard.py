"""Linked groups against a comparison of all pairs."""

from __future__ import annotations

import os
import random
import re
import tracemalloc

import numpy as np
import pytest

from pricetrail.llm import jaccard
from pricetrail.llm.graph import components
from pricetrail.session import checkpoint_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fold(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force(texts: dict[int, str | None], words: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc_id, text in texts.items():
        found = WORD.findall(fold(text))
        sets[doc_id] = {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    root = {i: i for i in sets}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    where: dict = {}
    for doc_id in sorted(sets):
        rivals = set().union(*(where.get(gram, ()) for gram in sets[doc_id]))
        for other in rivals:
            common = len(sets[doc_id] & sets[other])
            if 100 * common >= percent * (len(sets[doc_id]) + len(sets[other]) - common):
                a, b = sorted((top(doc_id), top(other)))
                root[b] = a
        for gram in sets[doc_id]:
            where.setdefault(gram, []).append(doc_id)
    return {i: (len(sets[i]), top(i)) for i in sets}


def found(spark, texts: dict, **how) -> dict:
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    return {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(spark, docs, **how).collect()}


def made_up(seed: int) -> dict[int, str | None]:
    """Groups of edited copies of all sizes, a shared passage, short texts and odd ones, made up for the test."""
    rng = random.Random(seed)
    passage = " ".join(f"p{i}" for i in range(40))
    texts: list[str | None] = [None, "", " \n", "One", "one", "a b", "A B", "a b c", "x y z w v", "x y z w v u", "q " * 3000]
    for length in (5, 6, 7, 8, 9, 12, 14, 16, 20, 30, 60, 200):
        for _ in range(4):
            base = [f"w{rng.randrange(10**6)}" for _ in range(length)]
            for _ in range(rng.choice((2, 5, 12))):
                copy = [w if rng.random() > 1.2 / length ** 0.8 else f"e{rng.randrange(10**6)}" for w in base]
                texts.append(" ".join(copy[rng.randrange(2) :]) + (f" {passage}" if rng.random() < 0.2 else ""))
    long = [f"w{rng.randrange(5000)}" for _ in range(24_000)]
    texts += [" ".join(long[:4200]), " ".join(long[:4000]), " ".join(long[5000:8900]), " ".join(long[9000:13_100]), " ".join(long)]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_long_texts_are_told_apart_by_their_bitmaps(spark):
    """Unrelated sets of thousands of n-grams never reach the comparison of whole sets."""
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randrange(4000)}" for _ in range(length)) for length in (3000, 3100, 5000, 5600, 5600)]
    rows = jaccard._with_keys(spark.createDataFrame([*enumerate([*texts, texts[0]])], "doc_id long, text string"), 4, 85)
    sides = [jaccard._side(rows.withColumnRenamed("doc_id", "id"), side, "size", "bitmap") for side in "ab"]
    met = sides[0].join(sides[1], jaccard._may_link(85)).where("a < b").collect()
    assert [(r.a, r.b) for r in met] == [(0, 5)]


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_equals_all_pairs(spark, words, percent):
    texts = made_up(words)
    assert found(spark, texts, words=words, percent=percent) == brute_force(texts, words, percent)


def test_documents_equal_all_pairs(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert found(spark, texts) == brute_force(texts, 4, 85)


def test_staged_tables_are_removed(spark):
    root = checkpoint_root(spark)
    before = set(os.listdir(root))
    found(spark, made_up(1))
    kept = [os.path.join(root, name, table) for name in set(os.listdir(root)) - before for table in os.listdir(os.path.join(root, name))]
    assert sorted(os.path.basename(path) for path in kept) == ["components", "components", "groups"]


def test_empty_table(spark):
    assert jaccard.similar_documents(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_long_chains_and_hubs(spark):
    rng = random.Random(5)
    chain = [*range(100, 160)]
    rng.shuffle(chain)
    links = [*zip(chain, chain[1:], strict=False), *((7, i) for i in range(200, 260)), (1, 2), (2, 1), (3, 3)]
    rows = components(spark, spark.createDataFrame(links, "a long, b long")).collect()
    expected = {**dict.fromkeys(range(101, 160), 100), **dict.fromkeys(range(200, 260), 7), 2: 1}
    assert {r.node: r.component for r in rows} == expected


def test_repeated_ngrams_are_counted_with_little_more_memory_than_they_take():
    rng = np.random.default_rng(5)
    for size in (0, 1, 2, 3, 1000):
        grams = rng.integers(0, max(size // 2, 1), size).astype(np.uint64)
        expected, counts = np.unique(grams, return_counts=True)
        repeated, often = jaccard._repeated(grams.copy())
        assert repeated.tolist() == expected[counts > 1].tolist() and often.tolist() == counts[counts > 1].tolist()
    grams = rng.integers(0, 2**63, 1_000_000).astype(np.uint64)
    tracemalloc.start()
    jaccard._repeated(grams)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < grams.nbytes
