"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from pricetrail.llm import variants


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_brute_force(texts: list[str | None]) -> dict[str, tuple]:
    counts = Counter()
    for text in texts:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in word)] += 1
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in counts if one_apart(word, other)] for word in counts}
    forms = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
    rows = {}
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (forms[word], root, n, len(near[word]), counts[forms[word]] if forms[word] else None)
    return rows


def made_up_texts(seed: int) -> list[str | None]:
    """Words of few letters with typing errors, accents and capitals; missing, empty and repeated texts."""
    rng = np.random.default_rng(seed)
    words = []
    for _ in range(60):
        word = "".join(rng.choice(list("abÉé"), rng.integers(4, 9)))
        for _ in range(int(rng.integers(1, 6))):
            at = int(rng.integers(0, len(word)))
            words += [word] * int(rng.choice([1, 3, 7, 20]))
            word = [word[:at] + word[at + 1 :], word[:at] + "b" + word[at:], word[:at] + "A" + word[at + 1 :]][int(rng.integers(0, 3))]
    rng.shuffle(words)
    return [None, "", "4!", *(" ".join(words[i : i + 40]) + "; aaaaa-aaaaa" for i in range(0, len(words), 40)), "aaaaab" + "x" * 300, "aaaaa"]


@pytest.mark.parametrize(("seed", "block"), [(1, 8192), (2, 8192), (3, 3)])
def test_variants_equal_brute_force(spark, seed, block):
    """A block of three words splits nearly every group."""
    texts = made_up_texts(seed)
    docs = spark.createDataFrame([(text, "kept") for text in texts], "text string, word string")
    rows = variants.spelling_variants(docs, block=block).collect()
    expected = by_brute_force(texts)
    assert len(rows) == len(expected) > 50
    assert {row.word: tuple(row)[1:] for row in rows} == expected


def test_words_of_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(40).select("text")
    texts = [row.text for row in docs.collect()]
    rows = variants.spelling_variants(spark.createDataFrame([(text,) for text in texts], "text string")).collect()
    assert {row.word: tuple(row)[1:] for row in rows} == by_brute_force(texts)


def test_empty_table(spark):
    assert variants.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
