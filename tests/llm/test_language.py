"""Summed segmentations against enumeration; predictions against held-out labels."""

from __future__ import annotations

import tracemalloc
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetrail.llm import language

PIECES = "a\nab\nabc\nb\nbc\nc\nñ"


def cuts(word: str, chance: dict) -> list[tuple[float, list[str]]]:
    if not word:
        return [(1.0, [])]
    found = []
    for size in range(1, len(word) + 1):
        p = chance.get(word[:size], language.UNKNOWN if size == 1 else 0)
        found += [(p * q, [word[:size], *rest]) for q, rest in cuts(word[size:], chance)] if p else []
    return found


def test_forward_and_expected_counts_equal_enumeration():
    names = PIECES.split("\n")
    chance = dict(zip(names, np.random.default_rng(3).dirichlet(np.ones(len(names))), strict=True))
    given = np.array([*chance.values(), language.UNKNOWN, 0.0])
    words, counts = ["abc", "a", "abcabc", "ñbab", "xab"], np.array([2.0, 1, 3, 1, 1])
    lattice = language.Lattice(words, *language._piece_table(PIECES))
    totals = np.exp(lattice.totals(given[:, None]))[:, 0]
    expected = dict.fromkeys(names, 0.0)
    for word, n, total in zip(words, counts, totals, strict=True):
        ways = cuts(word, chance)
        assert total == pytest.approx(sum(p for p, _ in ways))
        for p, pieces in ways:
            for piece in pieces:
                if piece in expected:
                    expected[piece] += n * p / sum(q for q, _ in ways)
    assert lattice.expected(given, counts)[: len(names)] == pytest.approx(np.array([*expected.values()]))


def test_words_of_any_length_sum_all_segmentations():
    """Made up: words far beyond the range of a double, with pieces of up to twelve letters."""
    names = ["a", "b", "ab", "abba", "abbaabbaabba"]
    chance = dict(zip(names, [0.1, 0.2, 0.05, 0.3, 0.35], strict=True))
    words = ["abba" * 10, "abba" * 3000 + "xy" * 30, "b", "x" * 200]
    lattice = language.Lattice(words, *language._piece_table("\n".join(names)))
    given = np.array([*chance.values(), language.UNKNOWN, 0.0])
    for word, found in zip(words, lattice.totals(given[:, None])[:, 0], strict=True):
        ways = [Decimal(1)]
        for end in range(1, len(word) + 1):
            last = ((size, word[end - size : end]) for size in range(1, min(end, 12) + 1))
            ways.append(sum(ways[end - size] * Decimal(chance.get(piece, language.UNKNOWN if size == 1 else 0)) for size, piece in last))
        assert found == pytest.approx(float(ways[-1].ln()), rel=1e-9)
    letters = sum(len(name) * n for name, n in zip([*names, "x"], lattice.expected(given, np.ones(4)), strict=False))
    assert letters == pytest.approx(sum(map(len, words)))


def test_held_out_documents_are_told(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.document_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id")
    right = F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("right")
    row = found.where("held_out and lang is not null and lang_pred != 'und'").agg(right, F.min("score"), F.max("score")).first()
    assert row.right > 0.98
    assert 0 <= row[1] <= row[2] <= 1


def test_odd_rows(spark):
    """Made up: missing, empty, letterless and very long texts, unknown scripts, a column with a taken name."""
    rows = [(1, "the cat and the dog", "en", 0), (2, "der hund und die katze", "de", 0), (3, None, "en", 0), (None, "12 … !", None, 0),
            (4, "", "de", 0), (5, "漢字", None, 0), (6, "thedog" * 20000, None, 0), (7, "the the and dog", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    model = language.train(spark, docs, "\n".join(["t", "h", "e", "the", "and", "und", "d", "o", "g", "c", "a"]))
    found = {row.doc_id: row.language for row in language.identify(docs, model).collect()}
    assert [found[k].lang for k in (1, 2, 3, None, 4, 6, 7)] == ["en", "de", "und", "und", "und", "en", "en"]
    assert found[5].lang in ("en", "de")
    assert {row.language.lang for row in language.identify(docs, language.train(spark, docs.where("lang is null"), "a")).collect()} == {"und"}
    assert language.identify(docs.where("false"), model).count() == 0


def test_every_labelled_document_counts(spark):
    """Made up: one language with far more documents than the others, and one word in each of them."""
    names = ["".join(chr(ord("a") + int(digit)) for digit in f"{i:04}") for i in range(4000)]
    docs = spark.createDataFrame([(f"{name} kk", "xx") for name in names] + [("kk", "yy"), ("zz zz", "yy")], "text string, lang string")
    model = language.train(spark, docs, "\n".join([*names, "kk", "zz"]))
    learned = np.frombuffer(model.probabilities).reshape(-1, 2)[:, 0]
    assert learned[: len(names)].min() == pytest.approx(learned[: len(names)].max())
    assert learned[len(names)] == pytest.approx(4000.1 / (8000 + 0.1 * 4002))
    fits = language.identify(docs, model).where("language.lang = lang").select("lang", "language.fit").toPandas()
    usual = fits.groupby("lang")["fit"].median()
    fall = (fits["lang"].map(usual) - fits["fit"]).quantile(0.998)
    assert language.least_fits(docs, model) == pytest.approx({lang: usual[lang] - 1.5 * fall for lang in ("xx", "yy")}, abs=0.01)


def test_words_scored_in_groups_take_less_memory_and_score_the_same(monkeypatch):
    model = language.LanguageModel(("x", "y"), PIECES, np.random.default_rng(4).dirichlet(np.ones(7), 2).T.tobytes())
    words = ["".join(letters) for letters in np.random.default_rng(6).choice([*"abcñ"], (40_000, 12))]

    def scored() -> tuple[np.ndarray, int]:
        scorer = language._Scorer(model)
        tracemalloc.start()
        logs = scorer.words(words)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return logs, peak

    grouped, less = scored()
    monkeypatch.setattr(language, "WORDS_AT_ONCE", len(words))
    together, more = scored()
    assert np.array_equal(grouped, together) and less < more / 4
