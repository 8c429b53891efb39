"""Language identification by unigram piece models that sum over all segmentations.

Each language has a probability for every piece of one fixed public vocabulary. A word's
probability in a language is the sum over all ways to cut it into pieces, found by a forward
pass; a text's is the product over its words. The piece probabilities come from expectation
maximisation over the word counts of all labelled documents, as Spark jobs.

Texts that are missing or hold no letter get ``und`` and score 0. Only the text decides, so
ties, repeated rows and other columns don't matter. Without labelled rows all is ``und``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.llm.words import FOLDED_VALUES, Known, hash_spans, spans, text_blocks
from pricetrail.llm.workers import release, remembered, tidy
from pricetrail.session import new_work_dir

UNDETERMINED = "und"
#: Characters after which sums are scaled anew; even unknown ones can't use up a double's range by then.
RESCALED_AFTER = 8
#: Probability of a character that no piece holds, alike in all languages.
UNKNOWN = 1e-8
SMOOTHING = 0.1
#: Words whose segmentations are summed together; each takes some kilobytes meanwhile.
WORDS_AT_ONCE = 4_096
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
#: Bytes that begin a character of a word.
_BEGINS = _LETTER & ((np.arange(256) & 0xC0) != 0x80)


class LanguageModel(NamedTuple):
    """``pieces`` is one piece a line; ``probabilities`` holds a row of doubles for each, one per language."""

    languages: tuple[str, ...]
    pieces: str
    probabilities: bytes


def vocabulary(model_file: str) -> str:
    """The lower-case letter pieces of a sentencepiece vocabulary, one a line."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=Path(model_file).read_bytes())
    pieces = {processor.id_to_piece(i).replace("▁", "").lower() for i in range(processor.get_piece_size())}
    return "\n".join(sorted(p for p in pieces if p.isalpha()))


def _characters(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)


class Lattice:
    """All pieces of a list of words: ``pieces[k, i]`` is the piece of ``k + 1`` characters at ``i``.

    Numbers past the vocabulary stand for an unknown character and for no piece at all.
    """

    def __init__(self, words: list[str], piece_hashes: np.ndarray, piece_rows: np.ndarray, longest: int):
        self.lengths = np.array([len(word) for word in words], np.int64)
        self.begin = np.cumsum(self.lengths) - self.lengths
        characters = _characters(words)
        left = np.repeat(self.begin + self.lengths, self.lengths) - np.arange(len(characters))
        unknown, nothing = len(piece_rows), len(piece_rows) + 1
        self.pieces = np.full((min(longest, int(self.lengths.max(initial=1))), len(characters)), nothing, np.int32)
        hashes = np.zeros(len(characters), np.uint64)
        for k in range(len(self.pieces)):
            fits = np.flatnonzero(left > k)
            hashes[fits] = (hashes[fits] + characters[fits + k] + np.uint64(1)) * _BASE
            at = np.minimum(np.searchsorted(piece_hashes, hashes[fits]), len(piece_hashes) - 1)
            self.pieces[k, fits] = np.where(piece_hashes[at] == hashes[fits], piece_rows[at], nothing if k else unknown)

    def _sweep(self, probabilities: np.ndarray, backward: bool = False) -> Iterator[tuple[np.ndarray, ...]]:
        """Sum over segmentations of ever longer beginnings (or ends) of all words at once.

        Each step gives the numbers of the words that reach so far, the pieces that may come last,
        the summed probability by last piece, and the logarithm of what the sums are scaled by:
        a word may have any length, and its probability would soon be too small for a double.
        """
        order = np.argsort(-self.lengths, kind="stable")
        lengths, first = self.lengths[order], self.begin[order]
        recent = np.zeros((len(self.pieces), len(order), probabilities.shape[1]))
        recent[:1] = 1
        scale = np.zeros(recent.shape[1:])
        back = np.arange(1, len(self.pieces) + 1)[:, None]
        for reached in range(1, int(lengths.max(initial=0)) + 1):
            long = int(np.searchsorted(-lengths, -reached, "right"))
            recent, scale, sizes = recent[:, :long], scale[:long], min(reached, len(self.pieces))
            start = first[:long] + (lengths[:long] - reached if backward else reached - back[:sizes])
            pieces = self.pieces[np.arange(sizes)[:, None], start]
            sums = recent[:sizes] * probabilities[pieces]
            yield order[:long], pieces, sums, scale
            total = sums.sum(axis=0)
            recent[1:] = recent[:-1]
            recent[0] = total
            if reached % RESCALED_AFTER == 0:
                recent /= total
                scale = scale + np.log(total)

    def totals(self, probabilities: np.ndarray) -> np.ndarray:
        """Log probability of each word, a column for each column of ``probabilities``."""
        logs = np.zeros((len(self.lengths), probabilities.shape[1]))
        for reached, (words, _, sums, scale) in enumerate(self._sweep(probabilities), 1):
            ending = int(np.searchsorted(-self.lengths[words], -reached, "left"))
            logs[words[ending:]] = np.log(sums[:, ending:].sum(axis=0)) + scale[ending:]
        return logs

    def expected(self, probabilities: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all segmentations of words that occur ``counts`` times."""
        before = np.zeros(len(self.lengths) + int(self.lengths.sum()))
        slot = self.begin + np.arange(len(self.begin))
        for reached, (words, _, sums, scale) in enumerate(self._sweep(probabilities[:, None]), 1):
            before[slot[words] + reached] = np.log(sums.sum(axis=0)[:, 0]) + scale[:, 0]
        whole = before[slot + self.lengths]
        used = np.zeros(len(probabilities))
        for reached, (words, pieces, sums, scale) in enumerate(self._sweep(probabilities[:, None], backward=True), 1):
            share = np.exp(before[slot[words] + self.lengths[words] - reached] + scale[:, 0] - whole[words])
            used += np.bincount(pieces.ravel(), (sums[:, :, 0] * share * counts[words]).ravel(), len(used))
        return used


def _piece_table(pieces: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Sorted hashes of the pieces, the number of each, and the length of the longest."""
    hashes = []
    for piece in pieces.split("\n"):
        value = 0
        for character in piece:
            value = (value + ord(character) + 1) * int(_BASE) % 2**64
        hashes.append(value)
    hashes = np.array(hashes, np.uint64)
    order = np.argsort(hashes)
    return hashes[order], order.astype(np.int32), max(map(len, pieces.split("\n")))


class _Scorer:
    def __init__(self, model: LanguageModel, max_known: int = 2_000_000):
        self.table = _piece_table(model.pieces)
        learned = np.frombuffer(model.probabilities).reshape(-1, len(model.languages))
        self.probabilities = np.vstack([learned, np.full((1, learned.shape[1]), UNKNOWN), np.zeros((1, learned.shape[1]))])
        self.max_known = max_known
        self.forget()

    def forget(self) -> None:
        self.known, self.scores = Known(), np.zeros((0, self.probabilities.shape[1]), np.float32)

    def words(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        logs = np.zeros((len(words), self.probabilities.shape[1]))
        for first in range(0, len(words), WORDS_AT_ONCE):
            some = [word.lower() for word in words[first : first + WORDS_AT_ONCE]]
            logs[first : first + len(some)] = Lattice(some, *self.table).totals(self.probabilities)
        return logs

    def texts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        starts, ends = spans(_LETTER[data], offsets)
        values = np.where(_LETTER, FOLDED_VALUES, np.uint64(0))
        distinct, first, which = np.unique(hash_spans(data, starts, ends, values), return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > self.max_known:
            self.forget()
        new = self.known.missing(distinct)
        if new.any():
            raw = data.tobytes()
            self.scores = np.vstack([self.scores, self.words([raw[starts[i] : ends[i]].decode() for i in first[new]]).astype(np.float32)])
            self.known.add(distinct[new])
        scores = self.scores[self.known.find(distinct)][which]
        total = np.vstack([np.zeros((1, scores.shape[1])), np.cumsum(scores, axis=0, dtype=float)])
        at = np.searchsorted(starts, offsets)
        return total[at[1:]] - total[at[:-1]]


@remembered
def _scorer(model: LanguageModel) -> _Scorer:
    """One for each worker process, so that the words it remembers serve later tasks."""
    return _Scorer(model)


def word_counts(labelled: DataFrame) -> DataFrame:
    """``lang``, ``word`` and ``n`` of labelled texts."""
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1)).alias("word")
    return labelled.select("lang", words).groupBy("lang", "word").agg(F.count("*").alias("n"))


def train(spark: SparkSession, labelled: DataFrame, pieces: str, rounds: int = 4) -> LanguageModel | None:
    """Learn from rows of ``text`` and ``lang``; rows without a text or language are left out."""
    path = f"{new_work_dir(spark, 'language')}/words"
    word_counts(labelled.where("lang is not null and text is not null")).write.parquet(path)
    words = spark.read.parquet(path)
    languages = tuple(row.lang for row in words.select("lang").distinct().orderBy("lang").collect())
    if not languages:
        return None
    size = pieces.count("\n") + 1
    probabilities = np.full((size, len(languages)), 1 / size)
    for _ in range(rounds):
        used = _expected(words, pieces, languages, probabilities)
        probabilities = (used + SMOOTHING) / (used.sum(axis=0) + SMOOTHING * size)
    return LanguageModel(languages, pieces, probabilities.tobytes())


def _expected(words: DataFrame, pieces: str, languages: tuple[str, ...], probabilities: np.ndarray) -> np.ndarray:
    """One round: piece counts under the current probabilities, a row for each piece."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _piece_table(pieces)
        for batch in batches:
            langs, texts, counts = (np.array(batch[name].to_pylist(), kind) for name, kind in (("lang", object), ("word", object), ("n", float)))
            for number, language in enumerate(languages):
                own = langs == language
                if not own.any():
                    continue
                current = np.append(probabilities[:, number], (UNKNOWN, 0.0))
                used = Lattice(texts[own].tolist(), *table).expected(current, counts[own])[:-2]
                found = np.flatnonzero(used)
                yield pa.record_batch([pa.array(np.full(len(found), number)), pa.array(found), pa.array(used[found])], ["language", "piece", "used"])

    sums = words.mapInArrow(tidy(count), "language long, piece long, used double").groupBy("language", "piece").agg(F.sum("used").alias("used")).toPandas()
    used = np.zeros(probabilities.shape)
    used[sums["piece"], sums["language"]] = sums["used"]
    return used


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add one struct column ``language``: the likeliest language as ``lang``, its probability as ``score``, and ``fit``.

    The score only compares the learned languages with each other. ``fit`` is the log probability
    per character in the likeliest one, which is low for a text in a language that was not learned.
    """

    @F.arrow_udf("struct<lang: string, score: double, fit: double>")
    def best(texts: pa.Array) -> pa.Array:
        lang, score, fit = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts)), np.full(len(texts), -np.inf)
        if model:
            for first, data, offsets in text_blocks(texts):
                logs = _scorer(model).texts(data, offsets)
                odds = np.exp(logs - logs.max(axis=1, keepdims=True))
                lang[first : first + len(logs)] = np.array(model.languages, object)[odds.argmax(axis=1)]
                score[first : first + len(logs)] = 1 / odds.sum(axis=1)
                letters = np.concatenate(([0], np.cumsum(_BEGINS[data], dtype=np.int64)))
                fit[first : first + len(logs)] = logs.max(axis=1) / np.maximum(letters[offsets[1:]] - letters[offsets[:-1]], 1)
            silent = ~np.array(pc.match_substring_regex(texts, r"\p{L}").fill_null(False))
            lang[silent], score[silent], fit[silent] = UNDETERMINED, 0.0, -np.inf
        release()
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score), pa.array(fit)], ["lang", "score", "fit"])

    return docs.withColumn("language", best.asNondeterministic()(F.col(text)))


def least_fits(labelled: DataFrame, model: LanguageModel | None, lost: float = 0.002, margin: float = 1.5) -> dict[str, float]:
    """For each learned language, the lowest ``fit`` that a text in it has.

    Measured is how far labelled documents fall below the median of their language. A text may
    fall ``margin`` times as far as all but a share of ``lost`` of them do.
    """
    if model is None:
        return {}
    found = identify(labelled.select("text", "lang").where("lang is not null and text is not null"), model)
    # All documents count. Steps of a thousandth keep their number small whatever the number of documents.
    steps = found.where("language.lang = lang").groupBy("lang", F.round("language.fit", 3).alias("fit")).agg(F.count("*").alias("n")).toPandas()
    usual = {lang: _quantile(own["fit"], own["n"], 0.5) for lang, own in steps.groupby("lang")}
    fall = _quantile(steps["lang"].map(usual) - steps["fit"], steps["n"], 1 - lost) if usual else 0.0
    return {lang: usual[lang] - margin * fall if lang in usual else -np.inf for lang in model.languages}


def _quantile(values: pd.Series, counts: pd.Series, share: float) -> float:
    """The least value that at least a ``share`` of all rows do not exceed."""
    return float(np.quantile(values, share, weights=counts, method="inverted_cdf"))


def held_out(docs: DataFrame):
    """A quarter of the documents, by a checksum of their id, never trains the model."""
    return F.coalesce(F.crc32(docs["doc_id"].cast("string")) % 4 == 2, F.lit(False))


def default_vocabulary() -> str:
    return vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, and whether the model could have learned from it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = train(spark, docs.where(~held_out(docs)), default_vocabulary())
    return identify(docs.select("doc_id", "text", held_out(docs).alias("held_out")), model).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score"
    )
