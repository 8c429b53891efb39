"""Quality rules: an isolation forest over per-document rule statistics.

``rule_statistics`` measures each text once. ``fit_forest`` grows random splits over
the statistics of a bounded sample of labelled documents; a document that few splits
suffice to isolate is unlike ordinary prose. The score at which a document counts as
anomalous is calibrated on the same labelled rows, so that next to no good document goes.

Texts that are missing or empty have zero words and fail the base rules. Ties, repeated
rows and further columns don't matter: every row is judged by its own text alone.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.llm.words import BLANK, LINE_VALUES, hash_spans, mix, spans, split_words, text_blocks, windows

#: Counts of a text, then those that only the forest uses.
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COUNTS = (*BASE_COUNTS, "n_capitals", "n_marks")
SYMBOLS = b"#*$%&|<>"
MARKS = b"!?;:.,"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _is_one_of(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


#: What a byte must be to count, for the statistics that are sums over bytes.
_BYTE_COUNTS = {
    "word_chars": ~BLANK & ((np.arange(256) & 0xC0) != 0x80),
    "n_symbols": _is_one_of(SYMBOLS),
    "n_capitals": _is_one_of(bytes(range(ord("A"), ord("Z") + 1))),
    "n_marks": _is_one_of(MARKS),
}


def _keyed(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    return mix(hashes + owners.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    texts = len(offsets) - 1
    words = split_words(data, offsets)
    found = {"n_words": words.counts}
    for name, counts in _BYTE_COUNTS.items():
        total = np.concatenate(([0], np.cumsum(counts[data], dtype=np.int64)))
        found[name] = total[offsets[1:]] - total[offsets[:-1]]

    starts, ends = spans(data != 0x0A, offsets)
    owners = np.searchsorted(offsets, starts, "right") - 1
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    keys = _keyed(hash_spans(data, starts, ends, LINE_VALUES), owners)[filled]
    owners = owners[filled]
    _, first = np.unique(keys, return_index=True)
    found["n_dup_lines"] = np.bincount(owners, minlength=texts) - np.bincount(owners[first], minlength=texts)

    owners = words.owners()
    whole = owners[2:] == owners[:-2]
    keys = _keyed(windows(words.hashes, 3), owners[: len(whole)])[whole]
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    at = np.flatnonzero(whole)[again]
    covered = np.zeros(len(owners), bool)
    for k in range(3):
        covered[at + k] = True
    found["n_repeat_words"] = np.bincount(owners[covered], minlength=texts)
    return found


def _measured(texts: pa.Array) -> np.ndarray:
    out = np.zeros((len(COUNTS), len(texts)), np.int64)
    for first, data, offsets in text_blocks(texts):
        found = _measure(data, offsets)
        for row, name in enumerate(COUNTS):
            out[row, first : first + len(offsets) - 1] = found[name]
    return out


_COUNT_FIELDS = ", ".join(f"{name}: bigint" for name in COUNTS)


def rule_statistics(text: Column) -> Column:
    """A struct of the counts named in ``COUNTS``, over the whole text.

    ``n_dup_lines`` counts lines with a word that equal an earlier line of the text;
    ``n_repeat_words`` counts words inside three-word windows that occur at least twice.
    """

    @F.arrow_udf(f"struct<{_COUNT_FIELDS}>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(x) for x in _measured(texts)], list(COUNTS))

    return measure.asNondeterministic()(text)


def base_failed(counts: Column) -> Column:
    """Too short, or more than half of the words stand in repeated windows."""
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])


def features(counts: np.ndarray) -> np.ndarray:
    """What the forest splits on, one row per text: rates of symbols, capitals and punctuation.

    Roots spread the low values, where ordinary prose lies. Repetition is left to the base
    rules: good documents hold repeated lines too, such as licence notes.
    """
    words, chars, symbols, _, _, capitals, marks = counts.astype(float)
    words, chars = np.maximum(words, 1), np.maximum(chars, 1)
    return np.column_stack([(symbols / words) ** 0.25, (capitals / chars) ** 0.5, (marks / words) ** 0.5])


class Forest(NamedTuple):
    """Trees as arrays: node ``i`` of a tree splits on ``feature[i]`` at ``value[i]`` and goes on to
    ``2 i + 1`` or ``2 i + 2``; a leaf has feature -1 and the expected path length in ``value``."""

    feature: np.ndarray
    value: np.ndarray
    threshold: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; the more anomalous, the higher."""
        depth = np.zeros(len(rows))
        for feature, value in zip(self.feature, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            while True:
                on = feature[node]
                inner = on >= 0
                if not inner.any():
                    break
                right = rows[np.arange(len(rows)), np.maximum(on, 0)] >= value[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            depth += value[node]
        return 2.0 ** (-depth / len(self.feature) / _expected_path(_SAMPLE))


_SAMPLE = 256


def _expected_path(rows: int) -> float:
    """Mean depth at which a binary search tree over ``rows`` values ends."""
    return 0.0 if rows < 2 else 2 * (np.log(rows - 1) + 0.5772156649) - 2 * (rows - 1) / rows


def grow_forest(rows: np.ndarray, good: np.ndarray, trees: int = 200, max_good_lost: float = 0.002, seed: int = 7) -> Forest:
    """Random splits over the statistics of good rows; the threshold comes from all labelled rows.

    A split is drawn from the whole range that labelled rows span in the part of space at
    hand, so that a region without good rows is cut off early. At most ``max_good_lost`` of
    the good rows lie above the threshold, which is halfway to the next poor row.
    """
    rng = np.random.default_rng(seed)
    depth = int(np.ceil(np.log2(_SAMPLE)))
    low, high = rows.min(axis=0), rows.max(axis=0)
    ordinary = rows[good] if good.any() else rows
    feature = np.full((trees, 2 ** (depth + 1) - 1), -1, np.int32)
    value = np.zeros(feature.shape)
    for tree in range(trees):
        todo = [(0, 0, ordinary[rng.integers(len(ordinary), size=_SAMPLE)], low, high)]
        while todo:
            node, level, held, lower, upper = todo.pop()
            open_ = np.flatnonzero(upper > lower)
            if level == depth or len(held) < 2 or not len(open_):
                value[tree, node] = level + _expected_path(len(held))
                continue
            on = rng.choice(open_)
            cut = rng.uniform(lower[on], upper[on])
            right = held[:, on] >= cut
            feature[tree, node], value[tree, node] = on, cut
            below, above = upper.copy(), lower.copy()
            below[on] = above[on] = cut
            todo += [(2 * node + 1, level + 1, held[~right], lower, below), (2 * node + 2, level + 1, held[right], above, upper)]
    forest = Forest(feature, value, 1.0)
    threshold, poor = np.quantile(forest.scores(ordinary), 1 - max_good_lost), forest.scores(rows[~good])
    return forest._replace(threshold=float((threshold + poor[poor > threshold].min(initial=1.0)) / 2))


def fit_forest(docs: DataFrame, labels: DataFrame, max_labelled: int = 4000) -> Forest | None:
    """Fit on the statistics of at most ``max_labelled`` labelled documents, picked by a hash of their id.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (1 is good).
    Without any labelled document there is no forest, and only the base rules apply.
    """
    picked = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labelled)
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
        .select("quality", rule_statistics(F.col("text")).alias("counts"))
        .where(~base_failed(F.col("counts"))).select("quality", "counts.*").limit(2 * max_labelled).toPandas()
    )
    if rows.empty:
        return None
    rows = rows.sort_values(list(rows.columns))
    return grow_forest(features(rows[list(COUNTS)].to_numpy().T), rows["quality"].to_numpy() == 1)


def judge(docs: DataFrame, forest: Forest | None, text: str = "text") -> DataFrame:
    """Add one struct column ``rules``: the counts, ``base_failed``, ``score`` and ``kept``."""
    fields = f"{_COUNT_FIELDS}, base_failed: boolean, score: double, kept: boolean"

    @F.arrow_udf(f"struct<{fields}>")
    def verdicts(texts: pa.Array) -> pa.Array:
        counts = _measured(texts)
        words, repeats = counts[0], counts[COUNTS.index("n_repeat_words")]
        failed = (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)
        scores = forest.scores(features(counts)) if forest else np.zeros(len(texts))
        kept = ~failed & (scores <= (forest.threshold if forest else 1.0))
        return pa.StructArray.from_arrays(
            [*map(pa.array, counts), pa.array(failed), pa.array(scores), pa.array(kept)],
            [*COUNTS, "base_failed", "score", "kept"],
        )

    return docs.withColumn("rules", verdicts.asNondeterministic()(F.col(text)))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every document, and say which counts led to it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    forest = fit_forest(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    judged = judge(docs.select("doc_id", "text"), forest)
    return judged.select("doc_id", *(f"rules.{name}" for name in (*BASE_COUNTS, "base_failed", "kept", "score")))
