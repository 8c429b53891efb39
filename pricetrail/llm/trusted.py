"""A quality classifier learned from trusted texts and unlabelled ones, without any bad examples.

Unlabelled web text is a mixture: a share of it, the class prior, is like the trusted texts, and the
rest is not. What a model loses on bad texts can thus be told from the unlabelled and the trusted ones
alone, as their difference weighted by the prior. That estimate must not fall below zero, which would
reward a model for knowing the trusted texts by heart. The model is linear and its loss quadratic, so
the means and products of the features say all about the corpus: one Spark job sums them over every
document, and the risk is then minimised exactly on a small matrix.

The prior is estimated from the data too: a first model ranks all texts, and at no threshold can the
share of trusted texts above it, times the prior, exceed that of all texts.

Features are how often kinds of characters follow each other, repeated word windows and the length.
They don't depend on the language. Texts that are missing or empty have features of their own and are
scored like any other. Without trusted texts there is nothing to learn, and every score is 0.5.
Repeated rows count as often as they occur; a trusted id counts once however often it is listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.llm.graph import staged
from pricetrail.llm.words import mix, split_words, text_blocks, windows
from pricetrail.session import new_work_dir

#: Kinds of characters: lower case, capitals, digits, blanks, line ends, punctuation, beyond ASCII, all others.
_KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\v\f", b"\n", b".,:;!?'\"()-", bytes(range(128, 256)))
_KIND = np.full(256, len(_KINDS))
for _number, _bytes in enumerate(_KINDS):
    _KIND[list(_bytes)] = _number
_PAIRS = (len(_KINDS) + 1) ** 2
FEATURES = _PAIRS + 6
_BINS = 1000
_PENALTY = 1e-4


def _features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    texts = len(offsets) - 1
    owners, kinds = np.repeat(np.arange(texts), np.diff(offsets)), _KIND[data]
    pairs = (owners * _PAIRS + kinds * (len(_KINDS) + 1))[:-1] + kinds[1:]
    counts = np.bincount(pairs[owners[1:] == owners[:-1]], minlength=texts * _PAIRS).reshape(texts, _PAIRS)
    words = split_words(data, offsets)
    owners = words.owners()
    whole = owners[2:] == owners[:-2]
    keys = mix(windows(words.hashes, 3) + owners[: len(whole)].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))[whole]
    _, first = np.unique(keys, return_index=True)
    distinct = np.bincount(owners[: len(whole)][whole][first], minlength=texts)
    repeated = 1 - distinct / np.maximum(words.counts - 2, 1) * (words.counts > 2) - (words.counts <= 2)
    length = np.log1p(words.counts) / 10
    return np.column_stack([
        np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)),
        repeated, repeated**2, length, length**2, words.counts == 0, np.ones(texts),
    ]).astype(np.float32)


def with_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a column ``features`` that describes the whole text; an input column of that name is an error."""
    if "features" in docs.columns:
        raise ValueError("the input has a column named features")

    @F.arrow_udf("array<float>")
    def describe(texts: pa.Array) -> pa.Array:
        found = [np.zeros((0, FEATURES), np.float32), *(_features(data, offsets) for _, data, offsets in text_blocks(texts))]
        return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * FEATURES, pa.int32()), np.concatenate(found).ravel())

    return docs.withColumn("features", describe.asNondeterministic()(F.col(text)))


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, FEATURES).astype(float)


class Moments(NamedTuple):
    """Number of texts, and the sum of the products of their features."""

    n: float
    products: np.ndarray

    def loss(self, weights: np.ndarray, wanted: int) -> float:
        """Mean of ``(prediction - wanted)² / 4``; the last feature is 1 for every text."""
        return float(weights @ self.products @ weights - 2 * wanted * weights @ self.products[-1] + self.n) / 4 / self.n

    def slope(self, weights: np.ndarray, wanted: int) -> np.ndarray:
        return (self.products @ weights - wanted * self.products[-1]) / 2 / self.n


def _moments(described: DataFrame) -> dict[int, Moments]:
    """Moments for each value of ``part``, added up in Spark."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            rows, parts = _rows(batch["features"]), batch["part"].to_numpy()
            for part in np.unique(parts):
                own = rows[parts == part]
                held[part] = held.get(part, 0) + own.T @ own
        for part, products in held.items():
            cells = np.arange(FEATURES**2)
            yield pa.record_batch([pa.array(np.full(len(cells), part)), pa.array(cells), pa.array(products.ravel())], ["part", "cell", "total"])

    cells = described.select("part", "features").mapInArrow(add, "part long, cell long, total double")
    sums = cells.groupBy("part", "cell").agg(F.sum("total").alias("total")).toPandas().sort_values(["part", "cell"])
    tables = {part: own["total"].to_numpy().reshape(FEATURES, FEATURES) for part, own in sums.groupby("part")}
    return {part: Moments(products[-1, -1], products) for part, products in tables.items()}


def _together(*moments: Moments) -> Moments:
    return Moments(sum(m.n for m in moments), sum(m.products for m in moments))


def least_risk(trusted: Moments, all_texts: Moments, prior: float, steps: int = 300) -> np.ndarray:
    """Weights with the least non-negative risk.

    Steps go down the whole risk while the estimated loss on bad texts is positive. Where it is not,
    they go back up that estimate until it is.
    """
    curve = all_texts.products / all_texts.n + _PENALTY * np.eye(FEATURES)
    weights = best = np.zeros(FEATURES)
    least = np.inf
    for step in range(steps):
        on_bad = all_texts.loss(weights, -1) - prior * trusted.loss(weights, -1)
        risk = prior * trusted.loss(weights, 1) + max(on_bad, 0.0) + _PENALTY * weights @ weights / 4
        if risk < least:
            least, best = risk, weights
        slope = all_texts.slope(weights, -1) - prior * trusted.slope(weights, -1)
        slope = slope + prior * trusted.slope(weights, 1) + _PENALTY * weights / 2 if on_bad >= 0 else -slope
        weights = weights - np.linalg.solve(curve, slope) / (1 + step / 30)
    return best


def _predict(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.clip((rows @ weights + 1) / 2, 0, 1)


def with_score(described: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """Replace ``features`` by ``score``, between 0 and 1: how likely the text is like the trusted ones.

    An input column named ``score`` is an error.
    """
    if "score" in described.columns:
        raise ValueError("the input has a column named score")

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(np.full(len(features), 0.5) if weights is None else _predict(weights, _rows(features)))

    return described.withColumn("features", score.asNondeterministic()("features")).withColumnRenamed("features", "score")


def class_prior(described: DataFrame, ranking: np.ndarray, trusted: float, all_texts: float) -> float:
    """The share of good texts among all, from trusted texts (``part`` 1) that the ranking was not fitted on.

    Of all thresholds that one counts where the ratio of the two shares has the lowest upper bound.
    """
    place = F.floor(F.col("score") * _BINS).alias("place")
    ranked = with_score(described.select("part", "features"), ranking).groupBy(place).agg(
        F.count("*").alias("n"), F.count_if(F.col("part") == 1).alias("good")).toPandas()
    counts = np.zeros((_BINS + 1, 2))
    counts[ranked["place"]] = ranked[["n", "good"]]
    above, good = (np.cumsum(counts[::-1], axis=0) / (all_texts, trusted)).T
    noise = np.sqrt(np.log(40) / 2 / trusted) + np.sqrt(np.log(40) / 2 / all_texts)
    above, good = above[good > 0], good[good > 0]
    return float(min((above / good)[np.argmin((above + noise) / good)], 1.0))


def fit(described: DataFrame, trusted: DataFrame) -> np.ndarray | None:
    """Weights learned from all rows of ``doc_id`` and ``features``; ``trusted`` lists ids of good texts."""
    spark = described.sparkSession
    # One half of the trusted texts ranks, the other one measures the prior.
    trusted = trusted.select("doc_id").distinct().withColumn("half", F.pmod(F.xxhash64("doc_id"), F.lit(2)))
    parted = described.join(trusted, "doc_id", "left").select(F.coalesce("half", F.lit(2)).alias("part"), "features")
    parted = staged(spark, parted, f"{new_work_dir(spark, 'trusted')}/parted")
    moments = _moments(parted)
    if not moments.keys() & {0, 1}:
        return None
    all_texts = _together(*moments.values())
    good = _together(*(moments[half] for half in (0, 1) if half in moments))
    prior = good.n / all_texts.n
    if {0, 1} <= moments.keys():
        ranking = least_risk(moments[0], all_texts, 0.5)
        prior = max(prior, class_prior(parted, ranking, moments[1].n, all_texts.n))
    return least_risk(good, all_texts, prior)


def held_out(docs: DataFrame):
    """A fifth of the documents, by a checksum of their id, whose labels are never used."""
    return F.coalesce(F.crc32(docs["doc_id"].cast("string")) % 5 == 0, F.lit(False))


def document_scores(spark: SparkSession, tables: str, least: float = 0.3) -> DataFrame:
    """The quality of every document, learned from the good ones among the labelled documents."""
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    described = staged(spark, with_features(docs.select("doc_id", "text")).drop("text"), f"{new_work_dir(spark, 'trusted')}/described")
    weights = fit(described, labels.where((F.col("quality") == 1) & ~held_out(labels)))
    return with_score(described, weights).select(
        "doc_id", held_out(described).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
