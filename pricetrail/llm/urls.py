"""URL filtering: allow and block rules, and logistic regression for what they leave open.

Rules name a host and the beginning of a path. The longest one that fits a URL decides. All
other URLs get the verdict of a logistic regression on hashed character n-grams of host and
path, fitted on the small table of labelled URLs in ``url_labels``.

A URL that is missing or has no ``://`` has an empty host and path; like very short ones, it
gets the verdict that the labelled table makes most likely. Rows are judged one by one, so
ties and repeats don't matter. A model fitted on URLs of one kind gives that kind as the verdict,
and one fitted on none allows all.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.llm.url_labels import labelled_urls
from pricetrail.llm.words import LINE_VALUES, mix, text_blocks

ALLOW, BLOCK = "allow", "block"
#: Verdict, host and beginning of the path.
RULES = (
    (ALLOW, "com", "/"), (BLOCK, "example.com", "/en/"), (ALLOW, "www.example.com", "/en/"), (BLOCK, "net", "/es/"), (BLOCK, "net", "/fr/"),
)
SIZES = (3, 4, 5)
BITS = 16


def host(url: Column) -> Column:
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def matching_rule(host_: Column, path_: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """A struct of ``rule`` and ``verdict`` of the longest rule that fits, or null."""
    fits = [
        F.when(((host_ == name) | host_.endswith("." + name)) & path_.startswith(begin),
               F.struct(F.lit(name + begin).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, name, begin in sorted(rules, key=lambda rule: (-len(rule[1] + rule[2]), rule))
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


class UrlModel(NamedTuple):
    weights: np.ndarray
    bias: float


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts, and the text that each belongs to."""
    buckets, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first, data, offsets in text_blocks(texts):
        owner = np.repeat(np.arange(first, first + len(offsets) - 1), np.diff(offsets))
        values = LINE_VALUES[data]
        for size in SIZES:
            count = max(0, len(data) - size + 1)
            hashes = np.full(count, size, np.uint64)
            for k in range(size):
                hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + values[k : k + count]
            whole = owner[:count] == owner[size - 1 :]
            buckets.append((mix(hashes[whole]) >> np.uint64(64 - BITS)).astype(np.int64))
            owners.append(owner[:count][whole])
    return np.concatenate(buckets), np.concatenate(owners)


def _scores(texts: pa.Array, model: UrlModel) -> np.ndarray:
    buckets, owners = _grams(texts)
    sizes = np.bincount(owners, minlength=len(texts))
    return model.bias + np.bincount(owners, model.weights[buckets], len(texts)) / np.sqrt(np.maximum(sizes, 1))


def fit(texts: list[str], blocked: list[bool], steps: int = 300, rate: float = 2.0, penalty: float = 1e-4, momentum: float = 0.95) -> UrlModel:
    """Gradient descent with momentum on a labelled table that fits on the driver."""
    column, wanted = pa.array(texts, pa.string()), np.array(blocked, float)
    model = UrlModel(np.zeros(1 << BITS), 0.0)
    if not len(wanted) or wanted.min() == wanted.max():
        return model._replace(bias=10.0 if len(wanted) and wanted[0] else -10.0)
    buckets, owners = _grams(column)
    share = (1 / np.sqrt(np.maximum(np.bincount(owners, minlength=len(wanted)), 1)))[owners]
    weights, bias = model
    weights_step, bias_step = np.zeros_like(weights), 0.0
    for _ in range(steps):
        odds = bias + np.bincount(owners, weights[buckets] * share, len(wanted))
        error = 1 / (1 + np.exp(-odds)) - wanted
        slope = np.bincount(buckets, error[owners] * share, 1 << BITS) / len(wanted) + penalty * weights
        weights_step, bias_step = momentum * weights_step - rate * slope, momentum * bias_step - rate * error.mean()
        weights += weights_step
        bias += bias_step
    return UrlModel(weights, float(bias))


@functools.lru_cache(maxsize=1)
def default_model() -> UrlModel:
    """Fitted on the table of labelled URLs alone; the rules have no part in it."""
    texts, blocked = zip(*labelled_urls(), strict=True)
    return fit(list(texts), list(blocked))


def blocked_by_model(host_: Column, path_: Column, model: UrlModel) -> Column:
    @F.arrow_udf("boolean")
    def blocked(texts: pa.Array) -> pa.Array:
        return pa.array(_scores(texts, model) > 0)

    return blocked(F.concat(host_, path_))


def judge(pages: DataFrame, model: UrlModel | None = None, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that fits and the ``verdict`` of every page.

    Without a model, the one of the labelled table judges what no rule fits.
    """
    ruled = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    ruled = ruled.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    open_ = F.when(blocked_by_model(F.col("host"), F.col("path"), model or default_model()), BLOCK).otherwise(ALLOW)
    return ruled.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", open_).alias("verdict"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return judge(spark.read.parquet(f"{tables}/pages.parquet"))
