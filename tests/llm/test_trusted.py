"""The quality classifier against held-out labels, and its risk against a direct computation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetrail.llm import trusted


def test_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    scored = trusted.document_scores(spark, folder)
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    rows = scored.where("held_out").join(labels, "doc_id").toPandas()
    good, bad = (rows[rows["quality"] == value] for value in (1, 0))
    assert len(good) > 30 and len(bad) > 3
    assert good["predicted"].mean() > 0.98 and bad["predicted"].mean() < 0.2
    better = (good["score"].to_numpy()[:, None] > bad["score"].to_numpy()).mean()
    assert better > 0.97


def test_repeated_ids_count_once(spark, sf0001):
    docs = trusted.with_features(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")).drop("text")
    labels = spark.read.parquet(f"{sf0001}/labels.parquet").where("quality = 1")
    once, twice = trusted.fit(docs, labels), trusted.fit(docs, labels.union(labels))
    assert np.allclose(once, twice)


def test_moments_give_the_mean_loss():
    rng = np.random.default_rng(3)
    rows = np.column_stack([rng.random((50, trusted.FEATURES - 1)), np.ones(50)])
    weights = rng.standard_normal(trusted.FEATURES)
    moments = trusted.Moments(50, rows.T @ rows)
    for wanted in (-1, 1):
        assert np.isclose(moments.loss(weights, wanted), np.mean((rows @ weights - wanted) ** 2) / 4)
        step = 1e-6 * rng.standard_normal(trusted.FEATURES)
        assert np.isclose(moments.slope(weights, wanted) @ step, moments.loss(weights + step, wanted) - moments.loss(weights, wanted), rtol=1e-3)


def test_risk_on_bad_texts_stays_positive():
    """A prior that is too high makes the plain estimate negative; the fit stops there."""
    rng = np.random.default_rng(4)
    good = np.column_stack([rng.normal(1, 0.3, (400, trusted.FEATURES - 1)), np.ones(400)])
    bad = np.column_stack([rng.normal(-1, 0.3, (100, trusted.FEATURES - 1)), np.ones(100)])
    of_good, of_all = (trusted.Moments(len(rows), rows.T @ rows) for rows in (good, np.vstack([good, bad])))
    weights = trusted.least_risk(of_good, of_all, prior=0.95)
    assert of_all.loss(weights, -1) - 0.95 * of_good.loss(weights, -1) > -0.02
    assert (good @ weights > 0).all() and (bad @ weights).mean() < (good @ weights).mean()


def test_prior_of_a_known_mixture(spark):
    """Made-up prose and shouting in known shares; the trusted texts are prose only."""
    prose = [(i, " ".join(f"word{'abcdefgh'[(i * k) % 8]} and" for k in range(30 + i % 7)), i % 3 == 0) for i in range(700)]
    shouts = [(i, " ".join("BUY!!" for _ in range(30 + i % 9)), False) for i in range(700, 1000)]
    docs = spark.createDataFrame(prose + shouts, "doc_id long, text string, good boolean")
    rows = trusted.with_features(docs).join(docs.where("good").select("doc_id", (F.col("doc_id") % 2).alias("half")), "doc_id", "left")
    rows = rows.select(F.coalesce("half", F.lit(2)).alias("part"), "features")
    moments = trusted._moments(rows)
    everything = trusted._together(*moments.values())
    ranking = trusted.least_risk(moments[0], everything, 0.5)
    assert trusted.class_prior(rows, ranking, moments[1].n, everything.n) == pytest.approx(0.7, abs=0.03)


def test_odd_rows(spark):
    """Missing and empty texts, a missing and a repeated id, a long text, no trusted rows, no rows, a clashing name."""
    texts = [(1, "a b c"), (1, "a b c"), (2, None), (3, ""), (None, "x " * 300_000), (4, "one")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    described = trusted.with_features(docs).drop("text")
    for good in ([], [(1,)], [(1,), (2,), (3,), (4,), (None,)]):
        weights = trusted.fit(described, spark.createDataFrame(good, "doc_id long"))
        scores = [row.score for row in trusted.with_score(described, weights).collect()]
        assert len(scores) == 6 and all(0 <= score <= 1 for score in scores)
    assert trusted.fit(described.where("false"), spark.createDataFrame([(1,)], "doc_id long")) is None
    with pytest.raises(ValueError, match="features"):
        trusted.with_features(described.withColumn("text", F.lit("")))
    with pytest.raises(ValueError, match="score"):
        trusted.with_score(described.withColumn("score", F.lit("")), None)
