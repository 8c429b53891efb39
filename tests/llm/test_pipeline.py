"""The corpus stages on their own input: what goes, what stays, and odd rows."""

from __future__ import annotations

import corpus_pipeline
import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def stages(spark, sf001, tmp_path_factory):
    """The input of every stage, and the packed result."""
    folder = tmp_path_factory.mktemp("stages")
    tables = [spark.read.parquet(f"{sf001}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, tables[-1], sf001).write.parquet(f"{folder}/{name}")
        tables.append(spark.read.parquet(f"{folder}/{name}"))
    return tables


def test_poor_documents_go_and_good_ones_stay(spark, stages, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").join(stages[0].where("size(split(text, ' ')) > 60").select("doc_id"), "doc_id")
    kept = labels.join(stages[1].select("doc_id", F.lit(1).alias("kept")), "doc_id", "left")
    share = {r.quality: r.share for r in kept.groupBy("quality").agg(F.avg(F.coalesce("kept", F.lit(0))).alias("share")).collect()}
    assert share[1] > 0.98 and share[0] < 0.05


def test_documents_in_a_language_that_was_not_learned_go(spark, stages, sf001):
    unlabelled = stages[1].withColumn("lang", F.when(F.col("lang") != "es", F.col("lang")))
    kept = corpus_pipeline.in_known_language(spark, unlabelled, sf001).select("doc_id", F.lit(1).alias("kept"))
    found = stages[1].select("doc_id", (F.col("lang") == "es").alias("spanish")).join(kept, "doc_id", "left")
    share = {r.spanish: r.share for r in found.groupBy("spanish").agg(F.avg(F.coalesce("kept", F.lit(0))).alias("share")).collect()}
    assert share[True] == 0 and share[False] > 0.99


def test_stages_keep_columns_and_mix_repeats(stages):
    for before, after in zip(stages[:4], stages[1:5], strict=True):
        assert after.columns == before.columns
        assert after.select("doc_id").subtract(before.select("doc_id")).count() == 0
    assert stages[2].count() > 0.98 * stages[1].count()
    assert stages[3].groupBy("text").count().where("count > 1").count() == 0
    assert stages[4].groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    assert stages[5].agg(F.sum("length")).first()[0] == stages[5].where("start = 0").agg(F.sum("doc_tokens")).first()[0]


def test_odd_rows_pass_every_stage(spark, sf001):
    """Made up: missing fields, a repeated row, a long text and further columns with taken names."""
    prose = " ".join(f"the{i} and{i}" for i in range(60))
    rows = [(1, prose, "en", "a", 1, 0, "r"), (1, prose, "en", "a", 1, 0, "r"), (2, None, None, None, None, None, None),
            (None, "", None, "a", 0, 1, "x"), (3, prose + " end", "en", None, 1, 1, "y"), (4, "long " * 30000, "en", "b", 1, 1, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, rules int, language string")
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns
        ids = [row.doc_id for row in kept.collect()]
        if name == "near duplicates":
            assert len({1, 3} & set(ids)) == 1 and ids.count(1) <= 1


def test_without_labelled_languages_all_documents_stay(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.in_known_language(spark, docs, "").count() == 2
