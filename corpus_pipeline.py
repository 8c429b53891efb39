"""From crawled documents to packed training sequences, one stage after another.

Each stage gets all rows that the one before it kept, as a Parquet table in the shared
folder. All but the last return the columns of ``documents``:

1. rules: drops documents whose statistics are unlike prose.
2. language: drops documents in no language that the labelled ones have, which are those
   that fit their likeliest language worse than labelled documents do.
3. near duplicates: keeps one document of each group with similar five-word n-grams.
4. mixture: repeats or leaves out documents until the sources have their target weights.
5. packing: cuts and joins the documents' token ids into sequences of one length.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.llm import jaccard, language, mixing, packing, quality
from pricetrail.session import new_work_dir

#: A text whose likeliest language is less sure than this is in none of them.
LEAST_SURE = 0.6


def _rows(docs: DataFrame) -> DataFrame:
    """Whole documents beside their text, so that no column of theirs can clash with a new one."""
    return docs.select(F.struct(*docs.columns).alias("document"), "text")


def pass_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    forest = quality.fit_forest(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return quality.judge(_rows(docs), forest).where("rules.kept").select("document.*")


def in_known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Without any labelled document there is no language to compare with, and all documents stay."""
    model = language.train(spark, docs, language.default_vocabulary())
    if model is None:
        return docs
    found = language.identify(_rows(docs), model)
    fits = F.lit(False)
    for lang, least in language.least_fits(docs, model).items():
        fits |= (F.col("language.lang") == lang) & (F.col("language.fit") >= least)
    return found.where(fits & (F.col("language.score") >= LEAST_SURE)).select("document.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return jaccard.one_of_each_group(spark, docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return mixing.repeat_documents(spark, docs)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("rules", pass_rules),
    ("language", in_known_language),
    ("near duplicates", without_near_duplicates),
    ("mixture", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
