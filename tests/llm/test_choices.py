"""Documents repeated and left out against a plain count, and what is shuffled for it."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricetrail.llm.choices import repeat_rows


def _stored(spark, tmp_path):
    number = F.when(F.col("id") % 10 == 0, F.col("id") % 7).otherwise(1)
    ids = spark.range(5000).select(F.nullif(F.col("id"), F.lit(4999)).alias("doc_id"), number.alias("times"))
    ids.write.parquet(f"{tmp_path}/times")
    ids.select("doc_id", F.repeat(F.sha2(F.col("times").cast("string"), 256), 20).alias("text"), F.lit(1).alias("times")).write.parquet(f"{tmp_path}/docs")
    return spark.read.parquet(f"{tmp_path}/docs"), spark.read.parquet(f"{tmp_path}/times")


@pytest.mark.parametrize("places", [1 << 5, 1 << 12, 1 << 25])
def test_rows_stand_as_often_as_they_should(spark, tmp_path, places):
    docs, times = _stored(spark, tmp_path)
    found = repeat_rows(docs, times, places)
    assert found.columns == docs.columns
    assert Counter(row.doc_id for row in found.collect()) == Counter({row.doc_id: row.times for row in times.collect() if row.times})


def test_texts_stay_where_they_are_when_the_list_of_ids_is_long(spark, tmp_path):
    docs, times = _stored(spark, tmp_path)
    docs.repartitionByRange(4, "doc_id").withColumn("file", F.spark_partition_id()).write.parquet(f"{tmp_path}/files")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = repeat_rows(spark.read.parquet(f"{tmp_path}/files"), times).groupBy(F.spark_partition_id()).agg(
            F.count_distinct("file").alias("files"), F.count_distinct("doc_id").alias("n")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # A shuffle would bring rows of all files together.
    assert sum(row.n for row in found if row.files == 1) > 0.8 * sum(row.n for row in found)
