"""A folder, named by the caller, where the outputs of crawl runs accumulate.

Its tables only grow. Each load writes rows under a new version, and ``loads`` then names the
version that counts for every run of the load. A run is thus replaced as a whole, whatever days
or rows it had before; a load that broke off leaves nothing that counts; a repeated load ends in
the same content; and whoever is reading meanwhile keeps the files they started with.

======== ==================================================================
history  observations by UTC ``day``
rejects  pages and cards set aside, with their reason
reports  one row for each run and source
csv      spreadsheet files by source and day, ``csv_outputs`` tells which count
======== ==================================================================
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetrail import schemas
from pricetrail.functions.text import date_stamp, utc_date
from pricetrail.sinks.csv import csv_frame, read_csv, write_csv

LOADS = "run_id string, load long, version string"
CSV_OUTPUTS = "source string, stamp string, version string, run_id string, rows long"
CSV_FOLDERS = ("version", "source", "stamp")
_VERSION = T.StructField("version", T.StringType())
TABLES = {
    "history": T.StructType([
        *schemas.RUN_OBSERVATION.fields, T.StructField("source", T.StringType()), T.StructField("arrival_index", T.LongType()),
        T.StructField("day", T.DateType()), _VERSION]),
    "rejects": T.StructType([*schemas.REJECTS.fields, _VERSION]),
    "reports": T.StructType([*schemas.RUN_REPORT.fields, _VERSION]),
}


def _new_version() -> str:
    return f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def add(destination: str, runs: DataFrame, load: int = 0, **tables: DataFrame) -> None:
    """Replace all that the destination holds of ``runs`` by the rows of ``tables``.

    Of several loads with one run, the one with the highest number counts; of equal numbers, the latest.
    """
    version = _new_version()
    for name, rows in tables.items():
        if name == "history":
            rows = rows.withColumn("day", utc_date(F.col("timestamp"))).repartitionByRange("day", "run_id", "arrival_index")
        fields = [F.col(field.name).cast(field.dataType) for field in TABLES[name].fields[:-1]]
        folders = ["day", "version"] if name == "history" else ["version"]
        rows.select(*fields, F.lit(version).alias("version")).write.mode("append").partitionBy(*folders).parquet(f"{destination}/{name}")
    # Written last: from here on the new rows count.
    runs.select("run_id", F.lit(load).cast("long").alias("load"), F.lit(version).alias("version")).distinct().write.mode("append").parquet(
        f"{destination}/loads")


def current(spark: SparkSession, destination: str, name: str) -> DataFrame:
    """The rows that count of ``history``, ``rejects`` or ``reports``, with the number of their ``load``."""
    newest = spark.read.schema(LOADS).parquet(f"{destination}/loads").groupBy("run_id").agg(F.max(F.struct("load", "version")).alias("newest"))
    newest = newest.select(F.col("run_id").alias("_run"), "newest.load", F.col("newest.version").alias("_version"))
    rows = spark.read.schema(TABLES[name]).parquet(f"{destination}/{name}")
    return rows.join(newest, (F.col("version") == F.col("_version")) & F.col("run_id").eqNullSafe(F.col("_run"))).drop("_run", "_version", "version")


def write_csv_outputs(spark: SparkSession, destination: str, runs: DataFrame) -> None:
    """Write the CSV of every source and day on which ``runs`` have rows, or had some before.

    An output is one file with all rows of its source and day in arrival order; other outputs stay as
    they are.
    """
    version = _new_version()
    stamp = date_stamp(F.col("timestamp")).alias("stamp")
    ever = spark.read.schema(TABLES["history"]).parquet(f"{destination}/history")
    touched = ever.join(runs.select("run_id").distinct(), "run_id", "left_semi").select("source", stamp).distinct()
    rows = current(spark, destination, "history").withColumn("stamp", stamp).join(touched, ["source", "stamp"], "left_semi")
    output = ["source", "stamp"]
    ordered = rows.repartitionByRange(*output).sortWithinPartitions(*output, "run_id", "arrival_index")
    write_csv(csv_frame(ordered, "arrival_index", schemas.OBSERVATION_COLUMNS, keep=output), f"{destination}/csv/version={version}", partition_by=output)
    counts = rows.groupBy(*output, "run_id").agg(F.count("*").alias("rows"))
    touched.join(counts, output, "left").select(
        *output, F.lit(version).alias("version"), "run_id", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
    ).write.mode("append").parquet(f"{destination}/csv_outputs")


def csv_runs(spark: SparkSession, destination: str) -> DataFrame:
    """``source``, ``stamp``, ``version``, ``run_id`` and number of ``rows`` of each run in the CSV outputs that count."""
    outputs = spark.read.schema(CSV_OUTPUTS).parquet(f"{destination}/csv_outputs")
    newest = outputs.groupBy("source", "stamp").agg(F.max("version").alias("version"))
    return outputs.join(newest, list(CSV_FOLDERS), "left_semi").where("rows > 0")


def csv_outputs(spark: SparkSession, destination: str) -> DataFrame:
    """``source``, ``stamp``, ``version`` and number of ``rows`` of every CSV output that counts."""
    return csv_runs(spark, destination).groupBy("source", "stamp", "version").agg(F.sum("rows").alias("rows"))


def read_csv_outputs(spark: SparkSession, destination: str) -> DataFrame:
    """The rows of all CSV outputs that count, as text, with the names of their folders."""
    rows = read_csv(spark, f"{destination}/csv", schemas.OBSERVATION_COLUMNS, partitions=CSV_FOLDERS)
    return rows.join(csv_outputs(spark, destination).drop("rows"), ["version", "source", "stamp"], "left_semi")
