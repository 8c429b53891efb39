"""An archive of crawled pages that keeps every page body, and searches it for cards, only once.

Catalogue pages change far less often than they are fetched. A body is known by a digest of its source
and HTML, so a page that came unchanged, from another address or in a repeated load costs a comparison of
digests and nothing more. The tables only grow; ``loads`` is written last and names the versions that
count, so a load that broke off leaves nothing behind that does.

====== =========================================================
bodies ``digest``, ``source`` and ``html``
cards  of each digest, as :func:`extract_cards` finds them
loads  one row per load with its counts
====== =========================================================
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.operators.extract import extract_cards
from pricetrail.plans.layouts import CARD_ONLY

CARD_COLUMNS = ("card_idx", "has_container", "card_text")
TABLES = {
    "bodies": "digest string, source string, html string, version string",
    "cards": "digest string, card_idx int, has_container boolean, card_text string, version string",
    "loads": "records long, new_bodies long, new_cards long, version string",
}


def digest() -> Column:
    """Equal for equal sources and bodies only. The length keeps the two texts apart."""
    return F.sha2(F.concat(F.char_length("source").cast("string"), F.lit(":"), "source", "html"), 256)


def _held(spark: SparkSession, archive: str, name: str) -> DataFrame:
    """Rows that count; a new archive has none."""
    for table, schema in TABLES.items():
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{archive}/{table}")
    rows, loads = (spark.read.schema(TABLES[table]).parquet(f"{archive}/{table}") for table in (name, "loads"))
    return rows.join(loads.select("version"), "version", "left_semi").drop("version")


def bodies(spark: SparkSession, archive: str) -> DataFrame:
    return _held(spark, archive, "bodies")


def with_bodies(records: DataFrame) -> DataFrame:
    """Fetch records that have a listing page's body, with its digest."""
    return records.where("role = 'listing' and html is not null").withColumn("digest", digest())


def add(spark: SparkSession, archive: str, records: DataFrame) -> DataFrame:
    """Archive the new bodies of some fetch records and their cards; returns the load's counts as one row.

    Digests alone decide what is new. Only new bodies are dealt out, to keep one of each.
    """
    version = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    arrived = with_bodies(records)
    new = arrived.select("digest").distinct().join(bodies(spark, archive).select("digest"), "digest", "left_anti")
    kept = arrived.join(new, "digest", "left_semi").select("digest", "source", "html").dropDuplicates(["digest"])

    def write(rows: DataFrame, name: str) -> DataFrame:
        rows.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(f"{archive}/{name}")
        return spark.read.schema(TABLES[name]).parquet(f"{archive}/{name}").where(F.col("version") == version)

    written = write(kept, "bodies")
    cards = write(extract_cards(written, CARD_ONLY, keep=["digest"], with_text=True).select("digest", *CARD_COLUMNS), "cards")
    counts = [arrived.agg(F.count_distinct("fetch_id").alias("records")), written.agg(F.count("*").alias("new_bodies")),
              cards.agg(F.count("card_idx").alias("new_cards"))]
    sums = [frame.first()[0] for frame in counts]
    load = spark.createDataFrame([(*sums, version)], TABLES["loads"])
    load.write.mode("append").parquet(f"{archive}/loads")
    return load.drop("version")


def cards_of(spark: SparkSession, archive: str, records: DataFrame) -> DataFrame:
    """Cards of fetch records from the archive, without reading a page."""
    asked = with_bodies(records).select("fetch_id", "run_id", "source", "url", "digest")
    return asked.join(_held(spark, archive, "cards"), "digest").select("fetch_id", "run_id", "source", "url", *CARD_COLUMNS)
