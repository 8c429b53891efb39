"""Saved HTML pages as a fetch log.

Pages saved to files by any fetcher (one file per page) become rows of the
fetch-log schema, so every page job can run on them. Files are read with the
``binaryFile`` source (split across tasks, nothing passes through the Spark
driver) and decoded as UTF-8.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail import schemas


def read_saved_pages(spark: SparkSession, path: str, source: str, run_id: str, store: str | None = None,
                     glob: str = "*.html", url_prefix: str = "") -> DataFrame:
    """One fetch-log row per saved page under ``path``.

    The URL is ``url_prefix`` + the file name; the record id is a stable hash
    of the file path; status is 200 with no error, the fetch time is the file's
    modification time, and positions are left unknown (NULL).
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true") \
        .load(path)
    name = F.regexp_extract(F.col("path"), r"[^/]+$", 0)
    rows = files.select(
        F.xxhash64(F.col("path")).alias("fetch_id"),
        F.lit(source).alias("source"),
        F.lit(store).cast("string").alias("store"),
        F.lit(0).alias("part_idx"),
        F.lit(0).alias("category_idx"),
        F.lit(None).cast("int").alias("menu_idx"),
        F.lit(None).cast("int").alias("page_idx"),
        F.lit(None).cast("int").alias("page_no"),
        F.concat(F.lit(url_prefix), name).alias("url"),
        F.lit("listing").alias("role"),
        F.lit(run_id).alias("run_id"),
        F.lit(1).alias("attempt"),
        F.lit(200).alias("status"),
        F.lit(None).cast("string").alias("error"),
        F.decode(F.col("content"), "UTF-8").alias("html"),
        F.col("modificationTime").alias("fetched_at"),
    )
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schemas.PAGE_FETCHES.fields])
