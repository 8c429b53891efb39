"""Readers for the crawl tables, always under their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of ``root`` with its declared schema (never inferred)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def distinct_cards(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """``raw_cards`` (only ``columns`` when given) with repeated deliveries of a card kept once.

    Rows equal in ``card_id`` are identical copies, so a plain distinct over
    the needed columns (``card_id`` among them) keeps each card once. It is a
    hash aggregate on those columns that combines map-side, so copies never
    cross the shuffle more than once per task.
    """
    cards = read_table(spark, root, "raw_cards")
    return (cards.select(*columns) if columns else cards).distinct()


def distinct_history(spark: SparkSession, root: str) -> DataFrame:
    """``price_history`` with rows repeated by reloads kept once (NULLs equal)."""
    return read_table(spark, root, "price_history").dropDuplicates()


def scan_pages(spark: SparkSession, root: str) -> DataFrame:
    """The fetch log under its declared schema, each record marked valid or not.

    ``reason`` names the first problem of a record, NULL when it is usable:
    missing key fields, an attempt below 1, a status outside 100..599, neither
    status nor error, or a 200 without a body. Every stored record, repeats
    included, gives one row; ``html_chars`` counts code points of the body.
    """
    pages = read_table(spark, root, "page_fetches")
    return pages.select(
        "fetch_id", "run_id", "source", "url", "attempt", "status", "fetched_at",
        F.char_length("html").cast("int").alias("html_chars"),
        page_reason().alias("reason"),
    )


def page_reason() -> Column:
    key_missing = (
        F.col("fetch_id").isNull() | F.col("run_id").isNull() | F.col("source").isNull()
        | F.col("url").isNull() | F.col("attempt").isNull() | F.col("fetched_at").isNull()
    )
    return (
        F.when(key_missing, "missing_key")
        .when(F.col("attempt") < 1, "bad_attempt")
        .when(F.col("status").isNotNull() & ~F.col("status").between(100, 599), "bad_status")
        .when(F.col("status").isNull() & F.col("error").isNull(), "no_outcome")
        .when((F.col("status") == 200) & F.col("html").isNull(), "no_body")
    )


def source_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue entries of enabled sources, all columns as stored, repeats kept."""
    return read_table(spark, root, "shop_catalog").where(F.col("enabled"))


# ---- DuckDB statements of the same results (used by the tests) ----------------------------------

SOURCE_CATALOG_SQL = "SELECT * FROM shop_catalog WHERE enabled"
SCAN_PAGES_SQL = (
    "SELECT fetch_id, run_id, source, url, attempt, status, fetched_at, length(html) AS html_chars, "
    "CASE WHEN fetch_id IS NULL OR run_id IS NULL OR source IS NULL OR url IS NULL OR attempt IS NULL "
    "OR fetched_at IS NULL THEN 'missing_key' WHEN attempt < 1 THEN 'bad_attempt' "
    "WHEN status IS NOT NULL AND (status < 100 OR status > 599) THEN 'bad_status' "
    "WHEN status IS NULL AND error IS NULL THEN 'no_outcome' WHEN status = 200 AND html IS NULL THEN 'no_body' "
    "END AS reason FROM page_fetches"
)
