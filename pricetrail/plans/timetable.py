"""Start times for planned page fetches: hosts side by side, the pages of one host spaced out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetrail.plans.crawl import crawl_frontier

START = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
#: Pages of a category that are numbered together.
_STRETCH = 1000


def host(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^(?:(?s:.*?)://)?([^/?#]*)", 1))


def spaced_out(frontier: DataFrame, start: dt.datetime = START, delay: float = 3.5) -> DataFrame:
    """Give every page of ``frontier`` a start; those of one host follow each other by ``delay`` seconds.

    Pages are numbered within stretches of a category, whose own starts are running sums of their sizes.
    A host with most of the pages is thus spread over tasks.
    """
    stretch = ["host", "source", "part_idx", "category_idx", "stretch"]
    placed = frontier.withColumn("host", host(F.col("url"))).withColumn("stretch", F.floor(F.col("page_idx") / _STRETCH))
    before = Window.partitionBy("host").orderBy(*stretch[1:]).rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(*stretch).agg(F.count("*").alias("n")).withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0)))
    inside = Window.partitionBy(*stretch).orderBy("page_idx", F.col("store").asc_nulls_first(), "url")
    numbered = placed.withColumn("place", F.row_number().over(inside) - 1).join(sizes, stretch)
    micros = round(start.timestamp() * 1e6) + (F.col("place") + F.col("earlier")) * round(delay * 1e6)
    return numbered.select("host", F.timestamp_micros(micros).alias("start_at"), "source", "store", "part_idx", "category_idx", "page_idx", "url")


def crawl_timetable(spark: SparkSession, root: str) -> DataFrame:
    """When to fetch each page of the crawl frontier."""
    return spaced_out(crawl_frontier(spark, root))


CRAWL_TIMETABLE_SQL = r"""
WITH pages AS (
    SELECT c.*, p.page_idx, replace(url_template, '{}', CAST(p.page_no AS VARCHAR)) AS filled
    FROM shop_catalog c, LATERAL (
        SELECT unnest(numbers) AS page_no, generate_subscripts(numbers, 1) - 1 AS page_idx
        FROM (SELECT CASE c.paging WHEN 'range' THEN range(1, c.pages + 1) WHEN 'list' THEN c.page_list END AS numbers)) p
    WHERE c.enabled AND c.paging IN ('range', 'list')),
urls AS (
    SELECT * REPLACE (list_reduce(list_prepend(filled, map_keys(params)), lambda u, k: replace(u, '{' || k || '}', params[k])) AS filled)
    FROM pages WHERE params IS NOT NULL UNION ALL SELECT * FROM pages WHERE params IS NULL),
hosts AS (SELECT *, lower(regexp_extract(filled, '^(?:.*?://)?([^/?#]*)', 1)) AS host FROM urls)
SELECT host, TIMESTAMPTZ '2025-09-01 00:00:00+00' + INTERVAL 3500 MILLISECONDS * (row_number() OVER (
           PARTITION BY host ORDER BY source, part_idx, category_idx, page_idx, store NULLS FIRST, filled) - 1) AS start_at,
       source, store, part_idx, category_idx, CAST(page_idx AS INTEGER) AS page_idx, filled AS url
FROM hosts
"""
