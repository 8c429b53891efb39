"""pricetrail: crawled catalogue pages in, an append-only price history out.

The package turns tables of already-fetched shop pages into clean price
observations with Spark DataFrame transformations:

* ``sources``   declared-schema readers for the crawl tables;
* ``functions`` Column -> Column helpers (amount parsing, currency labels, text);
* ``operators`` reusable DataFrame -> DataFrame steps (HTML card extraction,
  fetch outcomes and page gates, first-wins deduplication);
* ``plans``     the jobs: crawl planning, page gates, store profiles, runs and
  history analytics, each a function of ``(spark, tables_root)``;
* ``sinks``     warehouse table and CSV writers;
* ``streaming`` Structured Streaming versions of the ingest and history jobs.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
