"""First-wins deduplication and arrival numbering.

"First" always means first by an explicit order carried from the crawl
(category, page, card position ...), never file order or an arbitrary row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(xs: Sequence[str | Column]) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def dedup_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep the first row of each key group by ``order``; NULL keys compare equal.

    ``row_number() == 1`` is planned as a partial WindowGroupLimit before the
    shuffle and a final one after it, so every map task ships at most one row
    per key: a key that holds a third of all rows costs no more than any other.
    Applying it twice changes nothing, and the result does not depend on
    partitioning because the order is total within a key.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def key_groups(df: DataFrame, group: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Number of distinct key tuples per ``group`` (NULLs equal), by two aggregates.

    ``countDistinct`` would skip tuples holding a NULL; grouping first keeps
    them, and both aggregates combine map-side.
    """
    return df.select(*group, *keys).distinct().groupBy(*group).agg(F.count(F.lit(1)).alias("rows_out"))


def arrival_index(df: DataFrame, run: str, page: str, order_in_page: Sequence[str | Column],
                  name: str = "arrival_index") -> DataFrame:
    """Zero-based position of each row in its run, ordered by page then ``order_in_page``.

    A run is never numbered in one window: rows are counted per page, the page
    counts are summed in a window over the (small) page table, and each row
    adds its rank within its page. Numbers are dense per run.
    """
    per_page = df.groupBy(run, page).agg(F.count(F.lit(1)).alias("_n"))
    w_pages = Window.partitionBy(run).orderBy(F.col(page).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_page.withColumn("_offset", F.coalesce(F.sum("_n").over(w_pages), F.lit(0))).drop("_n")
    offsets = offsets.withColumnRenamed(run, "_o_run").withColumnRenamed(page, "_o_page")
    w_in_page = Window.partitionBy(run, page).orderBy(*_cols(order_in_page))
    ranked = df.withColumn("_rank", F.row_number().over(w_in_page) - 1)
    cond = F.col(run).eqNullSafe(F.col("_o_run")) & F.col(page).eqNullSafe(F.col("_o_page"))
    return (
        ranked.join(offsets, cond, "inner")
        .withColumn(name, (F.col("_offset") + F.col("_rank")).cast("bigint"))
        .drop("_offset", "_rank", "_o_run", "_o_page")
    )
