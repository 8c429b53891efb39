"""Fetch outcomes and page gates, computed on page metadata only.

None of these steps carries ``html``: they reduce the fetch log to the rows
that count (one outcome per URL, pages before a category's first failure ...)
and the HTML side is filtered afterwards by ``fetch_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

META_COLUMNS = [
    "fetch_id", "source", "store", "part_idx", "category_idx", "menu_idx", "page_idx", "page_no",
    "url", "role", "run_id", "attempt", "status", "error", "fetched_at",
]

# A URL's outcome: its highest attempt, then its latest fetch (then the highest
# record id, so the choice is total).


def outcome_order() -> list[Column]:
    return [F.col("attempt").desc_nulls_last(), F.col("fetched_at").desc_nulls_last(),
            F.col("fetch_id").desc_nulls_last()]


# Scope of a crawl that stops at its first failed page: one category of a run.
CATEGORY_SCOPE = ("run_id", "source", "part_idx", "menu_idx", "category_idx")


def meta(pages: DataFrame) -> DataFrame:
    """The fetch log without bodies."""
    return pages.select(*META_COLUMNS)


def failed(status: str = "status", error: str = "error") -> Column:
    """An attempt fails when it raised or did not return 200."""
    return F.col(error).isNotNull() | F.col(status).isNull() | (F.col(status) != 200)


def outcomes(pages: DataFrame, keys: Sequence[str] = ("run_id", "url"),
             order: Sequence[Column] | None = None) -> DataFrame:
    """One row per ``keys`` group: the attempt that decides the URL's fate.

    Planned as a partial top-1 per key before the shuffle, so repeated
    fetches of one URL (or one very hot URL) shrink map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*(order or outcome_order()))
    return pages.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[f"_r_{k}" for k in keys])


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL."""
    return _null_safe_join(left, right, keys, how)


def first_failure(outs: DataFrame, scope: Sequence[str] = CATEGORY_SCOPE, order: str = "page_idx") -> DataFrame:
    """Per scope, the position of its first failing page (NULL when none fails)."""
    return outs.groupBy(*scope).agg(F.min(F.when(failed(), F.col(order))).alias("_first_fail"))


def truncate_at_first_failure(outs: DataFrame, scope: Sequence[str] = CATEGORY_SCOPE,
                              order: str = "page_idx") -> DataFrame:
    """Keep the outcomes ordered before their scope's first failing page.

    A crawl that breaks on failure never reaches later pages, so good pages
    after the failure go too. The first failure per scope is an aggregate
    (combined map-side) joined back on the scope, so no category is ever held
    whole in one window.
    """
    fails = first_failure(outs, scope, order)
    joined = null_safe_join(outs, fails, scope, "inner")
    return joined.where(F.col("_first_fail").isNull() | (F.col(order) < F.col("_first_fail"))).drop("_first_fail")


def latest_page_per_url(pages: DataFrame) -> DataFrame:
    """Repeated fetches of a URL in a run collapse to the latest body at the first position.

    Record, status and time come from the latest fetch (then highest attempt,
    then highest record id); ``page_idx`` is the smallest of the group and
    ``attempts`` counts distinct records.
    """
    latest = F.max_by(
        F.struct("fetch_id", "status", "fetched_at"),
        F.struct("fetched_at", "attempt", "fetch_id"),
    )
    return (
        pages.groupBy("run_id", "source", "url")
        .agg(latest.alias("_l"), F.min("page_idx").alias("page_idx"),
             F.count_distinct("fetch_id").alias("attempts"))
        .select("run_id", "source", "url", "_l.fetch_id", "_l.status", "_l.fetched_at", "page_idx", "attempts")
    )
