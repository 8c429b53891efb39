"""Shaping cards into the ten-column observation table, with rejects set aside.

A profile maps its raw card columns to (store, product, price, list price,
currency, url) plus a reject reason. :func:`finish` then splits the rows:
rejected cards go to the rejects table with their reason and raw text, the
rest are deduplicated first-wins within a run and shaped to the fixed schema.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail import schemas
from pricetrail.functions.text import observation_timestamp
from pricetrail.operators.dedup import dedup_first

OBS_KEY = ("run_id", "product", "price", "price_no_discount")


@dataclass
class ProfileResult:
    """Observations (``run_id`` + ten columns) and the cards set aside."""

    observations: DataFrame
    rejects: DataFrame


def observation_columns(store: Column, product: Column, price: Column, pnd: Column, currency: Column,
                        url: Column, fetched_at: Column) -> list[Column]:
    """The ten observation columns in order, with the constant instalment fields."""
    return [
        store.cast("string").alias("store"),
        product.cast("string").alias("product"),
        price.cast("double").alias("price"),
        pnd.cast("double").alias("price_no_discount"),
        currency.cast("string").alias("price_currency"),
        F.lit(None).cast("bigint").alias("installments"),
        F.lit(0.0).cast("double").alias("installment_payment"),
        F.lit("").alias("installment_currency"),
        url.cast("string").alias("url"),
        observation_timestamp(fetched_at).alias("timestamp"),
    ]


def finish(shaped: DataFrame, order: Sequence[str | Column], key: Sequence[str] = OBS_KEY,
           reject_url: str = "url", position: str = "card_idx", extra: Sequence[str] = ()) -> ProfileResult:
    """Split shaped rows into deduplicated observations and rejects.

    ``shaped`` holds ``run_id``, ``source``, the ten columns, the order
    columns, ``reject_reason`` and ``reject_raw``; ``reject_url`` and
    ``position`` locate a rejected card; ``extra`` columns stay on the
    observations.
    """
    good = shaped.where(F.col("reject_reason").isNull())
    kept = dedup_first(good, list(key), order)
    observations = kept.select("run_id", *schemas.OBSERVATION_COLUMNS, *extra)
    rejects = shaped.where(F.col("reject_reason").isNotNull()).select(
        "run_id", "source", F.col(reject_url).cast("string").alias("url"),
        F.col(position).cast("int").alias("card_idx"),
        F.col("reject_reason").alias("reason"), F.col("reject_raw").cast("string").alias("raw"),
    )
    return ProfileResult(observations, rejects)
