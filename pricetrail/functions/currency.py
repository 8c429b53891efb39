"""Currency labels: the house symbols are ``$`` (pesos) and ``U$S`` (dollars)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetrail.functions.amounts import num, replace_all

# Ordered code-to-symbol rewrites of the shared platform: dollars first, then pesos.
DEFAULT_ALIASES = (("USD", "U$S"), ("UYU", "$"))
# The same rewrite with the peso code first, as the schema.org article profile uses it.
PESO_FIRST_ALIASES = (("$U", "$"), ("USD", "U$S"))


def currency_by_alias(c: Column | str, pairs: Sequence[tuple[str, str]] = DEFAULT_ALIASES) -> Column:
    """Rewrite currency codes by ordered literal replacement; other text passes."""
    return replace_all(c, pairs)


def currency_by_marker(c: Column | str, marker: str = "$", hit: str = "$", miss: str = "U$S") -> Column:
    """``hit`` when the text contains ``marker`` (case-sensitive), else ``miss``.

    With the default marker a dollar text such as ``U$S 99`` also counts as
    pesos; profiles that need the other reading pass the dollar marker.
    A NULL text gives ``miss``.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.coalesce(col.contains(marker), F.lit(False)), hit).otherwise(miss)


def currency_gated_price(c: Column | str) -> tuple[Column, Column]:
    """Parse a price only behind a known marker; otherwise it is 0 with no currency.

    Dots are dropped first. ``$`` gives pesos, ``USD `` (with its space) dollars.
    Returns (price, currency).
    """
    col = F.col(c) if isinstance(c, str) else c
    t = F.replace(col, F.lit("."), F.lit(""))
    has_peso = t.contains("$")
    has_usd = t.contains("USD ")
    price = (
        F.when(has_peso, num(F.replace(t, F.lit("$"), F.lit(""))))
        .when(has_usd, num(F.replace(t, F.lit("USD "), F.lit(""))))
        .otherwise(F.lit(0.0))
    )
    currency = F.when(has_peso, F.lit("$")).when(has_usd, F.lit("U$S"))
    return price, currency


def currency_passthrough(c: Column | str) -> Column:
    """The page's own currency text, unchanged (NULL when the node is missing)."""
    return F.col(c) if isinstance(c, str) else c
