"""Amount parsing: the regional number formats of shop price text.

Every reader ends in :func:`num`, a strict reading of a plain decimal number.
Separators are handled by literal replacement before it, in the order each
format needs; the order is part of the meaning (removing ``.00`` before ``.``
is not the same as the other way round).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point and
# digits (or a point and digits), optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Unicode white space at either end, including the no-break space and newlines.
EDGE_SPACE = r"(?U)^\s+|\s+$"
# Maximal runs of non-white-space characters.
TOKEN = r"(?U)\S+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: Column | str) -> Column:
    """Strip Unicode white space at both ends (``trim`` only strips spaces)."""
    return F.regexp_replace(_col(c), EDGE_SPACE, "")


def num(c: Column | str) -> Column:
    """Strictly read a plain decimal number as a double, else NULL.

    Unlike a cast this refuses ``12d``, ``0x1p3``, ``nan``, ``inf`` and ``1_000``
    and accepts a number wrapped in any Unicode white space.
    """
    t = trim_unicode(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def is_plain_number(c: Column | str) -> Column:
    return trim_unicode(c).rlike(PLAIN_NUMBER)


def remove_all(c: Column | str, removals: Sequence[str]) -> Column:
    """Remove every occurrence of each literal, one after the other, in order."""
    out = _col(c)
    for r in removals:
        out = F.replace(out, F.lit(r), F.lit(""))
    return out


def replace_all(c: Column | str, pairs: Sequence[tuple[str, str]]) -> Column:
    """Ordered literal replacement (no regex, case-sensitive)."""
    out = _col(c)
    for old, new in pairs:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def comma_decimal_text(c: Column | str) -> Column:
    return F.replace(F.replace(_col(c), F.lit("."), F.lit("")), F.lit(","), F.lit("."))


def parse_comma_decimal(c: Column | str) -> Column:
    """``1.299,50`` -> 1299.5: dots are thousands, the comma is the decimal point."""
    return num(comma_decimal_text(c))


def parse_dot_thousands(c: Column | str) -> Column:
    """``12.990`` -> 12990: dots are thousands; a comma leaves it unreadable."""
    return num(F.replace(_col(c), F.lit("."), F.lit("")))


def parse_comma_thousands(c: Column | str) -> Column:
    """``1,299.50`` -> 1299.5: commas are thousands, the dot is decimal."""
    return num(F.replace(_col(c), F.lit(","), F.lit("")))


def parse_plain(c: Column | str) -> Column:
    """No separator handling: ``1.290`` -> 1.29."""
    return num(c)


def parse_digits_only(c: Column | str) -> Column:
    """Both separators dropped: ``1.299,50`` -> 129950 (cents inflate the value)."""
    return num(remove_all(c, [".", ","]))


def parse_zero_cents(c: Column | str) -> Column:
    """Every ``.00`` dropped, then the comma-decimal reading.

    ``1.990.00`` -> 1990, and ``1.000`` -> 10 since zero thousands go too.
    """
    return parse_comma_decimal(F.replace(_col(c), F.lit(".00"), F.lit("")))


def tokens(c: Column | str) -> Column:
    """Whitespace tokens, like Python's ``str.split()``: no empty tokens."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN), 0)


def token_at(toks: Column, i: int) -> Column:
    """Token ``i`` (zero-based), NULL when there are fewer (never an error)."""
    return F.get(toks, i)


def pick_by_token_count(toks: Column, rules: dict[int, tuple[int, int]]) -> tuple[Column, Column, Column]:
    """Choose (price token, list token) by the number of tokens.

    ``rules`` maps a token count to the positions of the price and list-price
    tokens. Returns the two tokens and whether the count was covered.
    """
    n = F.size(toks)
    price = list_ = None
    for count, (pi, li) in rules.items():
        cond = n == count
        price = (F.when(cond, F.get(toks, pi)) if price is None else price.when(cond, F.get(toks, pi)))
        list_ = (F.when(cond, F.get(toks, li)) if list_ is None else list_.when(cond, F.get(toks, li)))
    ok = n.isin(list(rules))
    return price, list_, ok
