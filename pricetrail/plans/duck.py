"""Building blocks for the DuckDB statements that state what some jobs return.

The statements are independent restatements used to test the Spark jobs;
they run over the tables registered as views under their own names.
"""

from __future__ import annotations

# Unicode white space (the same set as Java's Unicode \s), for trimming both ends.
_WS = r"[\s\p{Z}\x{0B}\x{85}]"
_PLAIN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def num_sql(expr: str) -> str:
    """Strict plain-decimal reading of a text expression, NULL otherwise."""
    t = trim_sql(expr)
    return f"(CASE WHEN regexp_full_match({t}, '{_PLAIN}') THEN TRY_CAST({t} AS DOUBLE) END)"


def remove_sql(expr: str, *parts: str) -> str:
    out = expr
    for p in parts:
        lit = p.replace("'", "''")
        out = f"replace({out}, '{lit}', '')"
    return out


DISTINCT_CARDS = "(SELECT * FROM raw_cards QUALIFY row_number() OVER (PARTITION BY card_id) = 1)"
DISTINCT_HISTORY = "(SELECT DISTINCT * FROM price_history)"
