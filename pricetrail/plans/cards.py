"""Jobs over ``raw_cards``: the strings an extractor read from product cards.

Each job reads the table under its declared schema, keeps one copy of a card
delivered twice (same ``card_id``) and applies native column expressions, so
the whole plan stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail import functions as fx
from pricetrail.functions.amounts import pick_by_token_count as _pick_by_count
from pricetrail.functions.currency import DEFAULT_ALIASES, PESO_FIRST_ALIASES
from pricetrail.functions.text import DEFAULT_NAME_REMOVALS, LF_CL_THEN_LF, LF_ONLY
from pricetrail.operators.dedup import arrival_index as _arrival_index
from pricetrail.operators.dedup import dedup_first as _dedup_first
from pricetrail.operators.dedup import key_groups
from pricetrail.plans import duck
from pricetrail.sources.tables import distinct_cards

# Labels and signs removed from prose price text, in this order.
PROSE_PRICE_REMOVALS = ("$", "12 x de", "sin interés", "De", "Para", "O")

ARRIVAL_ORDER = ("page_idx", "card_idx", "card_id")
DEDUP_KEY = ("run_id", "source", "name_text", "amount_text", "old_amount_text")


def _amounts(spark: SparkSession, root: str, reader) -> DataFrame:
    cards = distinct_cards(spark, root, "card_id", "amount_text")
    return cards.select("card_id", reader(F.col("amount_text")).alias("value"))


def parse_comma_decimal(spark: SparkSession, root: str) -> DataFrame:
    """Amounts with dot thousands and a decimal comma (``1.299,50`` is 1299.5)."""
    return _amounts(spark, root, fx.parse_comma_decimal)


def parse_dot_thousands(spark: SparkSession, root: str) -> DataFrame:
    """Whole-unit amounts with dot thousands; a comma makes them unreadable."""
    return _amounts(spark, root, fx.parse_dot_thousands)


def parse_comma_thousands(spark: SparkSession, root: str) -> DataFrame:
    """Amounts with comma thousands and a decimal point."""
    return _amounts(spark, root, fx.parse_comma_thousands)


def parse_plain(spark: SparkSession, root: str) -> DataFrame:
    """Amounts read with no separator handling: a dot is always decimal."""
    return _amounts(spark, root, fx.parse_plain)


def parse_digits_only(spark: SparkSession, root: str) -> DataFrame:
    """Amounts read after dropping both separators (cents inflate them)."""
    return _amounts(spark, root, fx.parse_digits_only)


def parse_zero_cents(spark: SparkSession, root: str) -> DataFrame:
    """Amounts read after dropping every ``.00`` (which also strips zero thousands)."""
    return _amounts(spark, root, fx.parse_zero_cents)


def strip_tokens(spark: SparkSession, root: str, removals=PROSE_PRICE_REMOVALS) -> DataFrame:
    """Price text with an ordered list of labels and signs removed, nothing else changed."""
    cards = distinct_cards(spark, root, "card_id", "price_text").where(F.col("price_text").isNotNull())
    return cards.select("card_id", fx.remove_all("price_text", removals).alias("stripped"))


def pick_by_token_count(spark: SparkSession, root: str) -> DataFrame:
    """Prose prices: the token count of the cleaned text decides price and list tokens."""
    cards = distinct_cards(spark, root, "card_id", "source", "price_text").where((F.col("source") == "mburu") & F.col("price_text").isNotNull())
    toks = fx.tokens(fx.remove_all("price_text", PROSE_PRICE_REMOVALS))
    price, list_, ok = _pick_by_count(toks, {2: (0, 0), 5: (0, 0), 3: (1, 0), 6: (1, 0)})
    return cards.select("card_id", F.size(toks).alias("n_tokens"), price.alias("price_token"),
                        list_.alias("list_token"), ok.alias("ok"))


def pick_nth_node(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    """Text of the ``n``-th (zero-based) price span, NULL when there are fewer."""
    cards = distinct_cards(spark, root, "card_id", "price_spans").where(F.col("price_spans").isNotNull())
    return cards.select("card_id", F.size("price_spans").alias("n_nodes"),
                        F.get(F.col("price_spans"), n).alias("node_text"))


def pick_price_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Whitespace tokens of price text and the tokens at positions 0, 1 and 2."""
    cards = distinct_cards(spark, root, "card_id", "price_text").where(F.col("price_text").isNotNull())
    toks = fx.tokens("price_text")
    return cards.select("card_id", F.size(toks).alias("n_tokens"),
                        *[fx.token_at(toks, i).alias(f"token_{i}") for i in range(3)])


def currency_by_alias(spark: SparkSession, root: str) -> DataFrame:
    """Currency codes rewritten to ``$`` / ``U$S`` by ordered literal replacement."""
    cards = distinct_cards(spark, root, "card_id", "source", "currency_text").where(F.col("currency_text").isNotNull())
    cur = F.when(F.col("source") == "tacuru", fx.currency_by_alias("currency_text", PESO_FIRST_ALIASES)) \
        .otherwise(fx.currency_by_alias("currency_text", DEFAULT_ALIASES))
    return cards.select("card_id", cur.alias("currency"))


def currency_by_marker(spark: SparkSession, root: str, marker: str = "$", hit: str = "$",
                       miss: str = "U$S") -> DataFrame:
    """Pesos or dollars by whether the amount text contains a marker."""
    cards = distinct_cards(spark, root, "card_id", "amount_text").where(F.col("amount_text").isNotNull())
    return cards.select("card_id", fx.currency_by_marker("amount_text", marker, hit, miss).alias("currency"))


def currency_gated_price(spark: SparkSession, root: str) -> DataFrame:
    """A price parsed only behind a known currency marker, else 0 with no currency."""
    cards = distinct_cards(spark, root, "card_id", "amount_text").where(F.col("amount_text").isNotNull())
    price, cur = fx.currency_gated_price("amount_text")
    return cards.select("card_id", price.alias("price"), cur.alias("currency"))


def currency_passthrough(spark: SparkSession, root: str) -> DataFrame:
    """The page's own currency symbol kept unchanged (single rendered page profile)."""
    cards = distinct_cards(spark, root, "card_id", "source", "currency_text").where(F.col("source") == "tornasol")
    return cards.select("card_id", fx.currency_passthrough("currency_text").alias("currency"))


def resolve_list_price(spark: SparkSession, root: str) -> DataFrame:
    """List price from the discount node when it exists, else the price.

    The branch is on the node, so an unreadable list amount stays NULL rather
    than being replaced by the price.
    """
    cards = distinct_cards(spark, root, "card_id", "source", "amount_text", "old_amount_text").where(F.col("source") == "vitrina")
    price = fx.parse_comma_decimal("amount_text")
    has_discount = F.col("old_amount_text").isNotNull()
    pnd = F.when(has_discount, fx.parse_comma_decimal("old_amount_text")).otherwise(price)
    return cards.select("card_id", has_discount.alias("has_discount"), price.alias("price"),
                        pnd.alias("price_no_discount"))


SENTINEL_LIST_PRICE = 1000000.0


def _digits_only_after_signs(c):
    return fx.parse_digits_only(fx.remove_all(c, ["$"]))


def replace_sentinel_price(spark: SparkSession, root: str) -> DataFrame:
    """A list price of exactly one million is a placeholder: use the price."""
    cards = distinct_cards(spark, root, "card_id", "source", "amount_text", "old_amount_text").where(F.col("source") == "yerbal")
    price = _digits_only_after_signs(F.col("amount_text"))
    raw_list = F.when(F.col("old_amount_text").isNotNull(), _digits_only_after_signs(F.col("old_amount_text"))) \
        .otherwise(price)
    pnd = F.when(raw_list == SENTINEL_LIST_PRICE, price).otherwise(raw_list)
    return cards.select("card_id", price.alias("price"), pnd.alias("price_no_discount"))


def default_missing_name(spark: SparkSession, root: str) -> DataFrame:
    """A card without a name node gets the fixed name ``No name given``."""
    cards = distinct_cards(spark, root, "card_id", "source", "name_text").where(F.col("source") == "tacuru")
    return cards.select("card_id", fx.default_missing_name("name_text").alias("product"))


def default_missing_price(spark: SparkSession, root: str) -> DataFrame:
    """Cards without a price node keep their row with the source's default price."""
    cards = distinct_cards(spark, root, "card_id", "source", "amount_text").where(
        F.col("source").isin("tacuru", "tornasol") & F.col("amount_text").isNull())
    is_zero_default = F.col("source") == "tacuru"
    return cards.select(
        "card_id", "source",
        F.when(is_zero_default, F.lit(0.0)).cast("double").alias("price"),
        F.when(is_zero_default, F.lit(0.0)).cast("double").alias("price_no_discount"),
        F.when(is_zero_default, F.lit("")).alias("currency"),
    )


def _span_amount(c):
    return fx.num(fx.remove_all(c, ["$", "."]))


def blank_price_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Price from span 1, list price from span 0 unless span 0 is blank."""
    cards = distinct_cards(spark, root, "card_id", "source", "price_spans").where(
        (F.col("source") == "quillay") & (F.size("price_spans") >= 2))
    s0, s1 = F.get(F.col("price_spans"), 0), F.get(F.col("price_spans"), 1)
    price = _span_amount(s1)
    c = fx.remove_all(s0, ["$", ".", "\r", "\n", " "])
    pnd = F.when(c == "", price).otherwise(fx.num(c))
    cur = fx.currency_by_marker(s1, "$", "$", "U$S")
    return cards.select("card_id", price.alias("price"), pnd.alias("price_no_discount"), cur.alias("currency"))


def dedup_first(spark: SparkSession, root: str) -> DataFrame:
    """The first card per run, name and raw amounts, by arrival order."""
    cards = distinct_cards(spark, root, "card_id", "run_id", "source", "name_text", "amount_text", "old_amount_text", "page_idx", "card_idx")
    kept = _dedup_first(cards, DEDUP_KEY, ARRIVAL_ORDER)
    return kept.select("card_id", "run_id", "source")


def dedup_first_by_url(spark: SparkSession, root: str) -> DataFrame:
    """As dedup_first with the link in the key, so equal offers with two links both stay."""
    cards = distinct_cards(spark, root, "card_id", "run_id", "source", "name_text", "amount_text", "old_amount_text", "link_href", "page_idx", "card_idx")
    kept = _dedup_first(cards, DEDUP_KEY + ("link_href",), ARRIVAL_ORDER)
    return kept.select("card_id", "run_id", "source")


def dedup_stats(spark: SparkSession, root: str) -> DataFrame:
    """Cards before and after first-wins deduplication per run and source."""
    cards = distinct_cards(spark, root, "card_id", "run_id", "source", "name_text", "amount_text", "old_amount_text")
    rows_in = cards.groupBy("run_id", "source").agg(F.count(F.lit(1)).alias("rows_in"))
    rows_out = key_groups(cards, ["run_id", "source"], list(DEDUP_KEY[2:]))
    return (
        rows_in.join(rows_out, ["run_id", "source"], "inner")
        .select("run_id", "source", "rows_in", "rows_out",
                F.greatest(F.col("rows_in") - F.col("rows_out"), F.lit(0)).alias("dropped"))
    )


def arrival_index(spark: SparkSession, root: str) -> DataFrame:
    """Zero-based arrival position of every card in its run, before deduplication."""
    cards = distinct_cards(spark, root, "card_id", "run_id", "page_idx", "card_idx")
    return _arrival_index(cards, "run_id", "page_idx", ["card_idx", "card_id"]).select(
        "card_id", "run_id", "arrival_index")


def clean_name(spark: SparkSession, root: str) -> DataFrame:
    """Product names with each source's listed substrings removed in order."""
    cards = distinct_cards(spark, root, "card_id", "source", "name_text").where(F.col("name_text").isNotNull())
    product = (
        F.when(F.col("source").isin("tornasol", "yerbal"), fx.clean_name("name_text", LF_ONLY))
        .when(F.col("source") == "quillay", fx.clean_name("name_text", LF_CL_THEN_LF))
        .otherwise(fx.clean_name("name_text", DEFAULT_NAME_REMOVALS))
    )
    return cards.select("card_id", product.alias("product"))


def concat_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Product name built from title and vendor joined by one space."""
    cards = distinct_cards(spark, root, "card_id", "source", "name_text", "vendor_text").where(F.col("source") == "mburu")
    return cards.select("card_id", fx.concat_vendor("name_text", "vendor_text").alias("product"))


TALA_HOST = "https://tala-viajes.example/"


def absolute_url(spark: SparkSession, root: str) -> DataFrame:
    """Links prefixed with the site host by plain concatenation."""
    cards = distinct_cards(spark, root, "card_id", "source", "link_href").where(F.col("source") == "tala")
    return cards.select("card_id", fx.absolute_url(TALA_HOST, "link_href").alias("url"))


def observation_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Each card stamped with its page's fetch time cut to whole seconds."""
    cards = distinct_cards(spark, root, "card_id", "fetched_at")
    return cards.select("card_id", fx.observation_timestamp("fetched_at").alias("timestamp"))


def date_stamp(spark: SparkSession, root: str) -> DataFrame:
    """The UTC fetch day as ``MMDDYYYY``."""
    cards = distinct_cards(spark, root, "card_id", "fetched_at")
    return cards.select("card_id", fx.date_stamp("fetched_at").alias("stamp"))


# ---- DuckDB statements of the same results (used by the tests) ----------------------------------

def _amount_sql(expr: str) -> str:
    return f"SELECT card_id, {expr} AS value FROM {duck.DISTINCT_CARDS}"


PARSE_COMMA_DECIMAL_SQL = _amount_sql(duck.num_sql("replace(replace(amount_text, '.', ''), ',', '.')"))
PARSE_DOT_THOUSANDS_SQL = _amount_sql(duck.num_sql("replace(amount_text, '.', '')"))
PARSE_COMMA_THOUSANDS_SQL = _amount_sql(duck.num_sql("replace(amount_text, ',', '')"))
PARSE_PLAIN_SQL = _amount_sql(duck.num_sql("amount_text"))
PARSE_DIGITS_ONLY_SQL = _amount_sql(duck.num_sql("replace(replace(amount_text, '.', ''), ',', '')"))
PARSE_ZERO_CENTS_SQL = _amount_sql(
    duck.num_sql("replace(replace(replace(amount_text, '.00', ''), '.', ''), ',', '.')"))
STRIP_TOKENS_SQL = (
    f"SELECT card_id, {duck.remove_sql('price_text', *PROSE_PRICE_REMOVALS)} AS stripped "
    f"FROM {duck.DISTINCT_CARDS} WHERE price_text IS NOT NULL"
)
CURRENCY_BY_ALIAS_SQL = (
    "SELECT card_id, CASE WHEN source = 'tacuru' THEN replace(replace(currency_text, '$U', '$'), 'USD', 'U$S') "
    "ELSE replace(replace(currency_text, 'USD', 'U$S'), 'UYU', '$') END AS currency "
    f"FROM {duck.DISTINCT_CARDS} WHERE currency_text IS NOT NULL"
)
CURRENCY_BY_MARKER_SQL = (
    "SELECT card_id, CASE WHEN contains(amount_text, '$') THEN '$' ELSE 'U$S' END AS currency "
    f"FROM {duck.DISTINCT_CARDS} WHERE amount_text IS NOT NULL"
)
CURRENCY_GATED_PRICE_SQL = (
    "SELECT card_id, CASE WHEN contains(t, '$') THEN " + duck.num_sql("replace(t, '$', '')")
    + " WHEN contains(t, 'USD ') THEN " + duck.num_sql("replace(t, 'USD ', '')") + " ELSE 0.0 END AS price, "
    "CASE WHEN contains(t, '$') THEN '$' WHEN contains(t, 'USD ') THEN 'U$S' END AS currency "
    f"FROM (SELECT card_id, replace(amount_text, '.', '') AS t FROM {duck.DISTINCT_CARDS} "
    "WHERE amount_text IS NOT NULL)"
)
CURRENCY_PASSTHROUGH_SQL = f"SELECT card_id, currency_text AS currency FROM {duck.DISTINCT_CARDS} WHERE source = 'tornasol'"
RESOLVE_LIST_PRICE_SQL = (
    "SELECT card_id, old_amount_text IS NOT NULL AS has_discount, p AS price, "
    "CASE WHEN old_amount_text IS NOT NULL THEN "
    + duck.num_sql("replace(replace(old_amount_text, '.', ''), ',', '.')") + " ELSE p END AS price_no_discount "
    "FROM (SELECT *, " + duck.num_sql("replace(replace(amount_text, '.', ''), ',', '.')") + " AS p "
    f"FROM {duck.DISTINCT_CARDS} WHERE source = 'vitrina')"
)
REPLACE_SENTINEL_PRICE_SQL = (
    "SELECT card_id, p AS price, CASE WHEN l = 1000000 THEN p ELSE l END AS price_no_discount FROM ("
    "SELECT card_id, p, CASE WHEN old_amount_text IS NOT NULL THEN "
    + duck.num_sql("replace(replace(replace(old_amount_text, '$', ''), '.', ''), ',', '')") + " ELSE p END AS l "
    "FROM (SELECT *, " + duck.num_sql("replace(replace(replace(amount_text, '$', ''), '.', ''), ',', '')")
    + f" AS p FROM {duck.DISTINCT_CARDS} WHERE source = 'yerbal'))"
)
DEFAULT_MISSING_NAME_SQL = (
    f"SELECT card_id, coalesce(name_text, 'No name given') AS product FROM {duck.DISTINCT_CARDS} "
    "WHERE source = 'tacuru'"
)
DEFAULT_MISSING_PRICE_SQL = (
    "SELECT card_id, source, CASE WHEN source = 'tacuru' THEN 0.0 END AS price, "
    "CASE WHEN source = 'tacuru' THEN 0.0 END AS price_no_discount, "
    "CASE WHEN source = 'tacuru' THEN '' END AS currency "
    f"FROM {duck.DISTINCT_CARDS} WHERE source IN ('tacuru', 'tornasol') AND amount_text IS NULL"
)
PICK_NTH_NODE_SQL = (
    "SELECT card_id, len(price_spans) AS n_nodes, price_spans[2] AS node_text "
    f"FROM {duck.DISTINCT_CARDS} WHERE price_spans IS NOT NULL"
)
DEDUP_FIRST_SQL = (
    f"SELECT card_id, run_id, source FROM {duck.DISTINCT_CARDS} QUALIFY row_number() OVER ("
    "PARTITION BY run_id, source, name_text, amount_text, old_amount_text "
    "ORDER BY page_idx, card_idx, card_id) = 1"
)
DEDUP_FIRST_BY_URL_SQL = (
    f"SELECT card_id, run_id, source FROM {duck.DISTINCT_CARDS} QUALIFY row_number() OVER ("
    "PARTITION BY run_id, source, name_text, amount_text, old_amount_text, link_href "
    "ORDER BY page_idx, card_idx, card_id) = 1"
)
DEDUP_STATS_SQL = (
    "SELECT run_id, source, count(*) AS rows_in, count(DISTINCT (name_text, amount_text, old_amount_text)) "
    "AS rows_out, greatest(count(*) - count(DISTINCT (name_text, amount_text, old_amount_text)), 0) AS dropped "
    f"FROM {duck.DISTINCT_CARDS} GROUP BY run_id, source"
)
ARRIVAL_INDEX_SQL = (
    "SELECT card_id, run_id, row_number() OVER (PARTITION BY run_id ORDER BY page_idx, card_idx, card_id) - 1 "
    f"AS arrival_index FROM {duck.DISTINCT_CARDS}"
)
CLEAN_NAME_SQL = (
    "SELECT card_id, CASE WHEN source IN ('tornasol', 'yerbal') THEN replace(name_text, chr(10), '') "
    "WHEN source = 'quillay' THEN replace(replace(name_text, chr(10) || 'CL', ''), chr(10), '') "
    "ELSE replace(replace(replace(name_text, chr(13) || chr(10), ''), chr(10), ''), '  ', '') END AS product "
    f"FROM {duck.DISTINCT_CARDS} WHERE name_text IS NOT NULL"
)
CONCAT_VENDOR_SQL = (
    f"SELECT card_id, name_text || ' ' || vendor_text AS product FROM {duck.DISTINCT_CARDS} WHERE source = 'mburu'"
)
ABSOLUTE_URL_SQL = (
    f"SELECT card_id, '{TALA_HOST}' || link_href AS url FROM {duck.DISTINCT_CARDS} WHERE source = 'tala'"
)
DATE_STAMP_SQL = (
    "SELECT card_id, strftime(timezone('UTC', fetched_at), '%m%d%Y') AS stamp "
    f"FROM {duck.DISTINCT_CARDS}"
)
