"""Declared schemas of every table the jobs read or write. Nothing is inferred."""

from pyspark.sql import types as T

SHOP_CATALOG = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("store", T.StringType()),
    T.StructField("part_idx", T.IntegerType()),
    T.StructField("category_idx", T.IntegerType()),
    T.StructField("menu_idx", T.IntegerType()),
    T.StructField("url_template", T.StringType()),
    T.StructField("paging", T.StringType()),
    T.StructField("pages", T.IntegerType()),
    T.StructField("page_list", T.ArrayType(T.IntegerType())),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("rendered", T.BooleanType()),
])

STORE_STYLES = T.StructType([
    T.StructField("raw", T.StringType()),
    T.StructField("name", T.StringType()),
])

PAGE_FETCHES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("store", T.StringType()),
    T.StructField("part_idx", T.IntegerType()),
    T.StructField("category_idx", T.IntegerType()),
    T.StructField("menu_idx", T.IntegerType()),
    T.StructField("page_idx", T.IntegerType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

RAW_CARDS = T.StructType([
    T.StructField("card_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("store", T.StringType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("page_idx", T.IntegerType()),
    T.StructField("card_idx", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("name_text", T.StringType()),
    T.StructField("link_href", T.StringType()),
    T.StructField("amount_text", T.StringType()),
    T.StructField("old_amount_text", T.StringType()),
    T.StructField("currency_text", T.StringType()),
    T.StructField("price_text", T.StringType()),
    T.StructField("price_spans", T.ArrayType(T.StringType())),
    T.StructField("vendor_text", T.StringType()),
    T.StructField("style_attr", T.StringType()),
])

# The ten observation columns, in their fixed order.
OBSERVATION = T.StructType([
    T.StructField("store", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("price_no_discount", T.DoubleType()),
    T.StructField("price_currency", T.StringType()),
    T.StructField("installments", T.LongType()),
    T.StructField("installment_payment", T.DoubleType()),
    T.StructField("installment_currency", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])
OBSERVATION_COLUMNS = [f.name for f in OBSERVATION.fields]

PRICE_HISTORY = OBSERVATION

RUN_OBSERVATION = T.StructType([T.StructField("run_id", T.StringType())] + OBSERVATION.fields)
RUN_OBSERVATION_COLUMNS = [f.name for f in RUN_OBSERVATION.fields]

REJECTS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("card_idx", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("raw", T.StringType()),
])

RUN_REPORT = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("pages", T.LongType()),
    T.StructField("failed_pages", T.LongType()),
    T.StructField("max_attempt", T.IntegerType()),
    T.StructField("rows_in", T.LongType()),
    T.StructField("rows_out", T.LongType()),
    T.StructField("dropped", T.LongType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("failed", T.BooleanType()),
    T.StructField("minutes", T.DoubleType()),
])

TABLES = {
    "shop_catalog": SHOP_CATALOG,
    "store_styles": STORE_STYLES,
    "page_fetches": PAGE_FETCHES,
    "grid_fetches": PAGE_FETCHES,
    "shop_fetches": PAGE_FETCHES,
    "raw_cards": RAW_CARDS,
    "price_history": PRICE_HISTORY,
}
