"""Column -> Column helpers; all built-in expressions, so they stay in codegen."""

from pricetrail.functions.amounts import (
    is_plain_number,
    num,
    parse_comma_decimal,
    parse_comma_thousands,
    parse_digits_only,
    parse_dot_thousands,
    parse_plain,
    parse_zero_cents,
    remove_all,
    replace_all,
    token_at,
    tokens,
    trim_unicode,
)
from pricetrail.functions.currency import (
    currency_by_alias,
    currency_by_marker,
    currency_gated_price,
    currency_passthrough,
)
from pricetrail.functions.text import (
    absolute_url,
    clean_name,
    concat_vendor,
    date_stamp,
    default_missing_name,
    observation_time_text,
    observation_timestamp,
    parse_observation_time,
    utc_date,
    utc_text,
)

__all__ = [
    "absolute_url", "clean_name", "concat_vendor", "currency_by_alias", "currency_by_marker",
    "currency_gated_price", "currency_passthrough", "date_stamp", "default_missing_name",
    "is_plain_number", "num", "observation_time_text", "observation_timestamp", "parse_comma_decimal",
    "parse_comma_thousands", "parse_digits_only", "parse_dot_thousands", "parse_observation_time", "parse_plain",
    "parse_zero_cents", "remove_all", "replace_all", "token_at", "tokens", "trim_unicode",
    "utc_date", "utc_text",
]
