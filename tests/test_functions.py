"""Scalar cases of the amount, currency and text functions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricetrail import functions as fx
from pricetrail.sinks.csv import plain_double

NBSP = "\u00a0"


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("out")).collect()[0]["out"]


@pytest.mark.parametrize("reader,text,expected", [
    (fx.parse_comma_decimal, "1.299,50", 1299.5),
    (fx.parse_comma_decimal, "1.500", 1500.0),
    (fx.parse_comma_decimal, "Consultar", None),
    (fx.parse_dot_thousands, "12.990", 12990.0),
    (fx.parse_dot_thousands, NBSP + "1.290", 1290.0),
    (fx.parse_dot_thousands, "12.990,50", None),
    (fx.parse_comma_thousands, "1,299.50", 1299.5),
    (fx.parse_plain, "1299.5", 1299.5),
    (fx.parse_plain, "1.290", 1.29),
    (fx.parse_plain, "12d", None),
    (fx.parse_plain, "nan", None),
    (fx.parse_plain, "inf", None),
    (fx.parse_plain, "1_000", None),
    (fx.parse_plain, "0x1p3", None),
    (fx.parse_plain, " \n-1.5e2\t", -150.0),
    (fx.parse_plain, None, None),
    (fx.parse_digits_only, "1.299,50", 129950.0),
    (fx.parse_zero_cents, "1.990.00", 1990.0),
    (fx.parse_zero_cents, "1.000", 10.0),
])
def test_amount_readers(spark, reader, text, expected):
    assert one(spark, reader, text) == expected


def test_tokens_split_on_unicode_space_without_empty_ends(spark):
    toks = one(spark, fx.tokens, "  De" + NBSP + "$ 990\n Para ")
    assert toks == ["De", "$", "990", "Para"]


@pytest.mark.parametrize("text,expected", [("USD", "U$S"), ("UYU", "$"), ("EUR", "EUR"), (None, None)])
def test_currency_by_alias(spark, text, expected):
    assert one(spark, fx.currency_by_alias, text) == expected


def test_currency_by_marker_counts_dollar_signs_as_pesos(spark):
    assert one(spark, fx.currency_by_marker, "US$12") == "$"
    assert one(spark, fx.currency_by_marker, "12") == "U$S"


@pytest.mark.parametrize("text,price,currency", [
    ("$ 1.200", 1200.0, "$"), ("USD 1.200", 1200.0, "U$S"), ("USD1.200", 0.0, None), ("€ 5", 0.0, None),
])
def test_currency_gated_price(spark, text, price, currency):
    df = spark.createDataFrame([(text,)], "v string")
    p, c = fx.currency_gated_price("v")
    row = df.select(p.alias("p"), c.alias("c")).collect()[0]
    assert (row.p, row.c) == (price, currency)


def test_clean_name_never_trims(spark):
    assert one(spark, lambda c: fx.clean_name(c), " a  b\r\nc\n") == " abc"


def test_concat_vendor_is_missing_when_a_part_is(spark):
    df = spark.createDataFrame([("T", "V"), ("T", None)], "t string, v string")
    assert [r.p for r in df.select(fx.concat_vendor("t", "v").alias("p")).collect()] == ["T V", None]


def test_absolute_url_is_plain_concatenation(spark):
    assert one(spark, lambda c: fx.absolute_url("https://h.example/", c), "/p/1") == "https://h.example//p/1"


def test_timestamp_is_truncated_and_stamped_in_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 7, 23, 59, 59, 999999),)], "t timestamp")
    row = df.select(fx.observation_timestamp("t").alias("ts"), fx.date_stamp("t").alias("s")).collect()[0]
    assert row.ts == dt.datetime(2025, 3, 7, 23, 59, 59)
    assert row.s == "03072025"


@pytest.mark.parametrize("value,text", [(12000000.0, "12000000.0"), (1299.5, "1299.5"), (0.1, "0.1"), (3.0, "3.0")])
def test_doubles_are_written_without_exponent(spark, value, text):
    assert one(spark, plain_double, value, "double") == text


def test_observation_time_text_round_trips(spark):
    from pricetrail.functions.text import observation_time_text, parse_observation_time
    df = spark.createDataFrame([(dt.datetime(2025, 3, 7, 23, 59, 59, 500000),), (None,)], "t timestamp")
    rows = df.select(observation_time_text("t").alias("s"),
                     parse_observation_time(observation_time_text("t")).alias("back")).collect()
    assert rows[0].s == "03/07/2025 23:59:59" and rows[0].back == dt.datetime(2025, 3, 7, 23, 59, 59)
    assert rows[1].s is None and rows[1].back is None
    bad = spark.createDataFrame([("2025-03-07",)], "s string").select(parse_observation_time("s").alias("b"))
    assert bad.collect()[0].b is None
