"""Spreadsheet-ready CSV output.

The files open cleanly in a spreadsheet: UTF-8 with a byte-order mark, a
header whose first cell is empty (the index column), doubles without
exponent notation, UTC timestamps as ``yyyy-MM-dd HH:mm:ss``, NULL and
empty text both as an empty cell, and fields holding a comma, quote or line
break quoted with the quote doubled. The byte-order mark is the name of the
index column, so it is the first character of every file's header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetrail.functions.text import utc_text

BOM = "\ufeff"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def plain_double(c: Column) -> Column:
    """A double as plain decimal text: ``12000000.0``, ``1299.5``, never ``1.2E7``.

    The shortest text of the double is read back as an exact decimal with ten
    places and printed plainly; a value beyond that range (or NaN, infinity)
    keeps its own text.
    """
    exact = c.cast("string").try_cast("decimal(38,10)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(exact, r"0+$", ""), r"\.$", ".0")
    return F.coalesce(trimmed, c.cast("string"))


def as_text(df: DataFrame) -> list[Column]:
    """Every column as its CSV text."""
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            out.append(plain_double(c).alias(field.name))
        elif isinstance(field.dataType, T.TimestampType):
            out.append(utc_text(c).alias(field.name))
        else:
            out.append(c.cast("string").alias(field.name))
    return out


def csv_frame(df: DataFrame, index: str, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """The index column (named with the byte-order mark) then ``columns`` as text, then ``keep`` as is."""
    return df.select(F.col(index).cast("string").alias(BOM), *as_text(df.select(*columns)), *keep)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (), dynamic: bool = False) -> None:
    """Write text columns with the spreadsheet options (overwriting)."""
    writer = df.write.mode("overwrite").options(**WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, columns: Sequence[str], index: str = "idx",
             partitions: Sequence[str] = ()) -> DataFrame:
    """Read spreadsheet CSV back: the index as ``index``, every other cell as text ('' when empty).

    ``partitions`` names folder-level partition columns, read as text (so a
    day stamp keeps its leading zero).
    """
    schema = T.StructType([T.StructField(index, T.StringType())] + [T.StructField(c, T.StringType()) for c in columns]
                          + [T.StructField(c, T.StringType()) for c in partitions])
    raw = (
        spark.read.schema(schema).options(header="true", quote='"', escape='"', multiLine="true",
                                         encoding="UTF-8", enforceSchema="true")
        .csv(path)
    )
    return raw.select(
        F.col(index).cast("bigint").alias(index),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns],
        *partitions,
    )
