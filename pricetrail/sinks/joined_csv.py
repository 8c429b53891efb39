"""One spreadsheet file that many tasks write and read, each a stretch of whole rows.

Rows are first written as sorted parts. Their sizes say where each belongs in the file, so tasks copy
them there side by side, and later read the same stretches back. This takes a disk or network drive
that all executors reach by the same path; other stores take a file from one writer only.
"""

from __future__ import annotations

import os
import re
import shutil
from collections.abc import Iterator, Sequence
from itertools import accumulate
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import Column, DataFrame, SparkSession

from pricetrail.sinks.csv import WRITE_OPTIONS, read_csv, write_csv

ROWS_IN_PART = 100_000


def _files(spark: SparkSession, folder: str) -> list[str]:
    """The files of a folder as URIs, in the order in which Spark numbered them."""
    def number(uri: str) -> list[int]:
        return [int(n) for n in re.match(r"part-(\d+)-.*-c(\d+)\.csv", uri.rpartition("/")[2]).groups()]

    return sorted(spark.read.text(folder).inputFiles(), key=number)


def _local(uri: str) -> str:
    return unquote(urlparse(uri).path)


def write_and_read(spark: SparkSession, rows: DataFrame, order: Column, path: str, work: str, columns: Sequence[str]) -> DataFrame:
    """Write text rows as one file in the folder ``path``, which is overwritten, and read that file back.

    ``work`` is a new folder that all executors share. ``columns`` follow the index in ``rows``.
    """
    write_csv(rows.limit(0).coalesce(1), path)
    heading = _files(spark, path)[0]
    parts = f"{work}/parts"
    rows.repartitionByRange(order).sortWithinPartitions(order).write.options(
        **WRITE_OPTIONS | {"header": "false", "maxRecordsPerFile": str(ROWS_IN_PART)}).csv(parts)
    written = _files(spark, parts)
    if not all(uri.startswith("file:") for uri in [heading, *written]):
        write_csv(rows.orderBy(order).coalesce(1), path)
        return read_csv(spark, path, columns)

    target, names = _local(heading), [_local(uri) for uri in written]
    folder, name = os.path.split(target)
    partial = f"{folder}/_{name}.partial"
    shutil.copyfile(target, partial)
    ends = [*accumulate(map(os.path.getsize, names), initial=os.path.getsize(partial))]
    stretches = [*zip(ends[:-1], ends[1:], strict=True)]

    def put(piece: tuple[str, int]) -> None:
        with open(piece[0], "rb") as part, open(partial, "r+b") as whole:
            whole.seek(piece[1])
            shutil.copyfileobj(part, whole, 1 << 20)

    if names:
        spark.sparkContext.parallelize([*zip(names, ends[:-1], strict=True)], len(names)).foreach(put)
    # The checksum is that of the heading alone.
    if os.path.exists(f"{folder}/.{name}.crc"):
        os.remove(f"{folder}/.{name}.crc")
    os.replace(partial, target)
    for part in names:
        os.remove(part)
    return _read(spark, target, stretches, ["idx", *columns])


def _read(spark: SparkSession, file: str, stretches: list[tuple[int, int]], names: list[str]) -> DataFrame:
    types = {name: pa.string() for name in names} | {"idx": pa.int64()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch["id"].to_pylist():
                begin, end = stretches[number]
                if begin == end:
                    continue
                with open(file, "rb") as whole:
                    whole.seek(begin)
                    text = pa.BufferReader(whole.read(end - begin))
                yield from arrow_csv.read_csv(
                    text, arrow_csv.ReadOptions(use_threads=False, block_size=end - begin + 1, column_names=names),
                    arrow_csv.ParseOptions(newlines_in_values=True), arrow_csv.ConvertOptions(column_types=types),
                ).to_batches(10_000)

    schema = ", ".join(f"`{name}` {'long' if name == 'idx' else 'string'}" for name in names)
    return spark.range(0, len(stretches), 1, max(len(stretches), 1)).mapInArrow(read, schema)
