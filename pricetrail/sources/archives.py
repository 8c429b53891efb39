"""Saved crawls in ZIP archives as a Spark source.

Fetchers that save pages to files soon have more files than a file system likes, so they pack them, one
archive or more for each day. The source lists archives by name and size, leaves out those of other days
unopened, and lets several tasks share a large one: each reads the archive's directory and its own pages.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

from pricetrail import schemas

DAY = re.compile(r"(\d{4}-\d{2}-\d{2})[^/]*$")
BATCH_PAGES = 200


@dataclass
class Share(InputPartition):
    """Every ``of``-th page of an archive, from ``first`` on."""

    archive: str
    first: int
    of: int


def _files(path: str) -> tuple[pafs.FileSystem, str]:
    return (pafs.LocalFileSystem(), path) if path.startswith("/") else pafs.FileSystem.from_uri(path)


class _Reader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = options

    def partitions(self) -> list[Share]:
        files, root = _files(self.options["path"])
        first, last = self.options.get("first_day", ""), self.options.get("last_day", "9999")
        shares = []
        for file in files.get_file_info(pafs.FileSelector(root, recursive=True)):
            day = DAY.search(file.path)
            if file.path.endswith(".zip") and (day is None or first <= day[1] <= last):
                parts = max(1, file.size // int(self.options.get("share_bytes", 1 << 26)))
                shares += [Share(file.path, part, parts) for part in range(parts)]
        # Without any archive, Spark still asks for one share.
        return shares or [Share("", 0, 1)]

    def read(self, partition: Share) -> Iterator[pa.RecordBatch]:
        if not partition.archive:
            return
        files, _ = _files(self.options["path"])
        with files.open_input_file(partition.archive) as stream, zipfile.ZipFile(stream) as archive:
            pages = [page for page in archive.infolist() if page.filename.endswith(".html")][partition.first :: partition.of]
            for start in range(0, len(pages), BATCH_PAGES):
                rows = [self._row(partition.archive, page, archive.read(page)) for page in pages[start : start + BATCH_PAGES]]
                yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schemas.PAGE_FETCHES))

    def _row(self, archive: str, page: zipfile.ZipInfo, body: bytes) -> dict:
        record = hashlib.blake2b(f"{archive}/{page.filename}".encode(), digest_size=8).digest()
        return {
            "fetch_id": int.from_bytes(record, signed=True), "source": self.options["source"], "store": self.options.get("store"),
            "part_idx": 0, "category_idx": 0, "url": self.options.get("url_prefix", "") + page.filename.rpartition("/")[2],
            "role": "listing", "run_id": self.options["run_id"], "attempt": 1, "status": 200, "html": body.decode(errors="replace"),
            "fetched_at": dt.datetime(*page.date_time, tzinfo=dt.timezone.utc),
        }


class CrawlArchives(DataSource):
    """Format ``crawl_archives``. Options are those of :func:`read_crawl_archives`, and ``share_bytes`` for each task."""

    @classmethod
    def name(cls) -> str:
        return "crawl_archives"

    def schema(self):
        return schemas.PAGE_FETCHES

    def reader(self, schema) -> _Reader:
        return _Reader(dict(self.options))


def read_crawl_archives(spark: SparkSession, path: str, source: str, run_id: str, store: str | None = None, url_prefix: str = "",
                        first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """One fetch-log row per ``.html`` page in the ZIP archives under ``path``, as ``read_saved_pages`` gives for loose files.

    An archive whose name holds a day as ``YYYY-MM-DD`` is only opened if the day lies between ``first_day``
    and ``last_day``. Times are those in the archive, taken as UTC. Empty pages have a row too.
    """
    spark.dataSource.register(CrawlArchives)
    options = {"path": path, "source": source, "run_id": run_id, "store": store, "url_prefix": url_prefix, "first_day": first_day, "last_day": last_day}
    return spark.read.format("crawl_archives").options(**{name: str(value) for name, value in options.items() if value is not None}).load()
