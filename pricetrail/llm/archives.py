"""Crawled pages in ZIP-packaged web archives: writing them, and reading single records in place.

A package is a ZIP file with three stored members: ``archive/data.warc.gz``, whose records are
compressed one by one, ``indexes/index.jsonl``, which says where each record lies, and
``datapackage.json``. The reader takes the directory from the end of the file, in its ZIP64
form too, finds the members' bytes, and reads ranges of records without unpacking anything.

Of pages with equal payloads, the one with the largest id holds the payload and the others
refer to it. A missing payload is empty, a missing URL is left out, control characters in a URL
are percent-encoded. A page without an id is archived and read back without one, and never
referred to. Repeated rows are repeated records. An empty table gives no records.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.llm.graph import staged
from pricetrail.llm.storage import filesystem, new_file
from pricetrail.session import new_work_dir

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: Smaller payloads are always stored.
MIN_SHARED = 1000
PACKAGE_BYTES = 1 << 30
BLOCK_BYTES = 1 << 24
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_name(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        headers.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        headers += [f"WARC-Refers-To: {_name(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    headers += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _compressed(record: bytes) -> bytes:
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def write_packages(spark: SparkSession, pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Archive rows of ``page_id``, ``url`` and ``html`` below ``folder``; returns the ``package`` paths."""
    payload = F.coalesce("html", F.lit(""))
    read = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("digest"))
    large = read.where(F.octet_length("html") >= MIN_SHARED).groupBy(F.col("digest").alias("shared"))
    shared = staged(spark, large.agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1 and holder is not null").drop("n"), f"{folder}/shared")
    refers = F.when(F.col("page_id").eqNullSafe(F.col("holder")), None).otherwise(F.col("holder")).alias("refers_to")
    rows = read.join(shared, F.col("digest") == F.col("shared"), "left").select("page_id", "url", "html", "digest", refers)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (row for batch in batches for part in range(0, len(batch), 64) for row in batch.slice(part, 64).to_pylist())
        row, number = next(records, None), 0
        while row:
            package = f"{folder}/packages/{TaskContext.get().partitionId():06}-{number:04}.wacz"
            with new_file(package) as stream, zipfile.ZipFile(stream, "w") as archive:
                index, offset = [], 0
                with archive.open(ARCHIVE, "w", force_zip64=True) as member:
                    while row and offset < PACKAGE_BYTES:
                        record = _compressed(_record(row["page_id"], row["url"], row["html"].encode(), row["digest"], row["refers_to"], date))
                        member.write(record)
                        index.append(json.dumps({"url": row["url"], "digest": row["digest"], "offset": offset, "length": len(record)}))
                        offset += len(record)
                        row = next(records, None)
                archive.writestr(INDEX, "\n".join(index))
                archive.writestr("datapackage.json", json.dumps({"profile": "data-package", "wacz_version": "1.1.1", "resources": [{"path": ARCHIVE}, {"path": INDEX}]}))
            yield pa.record_batch([[package]], ["package"])
            number += 1

    return staged(spark, rows.mapInArrow(write, "package string"), f"{folder}/written")


def members(file, size: int) -> dict[str, tuple[int, int]]:
    """Begin and length of the bytes of every stored member, from the directory at the end of a ZIP file."""
    start = max(0, size - (1 << 16) - 42)
    tail = file.read_at(size - start, start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory")
    length, begin = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (at,) = struct.unpack_from("<Q", tail, end - 12)
        length, begin = struct.unpack("<QQ", file.read_at(16, at + 40))
    directory, at, found = file.read_at(length, begin), 0, {}
    while directory[at : at + 4] == b"PK\x01\x02":
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, whole, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        (local,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        extra, place = directory[at + 46 + name_size : at + 46 + name_size + extra_size], 0
        while place + 4 <= len(extra):
            kind, part = struct.unpack_from("<HH", extra, place)
            if kind == 1:  # 64-bit values, only of those fields that are full above
                wide = iter(struct.unpack_from(f"<{part // 8}Q", extra, place + 4))
                whole, packed, local = (next(wide) if value == 0xFFFFFFFF else value for value in (whole, packed, local))
            place += 4 + part
        if method == 0:
            name_size_, extra_size_ = struct.unpack("<HH", file.read_at(4, local + 26))
            found[name] = (local + 30 + name_size_ + extra_size_, packed)
        at += 46 + name_size + extra_size + note_size
    return found


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of neighbouring records of each package."""
    for batch in batches:
        for package in batch["package"].to_pylist():
            files, path = filesystem(package)
            with files.open_input_file(path) as file:
                found = members(file, file.size())
                (start, _), (at, size) = found[ARCHIVE], found[INDEX]
                places = [(place["offset"], place["length"]) for place in map(json.loads, file.read_at(size, at).splitlines())]
            first, held = 0, 0
            for last, (_, length) in enumerate(places, 1):
                held += length
                if held >= BLOCK_BYTES or last == len(places):
                    lengths = [length for _, length in places[first:last]]
                    yield pa.record_batch([[package], [start + places[first][0]], pa.array([lengths], pa.list_(pa.int64()))], ["package", "begin", "lengths"])
                    first, held = last, 0


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    declared = int(re.search(rb"Content-Length: (\d+)", http)[1])
    stored = fields["WARC-Type"] == "response"
    digest = hashlib.sha1(payload).hexdigest() if stored else fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if stored and (len(payload) != declared or f"sha1:{digest}" != fields["WARC-Payload-Digest"]):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "payload_digest": digest, "payload_bytes": declared, "payload": payload if stored else None}


def read_packages(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of all packages, without payloads if they aren't wanted. A damaged record is an error."""
    spark = packages.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                       ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                files, path = filesystem(row["package"])
                with files.open_input_file(path) as file:
                    data = file.read_at(sum(row["lengths"]), row["begin"])
                at, found = 0, []
                for length in row["lengths"]:
                    record = _parsed(zlib.decompress(data[at : at + length], 31))
                    found.append(record if payloads else record | {"payload": None})
                    at += length
                    if len(found) == 500:
                        yield pa.RecordBatch.from_pylist(found, kinds)
                        found = []
                yield pa.RecordBatch.from_pylist(found, kinds)

    ranges = packages.repartition(tasks).mapInArrow(_locate, "package string, begin long, lengths array<long>")
    return ranges.repartition(tasks).mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, then read every record back."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    packages = write_packages(spark, pages, new_work_dir(spark, "archives"))
    return read_packages(packages, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
