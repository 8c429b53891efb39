"""Archived pages read back, and the ZIP directory against the standard library's reader."""

from __future__ import annotations

import hashlib
import zipfile

from pricetrail.llm import archives
from pricetrail.llm.storage import filesystem


def test_round_trip(spark, tmp_path):
    """Made up: shared, short, missing and long payloads, line breaks in a URL, missing and repeated ids."""
    shared, other = "é" * 600, "x" * 1000
    rows = [(1, "http://a/", shared), (5, "http://b/\r\nWARC-Type: x", shared), (3, None, shared), (2, "u", "short"), (4, "u", "short"), (6, "u", None),
            (7, "u", ""), (None, "n", other), (8, "u", other), (9, "u", "y" * 3_000_000), (10, "é ü", "\r\n\r\n" * 3), (11, "r", "r"), (11, "r", "r")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    packages = archives.write_packages(spark, pages, f"{tmp_path}/a")
    found = archives.read_packages(packages).collect()
    assert len(found) == len(rows)
    html = {row[0]: (row[2] or "").encode() for row in rows}
    refers = {1: 5, 3: 5, None: 8}
    for row in found:
        assert row.refers_to == refers.get(row.page_id)
        assert row.record_type == ("revisit" if row.page_id in refers else "response")
        assert (row.payload_bytes, row.payload_digest) == (len(html[row.page_id]), hashlib.sha1(html[row.page_id]).hexdigest())
        assert row.payload == (None if row.page_id in refers else html[row.page_id])
    for row in packages.collect():
        files, path = filesystem(row.package)
        with files.open_input_file(path) as file, zipfile.ZipFile(path) as archive:
            places = archives.members(file, file.size())
            assert {name: file.read_at(size, at) for name, (at, size) in places.items()} == {n: archive.read(n) for n in archive.namelist()}
    assert archives.read_packages(archives.write_packages(spark, pages.where("false"), f"{tmp_path}/b")).count() == 0


def test_wide_directory(tmp_path, monkeypatch):
    """Limits lowered for the test make the standard library write 64-bit directories for small files."""
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    with zipfile.ZipFile(tmp_path / "w.zip", "w") as archive:
        archive.writestr("a", "first member")
        archive.writestr("é", "second member", zipfile.ZIP_STORED)
        archive.writestr("packed", "c" * 99, zipfile.ZIP_DEFLATED)
    files, path = filesystem(str(tmp_path / "w.zip"))
    with files.open_input_file(path) as file:
        found = {name: file.read_at(size, at) for name, (at, size) in archives.members(file, file.size()).items()}
    assert found == {"a": b"first member", "é": b"second member"}
