"""Archived pages equal the same pages as loose files, and other days' archives are never opened."""

from __future__ import annotations

import datetime as dt
import zipfile

from pricetrail.sources import read_saved_pages
from pricetrail.sources.archives import CrawlArchives, read_crawl_archives

COLUMNS = ("source", "store", "part_idx", "category_idx", "page_idx", "url", "role", "run_id", "attempt", "status", "error", "html")


def rows(df) -> list[tuple]:
    return sorted(tuple(row) for row in df.select(*COLUMNS).fillna("-", ["store", "error"]).fillna(-1, ["page_idx"]).collect())


def test_equal_to_loose_files(spark, tmp_path):
    """Made-up pages with accents and a file that is no page, in two archives."""
    pages = {f"page-{i}.html": f"<p>Ñandú {i}</p>" * (i % 9 + 1) for i in range(450)}
    (tmp_path / "loose").mkdir()
    (tmp_path / "packed" / "a").mkdir(parents=True)
    for number, name in enumerate(("crawl-2025-03-07.zip", "a/2025-03-08-late.zip")):
        with zipfile.ZipFile(tmp_path / "packed" / name, "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr("notes.txt", "no page")
            for i, (page, html) in enumerate(pages.items()):
                if i % 2 == number:
                    archive.writestr(f"folder/{page}", html)
                    (tmp_path / "loose" / page).write_text(html, encoding="utf-8")
    how = {"source": "vitrina", "run_id": "r", "url_prefix": "http://v.example/"}
    packed = str(tmp_path / "packed")
    loose = rows(read_saved_pages(spark, str(tmp_path / "loose"), **how))
    assert rows(read_crawl_archives(spark, packed, **how)) == loose and len(loose) == 450
    shared = spark.read.format("crawl_archives").options(path=packed, share_bytes="3000", **how).load()
    assert shared.rdd.getNumPartitions() > 4 and rows(shared) == loose
    assert shared.select("fetch_id").distinct().count() == 450

    # Broken, and of a day that nobody asks for.
    (tmp_path / "packed" / "2025-03-09.zip").write_bytes(b"no archive")
    one = read_crawl_archives(spark, packed, first_day=dt.date(2025, 3, 8), last_day=dt.date(2025, 3, 8), **how)
    assert one.count() == 225
    assert read_crawl_archives(spark, packed, first_day=dt.date(2026, 1, 1), **how).count() == 0
    assert CrawlArchives.name() == "crawl_archives"
