"""Saved HTML files read as a fetch log feed the same profile jobs."""

from __future__ import annotations

import os
import tempfile

from pricetrail.plans import profiles
from pricetrail.sources import read_saved_pages
from tests.tables import empty_tables
from tests.test_profiles import VITRINA_PAGE


def test_saved_pages_become_fetch_rows_and_observations(spark):
    pages_dir = tempfile.mkdtemp(prefix="saved-")
    with open(os.path.join(pages_dir, "page-1.html"), "w", encoding="utf-8") as fh:
        fh.write(VITRINA_PAGE)
    with open(os.path.join(pages_dir, "notes.txt"), "w", encoding="utf-8") as fh:
        fh.write("not a page")
    log = read_saved_pages(spark, pages_dir, "vitrina", "saved-run", store="Shop",
                           url_prefix="https://shop.example/")
    rows = log.collect()
    assert [(r.url, r.status, r.role) for r in rows] == [("https://shop.example/page-1.html", 200, "listing")]
    folder = tempfile.mkdtemp(prefix="saved-tables-")
    empty_tables(spark, folder, page_fetches=[r.asDict() for r in rows])
    obs = profiles.vitrina_observations(spark, folder).collect()
    assert sorted(r.product for r in obs) == ["Mesa", "Silla"]
