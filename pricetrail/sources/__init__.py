"""Readers: the crawl tables under declared schemas, and saved HTML files as a fetch log."""

from pricetrail.sources.files import read_saved_pages
from pricetrail.sources.tables import read_table, scan_pages, source_catalog

__all__ = ["read_saved_pages", "read_table", "scan_pages", "source_catalog"]
