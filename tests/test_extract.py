"""Pages go through the parsing step a few at a time and stay one row each."""

from __future__ import annotations

import pyarrow as pa

from pricetrail.operators import extract
from pricetrail.plans.profiles import page_cards
from pricetrail.sources.tables import read_table


def test_large_batches_are_parsed_a_few_pages_at_a_time():
    batch = pa.record_batch({"fetch_id": list(range(1000))})
    parts = list(extract.few_pages(iter([batch, batch.slice(0, 0)])))
    assert max(part.num_rows for part in parts) <= extract.PAGES_AT_ONCE < 1000
    assert pa.Table.from_batches(parts)["fetch_id"].to_pylist() == list(range(1000))


def test_a_page_and_its_cards_stay_one_row(spark, sf0001):
    pages = read_table(spark, sf0001, "page_fetches").dropDuplicates(["fetch_id"])
    found = page_cards(pages, ["vitrina", "ombu"])
    bodies = pages.where("source in ('vitrina', 'ombu') and role = 'listing' and html is not null")
    assert found.count() == bodies.count()
    assert extract.card_rows(found).where("card_idx is not null").count() > 5 * bodies.count()
