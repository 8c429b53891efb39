"""Proposed card elements against the cards that each source's own layout finds."""

from __future__ import annotations

import re
import zlib

from pyspark.sql import functions as F

from pricetrail.operators.htmltree import Document, Step
from pricetrail.plans import selectors
from pricetrail.plans.layouts import LAYOUTS
from pricetrail.sources.tables import read_table

LISTING = "role = 'listing' and status = 200 and html is not null"


def test_proposals_hold_one_card_each(spark, sf001):
    """At least 95% of the cards lie in one match, and as many of the matches hold one card."""
    proposals = {r.source: r for r in selectors.card_selector_proposal(spark, sf001).collect()}
    pages = read_table(spark, sf001, "page_fetches").where(LISTING).select("fetch_id", "source", "html").dropDuplicates(["fetch_id"])
    tally = {source: [0, 0, 0, 0] for source in proposals}
    for page in pages.collect():
        doc, layout = Document(page.html), LAYOUTS[page.source]
        scope = doc.path(doc.root, layout.container) if layout.container else doc.root
        cards = [] if scope is None else [card for card in doc.find_all(scope, layout.card) if re.search(r"\d[\d.,]*\s*$", doc.text(card))]
        assert page.source in proposals or not cards
        if page.source not in proposals:
            continue
        found = proposals[page.source]
        by = {"cls": found.value} if found.attribute == "class" else {"attrs": ((found.attribute, found.value),)}
        matches = doc.find_all(doc.root, Step(found.tag, **by))
        inside = [sum(match.start <= card.start and card.end <= match.end for match in matches) for card in cards]
        holds = [sum(match.start <= card.start and card.end <= match.end for card in cards) for match in matches]
        for k, n in enumerate((len(cards), inside.count(1), len(matches), holds.count(1))):
            tally[page.source][k] += n
    assert len(tally) >= 6
    for source, (cards, inside, matches, holding) in tally.items():
        assert matches == proposals[source].matches, source
        assert inside >= 0.95 * cards and holding >= 0.95 * matches, (source, tally[source])


def test_renamed_classes_change_only_the_value(spark, sf0001):
    def renamed(html: str) -> str:
        def other(found: re.Match) -> str:
            return 'class="' + " ".join(f"c{zlib.crc32(token.encode())}" for token in found[1].split()) + '"'
        return re.sub('class="([^"]*)"', other, html)

    pages = read_table(spark, sf0001, "page_fetches").where(LISTING).select("fetch_id", "source", "html")
    changed = pages.withColumn("html", F.udf(renamed)("html"))
    before, after = ({r.source: r for r in selectors.propose_cards(rows).collect()} for rows in (pages, changed))
    assert before.keys() == after.keys()
    for source, old in before.items():
        new = after[source]
        assert (new.tag, new.attribute, new.matches) == (old.tag, old.attribute, old.matches)
        assert old.attribute == "class" or new.value == old.value


def test_pages_without_products(spark):
    pages = spark.createDataFrame([(1, "a", "<p>text</p>"), (2, "a", ""), (3, "b", None)], "fetch_id long, source string, html string")
    assert selectors.propose_cards(pages).count() == 0
