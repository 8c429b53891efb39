"""Propose the element that holds a product card, from a source's pages alone.

Shops change their markup, and then the selectors that find their cards break. What stays is what a card
is: a piece of the page with one link, a name and an amount, repeated for every product. Each page counts,
for every tag with an attribute value, how many elements it has and how many of them are such pieces.
Adding that up over all pages of a source shows the element that holds one product each time.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetrail.operators.extract import parse_pages
from pricetrail.operators.htmltree import Document
from pricetrail.sources.tables import read_table

SELECTOR = ("tag", "attribute", "value")
#: A whole text that is an amount, with or without a currency.
AMOUNT = re.compile(r"\s*[A-Za-z$€£]{0,4}[\s$]*\d[\d.,]*\s*[A-Za-z$€£]{0,4}\s*")
NAME = re.compile(r"[^\W\d_]{3}")
_MANY = object()


def _selectors(element) -> set[tuple[str, str, str]]:
    named = {(element.tag, "class", token) for token in element.classes}
    return named | {(element.tag, name, value) for name, value in element.attrs.items() if value and name not in ("class", "href", "src", "srcset")}


def count_selectors(page: Document) -> list[tuple]:
    """``SELECTOR``, ``matches``, ``cards`` and ``size`` (nodes inside the cards) of one page.

    A match inside another one of the same selector is no card.
    """
    matches, cards, sizes = Counter(), Counter(), Counter()
    elements = [node for node in page.nodes if not isinstance(node, str)]
    # What lies inside each element, gathered from the last one back: its link, a name, an amount.
    held: dict[int, list] = {}
    open_, found = [], {}
    for element in elements:
        while open_ and open_[-1].end <= element.start:
            open_.pop()
        found[element.start] = ([outer.start for outer in open_[-1:]], _selectors(element))
        held[element.start] = [element.attrs.get("href") if element.tag == "a" else None, False, False]
        open_.append(element)
    owners = {}
    for element in elements:
        owners.update(dict.fromkeys((i for i in range(element.start + 1, element.end) if isinstance(page.nodes[i], str)), element.start))
    for at, owner in owners.items():
        text = page.nodes[at]
        if AMOUNT.fullmatch(text):
            held[owner][2] = True
        elif NAME.search(text):
            held[owner][1] = True
    for element in reversed(elements):
        link, name, amount = held[element.start]
        for outer in found[element.start][0]:
            above = held[outer]
            above[0] = link if above[0] is None else above[0] if link in (None, above[0]) else _MANY
            above[1] |= name
            above[2] |= amount
    around: dict[int, set] = {-1: set()}
    for element in elements:
        (outer, own), (link, name, amount) = found[element.start], held[element.start]
        outside = around[outer[0]] if outer else around[-1]
        around[element.start] = outside | own
        matches.update(own)
        if link is not None and link is not _MANY and name and amount:
            cards.update(own - outside)
            sizes.update(dict.fromkeys(own - outside, element.end - element.start))
    return [(*selector, n, cards[selector], sizes[selector]) for selector, n in matches.items()]


def propose_cards(pages: DataFrame, least_share: float = 0.9) -> DataFrame:
    """The proposed card element of each ``source`` of ``fetch_id``, ``source`` and ``html``, and its ``matches``.

    At least ``least_share`` of an element's matches must be cards. Of those, the one with most cards
    counts, and of equal ones that with the largest, so that nothing of a card lies outside. Names of
    classes only decide between those of one element. Repeated records count once.
    """
    counts = [T.StructField(name, T.LongType()) for name in ("matches", "cards", "size")]
    found = parse_pages(pages, ["fetch_id", "source"], count_selectors, [*(T.StructField(name, T.StringType()) for name in SELECTOR), *counts])
    sums = found.dropDuplicates(["fetch_id", *SELECTOR]).groupBy("source", *SELECTOR).agg(*(F.sum(field.name).alias(field.name) for field in counts))
    best = Window.partitionBy("source").orderBy(F.desc("cards"), F.desc("size"), "matches", F.col("attribute") != "class", *SELECTOR)
    likely = sums.where((F.col("cards") > 0) & (F.col("cards") >= least_share * F.col("matches")))
    return likely.withColumn("place", F.row_number().over(best)).where("place = 1").select("source", *SELECTOR, "matches")


def card_selector_proposal(spark: SparkSession, root: str) -> DataFrame:
    """Proposed card elements of all sources in the fetch log."""
    pages = read_table(spark, root, "page_fetches").where("role = 'listing' and status = 200 and html is not null")
    return propose_cards(pages)
