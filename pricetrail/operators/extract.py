"""Card and field extraction from page HTML, as one Arrow-batched pass per page.

This is the only step of the jobs that runs Python on the executors: HTML is
not XML and no built-in expression can follow nested tags. Each task parses
its own pages (no shuffle carries ``html``), and hands back narrow rows of raw
strings; all cleaning and number reading happens afterwards in native
expressions. A page with no cards yields one marker row (``card_idx`` NULL) so
that page-level gates and counts still see it.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetrail.operators.htmltree import BadMarkup, Document, Step, step


@dataclass(frozen=True)
class Field:
    """How to read one raw value from a card.

    kind ``text``: text of the node at ``path`` (first matches from the card);
    ``attr``: attribute ``attr`` of that node (the card itself for an empty path);
    ``has``: ``"true"``/``"false"`` for whether the node exists;
    ``texts``: texts of every ``item`` inside the node at ``path``.
    A missing node gives NULL; a present empty node gives ``''``.
    """

    kind: str
    path: tuple[Step, ...] = ()
    attr: str | None = None
    item: Step | None = None


def text(*path: Step) -> Field:
    return Field("text", tuple(path))


def attr(name: str, *path: Step) -> Field:
    return Field("attr", tuple(path), attr=name)


def has(*path: Step) -> Field:
    return Field("has", tuple(path))


def texts(item: Step, *path: Step) -> Field:
    return Field("texts", tuple(path), item=item)


@dataclass(frozen=True)
class CardLayout:
    """Where a source's cards are: every ``card`` inside the first ``container`` chain.

    With ``gate_container`` a page lacking the container is flagged
    (``has_container`` false); otherwise ``has_container`` is always true.
    """

    card: Step
    container: tuple[Step, ...] = ()
    fields: Mapping[str, Field] = field(default_factory=dict)
    gate_container: bool = False


PAGE_TITLE = step("h1", cls="page-title")


PARSE_TASKS = "spark.pricetrail.parseTasks"


def spread(pages: DataFrame) -> DataFrame:
    """Deal pages over as many tasks as ``spark.pricetrail.parseTasks`` says, or leave them as they are.

    Off by default: a large fetch log arrives in many file splits, and its HTML should not be
    shuffled. The setting helps where a few big row groups would keep all but a few cores idle.
    """
    tasks = int(pages.sparkSession.conf.get(PARSE_TASKS, "0"))
    return pages.repartition(tasks) if tasks else pages


#: Pages that are parsed before their rows are handed back, so that a worker never holds the cards of a whole batch.
PAGES_AT_ONCE = 64


def few_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same pages in smaller batches."""
    for batch in batches:
        for first in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(first, PAGES_AT_ONCE)


def _read_field(doc: Document, card, f: Field):
    node = doc.path(card, f.path) if f.path else card
    if f.kind == "text":
        return doc.text(node)
    if f.kind == "attr":
        return None if node is None else node.attrs.get(f.attr)
    if f.kind == "has":
        return "true" if node is not None else "false"
    if f.kind == "texts":
        return None if node is None else [doc.text(n) for n in doc.find_all(node, f.item)]
    raise ValueError(f"unknown field kind {f.kind}")


def parse_page(html: str, layout: CardLayout | None, with_heading: bool, with_text: bool):
    """Cards of one page: (has_container, heading, [(card_text, fields, lists), ...]).

    ``card_text`` keeps all white space as it stands in the page.
    """
    doc = Document(html, keep_space=with_text)
    heading = doc.text(doc.find(doc.root, PAGE_TITLE)) if with_heading else None
    if layout is None:
        return True, heading, []
    scope = doc.path(doc.root, layout.container) if layout.container else doc.root
    has_container = scope is not None if layout.gate_container else True
    cards = []
    if scope is not None:
        for card in doc.find_all(scope, layout.card):
            values = {}
            lists = {}
            for name, f in layout.fields.items():
                v = _read_field(doc, card, f)
                if f.kind == "texts":
                    lists[name] = v
                else:
                    values[name] = v
            cards.append((doc.text(card) if with_text else None, values, lists))
    return has_container, heading, cards


PAGE_FIELDS = [
    T.StructField("has_container", T.BooleanType()),
    T.StructField("heading", T.StringType()),
    T.StructField("cards", T.ArrayType(T.StructType([
        T.StructField("card_text", T.StringType()),
        T.StructField("fields", T.MapType(T.StringType(), T.StringType())),
        T.StructField("lists", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    ]))),
]


def extract_pages(pages: DataFrame, layouts: Mapping[str, CardLayout], keep: list[str],
                  with_heading: bool = False, with_text: bool = False, layout_col: str = "source",
                  once_per: str | None = None) -> DataFrame:
    """One row per page with a body, holding its ``cards`` in document order.

    Of a page that cannot be read, ``has_container`` is missing.

    ``pages`` needs ``html`` and ``layout_col`` (the key into ``layouts``,
    the source by default); ``keep`` names the page columns to carry along.
    Only these columns are shipped to the Python worker. With
    ``once_per`` (a record id in ``keep``), a record delivered several times
    into the same task is parsed and emitted once: copies collapse before any
    shuffle, at no extra cost.
    """
    layouts = dict(layouts)
    cols = list(dict.fromkeys(keep + [layout_col, "html"]))
    src = spread(pages.select(*cols))
    in_schema = src.schema
    out_schema = T.StructType([in_schema[c] for c in keep] + PAGE_FIELDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set = set()
        for batch in few_pages(batches):
            sources = batch.column(cols.index(layout_col)).to_pylist()
            htmls = batch.column(cols.index("html")).to_pylist()
            ids = batch.column(cols.index(once_per)).to_pylist() if once_per else None
            take, cont, heads, ends, ctexts, fvals, lvals = [], [], [], [0], [], [], []
            for row, (source, html) in enumerate(zip(sources, htmls)):
                if html is None:
                    continue
                if ids is not None:
                    if ids[row] in seen:
                        continue
                    seen.add(ids[row])
                try:
                    has_container, heading, cards = parse_page(html, layouts.get(source), with_heading, with_text)
                except BadMarkup:
                    has_container, heading, cards = None, None, []
                take.append(row)
                cont.append(has_container)
                heads.append(heading)
                for ctext, values, lists in cards:
                    ctexts.append(ctext)
                    fvals.append(list(values.items()))
                    lvals.append(list(lists.items()))
                ends.append(len(ctexts))
            indices = pa.array(take, pa.int64())
            arrays = [batch.column(cols.index(c)).take(indices) for c in keep]
            cards = pa.StructArray.from_arrays([
                pa.array(ctexts, pa.string()),
                pa.array(fvals, pa.map_(pa.string(), pa.string())),
                pa.array(lvals, pa.map_(pa.string(), pa.list_(pa.string()))),
            ], ["card_text", "fields", "lists"])
            arrays += [pa.array(cont, pa.bool_()), pa.array(heads, pa.string()),
                       pa.ListArray.from_arrays(pa.array(ends, pa.int32()), cards)]
            yield pa.RecordBatch.from_arrays(arrays, names=keep + [f.name for f in PAGE_FIELDS])

    return src.mapInArrow(run, out_schema)


def card_rows(pages: DataFrame) -> DataFrame:
    """One row per card of the pages from ``extract_pages`` (plus a marker row for a page without cards)."""
    keep = [c for c in pages.columns if c not in ("has_container", "heading", "cards")]
    return pages.select(*keep, F.posexplode_outer("cards").alias("card_idx", "_card"), "has_container", "heading").select(
        *keep, "card_idx", "has_container", "heading", "_card.card_text", "_card.fields", "_card.lists")


def extract_cards(pages: DataFrame, layouts: Mapping[str, CardLayout], keep: list[str],
                  with_heading: bool = False, with_text: bool = False, layout_col: str = "source") -> DataFrame:
    """One row per card of each page: ``card_rows`` of ``extract_pages``."""
    return card_rows(extract_pages(pages, layouts, keep, with_heading, with_text, layout_col))


def parse_pages(pages: DataFrame, keep: list[str], reader, out_fields: list[T.StructField]) -> DataFrame:
    """Generic page-level pass: ``reader(Document)`` returns rows (tuples) for one page.

    Each returned tuple fills ``out_fields``; the page's ``keep`` columns are
    repeated on each row. Pages with NULL or unreadable ``html`` are skipped.
    """
    cols = list(dict.fromkeys(keep + ["html"]))
    src = spread(pages.select(*cols))
    out_schema = T.StructType([src.schema[c] for c in keep] + out_fields)
    arrow_types = [_to_arrow(f.dataType) for f in out_fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_pages(batches):
            htmls = batch.column(cols.index("html")).to_pylist()
            take = []
            columns: list[list] = [[] for _ in out_fields]
            for row, html in enumerate(htmls):
                if html is None:
                    continue
                try:
                    rows = reader(Document(html))
                except BadMarkup:
                    continue
                for out in rows:
                    take.append(row)
                    for j, v in enumerate(out):
                        columns[j].append(v)
            indices = pa.array(take, pa.int64())
            arrays = [batch.column(cols.index(c)).take(indices) for c in keep]
            arrays += [pa.array(v, t) for v, t in zip(columns, arrow_types)]
            yield pa.RecordBatch.from_arrays(arrays, names=keep + [f.name for f in out_fields])

    return src.mapInArrow(run, out_schema)


def _to_arrow(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.ArrayType):
        return pa.list_(_to_arrow(dt.elementType))
    raise TypeError(f"unsupported type {dt}")
