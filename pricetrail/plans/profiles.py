"""Store profiles over fetched HTML pages.

A profile is data: which pages count (page gates), where the cards and raw
fields are (a :class:`~pricetrail.operators.extract.CardLayout`), how raw
strings become the observation columns, which cards are set aside and in
what order "first" is decided. :func:`run_profiles` applies any set of
profiles in one pass over the fetch log: page gates on metadata, one HTML
extraction for every source, then one projection that picks each column's
rule by ``source`` (no per-source branches, so the HTML is parsed once).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail import functions as fx
from pricetrail.functions.currency import PESO_FIRST_ALIASES
from pricetrail.functions.text import LF_CL_THEN_LF, LF_ONLY
from pricetrail.operators import outcomes as oc
from pricetrail.operators.extract import card_rows, extract_pages
from pricetrail.plans.history import apply_store_names, store_style_lookup
from pricetrail.plans.layouts import LAYOUTS
from pricetrail.plans.observations import ProfileResult, finish, observation_columns
from pricetrail.session import new_work_dir
from pricetrail.sources.tables import read_table

TACURU_HOST = "https://tacuru-tecno.example/"
TALA_HOST = "https://tala-viajes.example/"
OMBU_HOST = "https://ombu-construye.example"
SENTINEL_LIST_PRICE = 1000000.0


def f(name: str) -> Column:
    """A raw string field of the card (NULL when its node is missing)."""
    return F.col("fields").getItem(name)


def flag(name: str) -> Column:
    return F.coalesce(f(name) == "true", F.lit(False))


def lst(name: str) -> Column:
    return F.col("lists").getItem(name)


@dataclass(frozen=True)
class Shape:
    store: Column
    product: Column
    price: Column
    pnd: Column
    currency: Column
    url: Column
    reason: Column
    raw: Column


@dataclass(frozen=True)
class HtmlProfile:
    """How one source's pages become observations.

    ``gate``: ``none`` (every fetched body counts), ``truncate`` (stop a
    category at its first failed page, ordered by ``page_order``) or ``skip``
    (drop failed pages and pages without the product container, then go on).
    ``order`` gives four order components (card position last), then the
    page URL breaks ties;
    ``url_in_key`` adds the link to the dedup key; ``styled_store`` maps the
    store read from a logo style to an agency name after dedup. With gate
    ``none`` only records that carry a body compete for a URL's outcome.
    ``route`` lists (URL substring, layout) rules: the first rule whose
    substring occurs in a page's URL picks that page's card layout.
    """

    source: str
    shape: Callable[[], Shape]
    order: Callable[[], list[Column]]
    gate: str = "none"
    page_order: str = "page_idx"
    url_in_key: bool = False
    styled_store: bool = False
    route: tuple[tuple[str, str], ...] = ()


def _vitrina() -> Shape:
    price = fx.parse_comma_decimal(f("amount"))
    has_discount = flag("has_discount")
    pnd = F.when(has_discount, fx.parse_comma_decimal(f("old_amount"))).otherwise(price)
    reason = (
        F.when(~flag("has_sale"), "no_sale_node")
        .when(price.isNull(), "bad_price")
        .when(has_discount & pnd.isNull(), "bad_list_price")
    )
    raw = F.when(reason == "bad_list_price", f("old_amount")).otherwise(f("amount"))
    return Shape(F.col("store"), f("name"), price, pnd, fx.currency_by_alias(f("currency")), f("href"), reason, raw)


def _tornasol() -> Shape:
    amount = f("amount")
    price = fx.num(fx.remove_all(amount, [",", "$"]))
    reason = F.when(amount.isNotNull() & price.isNull(), "bad_price")
    return Shape(F.col("store"), fx.clean_name(f("name"), LF_ONLY), price, price, f("currency"), f("href"),
                 reason, amount)


def _tacuru() -> Shape:
    before = flag("has_before")
    price_txt = F.when(before, f("price_cont")).otherwise(f("price_any"))
    list_txt = F.when(before, f("before")).otherwise(f("price_any"))
    no_price = ~before & f("price_any").isNull()
    price = F.when(no_price, F.lit(0.0)).otherwise(fx.parse_plain(price_txt))
    pnd = F.when(no_price, F.lit(0.0)).otherwise(fx.parse_plain(list_txt))
    currency = F.when(no_price, F.lit("")).otherwise(fx.currency_by_alias(f("currency"), PESO_FIRST_ALIASES))
    reason = F.when(no_price, F.lit(None)).when(price.isNull(), "bad_price").when(pnd.isNull(), "bad_list_price")
    raw = F.when(reason == "bad_list_price", list_txt).otherwise(price_txt)
    return Shape(F.col("store"), fx.default_missing_name(f("name")), price, pnd, currency,
                 fx.absolute_url(TACURU_HOST, f("href")), reason, raw)


def _tala() -> Shape:
    t = f("price_text")
    price = fx.parse_plain(fx.remove_all(t, ["USD", "$"]))
    currency = F.when(F.coalesce(t.contains("USD"), F.lit(False)), "U$S").otherwise("$")
    reason = F.when(t.isNull(), "no_price").when(price.isNull(), "bad_price")
    return Shape(f("style"), f("name"), price, price, currency, fx.absolute_url(TALA_HOST, f("href")), reason, t)


def _quillay() -> Shape:
    spans = lst("spans")
    s0, s1 = F.get(spans, 0), F.get(spans, 1)
    price = fx.num(fx.remove_all(s1, ["$", "."]))
    c = fx.remove_all(s0, ["$", ".", "\r", "\n", " "])
    pnd = F.when(c == "", price).otherwise(fx.num(c))
    currency = fx.currency_by_marker(s1, "$", "$", "U$S")
    reason = (
        F.when(F.coalesce(F.size(spans), F.lit(0)) < 2, "too_few_spans")
        .when(price.isNull(), "bad_price")
        .when(pnd.isNull(), "bad_list_price")
    )
    raw = F.concat_ws(" | ", spans)
    return Shape(F.col("store"), fx.clean_name(f("name"), LF_CL_THEN_LF), price, pnd, currency, f("href"),
                 reason, raw)


def _ombu() -> Shape:
    text = F.when(flag("has_main"), f("main")).when(flag("has_main_ab"), f("main_ab"))
    price, currency = fx.currency_gated_price(text)
    sub = F.coalesce(lst("sub"), lst("sub_ab"))
    list_txt = F.get(sub, 2)
    pnd = F.when(sub.isNull(), price).otherwise(fx.num(fx.remove_all(list_txt, [".", "$", "USD"])))
    reason = F.when(price.isNull(), "bad_price").when(pnd.isNull(), "bad_list_price")
    raw = F.when(reason == "bad_list_price", list_txt).otherwise(text)
    return Shape(F.col("store"), f("name"), price, pnd, currency, fx.absolute_url(OMBU_HOST, f("href")), reason, raw)


def _digits_amount(c: Column) -> Column:
    return fx.parse_digits_only(fx.remove_all(c, ["U$S", "$"]))


def _yerbal() -> Shape:
    special = flag("has_special")
    price_txt = F.when(special, f("special")).otherwise(f("final"))
    list_txt = F.when(special, f("old")).otherwise(f("final"))
    price = _digits_amount(price_txt)
    raw_list = _digits_amount(list_txt)
    pnd = F.when(raw_list == SENTINEL_LIST_PRICE, price).otherwise(raw_list)
    currency = F.when(F.coalesce(price_txt.contains("U$S"), F.lit(False)), "U$S").otherwise("$")
    reason = F.when(price.isNull(), "bad_price").when(pnd.isNull(), "bad_list_price")
    raw = F.when(reason == "bad_list_price", list_txt).otherwise(price_txt)
    return Shape(F.col("store"), fx.clean_name(f("name"), LF_ONLY), price, pnd, currency, f("href"), reason, raw)


# ---- profiles of shops outside the catalogue ---------------------------------------------------

def page_host() -> Column:
    """Scheme and host of the page URL, for links the markup gives relative to it."""
    return F.regexp_extract(F.col("url"), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", 0)


def _has(c: Column, marker: str) -> Column:
    return F.coalesce(c.contains(marker), F.lit(False))


def _standard_reason(price_txt: Column, price: Column, pnd: Column) -> Column:
    return F.when(price_txt.isNull(), "no_price").when(price.isNull(), "bad_price") \
        .when(pnd.isNull(), "bad_list_price")


def _product_grid() -> Shape:
    def amount(c: Column) -> Column:
        return fx.parse_dot_thousands(fx.remove_all(c, ["UYU"]))
    price = amount(f("final"))
    pnd = F.when(flag("has_old"), amount(f("old"))).otherwise(price)
    currency = F.when(_has(f("final"), "UYU"), "$").otherwise("U$S")
    return Shape(F.col("store"), fx.clean_name(f("name")), price, pnd, currency, f("href"),
                 _standard_reason(f("final"), price, pnd), f("final"))


# The sale label of the telecom heading, with the exact white space that follows it.
TELECOM_SALE_LABEL = "A solo\n\t\n\t\t\t\t\t\t"


def _telecom_catalogue() -> Shape:
    on_sale = _has(f("heading"), "A solo")
    head = fx.tokens(fx.remove_all(f("heading"), [TELECOM_SALE_LABEL, "\n"]))
    para = fx.tokens(f("ptcptf"))
    price = F.when(on_sale, fx.parse_dot_thousands(F.get(head, 1))).otherwise(
        fx.parse_dot_thousands(F.get(para, 5)))
    currency = F.when(on_sale, F.get(head, 0)).otherwise(F.get(para, 1))
    raw = F.when(on_sale, f("heading")).otherwise(f("ptcptf"))
    return Shape(F.col("store"), f("name"), price, price, currency, f("href"),
                 F.when(price.isNull(), "bad_price"), raw)


def _best_old(price_field: str, old_field: str, host_link: bool, sep: str = "") -> Shape:
    def amount(c: Column) -> Column:
        return fx.parse_dot_thousands(fx.remove_all(c, ["$"]))
    price = amount(f(price_field))
    pnd = F.when(f(old_field).isNotNull(), amount(f(old_field))).otherwise(price)
    currency = F.when(_has(f(price_field), "$"), "$").otherwise("U$S")
    url = F.concat(page_host(), F.lit(sep), f("href")) if host_link else f("href")
    return Shape(F.col("store"), f("name"), price, pnd, currency, url,
                 _standard_reason(f(price_field), price, pnd), f(price_field))


def _rendered_list() -> Shape:
    return _best_old("price", "old", host_link=False)


def _item_box() -> Shape:
    return _best_old("price", "old", host_link=True)


def _column_grid() -> Shape:
    def amount(c: Column) -> Column:
        return fx.parse_comma_decimal(fx.remove_all(c, ["\n", "$", "US"]))
    has_old = flag("has_old")
    price_txt = F.when(has_old, f("new")).otherwise(f("price"))
    list_txt = F.when(has_old, f("old")).otherwise(f("price"))
    price, pnd = amount(price_txt), amount(list_txt)
    currency = F.when(_has(price_txt, "$"), "$").otherwise("U$S")
    return Shape(F.col("store"), f("name"), price, pnd, currency, f("href"),
                 _standard_reason(price_txt, price, pnd), price_txt)


def _collection_grid() -> Shape:
    t = f("price_text")
    sale = fx.tokens(fx.remove_all(fx.replace_all(
        t, [("Precio habitual", ""), ("Precio de oferta", " "), ("\n", " "), (".", ""), (",", ".")]), ["De"]))
    sale_price_tok, sale_list_tok = F.get(sale, 1), F.get(sale, 0)
    plain = fx.replace_all(t, [("De", ""), (".", ""), (",", "."), ("\n", " "), (" ", "")])
    plain_tok = F.get(fx.tokens(fx.replace_all(plain, [("$", " "), ("U$S", " ")])), 0)

    def number(c: Column) -> Column:
        return fx.num(fx.remove_all(c, ["$", "U$S"]))
    on_sale = flag("on_sale")
    price = F.when(on_sale, number(sale_price_tok)).otherwise(fx.num(plain_tok))
    pnd = F.when(on_sale, number(sale_list_tok)).otherwise(price)
    currency = F.when(on_sale, F.when(_has(sale_price_tok, "$"), "$").otherwise("U$S")) \
        .otherwise(F.when(_has(plain, "$"), "$").otherwise("U$S"))
    return Shape(F.col("store"), fx.concat_vendor(f("title"), f("vendor")), price, pnd, currency,
                 F.lit(None).cast("string"), _standard_reason(t, price, pnd), t)


# Tab runs removed from the product-loop names, in this order.
PRODUCT_LOOP_NAME_REMOVALS = ("\n\t\t\t", "\t\t")


def _product_loop() -> Shape:
    def amount(c: Column) -> Column:
        return fx.parse_dot_thousands(fx.remove_all(c, ["USD", "$"]))
    has_del = flag("has_del")
    price_txt = F.when(has_del, f("ins")).otherwise(f("amount"))
    list_txt = F.when(has_del, f("del")).otherwise(f("amount"))
    price, pnd = amount(price_txt), amount(list_txt)
    currency = F.when(_has(price_txt, "USD"), "U$S").otherwise("$")
    return Shape(F.col("store"), fx.clean_name(f("name"), PRODUCT_LOOP_NAME_REMOVALS), price, pnd, currency,
                 f("href"), _standard_reason(price_txt, price, pnd), price_txt)


def _final_price_list() -> Shape:
    def amount(c: Column) -> Column:
        return fx.parse_comma_decimal(fx.remove_all(c, ["U$S", "$"]))
    price, pnd = amount(f("price")), amount(f("list"))
    currency = F.when(_has(f("price"), "U$S"), "U$S").otherwise("$")
    return Shape(F.col("store"), fx.clean_name(f("name"), LF_ONLY), price, pnd, currency, f("href"),
                 _standard_reason(f("price"), price, pnd), f("price"))


def _device_catalogue() -> Shape:
    price = fx.parse_dot_thousands(fx.remove_all(f("price"), ["$"]))
    currency = F.when(_has(f("price"), "$"), "$").otherwise("U$S")
    url = F.concat(page_host(), F.lit("/"), f("href"))
    return Shape(F.col("store"), f("name"), price, price, currency, url,
                 _standard_reason(f("price"), price, price), f("price"))


# Currency rewrites of the link-less article profile: dollars first, then pesos.
DOLLAR_FIRST_ALIASES = (("USD", "U$S"), ("$U", "$"))


def _article_no_link() -> Shape:
    base = _tacuru()
    before = flag("has_before")
    no_price = ~before & f("price_any").isNull()
    currency = F.when(no_price, F.lit("")).otherwise(fx.currency_by_alias(f("currency"), DOLLAR_FIRST_ALIASES))
    return Shape(base.store, base.product, base.price, base.pnd, currency, F.lit(None).cast("string"),
                 base.reason, base.raw)


def _routed_list() -> Shape:
    price_txt = F.when(flag("has_old"), f("final")).otherwise(f("price"))
    price = fx.parse_digits_only(fx.remove_all(price_txt, ["$", "USD"]))
    currency = F.when(_has(price_txt, "$"), "$").otherwise("U$S")
    return Shape(F.col("store"), fx.clean_name(f("name"), ("\r\n", " ")), price, price, currency, f("href"),
                 _standard_reason(price_txt, price, price), price_txt)


# Peso marker of the special-price grid: "$U" followed by a no-break space.
PESO_NBSP = "$U\u00a0"


def _special_price_grid() -> Shape:
    def amount(c: Column) -> Column:
        return fx.parse_dot_thousands(fx.remove_all(c, [PESO_NBSP]))
    has_old = flag("has_old")
    price_txt = F.when(has_old, f("special")).otherwise(f("price"))
    list_txt = F.when(has_old, f("old")).otherwise(f("price"))
    price, pnd = amount(price_txt), amount(list_txt)
    currency = F.when(_has(price_txt, "$U"), "$").otherwise("U$S")
    return Shape(F.col("store"), f("name"), price, pnd, currency, f("href"),
                 _standard_reason(price_txt, price, pnd), price_txt)


def _order(*names: str | None) -> Callable[[], list[Column]]:
    """Four order components, the card position last; ``None`` pads the front."""
    def build() -> list[Column]:
        return [F.col(n) if n else F.lit(None).cast("int") for n in names]
    return build


PROFILES: dict[str, HtmlProfile] = {
    "vitrina": HtmlProfile("vitrina", _vitrina, _order(None, "category_idx", "page_idx", "card_idx")),
    "tornasol": HtmlProfile("tornasol", _tornasol, _order("part_idx", "category_idx", "page_idx", "card_idx")),
    "tacuru": HtmlProfile("tacuru", _tacuru, _order(None, "category_idx", "page_idx", "card_idx"), gate="truncate"),
    "tala": HtmlProfile("tala", _tala, _order(None, "part_idx", "page_idx", "card_idx"), url_in_key=True,
                        styled_store=True),
    "quillay": HtmlProfile("quillay", _quillay, _order(None, "category_idx", "page_idx", "card_idx"), gate="truncate"),
    "ombu": HtmlProfile("ombu", _ombu, _order("menu_idx", "category_idx", "page_no", "card_idx"), gate="truncate",
                        page_order="page_no"),
    "yerbal": HtmlProfile("yerbal", _yerbal, _order(None, "category_idx", "page_idx", "card_idx"), gate="skip"),
    "product_grid": HtmlProfile("product_grid", _product_grid, _order(None, "category_idx", "page_idx", "card_idx"),
                                gate="skip"),
    "telecom_catalogue": HtmlProfile("telecom_catalogue", _telecom_catalogue,
                                     _order("part_idx", "category_idx", "page_idx", "card_idx")),
    "rendered_list": HtmlProfile("rendered_list", _rendered_list, _order(None, "category_idx", "page_idx", "card_idx")),
    "item_box": HtmlProfile("item_box", _item_box, _order(None, "category_idx", "page_idx", "card_idx")),
    "column_grid": HtmlProfile("column_grid", _column_grid, _order(None, "category_idx", "page_idx", "card_idx"),
                               gate="truncate"),
    "collection_grid": HtmlProfile("collection_grid", _collection_grid,
                                   _order(None, "category_idx", "page_idx", "card_idx"), gate="truncate"),
    "product_loop": HtmlProfile("product_loop", _product_loop, _order(None, "category_idx", "page_idx", "card_idx"),
                                gate="truncate"),
    "final_price_list": HtmlProfile("final_price_list", _final_price_list,
                                    _order(None, "category_idx", "page_idx", "card_idx"), gate="truncate"),
    "device_catalogue": HtmlProfile("device_catalogue", _device_catalogue,
                                    _order(None, "category_idx", "page_idx", "card_idx")),
    "article_no_link": HtmlProfile("article_no_link", _article_no_link,
                                   _order(None, "category_idx", "page_idx", "card_idx"), gate="truncate"),
    "routed_list": HtmlProfile("routed_list", _routed_list, _order(None, "category_idx", "page_idx", "card_idx"),
                               gate="truncate", route=(("ver-todo", "routed_list_all"), ("sale", "routed_list_all"))),
    "special_price_grid": HtmlProfile("special_price_grid", _special_price_grid,
                                      _order(None, "category_idx", "page_idx", "card_idx"), gate="truncate"),
}


def _by_source(profiles: Sequence[HtmlProfile], pick: Callable[[HtmlProfile], Column]) -> Column:
    out = None
    for p in profiles:
        cond = F.col("source") == p.source
        out = F.when(cond, pick(p)) if out is None else out.when(cond, pick(p))
    return out


def layout_key(profiles: Sequence[HtmlProfile]) -> Column:
    """Each page's card layout: the first URL rule of its profile that matches, else its source."""
    out = F.col("source")
    for p in profiles:
        for sub, key in reversed(p.route):
            out = F.when((F.col("source") == p.source) & F.col("url").contains(sub), key).otherwise(out)
    return out


def listing_outcomes(pages: DataFrame, sources: Sequence[str]) -> DataFrame:
    """One outcome row per (run, URL) among the listing pages of ``sources``."""
    listing = oc.meta(pages).where(F.col("source").isin(*sources) & (F.col("role") == "listing"))
    return oc.outcomes(listing)


def failed_seed_runs(pages: DataFrame) -> DataFrame:
    """Runs whose seed (menu) page outcome is not a 200 or raised: such a crawl stops as a whole."""
    seeds = oc.outcomes(oc.meta(pages).where(F.col("role") == "seed"))
    return seeds.where(oc.failed()).select("run_id").distinct()


def gate_pages(outs: DataFrame, profiles: Sequence[HtmlProfile]) -> DataFrame:
    """Mark each outcome with the page gate that removes it (``gate`` NULL when kept).

    ``after_failure`` is decided on metadata; ``no_container`` needs the HTML
    and is applied after extraction.
    """
    truncating = [p for p in profiles if p.gate == "truncate"]
    out = outs.withColumn("_order", _by_source(list(profiles), lambda p: F.col(p.page_order)).cast("int")) \
        if profiles else outs.withColumn("_order", F.lit(None).cast("int"))
    if truncating:
        fails = oc.first_failure(out.where(F.col("source").isin(*[p.source for p in truncating])),
                                 oc.CATEGORY_SCOPE, "_order")
        out = oc.null_safe_join(out, fails, oc.CATEGORY_SCOPE, "left")
    else:
        out = out.withColumn("_first_fail", F.lit(None).cast("int"))
    truncate = F.col("source").isin(*[p.source for p in truncating]) if truncating else F.lit(False)
    skip = F.col("source").isin(*[p.source for p in profiles if p.gate == "skip"]) \
        if any(p.gate == "skip" for p in profiles) else F.lit(False)
    # A failed page never counts; once a scope has failed, only pages placed
    # before its first failure count (a page with no position is not).
    before_failure = F.coalesce(F.col("_order") < F.col("_first_fail"), F.lit(False))
    gate = (
        F.when((truncate | skip) & F.col("error").isNotNull(), "raised")
        .when((truncate | skip) & oc.failed(), "status")
        .when(truncate & F.col("_first_fail").isNotNull() & ~before_failure, "after_failure")
    )
    return out.withColumn("gate", gate).drop("_order", "_first_fail")


@dataclass
class RunParts:
    """What one pass over the fetch log produced."""

    shaped: DataFrame
    page_rejects: DataFrame
    profiles: list[HtmlProfile]


def _shape_one(rows: DataFrame, p: HtmlProfile) -> DataFrame:
    """One profile's rules applied to its own card rows."""
    sh = p.shape()
    order = p.order()
    return rows.where(F.col("source") == p.source).select(
        "run_id", "source", "fetch_id", "card_idx", F.col("url").alias("page_url"),
        *[order[i].cast("int").alias(f"_o{i}") for i in range(4)],
        *observation_columns(sh.store, sh.product, sh.price, sh.pnd, sh.currency, sh.url, F.col("fetched_at")),
        (sh.url if p.url_in_key else F.lit(None)).cast("string").alias("_url_key"),
        sh.reason.cast("string").alias("reject_reason"), sh.raw.cast("string").alias("reject_raw"),
    )


def page_cards(pages: DataFrame, sources: Sequence[str]) -> DataFrame:
    """The listing pages of ``sources`` with their ``cards`` as they stand in the markup, one row per page.

    A record delivered twice into one task is parsed once; copies from other tasks remain.
    """
    keep = ["fetch_id", "source", "store", "part_idx", "category_idx", "menu_idx", "page_idx", "page_no", "url",
            "run_id", "attempt", "fetched_at"]
    profiles = [PROFILES[s] for s in sources]
    bodies = pages.where(F.col("source").isin(*sources) & (F.col("role") == "listing") & F.col("html").isNotNull())
    layouts = {p.source: LAYOUTS[p.source] for p in profiles} | {key: LAYOUTS[key] for p in profiles for _, key in p.route}
    return extract_pages(bodies.withColumn("_layout", layout_key(profiles)), layouts, keep=keep, once_per="fetch_id", layout_col="_layout")


def shaped_cards(pages: DataFrame, styles: DataFrame | None, sources: Sequence[str],
                 stage: str | None = None, cards: DataFrame | None = None) -> RunParts:
    """Gate, extract and shape the listing pages of ``sources`` into card rows.

    A page and its cards stay one row until everything that sorts them is done.
    Profiles without page gates pick each URL's outcome among the extracted
    pages themselves; gated profiles semi-join them to the
    outcomes their gates keep, computed on metadata alone. With a ``stage``
    folder, the extracted pages are written there partitioned by source and
    each profile reads back only its own partition: the HTML is parsed once
    and no cross-source expression is generated. With ``cards``, taken from the
    pages earlier by ``page_cards``, nothing is parsed and ``pages`` needs no HTML.
    """
    profiles = [PROFILES[s] for s in sources if s in PROFILES]
    names = [p.source for p in profiles]
    ungated = [p.source for p in profiles if p.gate == "none"]
    gated_names = [p.source for p in profiles if p.gate != "none"]

    def cards_of(group: list[str]) -> DataFrame:
        # Each branch parses only its own sources' pages, so no page is parsed twice.
        return page_cards(pages, group) if cards is None else cards.where(F.col("source").isin(*group))

    parts = []
    page_rejects = None
    if ungated:
        # The outcome page of a URL among the pages that carry a body; copies from other tasks collapse.
        parts.append(oc.outcomes(cards_of(ungated)))
    if gated_names:
        gated_profiles = [p for p in profiles if p.gate != "none"]
        gated = gate_pages(listing_outcomes(pages, gated_names), gated_profiles)
        kept = gated.where(F.col("gate").isNull()).select("fetch_id")
        parts.append(oc.outcomes(cards_of(gated_names).join(kept, "fetch_id", "left_semi"), ["fetch_id"]))
        page_rejects = gated.where(F.col("gate").isNotNull()).select(
            "run_id", "source", "url", F.lit(None).cast("int").alias("card_idx"), F.col("gate").alias("reason"),
            F.col("status").cast("string").alias("raw"))
    joined = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    if stage is not None:
        joined.write.mode("overwrite").partitionBy("source").parquet(stage)
        # Without any card nothing is written that a schema could be read from.
        joined = pages.sparkSession.read.schema(joined.schema).parquet(stage)
    no_container = joined.where(~F.coalesce("has_container", F.lit(False))).select(
        "run_id", "source", "url", F.lit(None).cast("int").alias("card_idx"),
        F.when(F.col("has_container").isNull(), "bad_markup").otherwise("no_container").alias("reason"), F.lit(None).cast("string").alias("raw"))
    page_rejects = no_container if page_rejects is None else page_rejects.unionByName(no_container)
    real = card_rows(joined.where("has_container")).where("card_idx is not null")
    shaped = None
    for p in profiles:
        one = _shape_one(real, p)
        shaped = one if shaped is None else shaped.unionByName(one)
    return RunParts(shaped, page_rejects, profiles)


def finish_profiles(parts: RunParts, styles: DataFrame | None) -> ProfileResult:
    """Deduplicate first-wins per run and set rejected cards and pages aside."""
    order = [F.col(f"_o{i}").asc_nulls_first() for i in range(4)] + [F.col("page_url"), F.col("card_idx")]
    res = finish(parts.shaped, order, key=("run_id", "product", "price", "price_no_discount", "_url_key"),
                 reject_url="page_url", position="card_idx", extra=("source",))
    obs = res.observations
    if styles is not None and any(p.styled_store for p in parts.profiles):
        obs = apply_store_names(obs, styles)
    rejects = res.rejects.unionByName(parts.page_rejects)
    return ProfileResult(obs, rejects)


def failed_runs(pages: DataFrame, error_limit: int = 6) -> DataFrame:
    """Runs that deliver nothing: a seed page failed, or fetching raised ``error_limit`` times."""
    errors = oc.outcomes(oc.meta(pages)).groupBy("run_id").agg(F.count_if(F.col("error").isNotNull()).alias("errors"))
    return failed_seed_runs(pages).union(errors.where(F.col("errors") >= error_limit).select("run_id")).distinct()


def run_profiles(spark: SparkSession, root: str, sources: Sequence[str], stage: str | None = None, table: str = "page_fetches") -> ProfileResult:
    """Observations (with ``source``) and rejects of the given HTML sources."""
    pages = read_table(spark, root, table)
    styles = store_style_lookup(spark, root) if "tala" in sources else None
    return finish_profiles(shaped_cards(pages, styles, sources, stage), styles)


def _profile_query(source: str, table: str = "page_fetches") -> Callable[[SparkSession, str], DataFrame]:
    def query(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
        output = output or new_work_dir(spark, source)
        result = run_profiles(spark, root, [source], stage=f"{output}/cards", table=table)
        result.rejects.write.mode("overwrite").parquet(f"{output}/rejects")
        return result.observations.drop("source")
    query.__name__ = f"{source}_observations"
    query.__doc__ = f"Deduplicated price observations of the '{source}' pages (run_id + ten columns); rejects go to output/rejects."
    return query


vitrina_observations = _profile_query("vitrina")
tornasol_observations = _profile_query("tornasol")
tacuru_observations = _profile_query("tacuru")
tala_observations = _profile_query("tala")
quillay_observations = _profile_query("quillay")
ombu_observations = _profile_query("ombu")
yerbal_observations = _profile_query("yerbal")

product_grid_observations = _profile_query("product_grid", "grid_fetches")
telecom_catalogue_observations = _profile_query("telecom_catalogue", "shop_fetches")
rendered_list_observations = _profile_query("rendered_list", "shop_fetches")
item_box_observations = _profile_query("item_box", "shop_fetches")
column_grid_observations = _profile_query("column_grid", "shop_fetches")
collection_grid_observations = _profile_query("collection_grid", "shop_fetches")
product_loop_observations = _profile_query("product_loop", "shop_fetches")
final_price_list_observations = _profile_query("final_price_list", "shop_fetches")
device_catalogue_observations = _profile_query("device_catalogue", "shop_fetches")
article_no_link_observations = _profile_query("article_no_link", "shop_fetches")
routed_list_observations = _profile_query("routed_list", "grid_fetches")
special_price_grid_observations = _profile_query("special_price_grid", "shop_fetches")
