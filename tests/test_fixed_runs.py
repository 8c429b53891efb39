"""Profiles, whole runs and their outputs on a few made-up pages and cards, with the results written out."""

from __future__ import annotations

import pytest

from pricetrail.plans import pages, profiles, runs
from tests.tables import T0, empty_tables, page


def _visible(name: str, amount: str) -> str:
    return (f'<div data-disp="1"><a class="tit" href="/{name}">{name}</a><strong class="precio venta"><span class="sim">UYU</span>'
            f'<span class="monto">{amount}</span></strong></div>')


def _inner(name: str, symbol: str | None, amount: str = "") -> str:
    price = f'<span class="woocommerce-Price-amount amount"><span class="woocommerce-Price-currencySymbol">{symbol}</span>{amount}</span>'
    return f'<div class="product-inner"><h3 class="product-title"><a href="/{name}">{name}\n</a></h3>{price if symbol else ""}</div>'


def _offer(name: str, main: str, price: str, list_price: str | None = None) -> str:
    span = '<span class="jsx-4135487716">{}</span>'.format
    sub = f'<div class="jsx-585964327 sub gridView">{span("a")}{span("b")}{span(list_price)}</div>' if list_price else ""
    return f'<div itemprop="offers"><a href="/{name}"></a><h2>{name}</h2><div class="jsx-585964327 {main}">{span(price)}</div>{sub}</div>'


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    entry = dict(enabled=True, part_idx=0, category_idx=0, url_template="http://x.example/{}", paging="range", pages=1, rendered=False)
    listed = '<ol class="products list items product-items{}"><li><a class="product-item-link" href="/r">R</a></li></ol>'.format
    old = dict(store="S", product="Old", price=1.0, timestamp=T0)
    card = dict(source="vitrina", run_id="v1", store="Almacén", name_text=" Mate\n", link_href="/m", currency_text="USD", fetched_at=T0)
    return empty_tables(
        spark, str(tmp_path_factory.mktemp("runs")),
        shop_catalog=[dict(entry, source=source, store="Almacén") for source in ("vitrina", "tornasol", "ombu")],
        page_fetches=[
            page(1, "vitrina", "http://v.example/1", _visible("Mate", "1.299,50") * 2 + _visible("Termo", "Consultar"), run_id="v1", store="Almacén"),
            page(2, "tornasol", "http://t.example/1", _inner("Silla", "$", "1,290.00") + _inner("Mesa", None) + _inner("Cama", "U$S", "10"), run_id="t1"),
            page(3, "ombu", "http://o.example/1", _offer("Taladro", "main gridView AB", "$ 1.500") + _offer("Sierra", "main gridView", "USD 20", "USD 25"),
                 run_id="o1", page_no=1),
        ],
        grid_fetches=[page(4, "routed_list", "http://r.example/ver-todo", listed("")), page(5, "routed_list", "http://r.example/hombre", listed(" special"))],
        price_history=[old, old],
        raw_cards=[
            dict(card, card_id=1, amount_text="1.299,50", old_amount_text="1.500"), dict(card, card_id=1, amount_text="1.299,50", old_amount_text="1.500"),
            dict(card, card_id=2), dict(card, card_id=3, amount_text="Consultar"), dict(card, card_id=4, amount_text="5", old_amount_text="x"),
        ])


def rows(result, *columns: str) -> list[tuple]:
    return sorted((tuple(row) for row in result.select(*columns).collect()), key=str)


PRICED = ("run_id", "product", "price", "price_no_discount", "price_currency", "url")
MATE = ("v1", "Mate", 1299.5, 1299.5, "$", "/Mate")
SEATS = [("t1", "Mesa", None, None, None, "/Mesa"), ("t1", "Silla", 1290.0, 1290.0, "$", "/Silla")]
TOOLS = [("o1", "Sierra", 20.0, 25.0, "U$S", "https://ombu-construye.example/Sierra"), ("o1", "Taladro", 1500.0, 1500.0, "$", "https://ombu-construye.example/Taladro")]


def test_profiles_and_runs(spark, root):
    assert rows(profiles.tornasol_observations(spark, root), *PRICED) == SEATS
    assert rows(runs.platform_price_run(spark, root), *PRICED) == [MATE]
    assert rows(runs.all_sources_run(spark, root), *PRICED) == [*TOOLS, *SEATS, MATE]


def test_outputs_of_a_run(spark, root, tmp_path):
    assert rows(runs.dated_csv_export(spark, root), "source", "stamp", "rows") == [("ombu", "03072025", 2), ("tornasol", "03072025", 2), ("vitrina", "03072025", 1)]
    assert rows(runs.publish_run(spark, root), "run_id", "source", "table_rows", "csv_rows") == [
        ("o1", "ombu", 2, 2), ("t1", "tornasol", 2, 2), ("v1", "vitrina", 1, 1)]
    once = rows(runs.history_append(spark, root, str(tmp_path)), "product", "price")
    assert once == [("Mate", 1299.5), ("Mesa", None), ("Old", 1.0), ("Old", 1.0), ("Sierra", 20.0), ("Silla", 1290.0), ("Taladro", 1500.0)]
    assert rows(runs.history_append(spark, root, str(tmp_path)), "product", "price") == once


def test_layouts_of_cards_and_pages(spark, root):
    assert rows(pages.fallback_selector(spark, root), "fetch_id", "card_idx", "layout", "list_layout") == [(3, 0, "main AB", None), (3, 1, "main", "sub")]
    assert rows(pages.route_selector_by_url(spark, root), "fetch_id", "route", "cards") == [
        (1, "vitrina", 3), (2, "tornasol", 3), (3, "ombu", 2), (4, "routed_list_all", 1), (5, "routed_list", 1)]
