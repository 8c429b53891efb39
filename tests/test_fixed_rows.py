"""Page and card jobs on a few made-up rows, with their results written out."""

from __future__ import annotations

import pytest

from pricetrail.plans import cards, pages
from tests.tables import empty_tables, page

GRID = '<ol class="products list items product-items"><li class="item product product-item">Yerba</li></ol>'
FULL = ('<div data-disp="1"><a class="x tit" href="/m">Mate &amp; bombilla</a><strong class="precio venta">'
        '<span class="sim">$</span><span class="monto">1.299,50</span></strong></div>')
BARE = '<div data-disp="1"><a class="tit"></a><del class="precio lista"><span class="monto"></span></del></div>'


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    shop = dict(source="vitrina", enabled=True, store="Almacén", part_idx=0, category_idx=0,
                url_template="http://v.example/c?p={}", paging="range", pages=2, rendered=False)
    return empty_tables(
        spark, str(tmp_path_factory.mktemp("fixed")),
        shop_catalog=[shop, shop],
        page_fetches=[
            page(1, "quillay", "http://q.example/1", '<ul><li class="item product">Mate\n  <b>a</b>\n\n <i>&amp;</i><!-- x --></li></ul>'),
            page(2, "yerbal", "http://y.example/1", "<p>products list items product-items</p>"),
            page(3, "yerbal", "http://y.example/2", GRID, page_idx=1),
            page(4, "vitrina", "http://v.example/c?p=2", FULL, page_no=2),
            page(5, "vitrina", "http://v.example/other", BARE, page_no=3, status=404),
            page(6, "ombu", "http://o.example/", None, run_id="r2", status=500, role="seed"),
            page(7, "ombu", "http://o.example/1", "<p></p>", run_id="r2"),
        ],
        raw_cards=[
            dict(card_id=1, source="mburu", price_text="$ 100 12 x de $ 9"),
            dict(card_id=1, source="mburu", price_text="$ 100 12 x de $ 9"),
            dict(card_id=2, source="mburu", price_text="De 120 Para 100 ya"),
            dict(card_id=3, source="mburu", price_text="100"),
            dict(card_id=4, source="quillay", price_spans=[" ", "$ 1.500"]),
            dict(card_id=5, source="quillay", price_spans=["$ 2.000\n", "U 90"]),
        ])


def rows(result, *columns: str) -> list[tuple]:
    return sorted((tuple(row) for row in result.select(*columns).collect()), key=lambda row: row[:1])


def test_cards_of_every_page(spark, root):
    assert rows(pages.extract_cards(spark, root), "fetch_id", "card_idx", "has_container", "card_text") == [
        (1, 0, True, "Mate\n  a\n\n &"), (2, None, False, None), (3, 0, True, "Yerba"),
        (4, 0, True, "Mate & bombilla$1.299,50"), (5, 0, True, ""), (7, None, True, None)]


def test_fields_tell_missing_from_empty(spark, root):
    names = ["fetch_id", "card_idx", "name", "href", "amount", "currency", "old_amount", "has_discount"]
    assert rows(pages.extract_fields(spark, root), *names) == [
        (4, 0, "Mate & bombilla", "/m", "1.299,50", "$", None, False), (5, 0, "", None, None, None, "", True)]


def test_page_gates(spark, root):
    assert rows(pages.require_container(spark, root), "fetch_id", "has_container") == [(2, False), (3, True)]
    assert rows(pages.flag_not_found(spark, root), "fetch_id", "not_found", "run_failed") == [
        (1, False, False), (2, False, False), (3, False, False), (4, False, False), (5, True, False), (6, False, True), (7, False, True)]


def test_store_of_the_entry_that_made_the_url(spark, root):
    assert rows(pages.attach_store(spark, root), "fetch_id", "catalog_store") == [(4, "Almacén"), (5, None)]


def test_tokens_of_price_texts(spark, root):
    assert rows(cards.pick_price_tokens(spark, root), "card_id", "n_tokens", "token_0", "token_1", "token_2") == [
        (1, 7, "$", "100", "12"), (2, 5, "De", "120", "Para"), (3, 1, "100", None, None)]
    assert rows(cards.pick_by_token_count(spark, root), "card_id", "n_tokens", "price_token", "list_token", "ok") == [
        (1, 2, "100", "100", True), (2, 3, "100", "120", True), (3, 1, None, None, False)]


def test_blank_list_price_takes_the_price(spark, root):
    assert rows(cards.blank_price_fallback(spark, root), "card_id", "price", "price_no_discount", "currency") == [
        (4, 1500.0, 1500.0, "$"), (5, None, 2000.0, "U$S")]
