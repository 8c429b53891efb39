"""Store profiles over small made-up pages: normal, discounted, duplicate and broken cards."""

from __future__ import annotations

import tempfile

import pytest

from pricetrail.plans import profiles
from tests.tables import empty_tables, page

# Made-up shop markup for the tests.
VITRINA_PAGE = """
<div data-disp="1"><a class="tit" href="https://shop.example/p/1">Silla</a>
  <strong class="precio venta"><span class="sim">UYU</span><span class="monto">1.299,50</span></strong>
  <del class="precio lista"><span class="monto">1.500</span></del></div>
<div data-disp="1"><a class="tit" href="https://shop.example/p/2">Mesa</a>
  <strong class="precio venta"><span class="sim">USD</span><span class="monto">80</span></strong></div>
<div data-disp="1"><a class="tit" href="https://shop.example/p/3">Mesa</a>
  <strong class="precio venta"><span class="sim">UYU</span><span class="monto">80</span></strong></div>
<div data-disp="0"><a class="tit" href="https://shop.example/p/4">Banco</a></div>
<div data-disp="1"><a class="tit" href="https://shop.example/p/5">Cama</a></div>
<div data-disp="1"><a class="tit" href="https://shop.example/p/6">Sofá</a>
  <strong class="precio venta"><span class="sim">UYU</span><span class="monto">Consultar</span></strong></div>
"""


def _obs(rows):
    return [(r.product, r.price, r.price_no_discount, r.price_currency) for r in rows]


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="profiles-")


def test_shared_platform_page(spark, folder):
    pages = [
        page(1, "vitrina", "https://shop.example/c?pag=1", VITRINA_PAGE),
        # The same record delivered twice.
        page(1, "vitrina", "https://shop.example/c?pag=1", VITRINA_PAGE),
    ]
    root = empty_tables(spark, folder, page_fetches=pages)
    res = profiles.run_profiles(spark, root, ["vitrina"])
    obs = res.observations.orderBy("url").collect()
    assert _obs(obs) == [("Silla", 1299.5, 1500.0, "$"), ("Mesa", 80.0, 80.0, "U$S")]
    assert obs[0].installments is None and obs[0].installment_payment == 0.0 and obs[0].installment_currency == ""
    reasons = sorted((r.card_idx, r.reason) for r in res.rejects.collect())
    assert reasons == [(3, "no_sale_node"), (4, "bad_price")]


def test_latest_attempt_with_a_body_counts(spark, folder):
    first = VITRINA_PAGE
    retry = '<div data-disp="1"><a class="tit" href="/p/9">Otra</a><strong class="precio venta">' \
            '<span class="sim">UYU</span><span class="monto">5</span></strong></div>'
    pages = [
        page(1, "vitrina", "https://shop.example/c?pag=1", first, attempt=1, seconds=0),
        page(2, "vitrina", "https://shop.example/c?pag=1", retry, attempt=2, seconds=5),
        page(3, "vitrina", "https://shop.example/c?pag=1", None, attempt=3, seconds=9, status=None, error="Timeout"),
    ]
    root = empty_tables(spark, folder, page_fetches=pages)
    obs = profiles.run_profiles(spark, root, ["vitrina"]).observations.collect()
    assert _obs(obs) == [("Otra", 5.0, 5.0, "$")]


def _tacuru_card(name, price, currency="$U", before=None):
    box = f'<div class="precio_antes"><span class="antes">{before}</span></div>' if before else ""
    price_html = f'<div class="precio_cont"><span class="pmoneda">{currency}</span>' \
                 f'<span itemprop="price">{price}</span></div>' if price is not None else ""
    name_html = f'<span itemprop="name">{name}</span>' if name is not None else ""
    return (f'<article itemscope itemtype="http://schema.org/Product"><div class="accont"><a href="producto/1">'
            f'</a></div>{name_html}{box}{price_html}</article>')


def test_category_stops_at_first_failed_page(spark, folder):
    html_a = _tacuru_card("A", "1.290")
    html_b = _tacuru_card("B", "10", before="12")
    html_c = _tacuru_card(None, None)
    pages = [
        page(1, "tacuru", "u?cat=1&mo=0", html_a, page_idx=0, page_no=0, store="TACURU"),
        page(2, "tacuru", "u?cat=1&mo=1", None, page_idx=1, page_no=1, status=500, store="TACURU"),
        page(3, "tacuru", "u?cat=1&mo=2", html_b, page_idx=2, page_no=2, store="TACURU"),
        page(4, "tacuru", "u?cat=2&mo=0", html_c, page_idx=0, page_no=0, category_idx=1, store="TACURU"),
    ]
    root = empty_tables(spark, folder, page_fetches=pages)
    res = profiles.run_profiles(spark, root, ["tacuru"])
    obs = sorted(_obs(res.observations.collect()))
    assert obs == [("A", 1.29, 1.29, "$"), ("No name given", 0.0, 0.0, "")]
    assert sorted(r.reason for r in res.rejects.collect()) == ["after_failure", "status"]


def _yerbal_card(name, special=None, old=None, final=None):
    prices = ""
    if special is not None:
        prices = f'<span class="special-price"><span class="price">{special}</span></span>' \
                 f'<span class="old-price"><span class="price">{old}</span></span>'
    if final is not None:
        prices = f'<span class="price-container price-final_price tax"><span class="price">{final}</span></span>'
    return f'<li class="item product product-item"><a class="product-item-link" href="/p">\n{name}\n</a>{prices}</li>'


def test_list_markup_skips_pages_without_container_and_replaces_sentinel(spark, folder):
    good = '<ol class="products list items product-items">' + _yerbal_card("X", "U$S 499", "U$S 1.000.000") + \
        _yerbal_card("Y", final="$ 1.299,50") + "</ol>"
    # Made-up page that mentions products but has no product list.
    no_list = "<p>products list items product-items</p>"
    pages = [
        page(1, "yerbal", "y?p=1", good, page_idx=0, store="YERBAL"),
        page(2, "yerbal", "y?p=2", no_list, page_idx=1, store="YERBAL"),
        page(3, "yerbal", "y?p=3", None, page_idx=2, status=503, store="YERBAL"),
    ]
    root = empty_tables(spark, folder, page_fetches=pages)
    res = profiles.run_profiles(spark, root, ["yerbal"])
    assert sorted(_obs(res.observations.collect())) == [("X", 499.0, 499.0, "U$S"), ("Y", 129950.0, 129950.0, "$")]
    assert sorted(r.reason for r in res.rejects.collect()) == ["no_container", "status"]


def test_open_paging_spans(spark, folder):
    html = ('<ul><li class="product"><h4 class="card-title"><a href="/p/1">\nCLLibro\n</a></h4>'
            '<div class="container-price price-card"><span>\n$2.000 </span><span>$1.500</span></div></li>'
            '<li class="product"><h4 class="card-title"><a href="/p/2">\nCLCuaderno\n</a></h4>'
            '<div class="container-price price-card"><span>\n </span><span>$1.500</span></div></li>'
            '<li class="product"><h4 class="card-title"><a href="/p/3">\nCLRoto\n</a></h4>'
            '<div class="container-price price-card"><span>$1</span></div></li></ul>')
    pages = [page(1, "quillay", "q/page/0/", html, page_no=0, store="Quillay")]
    root = empty_tables(spark, folder, page_fetches=pages)
    res = profiles.run_profiles(spark, root, ["quillay"])
    assert sorted(_obs(res.observations.collect())) == [("Cuaderno", 1500.0, 1500.0, "$"),
                                                        ("Libro", 1500.0, 2000.0, "$")]
    assert [r.reason for r in res.rejects.collect()] == ["too_few_spans"]


def test_discovered_category_price_boxes(spark, folder):
    def card(name, main=None, ab=None, sub=None):
        out = f'<div itemprop="offers"><a href="/p/{name}"></a><h2>{name}</h2>'
        if main is not None:
            out += f'<div class="jsx-585964327 main gridView"><span class="jsx-4135487716">{main}</span></div>'
        if ab is not None:
            out += f'<div class="jsx-585964327 main gridView AB"><span class="jsx-4135487716">{ab}</span></div>'
        if sub is not None:
            out += '<div class="jsx-585964327 sub gridView">' + "".join(
                f'<span class="jsx-4135487716">{s}</span>' for s in sub) + "</div>"
        return out + "</div>"

    html = card("a", main="USD 1.200") + card("b", ab="$ 990", sub=["Antes", ":", "$ 1.100"]) + card("c", main="€ 5")
    pages = [page(1, "ombu", "o?currentpage=1", html, page_no=1, menu_idx=0, store="OMBU")]
    root = empty_tables(spark, folder, page_fetches=pages)
    obs = sorted(_obs(profiles.run_profiles(spark, root, ["ombu"]).observations.collect()))
    assert obs == [("a", 1200.0, 1200.0, "U$S"), ("b", 990.0, 1100.0, "$"), ("c", 0.0, 0.0, None)]


def test_agency_names_come_from_logo_styles_after_dedup(spark, folder):
    def card(name, price, href, logo):
        return (f'<div class="col-12 col-md-4 col-xl-3 pb-4 pb-md-0 pt-md-4 px-0 px-md-3 ng-tns-c7-2 '
                f'ng-star-inserted"><a class="card" href="{href}"><div class="agency px-3" '
                f'style="background-image: url(&quot;/l/{logo}.png&quot;);"></div><div class="col-12">{name}</div></a>'
                f'<a class="btn btn-primary btn-block mt-1">{price}</a></div>')
    html = ('<section class="container-fluid"><div class="container pt-3">' + card("Viaje", "USD 10", "p/1", 1)
            + card("Viaje", "USD 10", "p/2", 2) + card("Viaje", "USD 10", "p/1", 1) + "</div></section>")
    styles = [dict(raw='background-image: url("/l/1.png");', name="Agencia Uno"),
              dict(raw='background-image: url("/l/1.png");', name="Agencia Uno")]
    pages = [page(1, "tala", "t/paquetes", html, store=None)]
    root = empty_tables(spark, folder, page_fetches=pages, store_styles=styles)
    obs = profiles.run_profiles(spark, root, ["tala"]).observations.orderBy("url").collect()
    assert [(r.store, r.url, r.price_currency) for r in obs] == [
        ("Agencia Uno", "https://tala-viajes.example/p/1", "U$S"),
        ('background-image: url("/l/2.png");', "https://tala-viajes.example/p/2", "U$S")]
