"""Profiles of shops outside the catalogue, checked on made-up pages and on the tables."""

from __future__ import annotations

import tempfile

import pytest

from pricetrail.plans import profiles
from tests.tables import empty_tables, page

NBSP = "\u00a0"


def run(spark, source, html, url="https://shop.example/c?p=1", more=()):
    folder = tempfile.mkdtemp(prefix="more-")
    pages = [page(1, source, url, html)] + [page(i + 2, source, u, h, page_idx=i + 1) for i, (u, h) in
                                              enumerate(more)]
    root = empty_tables(spark, folder, page_fetches=pages)
    res = profiles.run_profiles(spark, root, [source])
    obs = sorted((r.product, r.price, r.price_no_discount, r.price_currency, r.url)
                 for r in res.observations.collect())
    return obs, sorted(r.reason for r in res.rejects.collect())


def test_product_grid(spark):
    html = ('<ol class="products list items product-items grid-2"><li><a class="product-item-link" href="/a">'
            'Mate  \r\nGrande\n</a><span data-price-type="finalPrice"><span class="price">UYU 1.290</span></span>'
            '<span data-price-type="oldPrice"><span class="price">UYU 1.500</span></span></li>'
            '<li><a class="product-item-link" href="/b">Termo</a><span data-price-type="finalPrice">'
            '<span class="price">USD 12.990,50</span></span></li></ol>')
    obs, rej = run(spark, "product_grid", html)
    assert obs == [("MateGrande", 1290.0, 1500.0, "$", "/a")]
    assert rej == ["bad_price"]


def test_telecom_catalogue(spark):
    html = ('<div class="row rowEquipos promoCatalogoMobile"><div class="contBottom"><a title="Phone" href="/p">'
            '</a><h3>Precio</h3><p class="ptcptf">PTC $ 9.000 PTF $ 12.000</p></div>'
            '<div class="contBottom"><a title="Promo" href="/q"></a><h3>A solo\n\t\n\t\t\t\t\t\t$ 4.990</h3></div>'
            '</div>')
    obs, _ = run(spark, "telecom_catalogue", html)
    assert obs == [("Phone", 12000.0, 12000.0, "$", "/p"), ("Promo", 4990.0, 4990.0, "$", "/q")]


def test_rendered_list_and_item_box(spark):
    html = ('<div class="product-list n1colunas"><ul><li layout="573175ce-660f-4cb4-b225-e883e175f240">'
            '<span class="product-description">Sofa</span><a class="product-link gtm-selector-LINK" href="/s"></a>'
            '<span class="best-price">$ 12.990</span><span class="old-price">$ 15.000</span></li></ul></div>')
    assert run(spark, "rendered_list", html)[0] == [("Sofa", 12990.0, 15000.0, "$", "/s")]
    box = ('<div class="page-body"><div class="item-box"><div class="details"><h2 class="product-title">'
           '<a href="/i/1">Lamp</a></h2></div><span class="price actual-price">$ 90</span></div></div>')
    obs, _ = run(spark, "item_box", box, url="https://box.example/cat#p=2",
                 more=[("https://box.example/empty", "<p>no body block</p>")])
    assert obs == [("Lamp", 90.0, 90.0, "$", "https://box.example/i/1")]


def test_column_grid_counts_dollar_signs_as_pesos(spark):
    html = ('<div class="col-sm-25 col-xs-6"><div class="image"><a href="/x"></a></div><div class="name">Caja</div>'
            '<div class="price">US$12,50</div></div>')
    assert run(spark, "column_grid", html)[0] == [("Caja", 12.5, 12.5, "$", "/x")]


def test_collection_grid_sale_and_plain_text(spark):
    def card(title, vendor, price, sale):
        flag = '<span class="grid-product__price--original"></span>' if sale else ""
        return (f'<div class="grid-product__meta"><div class="grid-product__title grid-product__title--body">{title}'
                f'</div><div class="grid-product__vendor">{vendor}</div><div class="grid-product__price">{flag}'
                f'{price}</div></div>')
    html = ('<div class="grid grid--uniform grid--collection">'
            + card("Vestido", "Marca", "Precio habitual $1.500 Precio de oferta$990", True)
            + card("Falda", "Marca", "De $1.200", False) + "</div>")
    obs, _ = run(spark, "collection_grid", html)
    assert obs == [("Falda Marca", 1200.0, 1200.0, "$", None), ("Vestido Marca", 990.0, 1500.0, "$", None)]


def test_product_loop_final_price_and_device_catalogue(spark):
    loop = ('<ul class="products products-loop row grid product-infinite_scroll products-loop-column-4 '
            'ciyashop-products-shortcode mobile-col-2"><li><h3 class="product-name"><a href="/t">\n\t\t\tTorta\t\t'
            '</a></h3><span class="price"><del>$ 500</del><ins>$ 450</ins></span></li></ul>')
    assert run(spark, "product_loop", loop)[0] == [("Torta", 450.0, 500.0, "$", "/t")]
    final = ('<li class="item product product-item"><h2 class="product name product-item-name misbe-title">'
             '<a href="/m">Viaje\n</a></h2><span class="price-wrapper">U$S 1.299,50</span>'
             '<span class="price-container price-final_price tax"><span class="price">U$S 1.400</span></span></li>'
             '<li class="item product product-item"><h2 class="product name product-item-name misbe-title">'
             '<a href="/n">Sin lista</a></h2><span class="price-wrapper">$ 10</span></li>')
    obs, rej = run(spark, "final_price_list", final)
    assert obs == [("Viaje", 1299.5, 1400.0, "U$S", "/m")] and rej == ["bad_list_price"]
    device = ('<div class="nc-device-catalog__list jsDeviceCatalogList"><div class="nc-device-catalog__item">'
              '<div class="nc-device__title jsSelectDeviceTitle">Tel</div>'
              '<a class="nc-device__click-area jsSelectDevicePanel" href="equipo/1"></a>'
              '<span class="nc-device__price-other-integer">$ 19.990</span></div></div>')
    assert run(spark, "device_catalogue", device, url="https://tel.example/catalogo")[0] == [
        ("Tel", 19990.0, 19990.0, "$", "https://tel.example/equipo/1")]


def test_article_without_link_uses_dollar_first_aliases(spark):
    html = ('<article itemscope itemtype="http://schema.org/Product"><span itemprop="name">Mouse</span>'
            '<div class="precio_cont"><span class="pmoneda">$USD</span><span itemprop="price">10.5</span></div>'
            '</article>')
    # Dollars first: "$USD" -> "$U$S" -> "$$S" (peso-first order would give "$SD").
    assert run(spark, "article_no_link", html)[0] == [("Mouse", 10.5, 10.5, "$$S", None)]


def test_routed_list_picks_its_container_from_the_url(spark):
    def listing(cls):
        return (f'<ol class="{cls}"><li><a class="product-item-link" href="/r">Re mera</a>'
                '<span class="price">$ 1.299,50</span></li></ol>')
    obs, _ = run(spark, "routed_list", listing("products list items product-items special"),
                 url="https://r.example/hombre", more=[("https://r.example/ver-todo",
                                                        listing("products list items product-items"))])
    assert obs == [("Remera", 129950.0, 129950.0, "$", "/r")]
    obs, _ = run(spark, "routed_list", listing("products list items product-items"), url="https://r.example/hombre")
    assert obs == []


def test_special_price_grid(spark):
    html = ('<div class="grid-3-4-desktop grid-2-mobile"><div class="datos" href="/d"><h3 class="nombre">Bolso</h3>'
            f'<p class="special-price"><span itemprop="price">$U{NBSP}1.990</span></p>'
            f'<p class="old-price"><span class="price">$U{NBSP}2.490</span></p></div></div>')
    assert run(spark, "special_price_grid", html)[0] == [("Bolso", 1990.0, 2490.0, "$", "/d")]


#: Number of observations with a name in the smallest tables, and the first one by run, product and price.
FIRST_ROWS = {
    "product_grid": (
        366,
        ('pro-000-g000001', 'Aire acondicionado XL Arazá', 1066.0, 1066.0, '$', 'https://casa-guayabo.example/p/701002058-aire-acondicionado-xl-araza', '2025-08-05 15:25:40'),
    ),
    "telecom_catalogue": (
        61,
        ('tel-000-s000001', '  Crucero Caribe invierno Sarandí R625\n', 18845.0, 18845.0, '$', 'https://chajatel-movil.example/p/720000006-crucero-caribe-invierno-sarandi-r625', '2025-04-03 02:44:57'),
    ),
    "rendered_list": (
        101,
        ('ren-000-s000002', '  Mate inox Ñangapiré\n', 204.0, 240.0, '$', 'https://macachin-deco.example/p/721000006-mate-inox-nangapire', '2025-05-13 05:01:52'),
    ),
    "item_box": (
        177,
        ('ite-000-s000003', '  Cuaderno 1,5 plazas Espinillo\n', 7829.0, 7829.0, '$', 'https://pitanguero-papel.example/p/722001043-cuaderno-1-5-plazas-espinillo', '2025-07-02 01:43:11'),
    ),
    "column_grid": (
        187,
        ('col-000-s000004', 'Aire acondicionado compacto Mburucuyá', 6191.55, 6191.55, '$', 'https://aguaribay-hogar.example/p/723000040-aire-acondicionado-compacto-mburucuya', '2025-07-22 18:35:14'),
    ),
    "collection_grid": (
        263,
        ('col-000-s000005', '  Carpa eco Quebracho\n Coronilla', 35236.0, 35236.0, '$', None, '2025-07-10 03:43:29'),
    ),
    "product_loop": (
        194,
        ('pro-000-s000006', '  Campera para niños Arazá R745\n', 631.0, 631.0, 'U$S', 'https://la-totora.example/p/725001001-campera-para-ninos-araza-r745', '2025-05-08 20:19:12'),
    ),
    "final_price_list": (
        253,
        ('fin-000-s000007', '  Cuaderno con luz LED Mburucuyá N451', 4288.95, 4288.95, '$', 'https://club-curupi.example/p/726001023-cuaderno-con-luz-led-mburucuya-n451', '2025-03-15 17:29:12'),
    ),
    "device_catalogue": (
        37,
        ('dev-000-s000008', 'Aire acondicionado de roble Coronilla', 3768.0, 3768.0, '$', 'https://terutero-movil.example/p/727000020-aire-acondicionado-de-roble-coronilla', '2025-07-14 02:14:35'),
    ),
    "article_no_link": (
        195,
        ('art-000-s000009', '  Colchón inox Canelón\n', 59.0, 59.0, '$', None, '2025-08-11 02:09:26'),
    ),
    "routed_list": (
        302,
        ('rou-000-g000002', 'AireacondicionadoXLGuaviyú', 4458.0, 4458.0, '$', 'https://guabiroba-bolsos.example/p/700002004-aire-acondicionado-xl-guaviyu', '2025-07-09 18:00:24'),
    ),
    "special_price_grid": (
        134,
        ('spe-000-s000010', '  Sillón gris topo Canelón\n', 50.0, 50.0, 'U$S', 'https://ceibalita-moda.example/p/729000033-sillon-gris-topo-canelon', '2025-05-31 03:50:43'),
    ),
}


@pytest.mark.parametrize("source", sorted(FIRST_ROWS))
def test_profile_queries_read_their_pages(spark, sf0001, source):
    rows = [r for r in getattr(profiles, f"{source}_observations")(spark, sf0001).collect() if r["product"] is not None]
    first = min(rows, key=lambda r: (r.run_id, r["product"], r.price))
    assert (len(rows), (first.run_id, first["product"], first.price, first.price_no_discount, first.price_currency, first.url,
                        str(first.timestamp))) == FIRST_ROWS[source]
