"""Where each source's cards and raw fields sit in its page markup.

Selectors are data: a new store is a new layout, not new code. Class tests
follow the markup rules in :mod:`pricetrail.operators.htmltree`: ``cls`` is a
class-token match, ``cls_exact`` requires the whole token list.
"""

from __future__ import annotations

from pricetrail.operators.extract import CardLayout, attr, has, text, texts
from pricetrail.operators.htmltree import step

# Shared shop platform: visible cards carry data-disp="1".
VITRINA = CardLayout(
    card=step("div", data_disp="1"),
    fields={
        "name": text(step("a", cls="tit")),
        "href": attr("href", step("a", cls="tit")),
        "has_sale": has(step("strong", cls_exact="precio venta")),
        "amount": text(step("strong", cls_exact="precio venta"), step("span", cls="monto")),
        "currency": text(step("strong", cls_exact="precio venta"), step("span", cls="sim")),
        "has_discount": has(step("del", cls_exact="precio lista")),
        "old_amount": text(step("del", cls_exact="precio lista"), step("span", cls="monto")),
    },
)

# Single rendered page with the amount span holding its own currency symbol.
TORNASOL = CardLayout(
    card=step("div", cls="product-inner"),
    fields={
        "name": text(step("h3", cls="product-title")),
        "href": attr("href", step("h3", cls="product-title"), step("a")),
        "amount": text(step("span", cls_exact="woocommerce-Price-amount amount")),
        "currency": text(step("span", cls="woocommerce-Price-currencySymbol")),
    },
)

# Schema.org product articles with an optional "before" price box.
TACURU = CardLayout(
    card=step("article", itemtype="http://schema.org/Product"),
    fields={
        "name": text(step("span", itemprop="name")),
        "href": attr("href", step("div", cls="accont"), step("a")),
        "has_before": has(step("div", cls="precio_antes")),
        "before": text(step("div", cls="precio_antes"), step("span", cls="antes")),
        "price_cont": text(step("div", cls="precio_cont"), step("span", itemprop="price")),
        "price_any": text(step("span", itemprop="price")),
        "currency": text(step("span", cls="pmoneda")),
    },
)

# Travel agency listing: the agency is only known by its logo style.
TALA_CARD_CLASS = "col-12 col-md-4 col-xl-3 pb-4 pb-md-0 pt-md-4 px-0 px-md-3 ng-tns-c7-2 ng-star-inserted"
TALA = CardLayout(
    container=(step("section", cls="container-fluid"), step("div", cls_exact="container pt-3")),
    card=step("div", cls_exact=TALA_CARD_CLASS),
    fields={
        "name": text(step("div", cls="col-12")),
        "price_text": text(step("a", cls_exact="btn btn-primary btn-block mt-1")),
        "href": attr("href", step("a", cls="card")),
        "style": attr("style", step("div", cls_exact="agency px-3")),
    },
)

# Open-paging product loop: two price spans, the first blank without discount.
QUILLAY = CardLayout(
    card=step("li", cls="product"),
    fields={
        "name": text(step("h4", cls="card-title")),
        "href": attr("href", step("h4", cls="card-title"), step("a")),
        "spans": texts(step("span"), step("div", cls_exact="container-price price-card")),
    },
)

# Discovered categories: main price box or its A/B variant; list price in a sub box.
OMBU_MAIN = "jsx-585964327 main gridView"
OMBU_MAIN_AB = "jsx-585964327 main gridView AB"
OMBU_SUB = "jsx-585964327 sub gridView"
OMBU_SUB_AB = "jsx-585964327 sub gridView AB"
OMBU_SPAN = step("span", cls="jsx-4135487716")
OMBU = CardLayout(
    card=step("div", itemprop="offers"),
    fields={
        "name": text(step("h2")),
        "href": attr("href", step("a")),
        "has_main": has(step("div", cls_exact=OMBU_MAIN)),
        "main": text(step("div", cls_exact=OMBU_MAIN), OMBU_SPAN),
        "has_main_ab": has(step("div", cls_exact=OMBU_MAIN_AB)),
        "main_ab": text(step("div", cls_exact=OMBU_MAIN_AB), OMBU_SPAN),
        "sub": texts(OMBU_SPAN, step("div", cls_exact=OMBU_SUB)),
        "sub_ab": texts(OMBU_SPAN, step("div", cls_exact=OMBU_SUB_AB)),
    },
)

# List markup: cards only inside the product list container.
YERBAL_CONTAINER = "products list items product-items"
YERBAL = CardLayout(
    container=(step("ol", cls_exact=YERBAL_CONTAINER),),
    card=step("li", cls_exact="item product product-item"),
    gate_container=True,
    fields={
        "name": text(step("a", cls="product-item-link")),
        "href": attr("href", step("a", cls="product-item-link")),
        "has_special": has(step("span", cls="special-price")),
        "special": text(step("span", cls="special-price"), step("span", cls="price")),
        "old": text(step("span", cls="old-price"), step("span", cls="price")),
        "final": text(step("span", cls_exact="price-container price-final_price tax"), step("span", cls="price")),
    },
)

# ---- profiles of shops outside the catalogue ---------------------------------------------------

# Product grid with final/old price boxes (dot thousands, UYU marker).
PRODUCT_GRID = CardLayout(
    container=(step("ol", cls_exact="products list items product-items grid-2"),),
    card=step("li"),
    fields={
        "name": text(step("a", cls="product-item-link")),
        "href": attr("href", step("a", cls="product-item-link")),
        "final": text(step("span", data_price_type="finalPrice"), step("span", cls="price")),
        "has_old": has(step("span", data_price_type="oldPrice")),
        "old": text(step("span", data_price_type="oldPrice"), step("span", cls="price")),
    },
)

# Telecom catalogue: prices as whitespace-separated tokens of a heading or a paragraph.
TELECOM_CATALOGUE = CardLayout(
    container=(step("div", cls_exact="row rowEquipos promoCatalogoMobile"),),
    card=step("div", cls="contBottom"),
    fields={
        "name": attr("title", step("a")),
        "href": attr("href", step("a")),
        "heading": text(step("h3")),
        "ptcptf": text(step("p", cls="ptcptf")),
    },
)

# Rendered list with best and old price spans.
RENDERED_LIST = CardLayout(
    container=(step("div", cls_exact="product-list n1colunas"),),
    card=step("li", layout="573175ce-660f-4cb4-b225-e883e175f240"),
    fields={
        "name": text(step("span", cls="product-description")),
        "href": attr("href", step("a", cls_exact="product-link gtm-selector-LINK")),
        "price": text(step("span", cls="best-price")),
        "old": text(step("span", cls="old-price")),
    },
)

# Rendered item boxes inside the page body; links are relative to the host.
ITEM_BOX = CardLayout(
    container=(step("div", cls="page-body"),),
    card=step("div", cls="item-box"),
    gate_container=True,
    fields={
        "name": text(step("div", cls="details"), step("h2", cls="product-title"), step("a")),
        "href": attr("href", step("div", cls="details"), step("h2", cls="product-title"), step("a")),
        "price": text(step("span", cls_exact="price actual-price")),
        "old": text(step("span", cls_exact="price old-price")),
    },
)

# Column grid with new/old price spans, or a single price block.
COLUMN_GRID = CardLayout(
    card=step("div", cls_exact="col-sm-25 col-xs-6"),
    fields={
        "name": text(step("div", cls="name")),
        "href": attr("href", step("div", cls="image"), step("a")),
        "has_old": has(step("span", cls="price-old")),
        "new": text(step("span", cls="price-new")),
        "old": text(step("span", cls="price-old")),
        "price": text(step("div", cls="price")),
    },
)

# Collection grid: name is title + vendor, prices are prose in one block.
COLLECTION_GRID = CardLayout(
    container=(step("div", cls_exact="grid grid--uniform grid--collection"),),
    card=step("div", cls="grid-product__meta"),
    fields={
        "title": text(step("div", cls_exact="grid-product__title grid-product__title--body")),
        "vendor": text(step("div", cls="grid-product__vendor")),
        "price_text": text(step("div", cls="grid-product__price")),
        "on_sale": has(step("span", cls="grid-product__price--original")),
    },
)

# Product loop with sale (ins/del) prices; open-ended paging.
PRODUCT_LOOP = CardLayout(
    container=(step("ul", cls_exact="products products-loop row grid product-infinite_scroll "
                                    "products-loop-column-4 ciyashop-products-shortcode mobile-col-2"),),
    card=step("li"),
    fields={
        "name": text(step("h3", cls="product-name"), step("a")),
        "href": attr("href", step("h3", cls="product-name"), step("a")),
        "has_del": has(step("span", cls="price"), step("del")),
        "ins": text(step("span", cls="price"), step("ins")),
        "del": text(step("span", cls="price"), step("del")),
        "amount": text(step("span", cls_exact="woocommerce-Price-amount amount")),
    },
)

# Product list whose list price is read from the final-price container (required).
FINAL_PRICE_LIST = CardLayout(
    card=step("li", cls_exact="item product product-item"),
    fields={
        "name": text(step("h2", cls_exact="product name product-item-name misbe-title")),
        "href": attr("href", step("h2", cls_exact="product name product-item-name misbe-title"), step("a")),
        "price": text(step("span", cls="price-wrapper")),
        "list": text(step("span", cls_exact="price-container price-final_price tax"), step("span", cls="price")),
    },
)

# Rendered device catalogue with integer price spans.
DEVICE_CATALOGUE = CardLayout(
    container=(step("div", cls_exact="nc-device-catalog__list jsDeviceCatalogList"),),
    card=step("div", cls="nc-device-catalog__item"),
    fields={
        "name": text(step("div", cls_exact="nc-device__title jsSelectDeviceTitle")),
        "href": attr("href", step("a", cls_exact="nc-device__click-area jsSelectDevicePanel")),
        "price": text(step("span", cls="nc-device__price-other-integer")),
    },
)

# Schema.org articles without a link (same markup as the article profile).
ARTICLE_NO_LINK = TACURU

# Product list whose container class depends on the URL (see ROUTES).
ROUTED_LIST_FIELDS = {
    "name": text(step("a", cls="product-item-link")),
    "href": attr("href", step("a")),
    "has_old": has(step("span", data_price_type="oldPrice")),
    "final": text(step("span", data_price_type="finalPrice"), step("span", cls="price")),
    "price": text(step("span", cls="price")),
}
ROUTED_LIST = CardLayout(
    container=(step("ol", cls_exact="products list items product-items special"),),
    card=step("li"), fields=ROUTED_LIST_FIELDS,
)
ROUTED_LIST_ALL = CardLayout(
    container=(step("ol", cls_exact="products list items product-items"),),
    card=step("li"), fields=ROUTED_LIST_FIELDS,
)

# Grid with special and old price paragraphs; the card itself carries the link.
SPECIAL_PRICE_GRID = CardLayout(
    container=(step("div", cls_exact="grid-3-4-desktop grid-2-mobile"),),
    card=step("div", cls="datos"),
    fields={
        "name": text(step("h3", cls="nombre")),
        "href": attr("href"),
        "has_old": has(step("p", cls="old-price")),
        "special": text(step("p", cls="special-price"), step("span", itemprop="price")),
        "old": text(step("p", cls="old-price"), step("span", cls="price")),
        "price": text(step("span", itemprop="price")),
    },
)

LAYOUTS = {
    "vitrina": VITRINA,
    "tornasol": TORNASOL,
    "tacuru": TACURU,
    "tala": TALA,
    "quillay": QUILLAY,
    "ombu": OMBU,
    "yerbal": YERBAL,
    "product_grid": PRODUCT_GRID,
    "telecom_catalogue": TELECOM_CATALOGUE,
    "rendered_list": RENDERED_LIST,
    "item_box": ITEM_BOX,
    "column_grid": COLUMN_GRID,
    "collection_grid": COLLECTION_GRID,
    "product_loop": PRODUCT_LOOP,
    "final_price_list": FINAL_PRICE_LIST,
    "device_catalogue": DEVICE_CATALOGUE,
    "article_no_link": ARTICLE_NO_LINK,
    "routed_list": ROUTED_LIST,
    "routed_list_all": ROUTED_LIST_ALL,
    "special_price_grid": SPECIAL_PRICE_GRID,
}

# Cards only, for listing which elements are cards (no field reads).
CARD_ONLY = {name: CardLayout(card=lay.card, container=lay.container, gate_container=lay.gate_container)
             for name, lay in LAYOUTS.items()}
