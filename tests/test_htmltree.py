"""The HTML tree follows lenient parsing rules and the selector semantics of the profiles."""

from pricetrail.operators.htmltree import Document, step


def test_text_joins_decodes_and_skips_comments_and_scripts():
    doc = Document('<div id="a">Caf&eacute; <!-- hidden --><b>x</b><script>var s = "</p>";</script>y</div>')
    div = doc.find(doc.root, step("div"))
    assert doc.text(div) == "Café xy"


def test_whitespace_only_text_collapses():
    doc = Document("<div><span>a</span>\n   <span>b</span>  <span> c </span></div>")
    assert doc.text(doc.find(doc.root, step("div"))) == "a\nb  c "


def test_end_tag_closes_back_to_nearest_match_and_stray_end_is_ignored():
    doc = Document("<div class='x'><p>one<span>two</div><p>three</span></p>")
    div = doc.find(doc.root, step("div", cls="x"))
    assert doc.text(div) == "onetwo"
    assert len(doc.find_all(doc.root, step("p"))) == 2


def test_unclosed_tags_stay_open_to_the_end():
    doc = Document("<ul><li>a<li>b")
    items = doc.find_all(doc.root, step("li"))
    assert [doc.text(i) for i in items] == ["ab", "b"]


def test_void_elements_hold_nothing():
    doc = Document('<div><img src="x">text<br>more</div>')
    img = doc.find(doc.root, step("img"))
    assert doc.text(img) == ""
    assert doc.text(doc.find(doc.root, step("div"))) == "textmore"


def test_class_token_and_exact_matching():
    doc = Document('<div class="precio venta">a</div><div class="venta precio">b</div>'
                   '<div class="precio  venta extra">c</div>')
    assert [doc.text(e) for e in doc.find_all(doc.root, step("div", cls="venta"))] == ["a", "b", "c"]
    assert [doc.text(e) for e in doc.find_all(doc.root, step("div", cls="precio venta"))] == ["a"]
    assert [doc.text(e) for e in doc.find_all(doc.root, step("div", cls_exact="precio venta"))] == ["a"]


def test_attribute_equality_and_nested_matches_count():
    doc = Document('<div data-disp="1"><div data-disp="1">in</div></div><div data-disp="0">no</div>')
    assert len(doc.find_all(doc.root, step("div", data_disp="1"))) == 2


def test_missing_node_is_none_and_empty_node_is_empty_text():
    doc = Document('<div><span class="monto"></span></div>')
    div = doc.find(doc.root, step("div"))
    assert doc.text(doc.find(div, step("span", cls="monto"))) == ""
    assert doc.find(div, step("span", cls="sim")) is None


def test_path_follows_first_matches():
    doc = Document('<strong class="precio venta"><span class="sim">UYU</span><span class="monto">1.299,50</span>'
                   '</strong><span class="monto">9</span>')
    node = doc.path(doc.root, (step("strong", cls_exact="precio venta"), step("span", cls="monto")))
    assert doc.text(node) == "1.299,50"


def test_white_space_stays_where_it_is_asked_for():
    page = "<div><span>a</span>\n   <span>b</span>  <span> c </span></div>"
    for fast in (True, False):
        doc = Document(page, fast=fast, keep_space=True)
        assert doc.text(doc.root) == "a\n   b   c "
