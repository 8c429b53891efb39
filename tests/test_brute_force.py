"""Page-based profiles against a plain-Python restatement over the same fetch log.

The restatement reads the table with DuckDB, picks outcomes, parses pages with
the standard-library parser path, applies the profile rules and deduplicates
in ordinary loops; the Spark jobs must return the same rows.
"""

from __future__ import annotations

import datetime as dt
import os
import re

import duckdb
import pytest

from pricetrail.operators.htmltree import Document, step
from pricetrail.plans import profiles
from tests.compare import canon

PLAIN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def num(text):
    if text is None:
        return None
    t = text.strip()
    return float(t) if PLAIN.fullmatch(t) else None


def comma_decimal(text):
    return None if text is None else num(text.replace(".", "").replace(",", "."))


def fetch_rows(root, source):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    path = os.path.join(root, "page_fetches.parquet")
    cur = con.execute(f"SELECT * FROM read_parquet('{path}') WHERE source = '{source}'")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def outcomes(rows):
    best = {}
    for r in rows:
        k = (r["run_id"], r["url"])
        rank = (r["attempt"], r["fetched_at"], r["fetch_id"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return [v[1] for v in best.values()]


def first_wins(rows, key, order):
    kept = {}
    for r in sorted(rows, key=order):
        kept.setdefault(key(r), r)
    return list(kept.values())


def observation(r, product, price, pnd, currency, url):
    ts = r["fetched_at"].astimezone(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    return (r["run_id"], r["store"], product, price, pnd, currency, None, 0.0, "", url, ts)


def shared_platform(root):
    rows = outcomes([r for r in fetch_rows(root, "vitrina") if r["html"] is not None and r["role"] == "listing"])
    out = []
    for r in rows:
        doc = Document(r["html"], fast=False)
        for i, card in enumerate(doc.find_all(doc.root, step("div", data_disp="1"))):
            link = doc.find(card, step("a", cls="tit"))
            sale = doc.find(card, step("strong", cls_exact="precio venta"))
            if sale is None:
                continue
            price = comma_decimal(doc.text(doc.find(sale, step("span", cls="monto"))))
            old = doc.find(card, step("del", cls_exact="precio lista"))
            pnd = comma_decimal(doc.text(doc.find(old, step("span", cls="monto")))) if old else price
            if price is None or pnd is None:
                continue
            cur = doc.text(doc.find(sale, step("span", cls="sim")))
            cur = None if cur is None else cur.replace("USD", "U$S").replace("UYU", "$")
            obs = observation(r, doc.text(link), price, pnd, cur, None if link is None else link.attrs.get("href"))
            out.append((obs, (r["category_idx"], r["page_idx"], i, r["url"])))
    kept = first_wins(out, key=lambda o: (o[0][0], o[0][2], o[0][3], o[0][4]), order=lambda o: o[1])
    return [o[0] for o in kept]


def truncated(rows, order_key):
    first_fail = {}
    for r in rows:
        if (r["error"] is not None or r["status"] != 200) and r[order_key] is not None:
            k = (r["run_id"], r["part_idx"], r["menu_idx"], r["category_idx"])
            first_fail[k] = min(first_fail.get(k, 10 ** 9), r[order_key])
    kept = []
    for r in rows:
        if r["error"] is not None or r["status"] != 200 or r["html"] is None:
            continue
        stop = first_fail.get((r["run_id"], r["part_idx"], r["menu_idx"], r["category_idx"]))
        if stop is None or (r[order_key] is not None and r[order_key] < stop):
            kept.append(r)
    return kept


def article_profile(root):
    rows = truncated(outcomes([r for r in fetch_rows(root, "tacuru") if r["role"] == "listing"]), "page_idx")
    out = []
    for r in rows:
        doc = Document(r["html"], fast=False)
        for i, card in enumerate(doc.find_all(doc.root, step("article", itemtype="http://schema.org/Product"))):
            before = doc.find(card, step("div", cls="precio_antes"))
            any_price = doc.find(card, step("span", itemprop="price"))
            if before is not None:
                cont = doc.path(card, (step("div", cls="precio_cont"), step("span", itemprop="price")))
                price, pnd = num(doc.text(cont)), num(doc.text(doc.find(before, step("span", cls="antes"))))
            elif any_price is not None:
                price = pnd = num(doc.text(any_price))
            else:
                price = pnd = 0.0
            if price is None or pnd is None:
                continue
            if before is None and any_price is None:
                cur = ""
            else:
                cur = doc.text(doc.find(card, step("span", cls="pmoneda")))
                cur = None if cur is None else cur.replace("$U", "$").replace("USD", "U$S")
            name = doc.find(card, step("span", itemprop="name"))
            link = doc.path(card, (step("div", cls="accont"), step("a")))
            href = None if link is None else link.attrs.get("href")
            obs = observation(r, "No name given" if name is None else doc.text(name), price, pnd, cur,
                              None if href is None else "https://tacuru-tecno.example/" + href)
            out.append((obs, (r["category_idx"], r["page_idx"], i, r["url"])))
    kept = first_wins(out, key=lambda o: (o[0][0], o[0][2], o[0][3], o[0][4]), order=lambda o: o[1])
    return [o[0] for o in kept]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shared_platform_matches_plain_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = profiles.vitrina_observations(spark, root).collect()
    assert canon(got) == canon(shared_platform(root))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_article_profile_matches_plain_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = profiles.tacuru_observations(spark, root).collect()
    assert canon(got) == canon(article_profile(root))


def open_paging_profile(root):
    rows = truncated(outcomes([r for r in fetch_rows(root, "quillay") if r["role"] == "listing"]), "page_idx")
    out = []
    for r in rows:
        doc = Document(r["html"], fast=False)
        for i, card in enumerate(doc.find_all(doc.root, step("li", cls="product"))):
            box = doc.find(card, step("div", cls_exact="container-price price-card"))
            spans = [] if box is None else [doc.text(s) for s in doc.find_all(box, step("span"))]
            if len(spans) < 2:
                continue
            price = num(spans[1].replace("$", "").replace(".", ""))
            c = spans[0]
            for part in ("$", ".", "\r", "\n", " "):
                c = c.replace(part, "")
            pnd = price if c == "" else num(c)
            if price is None or pnd is None:
                continue
            title = doc.find(card, step("h4", cls="card-title"))
            name = doc.text(title)
            name = None if name is None else name.replace("\nCL", "").replace("\n", "")
            link = doc.find(title, step("a")) if title is not None else None
            cur = "$" if "$" in spans[1] else "U$S"
            obs = observation(r, name, price, pnd, cur, None if link is None else link.attrs.get("href"))
            out.append((obs, (r["category_idx"], r["page_idx"], i, r["url"])))
    kept = first_wins(out, key=lambda o: (o[0][0], o[0][2], o[0][3], o[0][4]), order=lambda o: o[1])
    return [o[0] for o in kept]


def discovered_profile(root):
    rows = truncated(outcomes([r for r in fetch_rows(root, "ombu") if r["role"] == "listing"]), "page_no")
    out = []
    span = step("span", cls="jsx-4135487716")
    for r in rows:
        doc = Document(r["html"], fast=False)
        for i, card in enumerate(doc.find_all(doc.root, step("div", itemprop="offers"))):
            main = doc.find(card, step("div", cls_exact="jsx-585964327 main gridView")) or \
                doc.find(card, step("div", cls_exact="jsx-585964327 main gridView AB"))
            text = None if main is None else doc.text(doc.find(main, span))
            t = None if text is None else text.replace(".", "")
            if t is not None and "$" in t:
                cur, price = "$", num(t.replace("$", ""))
            elif t is not None and "USD " in t:
                cur, price = "U$S", num(t.replace("USD ", ""))
            else:
                cur, price = None, 0.0
            sub = doc.find(card, step("div", cls_exact="jsx-585964327 sub gridView")) or \
                doc.find(card, step("div", cls_exact="jsx-585964327 sub gridView AB"))
            if sub is None:
                pnd = price
            else:
                spans = [doc.text(s) for s in doc.find_all(sub, span)]
                pnd = None if len(spans) < 3 else num(
                    spans[2].replace(".", "").replace("$", "").replace("USD", ""))
            if price is None or pnd is None:
                continue
            link = doc.find(card, step("a"))
            href = None if link is None else link.attrs.get("href")
            obs = observation(r, doc.text(doc.find(card, step("h2"))), price, pnd, cur,
                              None if href is None else "https://ombu-construye.example" + href)
            out.append((obs, (r["menu_idx"], r["category_idx"], r["page_no"], i, r["url"])))
    kept = first_wins(out, key=lambda o: (o[0][0], o[0][2], o[0][3], o[0][4]),
                      order=lambda o: tuple(-1 if v is None else v for v in o[1][:4]) + (o[1][4],))
    return [o[0] for o in kept]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_open_paging_profile_matches_plain_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = profiles.quillay_observations(spark, root).collect()
    assert canon(got) == canon(open_paging_profile(root))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_discovered_profile_matches_plain_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = profiles.ombu_observations(spark, root).collect()
    assert canon(got) == canon(discovered_profile(root))
