"""Crawl planning and page gates over small made-up fetch logs."""

from __future__ import annotations

import tempfile

import pytest

from pricetrail.plans import pages
from tests.tables import empty_tables, page


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="crawl-")


def cat(source, paging, template, **kw):
    row = dict(source=source, enabled=True, store="S", part_idx=0, category_idx=0, url_template=template,
               paging=paging, rendered=False)
    row.update(kw)
    return row


def test_failed_pages_are_skipped_or_truncate_their_category(spark, folder):
    fetches = [
        page(1, "tacuru", "t?mo=0", "<p/>", page_idx=0),
        page(2, "tacuru", "t?mo=1", "<p/>", page_idx=1, status=500),
        page(3, "tacuru", "t?mo=2", "<p/>", page_idx=2),
        page(4, "tacuru", "t2?mo=0", "<p/>", page_idx=0, category_idx=1),
    ]
    root = empty_tables(spark, folder, page_fetches=fetches)
    assert sorted(r.fetch_id for r in pages.skip_failed_pages(spark, root).collect()) == [1, 3, 4]
    assert sorted(r.fetch_id for r in pages.truncate_at_first_failure(spark, root).collect()) == [1, 4]


def test_error_budget_fails_the_sixth_error(spark, folder):
    fetches = [page(i, "s", f"u{i}", None, status=None, error="Timeout", run_id="five") for i in range(5)]
    fetches += [page(10 + i, "s", f"v{i}", None, status=None, error="Timeout", run_id="six") for i in range(6)]
    root = empty_tables(spark, folder, page_fetches=fetches)
    got = {r.run_id: (r.errors, r.failed) for r in pages.error_budget(spark, root).collect()}
    assert got == {"five": (5, False), "six": (6, True)}


def test_soft_404_and_container_gates(spark, folder):
    fetches = [
        page(1, "tornasol", "a", '<h1 class="page-title">Sillas</h1>'),
        page(2, "tornasol", "b", '<h1 class="page-title">Página no encontrada</h1>'),
        page(3, "tornasol", "c", "<p>no heading</p>"),
        page(4, "tornasol", "d", '<h1 class="page-title">pagina no encontrada</h1>'),
    ]
    root = empty_tables(spark, folder, page_fetches=fetches)
    assert sorted(r.fetch_id for r in pages.drop_soft_404(spark, root).collect()) == [1, 4]
    gates = {r.fetch_id: r.gate for r in pages.page_gate_report(spark, root).collect()}
    assert gates == {1: "kept", 2: "soft_404", 3: "soft_404", 4: "kept"}


def test_retry_frontier_respects_attempt_budgets(spark, folder):
    fetches = [
        page(1, "s", "a", None, status=503, attempt=1),
        page(2, "s", "b", None, status=503, attempt=5),
        page(3, "ombu", "c", None, status=503, attempt=1),
        page(4, "ombu", "d", None, status=None, error="Timeout", attempt=2),
        page(5, "s", "e", "<p/>", status=200, attempt=1),
    ]
    root = empty_tables(spark, folder, page_fetches=fetches)
    got = sorted((r.url, r.last_attempt, r.last_status, r.next_attempt)
                 for r in pages.retry_frontier(spark, root).collect())
    assert got == [("a", 1, 503, 2), ("d", 2, None, 3)]


def _seed_html(menus):
    out = ""
    for name, items in menus:
        out += ('<div class="jsx-717690720 flyout-container"><div class="jsx-717690720 flyout-header">'
                f"{name}</div><ul>")
        out += "".join(f'<li class="jsx-5832954 service-item"><a href="{href}">{label}</a></li>'
                       for label, href in items)
        out += "</ul></div>"
    return out


def _pager_html(labels):
    return "<div>" + "".join(f'<button class="jsx-4278284191">{x}</button>' for x in labels) + "</div>"
