"""Bad pages, failed runs and gaps in the fetch log never stop or distort the rest."""

from __future__ import annotations

from pricetrail.plans import profiles, runs
from tests.tables import empty_tables, page

#: Made-up pages of the article profile; the second cannot be read to its end.
CARD = "<html><body><p>x</p></body></html>"
BROKEN = "<html><![foo[x]]><p>"


def test_malformed_page_is_a_reject(spark, tmp_path):
    pages = [page(1, "tacuru", "http://t.example/1", CARD), page(2, "tacuru", "http://t.example/2", BROKEN, page_idx=1)]
    root = empty_tables(spark, str(tmp_path), page_fetches=pages)
    assert profiles.tacuru_observations(spark, root, f"{tmp_path}/out").count() == 0
    rejects = spark.read.parquet(f"{tmp_path}/out/rejects").where("reason = 'bad_markup'").collect()
    assert [row.url for row in rejects] == ["http://t.example/2"]


def test_run_of_failed_pages_gives_no_rows(spark, tmp_path):
    catalogue = [dict(source="tacuru", enabled=True, store="Shop", part_idx=0, category_idx=0, url_template="http://t.example/{}", paging="list", rendered=False)]
    pages = [page(i, "tacuru", f"http://t.example/{i}", None, status=None, error="timeout", page_idx=i) for i in range(6)]
    root = empty_tables(spark, str(tmp_path), page_fetches=pages, shop_catalog=catalogue)
    assert runs.all_sources_run(spark, root).count() == 0
    assert [row.failed for row in runs.run_report(spark, root).collect()] == [True]
