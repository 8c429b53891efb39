"""URL rules against a plain restatement; the model against held-out labels."""

from __future__ import annotations

import re

from pricetrail.llm import url_labels, urls

#: Made up for the test.
ODD = [
    None, "", "no scheme", "http://", "https://EXAMPLE.com/en/x?y#z", "http://www.example.com/en/", "http://a.www.example.com/en/1", "x://net/es/",
    "http://badnet/es/", "http://a.net?/es/", "http://com", "http://com/", "http://ÉA.com/a\nb", "a://b://c/d", "\n://h/p", "http://sub.net/fr/#a", "http://org" + "/x" * 50000,
]


def plain(url: str | None) -> tuple:
    if "://" not in (url or ""):
        return "", "", None, None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(name + begin, verdict) for verdict, name, begin in urls.RULES if ("." + host).endswith("." + name) and path.startswith(begin)]
    return host, path, *max(fits, key=lambda f: len(f[0]), default=(None, None))


def test_rules_equal_plain_restatement(spark, sf001):
    given = [row.url for row in spark.read.parquet(f"{sf001}/pages.parquet").select("url").collect()]
    pages = spark.createDataFrame(list(enumerate(ODD + given)), "page_id long, url string")
    rows = urls.judge(pages).collect()
    assert len(rows) == len(ODD + given)
    for row in rows:
        host, path, rule, verdict = plain((ODD + given)[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict or verdict is None and row.verdict in ("allow", "block")


def test_model_tells_held_out_urls(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.1/pages.parquet")
    ruled = [row for row in urls.judge(pages, urls.fit([], [])).collect() if row.rule]
    texts, blocked = [row.host + row.path for row in ruled], [row.verdict == "block" for row in ruled]
    half = len(texts) // 2
    import pyarrow as pa

    found = urls._scores(pa.array(texts[half:]), urls.fit(texts[:half], blocked[:half])) > 0
    assert (found == blocked[half:]).mean() > 0.95


def test_unseen_urls_without_a_rule_are_told_by_what_they_are(spark):
    """Made up; none of the hosts and page names is in the labelled table."""
    unwanted = ["royal-casino-club", "poker-palace-bonus", "free-xxx-tube", "hot-porno-clips", "generic-viagra-store", "casino-gratuit", "erotik-kontakte", "popup-adserver"]
    ordinary = ["village-library", "university-press", "naturmuseum", "musee-de-la-ville", "biblioteca-central", "garden-history", "qzrvk", "tlonmar"]
    assert not {*unwanted, *ordinary} & {*url_labels.UNWANTED, *url_labels.ORDINARY}
    places = [("org", "/de/"), ("org", "/es/"), ("example.org", "/fr/"), ("net", "/en/"), ("example.net", "/de/"), ("info", "/")]
    given = [(f"https://{name}.{ending}{folder}17", kind) for kind, names in (("block", unwanted), ("allow", ordinary)) for name in names for ending, folder in places]
    rows = urls.judge(spark.createDataFrame([(i, url) for i, (url, _) in enumerate(given)], "page_id long, url string")).collect()
    assert all(row.rule is None for row in rows)
    for kind in ("block", "allow"):
        right = [row.verdict == kind for row in rows if given[row.page_id][1] == kind]
        assert sum(right) >= 0.9 * len(right)


def test_one_kind_of_label_and_empty_table(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x")], "page_id long, url string")
    assert urls.judge(pages, urls.fit(["a"], [True])).first().verdict == "block"
    assert urls.judge(pages).first().verdict == "allow"
    assert urls.judge(pages.where("false")).count() == 0
