"""Url rules and their aliases on small made-up link graphs."""

from __future__ import annotations

from hypemeter.llm.url_filter import judge_urls

RULES = [("org", "/", "allow"), ("x.org", "/es/", "block"), ("com", "/de/", "block"), ("com", "/de/", "block")]
LINKS = [
    ("http://a.net/1", "https://b.com/de/1"), ("https://b.com/de/1", "http://c.net/1"), ("http://c.net/1", None),
    ("http://a.net/2", "http://b.com/de/2"), ("http://b.com/de/2", "http://y.org/2"), ("http://a.net/3", "http://a.net/3"),
]
PAGES = {
    "http://a.net/1": ("a.net", "/1", None, "block", True),
    "http://c.net/1": ("c.net", "/1", None, "block", True),
    "https://b.com/de/1": ("b.com", "/de/1", "com/de/", "block", False),
    "http://a.net/2": ("a.net", "/2", None, "allow", False),  # an alias is explicitly allowed
    "http://b.com/de/2": ("b.com", "/de/2", "com/de/", "block", False),
    "http://W.X.ORG/es/?q": ("w.x.org", "/es/", "x.org/es/", "block", False),
    "http://xx.org/es/": ("xx.org", "/es/", "org/", "allow", False),
    "http://x.org#/es/": ("x.org", "", None, "allow", False),
    "a://b?c://d/e": ("b", "", None, "allow", False),
    "no scheme/de/": ("", "", None, "allow", False),
    "": ("", "", None, "allow", False),
    None: ("", "", None, "allow", False),
}


def _judge(spark, pages, links):
    frame = spark.createDataFrame(pages, "page_id long, url string, host string")
    edges = spark.createDataFrame(links, "src string, dst string")
    return judge_urls(frame, edges, spark.createDataFrame(RULES, "host string, path string, verdict string"))


def test_verdicts(spark):
    rows = [(i, url, "other") for i, url in enumerate(PAGES)] + [(0, next(iter(PAGES)), "other")]
    found = _judge(spark, rows, LINKS).collect()
    assert len(found) == len(rows)
    for row in found:
        assert tuple(row)[1:] == PAGES[rows[row.page_id][1]]


def test_empty_tables(spark):
    assert _judge(spark, [], []).count() == 0
    assert _judge(spark, [(1, "http://x.org/es/", "")], []).first().verdict == "block"
