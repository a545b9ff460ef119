"""URL rules against a plain comparison of every url with every rule. All hosts and rules are made up for the tests."""

import itertools
import re

from marketframe.llm import url_rules

HOSTS = ["net", "a.net", "x.a.net", "Sub.X.A.net", "xa.net", "b.org", ".net", "a..net", "a.net:80", ""]
PATHS = ["", "/", "/en", "/en/", "/en/1", "/english/1", "/de/x/y/z?u=/en/", "?q=1", "#/en/", "/en//1/"]
RULES = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("A.net", "/en", "block"), ("x.a.net", "", "allow"), ("b.org", "/de/x/y/", "block"),
         ("b.org", "/de/x/y/", "allow"), ("org", "/de/x/y/z", "allow"), ("a.net", None, "allow"), (None, "/", "block")]


def _plain(url, rules):
    found = re.search("(?s)://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]+", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [(len(h) + len(p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_verdicts_match_a_plain_comparison(spark):
    urls = [f"http://{h}{p}" for h, p in itertools.product(HOSTS, PATHS)] + [None, "", "no host", "http://a.net/en/http://b.org/", "http://a.net/\n/en/"]
    rows = [(k, u, "x", "y") for k, u in enumerate(urls + urls[:20])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rule string")
    plain = [(h.lower(), p or "", v) for h, p, v in RULES if h is not None]
    got = {r.page: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()}
    assert got == {row: _plain(row[1], plain) for row in rows}


def test_allowed_pages_keep_their_columns(spark):
    pages = spark.createDataFrame([("http://a.net/", "h", 1), ("http://a.org/", "h", 2), (None, None, None)], "url string, host string, verdict int")
    rules = spark.createDataFrame([("net", "/", "block")], "host string, path string, verdict string")
    assert sorted(url_rules.allowed_pages(pages, rules).collect(), key=str) == [("http://a.org/", "h", 2), (None, None, None)]
    assert url_rules.allowed_pages(pages, rules.limit(0)).count() == 3
    assert url_rules.allowed_pages(pages.limit(0), rules).columns == pages.columns
