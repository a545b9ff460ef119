"""Stored news against a plain-Python reading of the same rules."""

import datetime as dt
import html
import os
import re

import pyarrow.parquet as pq
import pytest

from marketframe.plans import news
from marketframe.sources.tables import table_path

from test_brokers_plain import decode, text

HEADLINE = re.compile(r"<h1[^>]*itemprop=[\"']headline[\"'][^>]*>(.*?)</h1>", re.S)
TAG = re.compile(r"<span[^>]*class=[\"'][^\"']*(?<![\w-])_1E-R(?![\w-])[^\"']*[\"'][^>]*>(.*?)</span>", re.S)
TIME = re.compile(r"<time[^>]*>(.*?)</time>", re.S)
PARA = re.compile(r"<p(?:\s[^>]*)?>(.*?)</p>", re.S)


def own_texts(inner):
    """Text directly inside a paragraph: child elements and their text left out."""
    flat = re.sub(r"<(\w+)[^>]*>.*?</\1>", "\0", inner, flags=re.S)
    return [html.unescape(t) for t in re.split(r"<[^>]*>|\0", flat) if t]


def plain_news(folder):
    best = {}
    for p in pq.read_table(table_path(folder, "landed_pages")).to_pylist():
        if p["source"] != "news_article" or p["status"] != 200 or p["body"] is None:
            continue
        doc = decode(p["body"]) or ""
        h = HEADLINE.search(doc)
        headline = text(h.group(1)).strip() if h else ""
        if not headline:
            continue
        tags = [text(t) for t in TAG.findall(doc)]
        t = TIME.search(doc)
        token = text(t.group(1)).strip().split(" ")[0] if t else ""
        m = re.fullmatch(r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", token)
        try:
            date = dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3))) if m else None
        except ValueError:
            date = None
        content = [x for para in PARA.findall(doc) for x in own_texts(para)][4:]
        if headline not in best or p["seq"] > best[headline][0]:
            best[headline] = (p["seq"], (date, tags, content, p["url"]))
    return sorted(((k, *v[1]) for k, v in best.items()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_news_matches_a_plain_reading(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = sorted(((r.headline, r.date, list(r.tags), list(r.content), r.url)
                  for r in news.news_ingest(spark, folder).collect()), key=repr)
    assert got == plain_news(folder)
