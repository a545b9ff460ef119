"""Filing index and download pages against a plain-Python reading."""

import os
import re
from urllib.parse import parse_qs, urlparse

import pyarrow.parquet as pq
import pytest

from marketframe.plans import filings
from marketframe.sources.tables import table_path

from test_brokers_plain import CELL, LINK, ROW, TABLE, decode, text


def pages(folder, source):
    for p in pq.read_table(table_path(folder, "landed_pages")).to_pylist():
        if p["source"] == source and p["status"] == 200 and p["body"] is not None:
            yield p, decode(p["body"]) or ""


def co_id(url):
    return parse_qs(urlparse(url).query).get("co_id", [None])[0]


def plain_index(folder):
    newest = {}
    for p, doc in pages(folder, "filing_index"):
        key = co_id(p["url"])
        if key not in newest or p["seq"] > newest[key][0]:
            newest[key] = (p["seq"], doc)
    out = []
    for key, (_, doc) in newest.items():
        tables = TABLE.findall(doc)
        rows = ROW.findall(tables[0]) if tables else []
        for i, row in enumerate(rows[1:], start=1):
            cells = CELL.findall(row)
            token = text(cells[0]).strip().split(" ")[0] if cells else ""
            year = int(token) if re.fullmatch(r"[0-9]+", token) else None
            desc = text(cells[1]).strip() if len(cells) > 1 else None
            link = LINK.search(cells[2]) if len(cells) > 2 else None
            if year is None or year < 101 or (desc is not None and "英文" in desc):
                continue
            out.append((key, i, year, desc, text(link.group(1)) if link else None))
    return sorted(out, key=repr)


def plain_links(folder):
    out = []
    for p, doc in pages(folder, "filing_download"):
        m = re.search(r"<a\s[^>]*href=\"([^\"]*)\"", doc)
        href = m.group(1) if m else None
        if href is not None and href.startswith("/"):
            href = filings.DOWNLOAD_BASE + href
        out.append((p["page_id"], co_id(p["url"]), href))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_filing_index_and_links_match_a_plain_reading(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    index = plain_index(folder)
    got = sorted((tuple(r) for r in filings.filing_index_filter(spark, folder).collect()), key=repr)
    assert got == index
    first = {}
    for key, row_no, _, _, name in index:
        if key not in first or row_no < first[key][0]:
            first[key] = (row_no, name)
    assert sorted(tuple(r) for r in filings.first_filing(spark, folder).collect()) == sorted(
        (k, v[1]) for k, v in first.items())
    links = sorted((tuple(r) for r in filings.filing_links_extract(spark, folder).collect()), key=repr)
    assert links == plain_links(folder)
