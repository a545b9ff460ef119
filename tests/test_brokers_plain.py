"""Broker trades against a plain-Python reading of the same rules.

The pages are read with regular expressions instead of the select step, and
the winner per key is chosen with a dictionary, so the two share no code."""

import html
import os
import re

import pyarrow.parquet as pq
import pytest

from marketframe.plans import brokers
from marketframe.sources.tables import table_path

TABLE = re.compile(r"<table[^>]*>(.*?)</table>", re.S)
ROW = re.compile(r"<tr[^>]*>(.*?)</tr>", re.S)
CELL = re.compile(r"<t[dh][^>]*>(.*?)</t[dh]>", re.S)
T11 = re.compile(r"<div[^>]*class=\"[^\"]*\bt11\b[^\"]*\"[^>]*>(.*?)</div>", re.S)
SCRIPT = re.compile(r"<script[^>]*>(.*?)</script>", re.S)
LINK = re.compile(r"<a[^>]*>(.*?)</a>", re.S)
CALL = re.compile(r"GenLink2stk\('(\w+)','([^']+)'\);")


def text(fragment):
    return html.unescape(re.sub(r"<[^>]+>", "", SCRIPT.sub("", fragment)))


def decode(body):
    for charset in ("utf-8", "cp950"):
        try:
            return bytes(body).decode(charset)
        except UnicodeDecodeError:
            pass
    return None


def meta(path):
    out = {}
    for part in (path or "").split("_"):
        if "-" in part:
            key, value = part.split("-", 1)
            out[key] = value
    return out


def number(cell):
    s = text(cell).replace(",", "").strip()
    return int(s) if re.fullmatch(r"[+-]?[0-9]+", s) else None


def stock(cell):
    script = SCRIPT.search(cell)
    if script:
        call = CALL.search(script.group(1))
        return (call.group(1), call.group(2)) if call else (None, None)
    link = LINK.search(cell)
    if not link:
        return None, None
    m = re.match(r"([A-Za-z0-9]+)(.*)$", text(link.group(1)), re.S)
    return (m.group(1), m.group(2)) if m else (None, None)


def plain_trades(folder):
    pages = pq.read_table(table_path(folder, "landed_pages")).to_pylist()
    best = {}
    for p in pages:
        if p["source"] != "broker" or p["status"] != 200 or p["body"] is None:
            continue
        doc = decode(p["body"])
        if doc is None:
            continue
        t11 = T11.search(doc)
        day = text(t11.group(1))[-8:] if t11 else ""
        if not re.fullmatch(r"[0-9]{8}", day):
            continue
        try:
            date = __import__("datetime").date(int(day[:4]), int(day[4:6]), int(day[6:]))
        except ValueError:
            continue
        main = doc.find('id="oMainTable"')
        if main < 0:
            continue
        tables = TABLE.findall(doc[main:])
        m = meta(p["path"])
        for t_no, table in enumerate(tables[1:3]):
            rows = ROW.findall(table)
            header = [text(c) for c in CELL.findall(rows[1])] if len(rows) > 1 else []
            kind = "Amount" if "買進金額" in header else "Volume"
            for r_no, row in enumerate(rows[2:]):
                cells = CELL.findall(row)
                sid, sname = stock(cells[0]) if cells else (None, None)
                buy = number(cells[1]) if len(cells) > 1 else None
                sell = number(cells[2]) if len(cells) > 2 else None
                key = (m.get("BrokerCode"), m.get("BranchCode"), date, sid, kind)
                order = (p["seq"], t_no, r_no)
                if key not in best or order < best[key][0]:
                    best[key] = (order, (m.get("BrokerName"), m.get("BranchName"), sname, buy, sell))
    return sorted(((k[0], v[0], k[1], v[1], k[2], k[4], k[3], v[2], v[3], v[4]) for k, (_, v) in best.items()),
                  key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_broker_trades_match_a_plain_reading(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = sorted((tuple(r) for r in brokers.broker_trades_ingest(spark, folder).collect()), key=repr)
    want = plain_trades(folder)
    assert len(got) == len(want)
    assert got == want
