"""Day trades against a plain-Python reading of the same rules (regular
expressions instead of the select step, a dictionary for the winners)."""

import datetime as dt
import os
import re
from urllib.parse import parse_qs, urlparse

import pyarrow.parquet as pq
import pytest

from marketframe.plans import exchange
from marketframe.sources.tables import table_path

from test_brokers_plain import CELL, ROW, TABLE, decode, text

MEASURES = ("成交股數", "買進成交金額", "賣出成交金額")


def grouped(value):
    if value is None:
        return None
    s = value.replace(",", "")
    if re.fullmatch(r"[0-9](.*[0-9])?", s, re.S):
        return int(s) if re.fullmatch(r"[0-9]+", s) else None
    return 0


def plain_day_trades(folder):
    best = {}
    for p in pq.read_table(table_path(folder, "landed_pages")).to_pylist():
        if p["source"] != "day_trade" or p["status"] != 200 or p["body"] is None:
            continue
        doc = decode(p["body"])
        raw = parse_qs(urlparse(p["url"]).query).get("date", [""])[0]
        if doc is None or not re.fullmatch(r"[0-9]{8}", raw):
            continue
        date = dt.datetime.strptime(raw, "%Y%m%d").date()
        tables = TABLE.findall(doc)
        for t_no, table in ((1, tables[1] if len(tables) > 1 else ""), (3, tables[3] if len(tables) > 3 else "")):
            rows = [[text(c) for c in CELL.findall(r)] for r in ROW.findall(table)]
            at = next((i for i, r in enumerate(rows) if r and r[0] == "證券代號"), None)
            if at is None:
                continue
            header = rows[at]
            for r_no, cells in enumerate(rows[at + 1:]):
                named = dict(zip(header, cells))

                def part(piece):
                    return next((v for h, v in named.items() if piece in h), None)

                sid = named.get("證券代號")
                sid = None if sid is None else sid.replace(" ", "")
                name = named.get("證券名稱")
                mark = part("註記")
                row = (None if name is None else name.replace(" ", ""), None if mark is None else mark.replace(" ", ""),
                       *(grouped(part(m)) for m in MEASURES))
                order = (p["seq"], t_no, r_no)
                if (sid, date) not in best or order > best[(sid, date)][0]:
                    best[(sid, date)] = (order, row)
    return sorted(((k[0], v[0], k[1], *v[1:]) for k, (_, v) in best.items()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_day_trades_match_a_plain_reading(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = sorted((tuple(r) for r in exchange.day_trades_load(spark, folder).collect()), key=repr)
    assert got == plain_day_trades(folder)
