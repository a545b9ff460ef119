"""Statement items against a plain-Python reading of the same rules: the
archives are opened with zipfile, the tables read with regular expressions
and the item rules applied row by row."""

import io
import os
import re
import zipfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from marketframe.plans import statements
from marketframe.sources.tables import table_path

from test_brokers_plain import ROW, TABLE, decode, text

CELL = re.compile(r"<(t[dh])([^>]*)>(.*?)</t[dh]>", re.S)
TITLES = {"Balance Sheet": "balance_sheet", "Statement of Comprehensive Income": "income_statement",
          "Statements of Cash Flows": "cash_flows"}


def span(cls, fragment):
    m = re.search(r"<span[^>]*class=\"[^\"]*\b" + cls + r"\b[^\"]*\"[^>]*>(.*?)</span>", fragment, re.S)
    return None if m is None else text(m.group(1))


def amount(raw):
    s = raw.replace(",", "").strip()
    neg = s.startswith("(") and s.endswith(")")
    inner = s[1:-1] if neg else s
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", inner):
        return None
    return -Decimal(inner) if neg else Decimal(inner)


def members(folder):
    best = {}
    for a in pq.read_table(table_path(folder, "filing_archives")).to_pylist():
        try:
            with zipfile.ZipFile(io.BytesIO(a["content"])) as zf:
                files = [(i.filename, zf.read(i)) for i in zf.infolist() if not i.is_dir()]
        except (zipfile.BadZipFile, OSError, ValueError, EOFError):
            continue
        for pos, (path, content) in enumerate(files):
            name = path.rsplit("/", 1)[-1]
            order = (a["landed_at"], a["archive_id"], pos)
            if name not in best or order > best[name][0]:
                best[name] = (order, content)
    return {name: content for name, (_, content) in best.items()}


def plain_items(folder):
    out = []
    for name, content in members(folder).items():
        parts = name[:-len(".html")].split("-") if name.endswith(".html") else []
        if len(parts) < 2 or not re.fullmatch(r"[0-9]{4}Q[1-4]", parts[-1]):
            continue
        doc = decode(content)
        if doc is None:
            continue
        for table in TABLE.findall(doc)[:3]:
            rows = [CELL.findall(r) for r in ROW.findall(table)]
            ths = [c for c in rows[0] if c[0] == "th"] if rows else []
            title = span("en", ths[0][2]) if ths else None
            statement = TITLES.get(title.strip() if title is not None else None)
            if statement is None:
                continue
            period_ths = [c for c in rows[1] if c[0] == "th"] if len(rows) > 1 else []
            period = span("en", period_ths[2][2]) if len(period_ths) > 2 else None
            period = None if period is None else period.strip()

            def code_raw(cells):
                tds = [c for c in cells if c[0] == "td"]
                return text(tds[0][2]) if tds else None

            for i in range(2, len(rows) - 2):
                raw, nxt = code_raw(rows[i]), code_raw(rows[i + 1])
                code = None if raw is None else raw.strip()
                if not code or (raw or "").count("　") < (nxt or "").count("　"):
                    continue
                row_html = "".join(f"<{t}{a}>{c}</{t}>" for t, a, c in rows[i])
                en, zh = span("en", row_html), span("zh", row_html)
                amts = [c for c in rows[i] if re.search(r"class=\"[^\"]*\bamt\b", c[1])]
                raw_amt = text(amts[0][2]).strip() if amts else None
                out.append((parts[-2], int(parts[-1][:4]), parts[-1][4:], statement, period, i, code,
                            None if en is None else en.strip().lower(), None if zh is None else zh.strip(),
                            raw_amt, None if raw_amt is None else amount(raw_amt)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_statement_items_match_a_plain_reading(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = sorted((tuple(r) for r in statements.statement_items(spark, folder).collect()), key=repr)
    want = plain_items(folder)
    assert len(got) == len(want)
    assert got == want
