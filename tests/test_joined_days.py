"""Jobs that put the stored data of a day together. All pages, stocks and brokers are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from marketframe.plans import brokers, statements

from landing import ARCHIVE_SCHEMA, page, write, zip_bytes
from test_statements import filing

OPTIONS = "<select><option value='1A00'>元星證券</option><option value='2B00'>遠山</option></select>"
BRANCH = "BrokerCode-{}_BrokerName-n_BranchName-n_BranchCode-{}__E_20230210201736.txt"


def test_filings_with_their_ledger_entry(spark, folder):
    files = {"report-2330-2023Q1.html": filing(), "report-2330-2022Q3.html": filing("Oops"), "report-bad.html": filing(), "report-1-2023Q2.html": b"\xff\xfe\xfa"}
    write(folder, "filing_archives", [{"archive_id": 1, "path": "a.zip", "landed_at": dt.datetime(2023, 5, 1), "content": zip_bytes(files)}], ARCHIVE_SCHEMA)
    got = {r.member_name[7:-5]: (r.stock_id, r.year, r.quarter, r.status, r.reason, r["items"], r.statements and [(s.statement, [i.code for i in s["items"]]) for s in r.statements])
           for r in statements.filing_ingest(spark, folder).collect()}
    rest = [("cash_flows", ["A100"]), ("income_statement", ["4000"])]
    assert got == {
        "2330-2023Q1": ("2330", 2023, "Q1", "completed", None, 6, [("balance_sheet", ["1100", "1200", "1300", "2100"]), *rest]),
        "2330-2022Q3": ("2330", 2022, "Q3", "problem", "bad_title", 2, rest),
        "bad": ("report", None, None, "problem", "bad_name", 0, None),
        "1-2023Q2": ("1", 2023, "Q2", "problem", "parse_error", 0, None)}
