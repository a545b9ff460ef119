"""Jobs on companies, their holders, peers and filings against plain loops over the tables they combine."""

import datetime as dt
import math
import re
import statistics
from decimal import Decimal

import pyarrow as pa
import pytest

from landing import ARCHIVE_SCHEMA, write, zip_bytes
from marketframe.plans import  filings, statements
from marketframe.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sf(request, data_root):
    return f"{data_root}/{request.param}"


def _near(a, b):
    return a == b or None not in (a, b) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def _ratio(a, b, less=0):
    return None if a is None or b is None or b <= 0 else float(a) / float(b) - less


def _statement(items):
    """A made-up balance sheet with the given (code, amount) rows."""
    rows = "".join(f'<tr><td>{c}</td><td><span class="zh">x</span><span class="en">x</span></td><td class="amt">{a}</td></tr>' for c, a in items)
    head = '<tr><th><span class="en">Balance Sheet</span></th></tr><tr><th>a</th><th>b</th><th>c</th></tr>'
    return f"<html><body><table>{head}{rows}<tr><td>f</td></tr><tr><td>g</td></tr></table></body></html>".encode()


def test_filing_revisions(spark, folder):
    name = "report-2330-2023Q1.html"

    def archive(number, day, *versions):
        members = {f"{k}/{name}": _statement(v) for k, v in enumerate(versions)}
        return {"archive_id": number, "path": f"{number}.zip", "landed_at": dt.datetime(2023, 5, day), "content": zip_bytes(members)}

    write(folder, "filing_archives", [archive(1, 2, [("10", "5"), ("10", "6"), ("11", "7")], [("10", "5"), ("10", "8"), ("11", "7")])], ARCHIVE_SCHEMA)
    resent = archive(2, 2, [("10", "5"), ("12", "")])
    write(folder, "filing_resends", [resent, resent | {"archive_id": 3, "content": b"cut off"}], ARCHIVE_SCHEMA)
    got = sorted(tuple(r)[4:7] + tuple(r)[8:] for r in statements.filing_revisions(spark, folder).collect())
    assert got == [(2, "10", 2, "changed", Decimal(6), Decimal(8)), (3, "10", 2, "removed", Decimal(8), None),
                   (3, "11", 1, "removed", Decimal(7), None), (3, "12", 1, "added", None, None)]
