"""Filing archives: expansion, keys, classification, items and heading paths."""

import datetime as dt

from marketframe.plans import statements

from landing import ARCHIVE_SCHEMA, write, zip_bytes

SP = "　"


def row(code, en, zh, amt=None):
    cells = f"<td>{code}</td><td><span class='zh'>{zh}</span><span class='en'>{en}</span></td>"
    if amt is not None:
        cells += f"<td class='amt'>{amt}</td><td class='amt'>999</td>"
    return f"<tr>{cells}</tr>"


def statement(title, body_rows):
    head = (f"<tr><th colspan=4><span class='zh'>表</span><span class='en'>{title}</span></th></tr>"
            "<tr><th>代號</th><th>會計項目</th><th><span class='en'>2023/03/31</span></th>"
            "<th><span class='en'>2022/12/31</span></th></tr>")
    footers = row("", "(see notes)", "附註") + row("", "Chairman:", "負責人")
    return f"<table>{head}{''.join(body_rows)}{footers}</table>"


# Heading A; indented heading B; items 1, 2; indented heading C; item 3;
# unindented heading D; item 4; then the two footer rows.
HIERARCHY = [
    row("", "A", "甲"),
    row("", f"{SP}B", "乙"),
    row(f"{SP}{SP}1100", f"{SP}{SP}Item one", "一", "1,000"),
    row(f"{SP}{SP}1200", f"{SP}{SP}Item two", "二", "(2,000)"),
    row("", f"{SP}C", "丙"),
    row(f"{SP}{SP}1300", f"{SP}{SP}Item three", "三", ""),
    row("", "D", "丁"),
    row("2100", "Item four", "四", "4"),
]


def test_heading_with_code_captures_pending_items(spark, folder):
    """A heading whose code cell holds only U+3000 does not close the pending
    group, so the items before it are filed under it too."""
    body = [row("", "A", "甲"), row(f"{SP}1100", f"{SP}Item one", "一", "1"), row(SP, f"{SP}B", "乙"),
            row(f"{SP}{SP}1200", f"{SP}{SP}Item two", "二", "2")]
    tables = [statement("Balance Sheet", body), statement("Statement of Comprehensive Income", []),
              statement("Statements of Cash Flows", [])]
    html = f"<html><body>{''.join(tables)}</body></html>".encode("utf-8")
    write(folder, "filing_archives", [{"archive_id": 1, "path": "a.zip", "landed_at": dt.datetime(2023, 1, 1),
                                       "content": zip_bytes({"report-1101-2023Q1.html": html})}], ARCHIVE_SCHEMA)
    paths = {r.row_no: [p.en for p in r.path] for r in statements.statement_hierarchy(spark, folder).collect()}
    assert paths == {3: ["a", "b"], 5: ["a", "b"]}


def filing(first_title="Balance Sheet") -> bytes:
    tables = [statement(first_title, HIERARCHY),
              statement("Statement of Comprehensive Income", [row("4000", "Revenue", "收入", "10")]),
              statement("Statements of Cash Flows", [row("A100", "Cash", "現金", "7")])]
    return f"<html><body>{''.join(tables)}</body></html>".encode("utf-8")


def archives(folder):
    t = dt.datetime(2023, 11, 20, 8)
    first = zip_bytes({"report-2330-2023Q1.html": filing(), "nested/report-2330-2022Q3.html": filing("Oops"),
                       "nested/": b"", "report-bad.html": filing()})
    second = zip_bytes({"sub/report-2330-2023Q1.html": filing().replace(b"1,000", b"1,500")})
    write(folder, "filing_archives", [
        {"archive_id": 1, "path": "a.zip", "landed_at": t, "content": first},
        {"archive_id": 2, "path": "b.zip", "landed_at": t + dt.timedelta(hours=1), "content": second},
        {"archive_id": 3, "path": "c.zip", "landed_at": t, "content": b"not a zip"},
    ], ARCHIVE_SCHEMA)


def test_zip_expand_latest_member_wins(spark, folder):
    archives(folder)
    got = {r.member_name: r.archive_path for r in statements.zip_expand(spark, folder).collect()}
    assert got == {"report-2330-2023Q1.html": "b.zip", "report-2330-2022Q3.html": "a.zip",
                   "report-bad.html": "a.zip"}
    assert [r.archive_id for r in statements.zip_problems(spark, folder).collect()] == [3]


def test_filing_keys(spark, folder):
    archives(folder)
    got = {r.member_name: (r.stock_id, r.year, r.quarter, r.date, r.valid)
           for r in statements.filing_keys(spark, folder).collect()}
    assert got["report-2330-2022Q3.html"] == ("2330", 2022, "Q3", dt.date(2022, 8, 15), True)
    assert got["report-bad.html"][1:] == (None, None, None, False)


def test_items_paths_and_ledger(spark, folder):
    archives(folder)
    items = {(r.statement, r.row_no): r for r in statements.statement_items(spark, folder).collect()
             if r.quarter == "Q1"}
    assert {k: (v.code, v.amount_raw, v.amount) for k, v in items.items() if k[0] == "balance_sheet"} == {
        ("balance_sheet", 4): ("1100", "1,500", 1500), ("balance_sheet", 5): ("1200", "(2,000)", -2000),
        ("balance_sheet", 7): ("1300", "", None), ("balance_sheet", 9): ("2100", "4", 4)}
    assert items[("balance_sheet", 4)].subject_en == "item one"
    assert items[("balance_sheet", 4)].period == "2023/03/31"
    paths = {(r.statement, r.row_no): [p.en for p in r.path]
             for r in statements.statement_hierarchy(spark, folder).collect() if r.quarter == "Q1"}
    assert paths[("balance_sheet", 4)] == ["a", "b"] and paths[("balance_sheet", 5)] == ["a", "b"]
    assert paths[("balance_sheet", 7)] == ["a", "c"]
    assert paths[("balance_sheet", 9)] == ["d"]
    assert paths[("income_statement", 2)] == ["revenue"]
    ledger = {r.member_name: (r.status, r.reason, r.items) for r in statements.filing_ledger(spark, folder).collect()}
    assert ledger == {"report-2330-2023Q1.html": ("completed", None, 6),
                      "report-2330-2022Q3.html": ("problem", "bad_title", 2),
                      "report-bad.html": ("problem", "bad_name", 0)}
    classified = {(r.member_name, r.table_no): (r.statement, r.known)
                  for r in statements.statement_classify(spark, folder).collect()}
    assert classified[("report-2330-2022Q3.html", 0)] == ("balance_sheet", False)
    filings = statements.filing_assemble(spark, folder).collect()
    assert sorted((f.stock_id, f.quarter, len(f.statements)) for f in filings) == [
        ("2330", "Q1", 3), ("2330", "Q3", 2)]


def test_heading_paths_are_worked_out_once_per_table(spark, folder, capsys):
    write(folder, "filing_archives", [{"archive_id": 1, "path": "a.zip", "landed_at": dt.datetime(2023, 5, 1), "content": zip_bytes({})}], ARCHIVE_SCHEMA)
    statements.statement_hierarchy(spark, folder).explain()
    assert capsys.readouterr().out.count("aggregate(") == 1
