"""Broker-branch pages to trades, flows, ledger and the broker master."""

import datetime as dt

from marketframe.plans import brokers

from landing import BRANCH_SCHEMA, PAGE_SCHEMA, page, write


def branch_page(t11_date: str, volume_rows, amount_rows) -> str:
    """A branch page: a date block and three tables nested in the main table."""
    def table(header, rows):
        body = "".join(f"<tr><td>{first}</td><td>{b}</td><td>{s}</td><td>0</td></tr>" for first, b, s in rows)
        return f"<table><tr><td colspan=4>title</td></tr><tr><td>券商</td>{header}<td>差額</td></tr>{body}</table>"
    vol = table("<td>買進張數</td><td>賣出張數</td>", volume_rows)
    amt = table("<td>買進金額</td><td>賣出金額</td>", amount_rows)
    return (f"<html><body><div class='t11'>元星-松山 資料日期：{t11_date}</div>"
            f"<table id='oMainTable'><tr><td><table><tr><td>區間</td></tr></table>{vol}{amt}</td></tr></table>"
            "</body></html>")


SCRIPT = "<script>\n<!--\nGenLink2stk('AS3782','凱強昌光電');\n//-->\n</script>"
LINK = "<a href='/z?a=8343'>8343台昌遠化工</a>"
NAME_E = "BrokerCode-1A00_BrokerName-元星證券_BranchName-元星-松山_BranchCode-1A01__E_20230103201736.txt"
NAME_B = "BrokerCode-1A00_BrokerName-元星證券_BranchName-元星-松山_BranchCode-1A01__B_20230103201737.txt"


def landed(folder):
    rows = [
        page(1, "broker", branch_page("20230103", [(LINK, "1,200", "300")], []), path=NAME_E),
        page(2, "broker", branch_page("20230103", [], [(SCRIPT, "20,400", "9,462"), (LINK, "5", "7")]),
             path=NAME_B, charset="cp950"),
        # Fetched again later with other numbers: the first write wins.
        page(3, "broker", branch_page("20230103", [(LINK, "9", "9")], []), path=NAME_E),
        page(4, "broker", branch_page("查無資料", [(LINK, "1", "1")], []), path=NAME_E),
        page(5, "broker", None, path=NAME_E, status=504),
        page(6, "broker", "<html><body>maintenance</body></html>", path=NAME_E),
        page(7, "broker", b"\xff\xfe\xfa broken", path=NAME_E),
    ]
    write(folder, "landed_pages", rows, PAGE_SCHEMA)


def test_trades_first_write_wins(spark, folder):
    landed(folder)
    got = {(r.stock_id, r.transaction_type): (r.buy, r.sell, r.stock_name)
           for r in brokers.broker_trades_ingest(spark, folder).collect()}
    assert got == {("8343", "Volume"): (1200, 300, "台昌遠化工"),
                   ("AS3782", "Amount"): (20400, 9462, "凱強昌光電"),
                   ("8343", "Amount"): (5, 7, "台昌遠化工")}
    row = brokers.broker_trades_ingest(spark, folder).first()
    assert (row.broker_code, row.branch_code, row.branch_name, row.date) == \
        ("1A00", "1A01", "元星-松山", dt.date(2023, 1, 3))


def test_flows_combine_sides(spark, folder):
    landed(folder)
    got = {r.stock_id: (r.buy_volume, r.sell_volume, r.buy_amount, r.sell_amount)
           for r in brokers.broker_flows(spark, folder).collect()}
    assert got == {"8343": (1200, 300, 5, 7), "AS3782": (0, 0, 20400, 9462)}


def test_ledger_statuses(spark, folder):
    landed(folder)
    got = {r.page_id: (r.status, r.rows) for r in brokers.broker_page_ledger(spark, folder).collect()}
    assert got == {1: ("completed", 1), 2: ("completed", 2), 3: ("completed", 1), 4: ("completed", 0),
                   5: ("skipped", 0), 6: ("problem", 0), 7: ("problem", 0)}


def test_branch_list_and_master(spark, folder):
    options = "".join(f"<option value='{c}'>{n}</option>" for c, n in
                      [("1A00", "元星證券"), ("5850", "口袋證券"), ("1A00X", "元星證券"), ("7000", "聯邦商銀")])
    write(folder, "landed_pages", [page(1, "broker_list", f"<select>{options}</select>")], PAGE_SCHEMA)
    lines = ["券商名稱,券商代碼", "元星證券-松山, 1A01", "口袋-營業部,5850", '"元星證券-板橋,分",1A02', "多,欄,位",
             "無代碼-台北", "元星證券-松山,1A01"]
    write(folder, "branch_csv", [{"file_name": "b.csv", "line_no": i + 1, "line": x} for i, x in enumerate(lines)],
          BRANCH_SCHEMA)
    clean = {r.line_no: (r.name, r.broker_part, r.branch_code)
             for r in brokers.branch_list_clean(spark, folder).collect()}
    assert clean == {2: ("元星證券-松山", "元星證券", "1A01"), 3: ("口袋證券-營業部", "口袋證券", "5850"),
                     4: ("元星證券-板橋,分", "元星證券", "1A02"), 6: ("無代碼-台北", "無代碼", None),
                     7: ("元星證券-松山", "元星證券", "1A01")}
    match = {r.line_no: (r.broker_code, r.matched) for r in brokers.branch_broker_match(spark, folder).collect()}
    assert match[2] == ("1A00X", True) and match[6] == (None, False)
    master = {r.broker_name: (r.broker_code, r.branches) for r in brokers.broker_master_build(spark, folder).collect()}
    assert master["元星證券"] == ("1A00X", {"1A01": "元星證券-松山", "1A02": "元星證券-板橋,分"})
    assert master["聯邦商銀"] == ("7000", {})
    plan = brokers.broker_request_plan(spark, folder, "2023-02-09").collect()
    own = [r for r in plan if r.broker_name == "聯邦商銀"]
    assert sorted(r.kind for r in own) == ["B", "E"]
    assert own[0].url.endswith("&e=2023-2-9&f=2023-2-9") and own[0].branch_code == "7000"
    letter = [r for r in plan if r.branch_code == "1A01" and r.kind == "E"][0]
    assert letter.request_code == "0031004100300031"


def test_master_upsert_is_idempotent(spark, folder):
    write(folder, "landed_pages", [page(1, "broker_list", "<select><option value='1'>甲證券</option></select>")],
          PAGE_SCHEMA)
    write(folder, "branch_csv", [{"file_name": "b.csv", "line_no": 1, "line": "券商名稱,券商代碼"},
                                 {"file_name": "b.csv", "line_no": 2, "line": "甲證券-一,11"}], BRANCH_SCHEMA)
    stored = spark.createDataFrame([("甲證券", "0", {"BranchCode": "x", "9": "舊"}, "kept")],
                                   "broker_name string, broker_code string, branches map<string,string>, note string")
    once = brokers.broker_master_build(spark, folder, stored)
    twice = brokers.broker_master_build(spark, folder, once)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))
    row = once.first()
    assert row.note == "kept" and row.branches == {"11": "甲證券-一"}
