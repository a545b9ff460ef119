"""Exchange feeds: day-trade tables, quotes and shareholding bands."""

import datetime as dt
import re
from decimal import Decimal

from marketframe.plans import exchange

from landing import FEED_SCHEMA, PAGE_SCHEMA, page, write

HEADERS = ["證券代號", "證券名稱", "暫停現股賣出後現款買進當沖註記", "當日沖銷交易成交股數",
           "當日沖銷交易買進成交金額", "當日沖銷交易賣出成交金額"]


def day_trade_page() -> str:
    """A report page of two stocks made up for the test."""
    td_header = "<tr>" + "".join(f"<td>{h}</td>" for h in HEADERS) + "</tr>"
    th_header = "<tr>" + "".join(f"<th>{h[:7]}<br>{h[7:]}</th>" if i == 2 else f"<th>{h}</th>"
                                 for i, h in enumerate(HEADERS)) + "</tr>"
    first = "<tr><td>7701</td><td>晴空電子</td><td></td><td>12,000</td><td>3,456,700</td><td>3,460,050</td></tr>"
    second = "<tr><td>0088Z</td><td>藍海債券</td><td> </td><td>5,000</td><td>98,100</td><td>97,650</td></tr>"
    return ("<html><body><table><tr><td>summary</td></tr></table>"
            f"<table><tr><td>title</td></tr>{td_header}{first}</table>"
            "<table><tr><td>notes</td></tr></table>"
            f"<table><tr><td>title</td></tr>{th_header}{second}</table></body></html>")


def test_day_trade_golden_rows(spark, folder):
    url = "https://www.exchange.example/exchangeReport/TWTB4U?response=html&date=20230103"
    broken = "<html><body><table></table><table><tr><td>no header</td></tr></table></body></html>"
    write(folder, "landed_pages", [page(1, "day_trade", day_trade_page(), url=url),
                                   page(2, "day_trade", broken, url=url.replace("0103", "0104"))], PAGE_SCHEMA)
    got = sorted(tuple(r) for r in exchange.day_trades_load(spark, folder).collect())
    assert got == [("0088Z", "藍海債券", dt.date(2023, 1, 3), "", 5000, 98100, 97650),
                   ("7701", "晴空電子", dt.date(2023, 1, 3), "", 12000, 3456700, 3460050)]
    assert [r.page_id for r in exchange.day_trade_problems(spark, folder).collect()] == [2]


def test_rows_of_a_day_trade_table_do_not_carry_the_table(spark, folder, capsys):
    write(folder, "landed_pages", [page(1, "day_trade", day_trade_page())], PAGE_SCHEMA)
    exchange.day_trade_rows(exchange.day_trade_tables(spark, folder)).explain("formatted")
    # The plan names what is exploded, then the columns that every exploded row repeats.
    repeated = [re.findall(r"(\w+)#", line.split("), [", 1)[1].split("]")[0])
                for line in capsys.readouterr().out.splitlines() if line.startswith("Arguments: posexplode(")]
    assert len(repeated) == 2
    assert "header" in repeated[1] and not {"rows", "tables"} & {name for names in repeated for name in names}


def test_day_trade_ledger(spark, folder):
    url = "https://www.exchange.example/exchangeReport/TWTB4U?response=html&date=20230103"
    broken = "<html><body><table></table><table><tr><td>no header</td></tr></table></body></html>"
    # Bytes that are neither UTF-8 nor CP950, made up for the test.
    write(folder, "landed_pages", [page(1, "day_trade", day_trade_page(), url=url),
                                   page(2, "day_trade", broken, url=url.replace("0103", "0104")),
                                   page(3, "day_trade", b"\xff\xff<html>", url=url.replace("0103", "0105"))],
          PAGE_SCHEMA)
    got = sorted(tuple(r) for r in exchange.day_trade_ledger(spark, folder).collect())
    assert got == [(1, "completed", None, 2), (2, "problem", "missing_header", 0), (3, "problem", "undecodable", 0)]


def feed_row(feed, code, close, landed, line_no, change="+0.50", high="10.5", volume="1,000", file="f"):
    return {"feed": feed, "file_name": file, "feed_date": "20230105", "landed_at": landed, "line_no": line_no,
            "stock_code": code, "stock_name": "名稱　", "trade_volume": volume, "transactions": None,
            "trade_value": "2,000", "open": "--", "high": high, "low": "9.5", "close": close, "change": change}


def test_quotes_clean_and_latest_landing_wins(spark, folder):
    t0, t1 = dt.datetime(2023, 1, 5, 15), dt.datetime(2023, 1, 6, 9)
    rows = [feed_row("listed", " 0050", "10.0", t0, 1), feed_row("listed", "0050", "10.2", t1, 7, file="g"),
            feed_row("listed", "說明：footer", None, t0, 9), feed_row("otc", "00679B", "1.5", t0, 2, change="X0.00",
                                                                          high="--")]
    write(folder, "quote_feed", rows, FEED_SCHEMA)
    got = {r.stock_id: r for r in exchange.daily_quotes(spark, folder).collect()}
    assert set(got) == {"0050", "00679B"}
    q = got["0050"]
    assert (q.close, q.open, q.change, q.trade_volume, q.transactions, q.name) == \
        (Decimal("10.2"), None, Decimal("0.5"), 1000, None, "名稱")
    assert (got["00679B"].change, got["00679B"].high) == (Decimal(0), Decimal(0))
    assert exchange.delete_by_date(spark, folder, "2023-01-05").count() == 0
    assert exchange.delete_by_date(spark, folder, "2023-01-04").count() == 2


def test_shareholding_levels(spark, folder):
    from landing import pa
    schema = pa.schema([("data_date", pa.string()), ("stock_code", pa.string()), ("level", pa.string()),
                        ("people", pa.string()), ("shares", pa.string()), ("percent", pa.string()),
                        ("landed_at", pa.timestamp("us"))])
    t = dt.datetime(2023, 1, 7)
    rows = [{"data_date": "20230106", "stock_code": "0050 ", "level": lv, "people": "1,000", "shares": "5",
             "percent": "1.25", "landed_at": t} for lv in ["1", "16", "17", "18", None, " 2 "]]
    from marketframe.sources.tables import table_path
    import pyarrow.parquet as pq
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), table_path(folder, "holding_bands"))
    got = {r.level: r.band for r in exchange.shareholding_load(spark, folder).collect()}
    assert got == {"1": "1-999", "17": "Sum", "18": None, None: None, "2": "1000-5000"}
