"""Quote versions and gaps, branch positions and industry returns on small rows made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from marketframe.plans import brokers, exchange, history

from landing import FEED_SCHEMA, write


def line(day, landed, close, line_no=1, code="0050", feed="listed"):
    return {"feed": feed, "file_name": f"{feed}-{day}.csv", "feed_date": day, "landed_at": dt.datetime(2023, 1, landed),
            "line_no": line_no, "stock_code": code, "stock_name": "name", "trade_volume": "1,000", "transactions": None,
            "trade_value": "5", "open": "1", "high": "2", "low": "1", "close": close, "change": "0"}


def test_quote_versions(spark, folder):
    rows = [line("20230103", 4, "10"), line("20230103", 5, "10"), line("20230103", 6, "--"), line("20230103", 7, "--"),
            line("20230103", 8, "7", line_no=1), line("20230103", 8, "10", line_no=2), line("bad", 8, "3"),
            line("20230103", 4, "9", feed="otc")]
    write(folder, "quote_feed", rows + rows[:3], FEED_SCHEMA)
    got = sorted((r.feed, r.version, r.close, r.valid_from.day, r.valid_to and r.valid_to.day)
                 for r in history.quote_versions(spark, folder).collect())
    assert got == [("listed", 1, Decimal(10), 4, 6), ("listed", 2, None, 6, 8), ("listed", 3, Decimal(10), 8, None),
                   ("otc", 1, Decimal(9), 4, None)]


def test_deleting_a_date_empties_its_partition(spark, folder):
    write(folder, "quote_feed", [line("20230103", 4, "10"), line("20230104", 5, "11"), line("bad", 5, "12")], FEED_SCHEMA)
    left = exchange.delete_by_date(spark, folder, dt.date(2023, 1, 3)).collect()
    assert sorted((str(r.date), r.close) for r in left) == [("2023-01-04", Decimal(11)), ("None", Decimal(12))]
    assert exchange.delete_by_date(spark, folder, "2020-01-01").count() == 3


def test_gaps_match_a_plain_walk_over_the_calendar(spark):
    def day(n):
        return dt.date(2023, 1, 1) + dt.timedelta(n)

    calendar = [n for n in range(2, 28) if n % 7 not in (0, 6)]
    quoted = {"none missing": calendar, "two runs": [2, 3, 8, 9, 12, 13], "over a weekend": [4, 9], "one quote": [5],
              "quotes without trading": [0, 6, 7, 12, 14], "after the last day": [25, 40], "a weekend inside": [4, 6, 10]}
    want = set()
    for stock, own in quoted.items():
        run = []
        for n in [*calendar, None]:
            if n is not None and min(own) < n < max(own) and n not in own:
                run.append(n)
            elif run:
                want.add((stock, day(run[0]), day(run[-1]), len(run)))
                run = []
    quotes = spark.createDataFrame([(s, day(n)) for s, own in quoted.items() for n in own] + [("undated", None)],
                                   "stock_id string, date date")
    days = spark.createDataFrame([(day(n),) for n in calendar], "date date")
    got = [tuple(r) for r in history.gaps_between(quotes, days).collect()]
    assert len(got) == len(want) and set(got) == want


def test_branch_positions(spark):
    d1, d2 = dt.date(2023, 1, 3), dt.date(2023, 1, 4)
    rows = [("b", "1", "AS0050", d1, 5, 1, 50, 10), ("b", "1", "0050", d1, 1, 0, 9, 0), ("b", "1", "0050", d2, 0, 7, 0, 70),
            ("b", None, "0050", d1, 5, 0, 1, 0), ("c", "1", "0050", d1, 2, 0, 1, 0), ("c", "1", None, d1, 9, 0, 9, 0)]
    flows = spark.createDataFrame(rows, "broker_code string, branch_code string, stock_id string, date date, "
                                        "buy_volume long, sell_volume long, buy_amount long, sell_amount long")
    got = {tuple(r) for r in brokers.positions_of(flows).collect()}
    assert got == {("b", "1", "0050", d1, 5, 49, 5, 49, 1), ("b", None, "0050", d1, 5, 1, 5, 1, 1),
                   ("c", "1", "0050", d1, 2, 1, 2, 1, 3), ("b", "1", "0050", d2, -7, -70, -2, -21, 1)}
