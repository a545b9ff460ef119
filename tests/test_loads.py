"""Loads parse each input once, leave tables equal to the jobs over all that has landed, and survive a broken load."""

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from marketframe.plans import  loads, statements


def _rows(df, columns):
    return sorted((repr(tuple(sorted(v.items()) if isinstance(v, dict) else v for v in r)) for r in df.select(*columns).collect()))


def test_upsert_by_date_rewrites_only_the_dates_it_carries(spark, tmp_path):
    from marketframe.operators.store import PartitionedTable

    table = PartitionedTable(spark, str(tmp_path / "quotes"), loads.PART)
    d1, d2 = dt.date(2023, 1, 3), dt.date(2023, 1, 4)
    first = spark.createDataFrame([("0050", d1, 10.0, "a"), ("2330", d2, 20.0, "b")],
                                  "stock_id string, date date, close double, note string")
    loads.upsert_by_date(table, first, ["stock_id", "date"], str(tmp_path / "s1"))
    d2_files = {f: os.path.getmtime(os.path.join(r, f)) for r, _, fs in os.walk(str(tmp_path / "quotes"))
                if "2023-01-04" in r for f in fs}
    change = spark.createDataFrame([("0050", d1, 11.0), ("0051", d1, 5.0)], "stock_id string, date date, close double")
    loads.upsert_by_date(table, change, ["stock_id", "date"], str(tmp_path / "s2"))
    rows = sorted((r.stock_id, r.date, r.close, r.note) for r in table.read().collect())
    assert rows == [("0050", d1, 11.0, "a"), ("0051", d1, 5.0, None), ("2330", d2, 20.0, "b")]
    assert {f: os.path.getmtime(os.path.join(r, f)) for r, _, fs in os.walk(str(tmp_path / "quotes"))
            if "2023-01-04" in r for f in fs} == d2_files
    # First write wins: a stored key is kept, a new key takes its smallest seq.
    trades = PartitionedTable(spark, str(tmp_path / "trades"), loads.PART)
    one = spark.createDataFrame([("k", d1, 5, 1)], "key string, date date, v int, seq int")
    loads.upsert_by_date(trades, one, ["key", "date"], str(tmp_path / "s3"), first_wins_order=["seq"])
    more = spark.createDataFrame([("k", d1, 9, 0), ("m", d1, 7, 3), ("m", d1, 8, 2)], "key string, date date, v int, seq int")
    loads.upsert_by_date(trades, more, ["key", "date"], str(tmp_path / "s4"), first_wins_order=["seq"])
    assert sorted((r.key, r.v) for r in trades.read().collect()) == [("k", 5), ("m", 8)]
