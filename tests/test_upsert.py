"""Keyed upsert, first-write-wins append and delete by date."""

import datetime as dt

from marketframe.operators.upsert import append_new_keys, delete_where_date, keyed_upsert, pick_per_key


def test_last_write_wins_and_first_write_wins(spark):
    stored = spark.createDataFrame([("k", 1, "keep")], "k string, v int, other string")
    batch = spark.createDataFrame([("k", 2, 1), ("k", 3, 2), ("n", 5, 3)], "k string, v int, seq int")
    upserted = {r.k: (r.v, r.other) for r in keyed_upsert(stored, batch, ["k"], order=["seq"]).collect()}
    assert upserted == {"k": (3, "keep"), "n": (5, None)}
    appended = {r.k: r.v for r in append_new_keys(stored.drop("other"), batch, ["k"], ["seq"]).collect()}
    assert appended == {"k": 1, "n": 5}


def test_upsert_is_idempotent(spark):
    stored = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    changes = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int")
    once = keyed_upsert(stored, changes, ["k"])
    twice = keyed_upsert(once, changes, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect()) == [("a", 1), ("b", 20), ("c", 30)]


def test_null_keys_form_one_group(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("x", 3)], "k string, v int")
    got = sorted(pick_per_key(df, ["k"], ["v"], last=True).collect(), key=repr)
    assert got == sorted([(None, 2), ("x", 3)], key=repr)


def test_delete_by_date_twice_equals_once(spark):
    df = spark.createDataFrame([("a", dt.date(2023, 1, 3)), ("b", dt.date(2023, 1, 4)), ("c", None)],
                               "k string, date date")
    once = delete_where_date(df, "date", "2023-01-03")
    assert sorted(r.k for r in once.collect()) == ["b", "c"]
    assert sorted(delete_where_date(once, "date", "2023-01-03").collect(), key=repr) == sorted(once.collect(), key=repr)
    assert delete_where_date(df, "date", "2024-01-01").count() == 3
