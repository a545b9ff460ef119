"""Upserts into stored tables that are partitioned by date.

A load rewrites only the dates it carries, so a daily load costs a day's data and not the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.store import PartitionedTable
from marketframe.operators.upsert import append_new_keys, keyed_upsert

PART = "part"


def _date_part(col: str = "date"):
    return F.coalesce(F.date_format(F.col(col), "yyyy-MM-dd"), F.lit("none"))


def upsert_by_date(table: PartitionedTable, changes: DataFrame, keys: list[str], staging: str,
                   first_wins_order: list[str] | None = None) -> None:
    """Merge ``changes`` into the date partitions they touch.

    By default the change wins per key and stored columns the changes do not
    supply are kept; with ``first_wins_order`` only keys not stored yet are
    added, the first change per key by that order. ``keys`` must include the
    date, so no key moves between partitions."""
    if first_wins_order is None:
        def resolve(old, new):
            return keyed_upsert(old, new, keys)
    else:
        def resolve(old, new):
            return append_new_keys(old, new, keys, first_wins_order)
    table.merge(changes.withColumn(PART, _date_part()), resolve, staging)
