"""Keyed maintenance of stored tables.

Winners per key are chosen with ``max_by``/``min_by`` aggregates over an
explicit, unique order, never with ``first()`` or row numbers over a window:
hash aggregation combines map-side, so a key holding a third of all rows is
reduced in every task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW = "__row"
_FROM_CHANGE = "__from_change"


def _order(order: list[str | Column]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return F.struct(*cols)


def pick_per_key(df: DataFrame, keys: list[str], order: list[str | Column], last: bool = True,
                 columns: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the largest (``last``) or smallest
    ``order``. Null keys form one group each, as in ``GROUP BY``."""
    columns = columns or [c for c in df.columns if c not in keys]
    pick = F.max_by if last else F.min_by
    out = (df.groupBy(*keys)
           .agg(pick(F.struct(*[F.col(c) for c in columns]), _order(order)).alias(_ROW)))
    return out.select(*keys, *[F.col(f"{_ROW}.{c}").alias(c) for c in columns])


def keyed_upsert(target: DataFrame, changes: DataFrame, keys: list[str],
                 order: list[str | Column] | None = None) -> DataFrame:
    """Insert or update ``target`` by ``keys``; the last change per key wins.

    Columns of ``target`` that ``changes`` does not supply keep their stored
    value. With ``order`` the changes are first reduced to one row per key.
    The result has ``target``'s columns; applying the same changes twice gives
    the same table.
    """
    if order is not None:
        changes = pick_per_key(changes, keys, order)
    supplied = [c for c in target.columns if c in changes.columns and c not in keys]
    t = target.select(*[F.col(c).alias(f"__t_{c}") for c in target.columns])
    ch = changes.select(*[F.col(k).alias(f"__k_{k}") for k in keys],
                        *[F.col(c).alias(f"__c_{c}") for c in supplied]).withColumn(_FROM_CHANGE, F.lit(True))
    cond = None
    for k in keys:
        eq = F.col(f"__t_{k}").eqNullSafe(F.col(f"__k_{k}"))
        cond = eq if cond is None else cond & eq
    joined = t.join(ch, on=cond, how="full_outer")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.when(F.col(_FROM_CHANGE), F.col(f"__k_{c}")).otherwise(F.col(f"__t_{c}")).alias(c))
        elif c in supplied:
            out.append(F.when(F.col(_FROM_CHANGE), F.col(f"__c_{c}")).otherwise(F.col(f"__t_{c}")).alias(c))
        else:
            out.append(F.col(f"__t_{c}").alias(c))
    return joined.select(*out)


def append_new_keys(target: DataFrame, batch: DataFrame, keys: list[str],
                    order: list[str | Column]) -> DataFrame:
    """Append the rows of ``batch`` whose key is not stored yet; the first row
    per key (smallest ``order``) is the one appended, so the first write wins.
    Null is a key value like any other."""
    first = pick_per_key(batch, keys, order, last=False, columns=[c for c in target.columns if c not in keys])
    stored = target.select(*[F.col(k).alias(f"__k_{k}") for k in keys])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in keys])
    fresh = first.join(stored, same, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def delete_where_date(df: DataFrame, date_col: str, day) -> DataFrame:
    """All rows whose ``date_col`` is not ``day`` (null dates are kept)."""
    return df.filter(~F.col(date_col).eqNullSafe(F.lit(day).cast("date")))


def empty_like(df: DataFrame) -> DataFrame:
    """An empty frame with ``df``'s schema."""
    return df.limit(0)
