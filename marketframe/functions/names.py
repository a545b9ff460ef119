"""File-name metadata, security ids and request codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_parts(path: Column) -> Column:
    """``Key-Value`` parts of a saved file name, split on ``_``; parts without ``-`` are dropped."""
    return F.filter(F.split(path, "_"), lambda p: p.contains("-"))


def name_value(parts: Column, key: str) -> Column:
    """The value of ``key`` among ``Key-Value`` parts; only the first ``-`` splits
    and the last duplicate key wins."""
    matching = F.filter(parts, lambda p: F.substring_index(p, "-", 1) == F.lit(key))
    last = F.try_element_at(matching, F.lit(-1))
    return F.substr(last, F.lit(len(key) + 2))


def write_name(pairs: list[tuple[str, Column]], suffix: Column) -> Column:
    """Build a saved file name from ``(key, value)`` pairs and a suffix."""
    return F.concat(F.concat_ws("_", *[F.concat(F.lit(k + "-"), v) for k, v in pairs]), F.lit("__"), suffix)


# GenLink2stk('ID','NAME'); as written by the broker pages' link script.
SCRIPT_LINK = r"GenLink2stk\('((?U)\w+)','([^']+)'\);"


def security_id_name(script: Column, link: Column) -> tuple[Column, Column]:
    """(stock_id, stock_name) of a broker table row.

    With a script, the two arguments of its ``GenLink2stk`` call (the ``AS``
    prefix is kept). Without, the link text's leading ASCII letters and digits
    are the id and the rest is the name. No match gives nulls.
    """
    script_hit = script.rlike(SCRIPT_LINK)
    link_hit = link.rlike(r"^[A-Za-z0-9]")
    sid = (F.when(script.isNotNull(), F.when(script_hit, F.regexp_extract(script, SCRIPT_LINK, 1)))
           .otherwise(F.when(link_hit, F.regexp_extract(link, r"^[A-Za-z0-9]+", 0))))
    sname = (F.when(script.isNotNull(), F.when(script_hit, F.regexp_extract(script, SCRIPT_LINK, 2)))
             .otherwise(F.when(link_hit, F.regexp_extract(link, r"(?s)^[A-Za-z0-9]+(.*)$", 1))))
    return sid, sname


def request_code(code: Column) -> Column:
    """Branch codes holding an ASCII letter become four lower-case hex digits per
    UTF-16 code unit (``104D`` gives ``0031003000340044``); others pass through."""
    return F.when(code.rlike("[A-Za-z]"), F.lower(F.hex(F.encode(code, "UTF-16BE")))).otherwise(code)
