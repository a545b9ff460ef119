"""Date expressions: the several text formats, URL parameters and calendars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date text formats seen in the feeds, pages and file names.
COMPACT = "yyyyMMdd"
DASHED = "yyyy-M-d"      # also parses zero-padded yyyy-MM-dd
SLASHED = "yyyy/M/d"


def parse_date(c: Column, fmt: str) -> Column:
    """Strict parse of ``c`` in ``fmt``; null when it does not fit."""
    pattern = {COMPACT: r"^[0-9]{8}$", DASHED: r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$",
               SLASHED: r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"}.get(fmt)
    parsed = F.try_to_date(c, fmt)
    return parsed if pattern is None else F.when(c.rlike(pattern), parsed)


def parse_any_date(c: Column) -> Column:
    """The first of compact, dashed or slashed forms that parses."""
    return F.coalesce(parse_date(c, COMPACT), parse_date(c, DASHED), parse_date(c, SLASHED))


def format_unpadded(d: Column) -> Column:
    """A date as unpadded ``yyyy-M-d`` (``2023-2-9``)."""
    return F.date_format(d, "yyyy-M-d")


def shift_days(d: Column, forward: bool = False) -> Column:
    """The day before (default) or after ``d``."""
    return F.date_add(d, 1 if forward else -1)


def epoch_seconds(d: Column, zone: str = "Asia/Taipei") -> Column:
    """Midnight of date ``d`` in ``zone`` as epoch seconds."""
    return F.unix_seconds(F.to_utc_timestamp(d.cast("timestamp_ntz").cast("string").cast("timestamp"), zone))


def url_param(url: Column, name: str) -> Column:
    """The value of query parameter ``name`` of ``url``; null when absent or unparsable."""
    return F.try_parse_url(url, F.lit("QUERY"), F.lit(name))


def season_date(d: Column) -> Column:
    """The reporting-season date in force on ``d``: the latest of the previous
    year's 11-15 and this year's 03-31, 05-15, 08-15 and 11-15 on or before it."""
    y = F.year(d)
    candidates = F.array(
        F.make_date(y - 1, F.lit(11), F.lit(15)),
        F.make_date(y, F.lit(3), F.lit(31)),
        F.make_date(y, F.lit(5), F.lit(15)),
        F.make_date(y, F.lit(8), F.lit(15)),
        F.make_date(y, F.lit(11), F.lit(15)),
    )
    return F.array_max(F.filter(candidates, lambda c: c <= d))


# Label date of each filing quarter (month, day).
QUARTER_DATES = {"Q1": (3, 31), "Q2": (5, 15), "Q3": (8, 15), "Q4": (11, 15)}


def quarter_label_date(year: Column, quarter: Column) -> Column:
    out = None
    for q, (m, day) in QUARTER_DATES.items():
        branch = F.make_date(year, F.lit(m), F.lit(day))
        out = F.when(quarter == q, branch) if out is None else out.when(quarter == q, branch)
    return out
