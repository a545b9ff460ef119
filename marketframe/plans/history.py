"""Histories of the daily quotes: every version of a quote, and the trading
days on which a stock has none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.operators.upsert import pick_per_key
from marketframe.plans.calendars import trading_calendar
from marketframe.plans.exchange import QUOTE_COLUMNS, QUOTE_KEYS, clean_quote_lines, daily_quotes, quote_feed

VALUE_COLUMNS = [c for c in QUOTE_COLUMNS if c not in QUOTE_KEYS]


def quote_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each quote with the time it was valid, so that a
    backtest sees only what had landed by then.

    A landing opens a version when one of its values differs from the landing
    before; ``valid_to`` is null for the version in force."""
    lines = None
    for feed in ("listed", "otc"):
        own = clean_quote_lines(quote_feed(spark, folder, feed)).withColumn("feed", F.lit(feed))
        lines = own if lines is None else lines.unionByName(own)
    landings = pick_per_key(lines.filter(F.col("date").isNotNull()), ["feed", *QUOTE_KEYS, "landed_at"],
                            ["line_no", "file_name"], columns=VALUE_COLUMNS)
    in_order = Window.partitionBy("feed", *QUOTE_KEYS).orderBy("landed_at")
    values = F.struct(*VALUE_COLUMNS)
    changed = landings.withColumn("changed", ~values.eqNullSafe(F.lag(values).over(in_order))).filter("changed")
    return changed.select("feed", *QUOTE_KEYS, F.row_number().over(in_order).alias("version"), *VALUE_COLUMNS,
                          F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(in_order).alias("valid_to"))


def gaps_between(quotes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Runs of days of ``calendar`` without a quote, between each stock's first
    and last quote (``stock_id``, ``date``).

    Dates are numbered by the trading days up to them, so a run is the
    difference of two neighbouring quotes' numbers and no day is listed."""
    quoted = quotes.select(*QUOTE_KEYS).filter(F.col("date").isNotNull())
    trading = calendar.select("date", F.lit(1).alias("trading"))
    # One row per date: this ordered pass stays small however many stocks there are.
    days = (quoted.select("date").distinct().join(trading, "date", "full")
            .select("date", F.coalesce("trading", F.lit(0)).alias("trading"))
            .withColumn("number", F.sum("trading").over(Window.orderBy("date"))))
    in_order = Window.partitionBy("stock_id").orderBy("date")
    # A quote on a day without trading ends no run, unless it is the stock's first or last.
    at_end = F.lag("date").over(in_order).isNull() | F.lead("date").over(in_order).isNull()
    bounds = quoted.join(days, "date").withColumn("at_end", at_end).filter("trading = 1 OR at_end")
    runs = (bounds.select("stock_id", (F.lag("number").over(in_order) + 1).alias("first"),
                          (F.col("number") - F.col("trading")).alias("last")).filter("last >= first"))
    numbered = days.filter("trading = 1")
    return (runs.join(numbered.select(F.col("number").alias("first"), F.col("date").alias("from_date")), "first")
            .join(numbered.select(F.col("number").alias("last"), F.col("date").alias("to_date")), "last")
            .select("stock_id", "from_date", "to_date", (F.col("last") - F.col("first") + 1).alias("days")))


def quote_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of trading days on which a stock has no stored quote, to fetch again."""
    return gaps_between(daily_quotes(spark, folder), trading_calendar(spark, folder))
