"""Exchange feeds: daily quotes (listed and over-the-counter), shareholding
bands and day-trade figures, merged into keyed stored tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.dates import COMPACT, parse_date, url_param
from marketframe.functions.numbers import grouped_integer, to_decimal, to_decimal_or_zero, to_long
from marketframe.functions.text import remove_ws, trim_ws
from marketframe.operators.store import PartitionedTable
from marketframe.operators.upsert import keyed_upsert, pick_per_key
from marketframe.plans.loads import PART, upsert_by_date
from marketframe.session import run_folder
from marketframe.sources.pages import TABLES_FIELDS, select_step, tables_layout
from marketframe.sources.tables import landed_pages, read_table

QUOTE_KEYS = ["stock_id", "date"]
QUOTE_COLUMNS = ["stock_id", "name", "date", "open", "high", "low", "close", "change",
                 "trade_volume", "transactions", "trade_value"]
FEED_COLUMNS = ["feed", "file_name", "feed_date", "landed_at", "line_no", "stock_code", "stock_name",
                "trade_volume", "transactions", "trade_value", "open", "high", "low", "close", "change"]


# --------------------------------------------------------------------------
# Daily quotes
# --------------------------------------------------------------------------

def clean_quote_lines(feed: DataFrame, keep: tuple[str, ...] = ("landed_at", "line_no", "file_name")) -> DataFrame:
    """Typed quote rows from raw feed lines, before winners per key.

    Footer and blank lines (ids that are not 4 to 6 ASCII letters or digits)
    are dropped and the date is stamped from the feed date. ``high`` and
    ``change`` fall back to 0 when they are not numbers; the other prices and
    the counts become null. ``keep`` names columns passed on as they are.
    """
    sid = remove_ws(F.col("stock_code"))
    return feed.filter(sid.rlike(r"^[A-Za-z0-9]{4,6}$")).select(
        sid.alias("stock_id"),
        trim_ws(F.col("stock_name")).alias("name"),
        parse_date(F.col("feed_date"), COMPACT).alias("date"),
        to_decimal(F.col("open")).alias("open"),
        to_decimal_or_zero(F.col("high")).alias("high"),
        to_decimal(F.col("low")).alias("low"),
        to_decimal(F.col("close")).alias("close"),
        to_decimal_or_zero(F.col("change")).alias("change"),
        to_long(F.col("trade_volume")).alias("trade_volume"),
        to_long(F.col("transactions")).alias("transactions"),
        to_long(F.col("trade_value")).alias("trade_value"),
        *keep,
    )


def latest_quotes(lines: DataFrame) -> DataFrame:
    """One quote per (stock_id, date): the line of the latest landing wins, then
    the larger line number (then the file name, so the winner is unique)."""
    return pick_per_key(lines, QUOTE_KEYS, ["landed_at", "line_no", "file_name"], last=True,
                        columns=[c for c in QUOTE_COLUMNS if c not in QUOTE_KEYS])


# DuckDB SQL stating the cleaned quotes: Unicode white space, number forms and
# the latest-landing winner, written independently of the Spark expressions.
_WS = r"[\s\p{Z}]"


def _num_sql(col: str) -> str:
    return "regexp_replace(replace(" + col + ", ',', ''), '^" + _WS + "+|" + _WS + "+$', '', 'g')"


def _dec_sql(col: str, dtype: str = "DECIMAL(18,4)") -> str:
    s = _num_sql(col)
    return ("CASE WHEN regexp_full_match(" + s + r", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST("
            + s + " AS " + dtype + ") END")


def _int_sql(col: str) -> str:
    s = _num_sql(col)
    return "CASE WHEN regexp_full_match(" + s + ", '[+-]?[0-9]+') THEN TRY_CAST(" + s + " AS BIGINT) END"


def _date_sql(col: str) -> str:
    return ("CASE WHEN regexp_full_match(" + col + ", '[0-9]{8}') THEN CAST(try_strptime(" + col
            + ", '%Y%m%d') AS DATE) END")


def _trim_sql(col: str) -> str:
    return "regexp_replace(" + col + ", '^" + _WS + "+|" + _WS + "+$', '', 'g')"


def _quotes_sql(feeds: str) -> str:
    return f"""
WITH lines AS (
  SELECT *, regexp_replace(stock_code, '{_WS}+', '', 'g') AS sid FROM quote_feed WHERE feed IN ({feeds})
), typed AS (
  SELECT sid AS stock_id, {_trim_sql('stock_name')} AS name, {_date_sql('feed_date')} AS date,
         {_dec_sql('open')} AS open, coalesce({_dec_sql('high')}, 0) AS high, {_dec_sql('low')} AS low,
         {_dec_sql('close')} AS close, coalesce({_dec_sql('change')}, 0) AS change,
         {_int_sql('trade_volume')} AS trade_volume, {_int_sql('transactions')} AS transactions,
         {_int_sql('trade_value')} AS trade_value, landed_at, line_no, file_name
  FROM lines WHERE regexp_full_match(sid, '[A-Za-z0-9]{{4,6}}')
)
SELECT stock_id, name, date, open, high, low, close, change, trade_volume, transactions, trade_value
FROM typed
QUALIFY row_number() OVER (PARTITION BY stock_id, date
                           ORDER BY landed_at DESC NULLS LAST, line_no DESC NULLS LAST, file_name DESC NULLS LAST) = 1
"""


LISTED_QUOTES_SQL = _quotes_sql("'listed'")
OTC_QUOTES_SQL = _quotes_sql("'otc'")
DAILY_QUOTES_SQL = _quotes_sql("'listed', 'otc'")
# The stored quotes of stock 0050 from 2023-01-01 to 2023-06-30, and all quotes but those of 2023-01-03.
SYMBOL_DATE_LOOKUP_SQL = (f"SELECT stock_id, date, open, high, low, close, trade_volume FROM ({DAILY_QUOTES_SQL}) q "
                          "WHERE stock_id = '0050' AND date BETWEEN DATE '2023-01-01' AND DATE '2023-06-30'")
DELETE_BY_DATE_SQL = (f"SELECT stock_id, date, close, trade_volume FROM ({DAILY_QUOTES_SQL}) q "
                      "WHERE date IS DISTINCT FROM DATE '2023-01-03'")


def quote_feed(spark: SparkSession, folder: str, feed: str | None = None) -> DataFrame:
    df = read_table(spark, folder, "quote_feed", FEED_COLUMNS)
    return df if feed is None else df.filter(F.col("feed") == feed)


def load_quotes(spark: SparkSession, folder: str, feed: str, stored: DataFrame | None = None) -> DataFrame:
    """Clean one feed and merge it into the stored quotes by (stock_id, date)."""
    changes = latest_quotes(clean_quote_lines(quote_feed(spark, folder, feed))).select(*QUOTE_COLUMNS)
    return changes if stored is None else keyed_upsert(stored, changes, QUOTE_KEYS)


def listed_quotes_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed listed-market quotes, one per stock and trading date."""
    return load_quotes(spark, folder, "listed")


def otc_quotes_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed over-the-counter quotes, one per stock and trading date."""
    return load_quotes(spark, folder, "otc")


def daily_quotes(spark: SparkSession, folder: str, from_date: str | None = None,
                 to_date: str | None = None) -> DataFrame:
    """The stored quotes table: listed and over-the-counter quotes together.

    Both feeds are cleaned in one pass over the feed table; the two markets
    never share a key, so one winner per key is the same as winners per feed.
    With ``from_date``/``to_date`` (inclusive, ``yyyy-MM-dd``) only those dates
    are built: a quote's date is parsed from eight-digit ``yyyyMMdd`` text, which
    sorts as the dates do, so the same range on the raw ``feed_date`` keeps
    every line that can match and reaches the Parquet scan as a pushed filter.
    The date is part of the key, so no winner changes."""
    feed = quote_feed(spark, folder).filter(F.col("feed").isin("listed", "otc"))
    if from_date is not None:
        feed = feed.filter(F.col("feed_date") >= from_date.replace("-", ""))
    if to_date is not None:
        feed = feed.filter(F.col("feed_date") <= to_date.replace("-", ""))
    return latest_quotes(clean_quote_lines(feed)).select(*QUOTE_COLUMNS)


def symbol_date_lookup(spark: SparkSession, folder: str, stock_id: str = "0050",
                       from_date: str = "2023-01-01", to_date: str = "2023-06-30") -> DataFrame:
    """Stored quotes of one stock over an inclusive date range."""
    lo, hi = dt.date.fromisoformat(from_date), dt.date.fromisoformat(to_date)
    q = daily_quotes(spark, folder, lo.isoformat(), hi.isoformat())
    return (q.filter((F.col("stock_id") == stock_id) & F.col("date").between(F.lit(lo), F.lit(hi)))
            .select("stock_id", "date", "open", "high", "low", "close", "trade_volume"))


def delete_by_date(spark: SparkSession, folder: str, day: str | dt.date = "2023-01-03") -> DataFrame:
    """The quotes stored by date, after the partition of ``day`` is emptied."""
    root = run_folder(spark, "quotes-without-a-day")
    table = PartitionedTable(spark, os.path.join(root, "daily_quotes"), PART)
    upsert_by_date(table, daily_quotes(spark, folder), QUOTE_KEYS, os.path.join(root, "staging"))
    table.clear(str(day))
    return table.read().select("stock_id", "date", "close", "trade_volume")


# --------------------------------------------------------------------------
# Shareholding bands
# --------------------------------------------------------------------------

# Share bands of shareholding levels 1 to 15, in level order; level 17 is the total.
SHARE_BANDS = ("1-999", "1000-5000", "5001-10000", "10001-15000", "15001-20000", "20001-30000",
               "30001-40000", "40001-50000", "50001-100000", "100001-200000", "200001-400000",
               "400001-600000", "600001-800000", "800001-1000000", "1000001")
TOTAL_LEVEL, TOTAL_BAND, ADJUSTMENT_LEVEL = "17", "Sum", "16"


def band_of(level):
    pairs = [F.lit(x) for i, b in enumerate(SHARE_BANDS, 1) for x in (str(i), b)]
    pairs += [F.lit(TOTAL_LEVEL), F.lit(TOTAL_BAND)]
    return F.try_element_at(F.create_map(*pairs), level)


# DuckDB SQL over the landed holding_bands table stating the share-band rows.
_BAND_CASE = " ".join(f"WHEN '{i}' THEN '{b}'" for i, b in enumerate(SHARE_BANDS, 1))
SHAREHOLDING_SQL = f"""
WITH rows AS (
  SELECT {_trim_sql('stock_code')} AS stock_id, {_date_sql('data_date')} AS date, {_trim_sql('level')} AS level,
         {_int_sql('people')} AS people, {_int_sql('shares')} AS shares,
         {_dec_sql('percent', 'DECIMAL(9,4)')} AS percent, landed_at
  FROM holding_bands
)
SELECT stock_id, date, level, CASE level {_BAND_CASE} WHEN '17' THEN 'Sum' END AS band, people, shares, percent
FROM rows WHERE level IS DISTINCT FROM '16'
QUALIFY row_number() OVER (PARTITION BY stock_id, date, level
    ORDER BY landed_at DESC NULLS LAST, people DESC NULLS LAST, shares DESC NULLS LAST, percent DESC NULLS LAST) = 1
"""


def band_rows(raw: DataFrame, keep: tuple[str, ...] = ("landed_at",)) -> DataFrame:
    """Typed share-band rows, less the adjustment level, before winners per key; ``keep`` names columns passed on."""
    level = trim_ws(F.col("level"))
    return raw.select(
        trim_ws(F.col("stock_code")).alias("stock_id"),
        parse_date(F.col("data_date"), COMPACT).alias("date"),
        level.alias("level"),
        band_of(level).alias("band"),
        to_long(F.col("people")).alias("people"),
        to_long(F.col("shares")).alias("shares"),
        to_decimal(F.col("percent"), "decimal(9,4)").alias("percent"),
        *keep,
    ).filter(~F.col("level").eqNullSafe(F.lit(ADJUSTMENT_LEVEL)))


BAND_KEYS = ["stock_id", "date", "level"]
BAND_ORDER = ["landed_at", "people", "shares", "percent"]


def shareholding_load(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """Share-band rows per stock, date and level; the adjustment level is dropped
    and the latest landing wins per key."""
    raw = read_table(spark, folder, "holding_bands",
                     ["data_date", "stock_code", "level", "people", "shares", "percent", "landed_at"])
    latest = pick_per_key(band_rows(raw), BAND_KEYS, BAND_ORDER, last=True,
                          columns=["band", "people", "shares", "percent"])
    out = latest.select("stock_id", "date", "level", "band", "people", "shares", "percent")
    return out if stored is None else keyed_upsert(stored, out, BAND_KEYS)


# --------------------------------------------------------------------------
# Day trades
# --------------------------------------------------------------------------

DAY_TRADE_KEYS = ["stock_id", "date"]
DAY_TRADE_COLUMNS = ["stock_id", "name", "date", "buy_after_sale", "day_trade_volume",
                     "day_trade_buy_amount", "day_trade_sell_amount"]
# Header texts of the day-trade tables, matched exactly or by the part each field is known by.
ID_HEADER, NAME_HEADER = "證券代號", "證券名稱"
MARK_PART, VOLUME_PART, BUY_PART, SELL_PART = "註記", "成交股數", "買進成交金額", "賣出成交金額"


def _index_where(arr, pred):
    """1-based index of the first element of ``arr`` matching ``pred``, else null."""
    pos = F.array_position(F.transform(arr, lambda x: pred(x)), True).cast("int")
    return F.when(pos > 0, pos)


def day_trade_tables(spark: SparkSession, folder: str) -> DataFrame:
    return day_trade_tables_of(landed_pages(spark, folder, "day_trade", columns=("page_id", "seq", "url", "body")))


def day_trade_tables_of(pages: DataFrame) -> DataFrame:
    """Tables 1 and 3 of every day-trade page with their header row found:
    one row per page and table, ``header`` null when no header row exists."""
    sel = select_step(pages, tables_layout, TABLES_FIELDS, keep=["page_id", "seq", "url"])
    picked = sel.select(
        "page_id", "seq", "parsed",
        parse_date(url_param(F.col("url"), "date"), COMPACT).alias("date"),
        F.posexplode(F.array(F.try_element_at(F.coalesce("tables", F.array()), F.lit(2)),
                             F.try_element_at(F.coalesce("tables", F.array()), F.lit(4)))).alias("slot", "rows"))
    rows_text = F.transform(F.coalesce("rows", F.array()), lambda r: F.try_element_at(r, F.lit(1))["text"])
    hdr = F.array_position(rows_text, ID_HEADER).cast("int")
    return picked.select("page_id", "seq", "parsed", "date", F.col("slot").alias("table_no"), "rows",
                         F.when(hdr > 0, hdr).alias("header_pos"))


def day_trade_rows(tables: DataFrame) -> DataFrame:
    found = tables.filter(F.col("header_pos").isNotNull())
    header = F.transform(F.element_at("rows", F.col("header_pos")), lambda c: c["text"])
    # The header is taken before the rows are dealt out, so that no row carries the whole table along.
    with_hdr = (found.select("page_id", "seq", "date", "table_no", header.alias("header"),
                             F.slice("rows", F.col("header_pos") + 1, 1 << 30).alias("rows"))
                .select("page_id", "seq", "date", "table_no", "header", F.posexplode("rows").alias("row_no", "cells")))
    cells = F.transform(F.filter("cells", lambda c: c["tag"] == "td"), lambda c: c["text"])
    h = F.col("header")
    n = F.least(F.size(h), F.size(cells))

    def cell_at(idx):
        return F.when(idx.isNotNull() & (idx <= n), F.try_element_at(cells, idx))

    def no_spaces(c):
        return F.replace(c, F.lit(" "), F.lit(""))

    i_id = _index_where(h, lambda x: x == ID_HEADER)
    i_name = _index_where(h, lambda x: x == NAME_HEADER)
    i_mark = _index_where(h, lambda x: x.contains(MARK_PART))
    i_vol = _index_where(h, lambda x: x.contains(VOLUME_PART))
    i_buy = _index_where(h, lambda x: x.contains(BUY_PART))
    i_sell = _index_where(h, lambda x: x.contains(SELL_PART))
    return with_hdr.select(
        "page_id", "seq", "table_no", "row_no", "date",
        no_spaces(cell_at(i_id)).alias("stock_id"),
        no_spaces(cell_at(i_name)).alias("name"),
        no_spaces(cell_at(i_mark)).alias("buy_after_sale"),
        grouped_integer(cell_at(i_vol)).alias("day_trade_volume"),
        grouped_integer(cell_at(i_buy)).alias("day_trade_buy_amount"),
        grouped_integer(cell_at(i_sell)).alias("day_trade_sell_amount"),
    )


def day_trades_load(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """Per-stock day-trade figures, one per (stock_id, date); the page landed
    last wins."""
    rows = day_trade_rows(day_trade_tables(spark, folder))
    latest = pick_per_key(rows, DAY_TRADE_KEYS, ["seq", "table_no", "row_no"], last=True,
                          columns=[c for c in DAY_TRADE_COLUMNS if c not in DAY_TRADE_KEYS])
    out = latest.select(*DAY_TRADE_COLUMNS)
    return out if stored is None else keyed_upsert(stored, out, DAY_TRADE_KEYS)


def day_trade_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """One row per day-trade page fetched with a body: ``completed``, or
    ``problem`` with the reason (``undecodable``, or ``missing_header`` when
    table 1 or 3 is missing or has no header row), and the number of data rows
    the page gave before the latest page wins per key."""
    t = day_trade_tables(spark, folder)
    data_rows = F.when(F.col("header_pos").isNotNull(), F.size("rows") - F.col("header_pos")).otherwise(F.lit(0))
    per_page = t.groupBy("page_id").agg(
        F.bool_and("parsed").alias("parsed"),
        F.bool_or(F.col("header_pos").isNull()).alias("missing_header"),
        F.sum(data_rows).cast("bigint").alias("rows"))
    reason = (F.when(~F.col("parsed"), F.lit("undecodable"))
              .when(F.col("missing_header"), F.lit("missing_header")))
    return per_page.select("page_id", F.when(reason.isNull(), F.lit("completed")).otherwise(F.lit("problem"))
                           .alias("status"), reason.alias("reason"), "rows")


def day_trade_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Day-trade pages with a table that is missing or has no header row."""
    return day_trade_ledger(spark, folder).filter(F.col("status") == "problem")


def quotes_with_day_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Daily quotes with the day-trade figures of the same stock and date copied
    on; quotes without day trades keep nulls, unmatched day trades are dropped."""
    quotes = daily_quotes(spark, folder)
    trades = day_trades_load(spark, folder).drop("name")
    return (quotes.join(trades, on=DAY_TRADE_KEYS, how="left")
            .select("stock_id", "date", "name", "close", "trade_volume", "buy_after_sale", "day_trade_volume",
                    "day_trade_buy_amount", "day_trade_sell_amount"))
