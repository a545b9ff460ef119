"""Broker-branch flows: saved branch pages to per-stock trades, the broker
master with its branch maps, and the list of pages still to fetch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.functions.dates import COMPACT, format_unpadded, parse_date, shift_days
from marketframe.functions.names import name_parts, name_value, request_code, security_id_name
from marketframe.functions.numbers import to_long
from marketframe.functions.text import canonical_broker_name
from marketframe.operators.upsert import append_new_keys, keyed_upsert, pick_per_key
from marketframe.sources.pages import BROKER_FIELDS, OPTIONS_FIELDS, broker_layout, options_layout, select_step
from marketframe.sources.tables import landed_pages, read_table

TRADE_KEYS = ["broker_code", "branch_code", "date", "stock_id", "transaction_type"]
TRADE_COLUMNS = ["broker_code", "broker_name", "branch_code", "branch_name", "date", "transaction_type",
                 "stock_id", "stock_name", "buy", "sell"]
FLOW_KEYS = ["broker_code", "branch_code", "date", "stock_id"]


# --------------------------------------------------------------------------
# Branch pages to trades
# --------------------------------------------------------------------------

def parse_broker_pages(pages: DataFrame) -> DataFrame:
    """Select step over broker pages: one row per page with its metadata,
    report date and the two trade tables (still raw cells)."""
    sel = select_step(pages, broker_layout, BROKER_FIELDS, keep=["page_id", "seq", "path"])
    parts = name_parts(F.col("path"))
    return sel.select(
        "page_id", "seq", "path", "charset", "parsed", "has_main", "t11",
        name_value(parts, "BrokerCode").alias("broker_code"),
        name_value(parts, "BrokerName").alias("broker_name"),
        name_value(parts, "BranchCode").alias("branch_code"),
        name_value(parts, "BranchName").alias("branch_name"),
        parse_date(F.right(F.col("t11"), F.lit(8)), COMPACT).alias("date"),
        F.slice(F.coalesce(F.col("tables"), F.array()), 2, 2).alias("trade_tables"),
    )


def trade_rows(parsed: DataFrame) -> DataFrame:
    """Every data row of the two trade tables of pages with a valid date,
    before any winner per key is chosen. Carries ``seq``, ``table_no`` and
    ``row_no`` so first-write-wins has an explicit order."""
    tables = (parsed.filter(F.col("date").isNotNull())
              .select("page_id", "seq", "broker_code", "broker_name", "branch_code", "branch_name", "date",
                      F.posexplode("trade_tables").alias("table_no", "rows")))
    typed = tables.select(
        "*",
        F.when(F.array_contains(F.transform(F.try_element_at("rows", F.lit(2)), lambda c: c["text"]), "買進金額"),
               F.lit("Amount")).otherwise(F.lit("Volume")).alias("transaction_type"),
    )
    rows = typed.select("page_id", "seq", "broker_code", "broker_name", "branch_code", "branch_name", "date",
                        "transaction_type", "table_no",
                        F.posexplode(F.slice("rows", 3, 1 << 30)).alias("row_no", "cells"))
    sid, sname = security_id_name(F.try_element_at("cells", F.lit(1))["script"],
                                  F.try_element_at("cells", F.lit(1))["link"])
    return rows.select(
        "page_id", "seq", "table_no", "row_no", "broker_code", "broker_name", "branch_code", "branch_name",
        "date", "transaction_type", sid.alias("stock_id"), sname.alias("stock_name"),
        to_long(F.try_element_at("cells", F.lit(2))["text"]).alias("buy"),
        to_long(F.try_element_at("cells", F.lit(3))["text"]).alias("sell"),
    )


def broker_trades(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """Stored broker trades after ingesting every landed broker page.

    Each page gives its rows; per key the page with the smallest ``seq`` wins,
    and keys already in ``stored`` are kept as they are (first write wins).
    """
    rows = trade_rows(parse_broker_pages(landed_pages(spark, folder, "broker")))
    first = pick_per_key(rows, TRADE_KEYS, ["seq", "table_no", "row_no"], last=False,
                         columns=[c for c in TRADE_COLUMNS if c not in TRADE_KEYS] + ["seq"])
    if stored is None:
        return first.select(*TRADE_COLUMNS, "seq")
    return append_new_keys(stored, first, TRADE_KEYS, ["seq"])


def broker_trades_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Per-stock buy and sell rows of every saved broker page, first write
    winning per (broker, branch, date, stock, transaction type)."""
    return broker_trades(spark, folder).select(*TRADE_COLUMNS)


def broker_trades_extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All trade rows of every broker page with their place on it (table and
    row, counted from 0), so that a single page can be checked and reprocessed."""
    rows = trade_rows(parse_broker_pages(landed_pages(spark, folder, "broker")))
    # The trade tables follow one other table, and their data follows two header rows.
    return rows.select("page_id", (F.col("table_no") + 1).alias("table_no"), (F.col("row_no") + 2).alias("row_no"),
                       "seq", *TRADE_COLUMNS)


def broker_page_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every landed broker page: ``skipped`` (failed fetch),
    ``problem`` (undecodable, or no main table or date block) or ``completed``,
    with the number of trade rows it gave (0 for an invalid date)."""
    pages = landed_pages(spark, folder, "broker", good_only=False,
                         columns=("page_id", "path", "status", "body", "seq"))
    good = pages.filter((F.col("status") == 200) & F.col("body").isNotNull())
    parsed = parse_broker_pages(good)
    n_rows = F.when(F.col("date").isNull(), F.lit(0)).otherwise(
        F.aggregate("trade_tables", F.lit(0),
                    lambda acc, t: acc + F.greatest(F.size(t) - 2, F.lit(0))))
    done = parsed.select(
        "page_id", "path",
        F.when(~F.col("parsed") | ~F.col("has_main") | F.col("t11").isNull(), F.lit("problem"))
        .otherwise(F.lit("completed")).alias("status"),
        F.when(F.col("parsed") & F.col("has_main") & F.col("t11").isNotNull(), n_rows)
        .otherwise(F.lit(0)).cast("bigint").alias("rows"))
    skipped = pages.filter(~((F.col("status") == 200) & F.col("body").isNotNull())).select(
        "page_id", "path", F.lit("skipped").alias("status"), F.lit(0).cast("bigint").alias("rows"))
    return done.unionByName(skipped)


def broker_flows_from_trades(trades: DataFrame) -> DataFrame:
    """Combine the volume and amount rows of each (broker, branch, date, stock):
    missing sides count 0 and names come from the row with the smallest seq."""
    vol = F.col("transaction_type") == "Volume"
    amt = F.col("transaction_type") == "Amount"

    def total(cond, col):
        return F.coalesce(F.sum(F.when(cond, F.coalesce(F.col(col), F.lit(0)))), F.lit(0)).cast("bigint")

    agg = trades.groupBy(*FLOW_KEYS).agg(
        F.min_by(F.struct("broker_name", "branch_name", "stock_name"), F.col("seq")).alias("names"),
        total(vol, "buy").alias("buy_volume"), total(vol, "sell").alias("sell_volume"),
        total(amt, "buy").alias("buy_amount"), total(amt, "sell").alias("sell_amount"))
    return agg.select("broker_code", F.col("names.broker_name").alias("broker_name"), "branch_code",
                      F.col("names.branch_name").alias("branch_name"), "date", "stock_id",
                      F.col("names.stock_name").alias("stock_name"),
                      "buy_volume", "sell_volume", "buy_amount", "sell_amount")


def broker_flows(spark: SparkSession, folder: str) -> DataFrame:
    """How much each broker branch bought and sold of each stock on each date,
    in lots and in money."""
    return broker_flows_from_trades(broker_trades(spark, folder))


def broker_flows_with_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Each branch's daily flow in a stock beside that stock's close and total
    volume for the day (null when no quote matches)."""
    from marketframe.plans.exchange import daily_quotes

    flows = broker_flows(spark, folder)
    quotes = daily_quotes(spark, folder).select("stock_id", "date", "close", "trade_volume")
    return (flows.join(quotes, on=["stock_id", "date"], how="left")
            .select("broker_code", "branch_code", "date", "stock_id", "buy_volume", "sell_volume",
                    "close", "trade_volume"))


def positions_of(flows: DataFrame) -> DataFrame:
    """Net flow, running position and rank among the day's buyers for each
    branch, stock and date of ``flows``; an ``AS`` before a stock id is dropped."""
    net = (flows.filter(F.col("stock_id").isNotNull())
           .withColumn("stock_id", F.regexp_replace("stock_id", "^AS", ""))
           .groupBy("broker_code", "branch_code", "stock_id", "date")
           .agg(F.sum(F.col("buy_volume") - F.col("sell_volume")).alias("net_volume"),
                F.sum(F.col("buy_amount") - F.col("sell_amount")).alias("net_amount")))
    so_far = Window.partitionBy("broker_code", "branch_code", "stock_id").orderBy("date")
    buyers = Window.partitionBy("stock_id", "date").orderBy(F.desc("net_volume"))
    return net.select("*", F.sum("net_volume").over(so_far).alias("position"),
                      F.sum("net_amount").over(so_far).alias("paid"), F.rank().over(buyers).alias("buyer_rank"))


def branch_positions(spark: SparkSession, folder: str) -> DataFrame:
    """The position each broker branch has built up in each stock by each date."""
    return positions_of(broker_flows(spark, folder))


# --------------------------------------------------------------------------
# Broker master
# --------------------------------------------------------------------------

def _csv_fields(line):
    """Split a CSV line into (field count, first field unquoted, second field)."""
    unquoted = F.regexp_replace(line, r'"[^"]*"', "")
    n_fields = F.size(F.split(unquoted, ",", -1))
    quoted_first = line.rlike(r'^\s*"')
    first = F.when(quoted_first, F.regexp_extract(line, r'^\s*"([^"]*)"', 1)).otherwise(
        F.substring_index(line, ",", 1))
    rest = F.when(quoted_first, F.regexp_extract(line, r'^\s*"[^"]*"[^,]*,(.*)$', 1)).otherwise(
        F.when(line.contains(","), F.regexp_extract(line, r"^[^,]*,(.*)$", 1)))
    second = F.when(n_fields >= 2, F.regexp_replace(rest, r'^\s*"([^"]*)"\s*$', "$1"))
    return n_fields, first, second


def branch_list_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Branch list lines with canonical names: the header line of each file and
    lines with more than two fields are skipped."""
    return clean_branches(read_table(spark, folder, "branch_csv", ["file_name", "line_no", "line"]))


def clean_branches(lines: DataFrame) -> DataFrame:
    lines = lines.dropDuplicates(["file_name", "line_no"])
    n_fields, first, second = _csv_fields(F.col("line"))
    kept = lines.filter((F.col("line_no") > 1) & (n_fields <= 2))
    name = canonical_broker_name(first)
    return kept.select(
        "file_name", "line_no", name.alias("name"),
        F.substring_index(name, "-", 1).alias("broker_part"),
        F.replace(second, F.lit(" "), F.lit("")).alias("branch_code"))


def brokers_from_list(spark: SparkSession, folder: str) -> DataFrame:
    """Brokers of the newest landed option list: (broker_code, broker_name), the
    later option winning for a repeated name. At most one page's options."""
    return newest_brokers(parse_options(landed_pages(spark, folder, "broker_list")))


def parse_options(pages: DataFrame) -> DataFrame:
    """The options of each broker list page."""
    return select_step(pages, options_layout(None), OPTIONS_FIELDS, keep=["page_id", "seq"])


def newest_brokers(parsed: DataFrame) -> DataFrame:
    newest = parsed.filter(F.col("parsed")).agg(F.max_by("options", "seq").alias("options"))
    opts = newest.select(F.posexplode("options").alias("pos", "opt"))
    return (opts.groupBy(F.col("opt.text").alias("broker_name"))
            .agg(F.max_by(F.col("opt.value"), F.col("pos")).alias("broker_code")))


def branch_broker_match(spark: SparkSession, folder: str, brokers: DataFrame | None = None) -> DataFrame:
    """Each branch line with the broker whose name equals the part of the branch
    name before the dash; unmatched lines get nulls and ``matched`` false.
    ``brokers`` is the option list when the caller has read it already."""
    return match_branches(branch_list_clean(spark, folder), brokers_from_list(spark, folder) if brokers is None else brokers)


def match_branches(branches: DataFrame, brokers: DataFrame) -> DataFrame:
    # The broker side is one page's option list, small by construction and checked.
    joined = branches.join(brokers, branches.broker_part == brokers.broker_name, "left")
    return joined.select("file_name", "line_no", "branch_code", "name", "broker_code", "broker_name",
                         F.col("broker_code").isNotNull().alias("matched"))


# Stray keys some stored branch maps carry.
STRAY_BRANCH_KEYS = ("BranchCode", "BranchName")


def broker_master_build(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """Brokers with their maps of branch code to canonical branch name, upserted
    into the stored broker table by name."""
    master = broker_master(brokers_from_list(spark, folder), branch_list_clean(spark, folder))
    if stored is None:
        return master
    cleaned = stored.withColumn("branches", F.map_filter(
        "branches", lambda k, v: ~k.isin(*STRAY_BRANCH_KEYS)))
    return keyed_upsert(cleaned, master, ["broker_name"])


def broker_master(brokers: DataFrame, branches: DataFrame) -> DataFrame:
    """``brokers`` with their maps of branch code to branch name."""
    matched = match_branches(branches, brokers).filter(
        F.col("matched") & F.col("branch_code").isNotNull() & ~F.col("branch_code").isin(*STRAY_BRANCH_KEYS))
    per_code = (matched.groupBy("broker_name", "branch_code")
                .agg(F.max_by("name", F.struct("file_name", "line_no")).alias("branch_name")))
    maps = (per_code.groupBy("broker_name")
            .agg(F.map_from_entries(F.collect_list(F.struct("branch_code", "branch_name"))).alias("branches")))
    return (brokers.join(maps, "broker_name", "left")
            .select("broker_name", "broker_code",
                    F.coalesce("branches", F.create_map().cast("map<string,string>")).alias("branches")))


def plan_branches(master: DataFrame) -> DataFrame:
    """Two page kinds (volume ``E`` and amount ``B``) per branch of each broker,
    with the branch's request code; a broker without branches is its own branch."""
    own = F.create_map(F.col("broker_code"), F.col("broker_name"))
    branches = F.when(F.size("branches") > 0, F.col("branches")).otherwise(own)
    per_branch = master.select("broker_code", "broker_name",
                               F.explode(branches).alias("branch_code", "branch_name"))
    kinds = per_branch.select("*", F.explode(F.array(F.lit("E"), F.lit("B"))).alias("kind"))
    return kinds.select("*", request_code(F.col("branch_code")).alias("request_code"))


def request_url(day) -> F.Column:
    """Relative URL of one branch page request for the date column ``day``."""
    d = format_unpadded(day)
    return F.format_string("/z/zg/zgb/zgb0.djhtm?a=%s&b=%s&c=%s&e=%s&f=%s",
                           F.col("broker_code"), F.col("request_code"), F.col("kind"), d, d)


def request_plan(master: DataFrame, day: str | dt.date) -> DataFrame:
    """The page requests of every branch for ``day``."""
    return plan_branches(master).select("broker_code", "broker_name", "branch_code", "branch_name", "kind",
                                        "request_code", request_url(F.lit(day).cast("date")).alias("url"))


def broker_request_plan(spark: SparkSession, folder: str, day: str | dt.date = "2023-01-03") -> DataFrame:
    """The page requests to fetch for ``day``: a volume and an amount page per branch."""
    return request_plan(broker_master_build(spark, folder), day)


def pending_requests(spark: SparkSession, folder: str, from_date: str = "2023-01-01",
                     to_date: str = "2023-12-31") -> DataFrame:
    """Requests for every trading day in [from_date, to_date] whose broker, branch
    and date have no stored trade yet."""
    from marketframe.plans.calendars import trading_calendar

    lo, hi = F.lit(from_date).cast("date"), F.lit(to_date).cast("date")
    days = trading_calendar(spark, folder).filter(F.col("date").between(lo, hi))
    per_day = (plan_branches(broker_master_build(spark, folder))
               .select("broker_code", "branch_code", "kind", "request_code",
                       F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array())).alias("date")))
    # The calendar holds at most one row per day of the range.
    trading = per_day.join(days, "date", "left_semi")
    stored = broker_trades(spark, folder).select("broker_code", "branch_code", "date").distinct()
    todo = trading.join(stored, ["broker_code", "branch_code", "date"], "left_anti")
    return todo.select("broker_code", "branch_code", "kind", "date", request_url(F.col("date")).alias("url"))


def backfill_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """The next day to backfill: the latest trading day on or before the day
    before the earliest stored broker date (null when there is none)."""
    from marketframe.plans.calendars import trading_calendar

    earliest = broker_trades(spark, folder).select(shift_days(F.min("date"))).scalar()
    cal = trading_calendar(spark, folder)
    return cal.filter(F.col("date") <= earliest).agg(F.max("date").alias("next_date"))
