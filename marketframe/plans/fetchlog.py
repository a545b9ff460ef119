"""The fetch log: a verdict per landed fetch, gateway-timeout counts per host,
the decoded text of every body and row counts of the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.sources.pages import decoded_pages
from marketframe.sources.tables import landed_pages

GATEWAY_TIMEOUT = 504
# From this many gateway timeouts on one host, a fetch is over the limit.
ERROR_LIMIT = 5


# DuckDB SQL over landed_pages stating the verdict per fetch.
FETCH_LOG_VALIDATE_SQL = """
SELECT page_id, reason IS NULL AS ok, reason FROM (
  SELECT page_id,
         CASE WHEN url IS NULL OR NOT starts_with(url, 'http') THEN 'bad_url'
              WHEN status IS NULL OR status <> 200 THEN 'bad_status' END AS reason
  FROM landed_pages)
"""


# DuckDB SQL over landed_pages stating the running gateway-timeout count per host.
HOST_ERROR_COUNT_SQL = """
WITH hosts AS (
  SELECT page_id, seq, status,
         lower(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1)) AS host
  FROM landed_pages
), counted AS (
  SELECT page_id, host, status,
         count(*) FILTER (WHERE status = 504) OVER (PARTITION BY host ORDER BY seq
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
  FROM hosts WHERE host <> ''
)
SELECT page_id, host, n AS errors_so_far, coalesce(status = 504, false) AND n >= 5 AS over_limit FROM counted
"""


def fetch_fault() -> Column:
    """What is wrong with a fetch (url, status); null for a good one."""
    return (F.when(F.col("url").isNull() | ~F.col("url").startswith("http"), F.lit("bad_url"))
            .when(F.col("status").isNull() | (F.col("status") != 200), F.lit("bad_status")))


def validate_fetches(pages: DataFrame) -> DataFrame:
    reason = fetch_fault()
    return pages.select("page_id", reason.isNull().alias("ok"), reason.alias("reason"))


def fetch_log_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed fetch is good only when its URL starts with ``http`` and its
    status is exactly 200."""
    return validate_fetches(landed_pages(spark, folder, good_only=False, columns=("page_id", "url", "status")))


def host_error_running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Gateway timeouts per host counted in arrival order, never reset; the
    fifth and later are over the limit.

    The running count is a window per host. A host holding a third of all
    rows would make one large window partition, so the count is computed in
    two steps: a per-(host, seq-range) partial count, then a running sum of the
    earlier ranges' totals added to each row's count within its range.
    """
    pages = landed_pages(spark, folder, good_only=False, columns=("page_id", "url", "status", "seq"))
    hosts = pages.select("page_id", "seq", "status",
                         F.lower(F.try_parse_url(F.col("url"), F.lit("HOST"))).alias("host"),
                         F.try_parse_url(F.col("url"), F.lit("AUTHORITY")).alias("authority"))
    rows = hosts.filter(F.col("host").isNotNull() & (F.col("host") != "")).select(
        "page_id", "seq", F.lower("authority").alias("host"),
        F.coalesce(F.col("status") == GATEWAY_TIMEOUT, F.lit(False)).alias("is_err"))
    return running_error_count(rows)


# Number of seq ranges a host's running count is split into.
SEQ_RANGES = 1024


def running_error_count(rows: DataFrame) -> DataFrame:
    """``errors_so_far`` per row of (page_id, seq, host, is_err), by seq per host.

    The seq span is cut into equal ranges; the running count is taken within
    each (host, range) and the totals of the host's earlier ranges are added,
    so a busy host is spread over many window partitions.
    """
    lo = rows.select(F.min("seq")).scalar()
    hi = rows.select(F.max("seq")).scalar()
    width = F.greatest(F.floor((hi - lo) / F.lit(SEQ_RANGES)) + 1, F.lit(1))
    ranked = rows.withColumn("range", F.floor((F.col("seq") - lo) / width).cast("long"))
    w = Window.partitionBy("host", "range").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    within = ranked.withColumn("in_range", F.sum(F.col("is_err").cast("long")).over(w))
    totals = ranked.groupBy("host", "range").agg(F.sum(F.col("is_err").cast("long")).alias("t"))
    before = totals.withColumn(
        "before", F.coalesce(F.sum("t").over(Window.partitionBy("host").orderBy("range")
                                             .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = within.join(before.select("host", "range", "before"), ["host", "range"])
    n = (F.col("before") + F.col("in_range")).cast("bigint")
    return out.select("page_id", "host", n.alias("errors_so_far"),
                      (F.col("is_err") & (n >= ERROR_LIMIT)).alias("over_limit"))


def page_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed body decoded (UTF-8, else CP950); undecodable bodies get a
    null charset and text."""
    pages = landed_pages(spark, folder, good_only=False, columns=("page_id", "source", "body")).filter(
        F.col("body").isNotNull())
    return decoded_pages(pages, keep=["page_id", "source"]).select("page_id", "source", "charset", "text")


def record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the stored tables after a full load."""
    from marketframe.plans.brokers import broker_master_build, broker_trades_ingest
    from marketframe.plans.commodities import material_prices_store
    from marketframe.plans.exchange import daily_quotes, day_trades_load, shareholding_load
    from marketframe.plans.news import news_ingest

    tables = [
        ("daily_quotes", daily_quotes(spark, folder)),
        ("shareholdings", shareholding_load(spark, folder)),
        ("day_trades", day_trades_load(spark, folder)),
        ("broker_trades", broker_trades_ingest(spark, folder)),
        ("brokers", broker_master_build(spark, folder)),
        ("news", news_ingest(spark, folder)),
        ("material_prices", material_prices_store(spark, folder)),
    ]
    out = None
    for name, df in tables:
        one = df.groupBy().count().select(F.lit(name).alias("table_name"), F.col("count").alias("rows"))
        out = one if out is None else out.unionByName(one)
    return out
