"""What the crawlers still have to fetch: failed pages, and pages that others name but that never landed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.plans.brokers import broker_master_build, plan_branches, request_url
from marketframe.plans.calendars import trading_calendar
from marketframe.plans.fetchlog import fetch_fault
from marketframe.plans.filings import filing_links_extract
from marketframe.plans.news import news_listing_pages, news_url_plan
from marketframe.sources.tables import landed_pages

# Several mirrors serve the broker pages, so only the part of a URL from here on tells them apart.
MIRRORED = "/z/zg/zgb/zgb0.djhtm"


def fetch_target(url: Column) -> Column:
    at = F.instr(url, MIRRORED)
    return F.when(at > 0, F.substring(url, at, F.length(url))).otherwise(url)


def fetch_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """One row per page without any good fetch: who asks for it, how often it was tried, and how the last try went.

    Wanted pages and landed fetches meet in one aggregation by target, which combines within each task first, so a page
    that is polled all day is no hot key.
    """
    pages = landed_pages(spark, folder, good_only=False, columns=("page_id", "url", "status", "fetched_at", "seq", "body"))
    fetches = pages.select(
        "url", F.when(F.col("url").startswith("http"), F.lit("landed")).alias("origin"), (fetch_fault().isNull() & F.col("body").isNotNull()).alias("good"),
        F.struct("seq", "page_id", "status", "fetched_at").alias("fetch"))
    days = trading_calendar(spark, folder).select(F.collect_set("date")).scalar()  # as long as the calendar
    requests = plan_branches(broker_master_build(spark, folder)).select("*", days.alias("days")).select("*", F.explode("days").alias("day"))
    wanted = [news_url_plan(spark, folder).select("url", F.lit("article").alias("origin")),
              news_listing_pages(spark, folder).select(F.col("page_url").alias("url"), F.lit("listing").alias("origin")),
              filing_links_extract(spark, folder).select(F.col("link").alias("url"), F.lit("filing").alias("origin")),
              requests.select(request_url(F.col("day")).alias("url"), F.lit("broker").alias("origin"))]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), wanted, fetches).filter("url is not null")
    found = rows.groupBy(fetch_target(F.col("url")).alias("target")).agg(
        F.sort_array(F.collect_set("origin")).alias("origins"), F.count("fetch").alias("attempts"), F.max("fetch").alias("last"), F.max("good").alias("good"))
    return found.filter((F.size("origins") > 0) & ~F.coalesce("good", F.lit(False))).select(
        "target", "origins", "attempts", F.col("last.status").alias("last_status"), F.col("last.fetched_at").alias("last_fetched_at"))
