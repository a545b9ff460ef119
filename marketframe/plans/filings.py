"""Filing index and download pages: which filings each company has, its first
one, and the absolute download link of each download page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.dates import url_param
from marketframe.functions.text import trim_ws
from marketframe.operators.upsert import pick_per_key
from marketframe.sources.pages import INDEX_FIELDS, LINK_FIELDS, first_link_layout, first_table_layout, select_step
from marketframe.sources.tables import landed_pages

# Descriptions holding this mark the English edition of a filing.
ENGLISH_EDITION = "英文"
# First ROC year kept by the index filter.
MIN_ROC_YEAR = 101
DOWNLOAD_BASE = "https://doc.filings.example"


def filing_index_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's filings from its newest index page, without English
    editions or years before ROC 101."""
    pages = landed_pages(spark, folder, "filing_index", columns=("page_id", "url", "seq", "body"))
    sel = select_step(pages, first_table_layout, INDEX_FIELDS, keep=["page_id", "url", "seq"])
    newest = pick_per_key(sel.select(url_param(F.col("url"), "co_id").alias("co_id"), "seq", "rows"),
                          ["co_id"], ["seq"], last=True, columns=["rows"])
    rows = newest.select("co_id", F.posexplode(F.slice("rows", 2, 1 << 30)).alias("i", "cells"))
    year_text = F.split(trim_ws(F.try_element_at("cells", F.lit(1))["text"]), " ", 2).getItem(0)
    typed = rows.select(
        "co_id", (F.col("i") + 1).cast("int").alias("row_no"),
        F.when(year_text.rlike(r"^[0-9]+$"), year_text.try_cast("int")).alias("roc_year"),
        trim_ws(F.try_element_at("cells", F.lit(2))["text"]).alias("description"),
        F.try_element_at("cells", F.lit(3))["link"].alias("file_name"))
    return typed.filter(F.col("roc_year").isNotNull() & (F.col("roc_year") >= MIN_ROC_YEAR)
                        & ~F.coalesce(F.col("description").contains(ENGLISH_EDITION), F.lit(False)))


def first_filing(spark: SparkSession, folder: str) -> DataFrame:
    """The file name of each company's first filing left by the index filter."""
    kept = filing_index_filter(spark, folder)
    return kept.groupBy("co_id").agg(F.min_by("file_name", "row_no").alias("file_name"))


def filing_links_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The absolute URL of the first link of each filing download page."""
    pages = landed_pages(spark, folder, "filing_download", columns=("page_id", "url", "body"))
    sel = select_step(pages, first_link_layout, LINK_FIELDS, keep=["page_id", "url"])
    link = F.when(F.col("href").startswith("/"), F.concat(F.lit(DOWNLOAD_BASE), F.col("href"))).otherwise(
        F.col("href"))
    return sel.select("page_id", url_param(F.col("url"), "co_id").alias("co_id"), link.alias("link"))
