"""Reads of the landed tables.

Each landed table is one Parquet dataset named after the table inside a
folder. Readers select only the columns a job needs so that column pruning
reaches the scan, and leave filters to the callers so they are pushed down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "quote_feed", "holding_bands", "landed_pages", "filing_archives",
    "report_fragments", "branch_csv", "price_table", "profile_store",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one landed table from ``folder``, optionally only some columns."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def landed_pages(spark: SparkSession, folder: str, source: str | None = None,
                 columns: tuple[str, ...] = ("page_id", "url", "path", "source", "status",
                                             "fetched_at", "seq", "body"),
                 good_only: bool = True) -> DataFrame:
    """Landed pages of one crawler ``source``.

    With ``good_only`` only fetches with status 200 and a body are kept, which
    is what every extraction job starts from. Both filters reach the Parquet
    scan as pushed filters.
    """
    from pyspark.sql import functions as F

    df = spark.read.parquet(table_path(folder, "landed_pages"))
    if source is not None:
        df = df.filter(F.col("source") == source)
    if good_only:
        df = df.filter((F.col("status") == 200) & F.col("body").isNotNull())
    return df.select(*columns)
