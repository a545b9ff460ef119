"""Intermediate tables in the folder that all executors share, and rows whose own columns stay out of the way."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.session import run_folder


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query when it ends, not when the driver next collects its garbage.

    For jobs that store one large table after another: the files of a stored table are of no more use.
    """
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared folder and read it back.

    This cuts the lineage, so a lost executor costs no recomputation, and gives Spark the true size of the table for
    its choice of joins.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used`` of ``docs``, and all others as one struct ``others``, where no name can clash with a helper column."""
    rest = [c for c in docs.columns if c not in used]
    return docs.select(*[c for c in docs.columns if c in used], (F.struct(*rest) if rest else F.lit(0)).alias("others"))


def unpacked(rows: DataFrame, docs: DataFrame, used: tuple[str, ...], *added: str) -> DataFrame:
    """``rows``, which come from ``packed(docs, *used)``, with the columns of ``docs`` that aren't ``added``, then ``added``."""
    own = [F.col(c) if c in used else F.col("others")[c].alias(c) for c in docs.columns if c not in added]
    return rows.select(*own, *added)
