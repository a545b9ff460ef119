"""Stored tables on Parquet, replaced by writing a new version.

Parquet has no in-place ``MERGE`` or ``DELETE``, so a maintained table is a
folder of versions: every change computes the whole new table, writes it to a
new version folder and is visible once Spark's commit has written the
``_SUCCESS`` marker. Readers take the newest committed version, so a failed or
half-written job never exposes half a table, and nothing is deleted: expiring
old versions is left to the operator.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def committed_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` whose write was committed, sorted; none where ``path`` doesn't exist."""
    fs, hpath, jvm = _fs(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()] if fs.exists(hpath) else []
    return sorted(n for n in names if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{n}/{SUCCESS}")))


class TableStore:
    """Versioned Parquet tables under ``root`` (a shared folder)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current_path(self, name: str) -> str | None:
        fs, hpath, jvm = _fs(self.spark, f"{self.root}/{name}")
        if not fs.exists(hpath):
            return None
        versions = sorted((s.getPath().getName() for s in fs.listStatus(hpath)
                           if s.isDirectory() and s.getPath().getName().startswith("v-")), reverse=True)
        for version in versions:
            path = f"{self.root}/{name}/{version}"
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{SUCCESS}")):
                return path
        return None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str, schema=None) -> DataFrame | None:
        """The newest committed version, or an empty frame of ``schema``."""
        path = self.current_path(name)
        if path is None:
            return None if schema is None else self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path)

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the new version of ``name``."""
        path = f"{self.root}/{name}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path


class PartitionedTable:
    """A Parquet table partitioned by one text column and changed a few
    partitions at a time.

    A merge reads only the partitions its changes touch, computes their new
    rows, writes them to a staging folder and then overwrites just those
    partitions (dynamic partition overwrite); every other partition is left
    as it is. Where those partitions hold no rows yet, as with the pages of a
    new day, the new rows are written straight to them. The work of a merge
    therefore grows with the changed partitions, not with the table. Overwriting several partitions is not atomic as a
    whole, so merges must be deterministic: a stream replays a failed batch and
    the replay writes the same rows again.
    """

    def __init__(self, spark: SparkSession, path: str, part_col: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.part_col = part_col

    def _schema_path(self) -> str:
        return f"{self.path}/_schema"

    def exists(self) -> bool:
        fs, hpath, _ = _fs(self.spark, self._schema_path())
        return fs.exists(hpath)

    def _schema(self):
        return self.spark.read.parquet(self._schema_path()).schema

    def read(self, parts: list[str] | None = None) -> DataFrame | None:
        """All rows, or the rows of ``parts``; None before the first merge."""
        if not self.exists():
            return None
        df = self.spark.read.schema(self._schema()).option("basePath", self.path).parquet(self.path)
        if parts is not None:
            from pyspark.sql import functions as F
            df = df.filter(F.col(self.part_col).isin(*parts))
        return df

    def clear(self, part: str) -> None:
        """Remove every row of one partition. One that holds none is left as it is."""
        own = f"{self.path}/{self.part_col}={part}"
        if fs_exists(self.spark, own):
            self.spark.read.schema(self._schema()).parquet(self._schema_path()).drop(self.part_col).limit(0) \
                .write.mode("overwrite").parquet(own)

    def merge(self, changes: DataFrame, resolve, staging: str, parts: list[str] | None = None) -> list[str]:
        """Replace the partitions ``changes`` touch with ``resolve(old, changes)``.

        ``changes`` must carry ``part_col`` (never null). ``old`` holds the
        stored rows of those partitions (empty before the first merge), and
        ``resolve`` returns their new rows without moving rows between
        partitions. ``parts``, when the caller knows them, are the partitions
        to rewrite: they must hold every change, and may hold more (a group that
        lost all its rows). ``staging`` is a folder unique to this merge; if it
        is needed, it is removed once the partitions are replaced. Returns the
        partitions rewritten.
        """
        # The changes are read twice (partition list, then the merge); keeping
        # them cached spares a second parse. A lost block is recomputed from
        # the same input, so the cache never changes the result.
        changes = changes.persist()
        try:
            if parts is None:
                # The partition values a batch touches are metadata-sized (a
                # few dates or periods), so they are brought to the driver to
                # prune the stored read to those partitions.
                parts = [r[0] for r in changes.select(self.part_col).distinct().collect()]
            touched = sorted(set(parts))
            if not self.exists():
                changes.limit(0).write.mode("overwrite").parquet(self._schema_path())
            if not touched:
                return touched
            # All stored columns are passed on, so a resolve that upserts keeps
            # the columns the changes do not supply.
            old = self.read(touched)
            if fresh := old.isEmpty():
                merged = resolve(old.limit(0), changes)
            else:
                resolve(old, changes).write.mode("errorifexists").parquet(staging)
                merged = self.spark.read.parquet(staging)
            (merged.hint("rebalance", self.part_col).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(self.part_col).parquet(self.path))
            if fresh:
                return touched
            # The overwrite leaves partitions alone that receive no rows.
            filled = {str(r[0]) for r in merged.select(self.part_col).distinct().collect()}
            for part in touched:
                own = f"{self.path}/{self.part_col}={part}"
                if str(part) not in filled and fs_exists(self.spark, own):
                    merged.drop(self.part_col).limit(0).write.mode("overwrite").parquet(own)
            fs, hpath, _ = _fs(self.spark, staging)
            fs.delete(hpath, True)
            return touched
        finally:
            changes.unpersist()


def fs_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete ``path``, a scratch folder the caller created in this same run."""
    fs, hpath, _ = _fs(spark, path)
    fs.delete(hpath, True)


def last_per_key(keys: list[str], order: list, last: bool = True):
    """A merge that keeps one row per key of stored rows and changes together."""
    from marketframe.operators.upsert import pick_per_key

    return lambda old, changes: pick_per_key(old.unionByName(changes, allowMissingColumns=True), keys, order, last=last)
