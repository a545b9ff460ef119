"""Exact deduplication as a stateful stream.

Arriving files of documents are reduced to digests. The stream keeps, for every digest and without expiry, how often it
came, the smallest doc_id that has it and where that document lies. The state is on disk (RocksDB) and is checkpointed
to the shared folder, so a restart resumes from it and new files cost only their own rows.

A hit is checked on the full bytes: the whole texts behind each digest are compared. Texts that share a digest without
being equal are told apart by the texts themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.storage import stored
from marketframe.session import run_folder
from marketframe.sources.tables import table_path

# State on disk. Each partition has a store of its own, so none may reserve space ahead of its needs.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def one_spaced(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def follow_digests(spark: SparkSession, path: str, folder: str, digest=sha256) -> DataFrame:
    """Take in the files at ``path`` that earlier calls with this ``folder`` have not, and return all known digests.

    One row per digest: digest, group_size, kept (the smallest doc_id with it and its place: file and row). Each batch
    writes the digests it changed. A digest's latest row has the largest count, so a repeated batch does no harm.
    """
    schema = spark.read.parquet(path).schema
    exactly = f"{path[:-1]}[{path[-1]}]"  # streams read a single file only through a pattern; this one matches just it
    kept = F.min(F.struct("doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")))
    digests = (spark.readStream.schema(schema).parquet(exactly).select("doc_id", "_metadata", digest(one_spaced(F.col("text"))).alias("digest"))
               .groupBy("digest").agg(F.count("*").alias("group_size"), kept.alias("kept")))
    changes = os.path.join(folder, "changes")

    def keep(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(changes, f"batch={number}"))

    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = (digests.writeStream.outputMode("update").foreachBatch(keep).trigger(availableNow=True)
                 .option("checkpointLocation", os.path.join(folder, "progress")).start())
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value else spark.conf.unset(name)
    # A digest's rows of several batches: counts only grow and the smallest id only falls.
    rows = spark.read.schema(digests.schema).parquet(changes)
    return rows.groupBy("digest").agg(F.max("group_size").alias("group_size"), F.min("kept").alias("kept"))


def mark_copies(spark: SparkSession, path: str, folder: str | None = None, digest=sha256) -> DataFrame:
    """Every document at ``path`` with the document that stays for it.

    Returns doc_id, keep_id, group_size, kept and text_sha256. Texts are equal when they are so after white space is
    made single spaces; null counts as empty. Of equal texts the smallest doc_id stays (a null id is smallest).
    """
    groups = follow_digests(spark, path, folder or run_folder(spark, "digests"), digest)
    texts = spark.read.parquet(path).select("doc_id", one_spaced(F.col("text")).alias("text"))
    known = stored(texts.select("doc_id", digest(F.col("text")).alias("digest"), sha256(F.col("text")).alias("sha"))
                   .join(groups, "digest").select("doc_id", "digest", F.hex("sha").alias("sha"), "group_size", F.col("kept.doc_id").alias("keep_id")), "copies")
    result = known.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower("sha").alias("text_sha256"))

    # Full bytes: no digest may stand for two texts. Copies merge in each task before the shuffle, however large their group.
    shared = stored(texts.select(digest(F.col("text")).alias("digest"), "text").distinct()
                    .groupBy("digest").count().where("count > 1").select("digest"), "shared-digests")
    if shared.isEmpty():
        return result
    own = (texts.withColumn("digest", digest(F.col("text"))).join(shared, "digest").groupBy("text").agg(F.min("doc_id").alias("own_id"), F.count("*").alias("own_size"))
           .select(F.lower(F.hex(sha256(F.col("text")))).alias("text_sha256"), "own_id", "own_size"))
    keep_id = F.when(F.col("own_size").isNull(), F.col("keep_id")).otherwise(F.col("own_id"))
    return result.join(own, "text_sha256", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("own_size", "group_size").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def exact_deduplication(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact copies among the documents: doc_id, keep_id, group_size, kept, text_sha256."""
    return mark_copies(spark, table_path(sf_dir, "documents"))
