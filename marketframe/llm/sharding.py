"""Shuffled shards, by an external shuffle in two passes.

The first pass scatters the records into buckets that fit in memory, by seeded hashes. The second shuffles each bucket
with Fisher and Yates' method. Both depend only on ids, texts and the seed, so a lost task is redone the same way.

A document's shard is the one whose hash with its id is largest. With one more shard, documents move only into it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.llm.storage import packed, stored, unpacked
from marketframe.session import ensure_importable
from marketframe.sources.tables import read_table

SHARDS = 40
BUCKET_BYTES = 16 << 20


def shard_of(key: Column, shards: int) -> Column:
    return F.array_max(F.array(*[F.struct(F.xxhash64(key, F.lit(s)).alias("h"), F.lit(s).alias("s")) for s in range(shards)]))["s"]


def record_size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16


def shuffled_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` with shard and slot, the record's place in its shard, gapless from 0.

    Records without a doc_id are placed by their text. Records with equal doc_id share a shard. Both new columns replace
    columns of the same name.
    """
    ensure_importable(docs.sparkSession)
    given, used = docs, ("doc_id", "text")
    docs = packed(given.drop("shard", "slot"), *used)
    total = docs.agg(F.sum(record_size(F.col("text")))).first()[0] or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.coalesce("text", F.lit(""))))
    placed = lambda df: df.withColumn("shard", shard_of(key, shards)).withColumn("bucket", F.pmod(F.xxhash64(key, F.lit(f"bucket {seed}")), F.lit(buckets)).cast("int"))

    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(placed(docs).groupBy("shard", "bucket").agg(F.count("*").alias("n"))
                    .select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")), "shard-starts")

    def shuffle(key: tuple, bucket: pa.Table) -> pa.Table:
        """Put the records in a fixed order, then shuffle them. Records that tie are equal."""
        order = pc.sort_indices(bucket, sort_keys=[("__id", "ascending"), ("__text", "ascending"), ("__row", "ascending")]).to_numpy()
        slots = np.arange(len(order))
        np.random.default_rng([seed, key[0].as_py(), key[1].as_py()]).shuffle(slots)  # Fisher-Yates
        return bucket.take(pa.array(order[slots])).drop_columns(["__id", "__text", "__row"]).append_column("slot", pa.array(np.arange(len(order))))

    scattered = (placed(docs).withColumn("__id", F.col("doc_id").cast("string")).withColumn("__text", F.xxhash64("text"))
                 .withColumn("__row", F.xxhash64(*docs.columns)))
    schema = scattered.drop("__id", "__text", "__row").schema.add("slot", "long")
    shuffled = scattered.groupBy("shard", "bucket").applyInArrow(shuffle, schema)
    return unpacked(shuffled.join(starts, ["shard", "bucket"]).withColumn("slot", F.col("slot") + F.col("start")), given, used, "shard", "slot")


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Write the shuffled records to one folder per shard, each in the order of its slots."""
    shuffled = shuffled_shards(docs, **options)
    shuffled.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document goes among 40 shuffled shards.

    Returns doc_id, size (bytes of the text, null counting none, plus 16), text_crc32, law (``key``: id and number of
    shards decide), shard, slot, and grown_shard, its shard when there is one more.
    """
    shuffled = shuffled_shards(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
    text = F.coalesce("text", F.lit(""))
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), text))
    return shuffled.select("doc_id", record_size(F.col("text")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                           F.lit("key").alias("law"), "shard", "slot", shard_of(key, SHARDS + 1).alias("grown_shard"))
