"""Benchmark decontamination: containment search for short test items inside long documents.

A symmetric similarity says nothing about a 30-word item in a 20,000-word document. So only the items are sketched: each
by its lowest shingle hashes (a MinHash sketch), whose number depends on the partition of sizes that the item belongs
to. A document that holds three quarters of an item's shingles holds one of those hashes too:

- for items of up to ``EXACT_SHINGLES`` shingles always, since more are sketched than may be missing;
- for larger ones except with a chance below 0.25 ** ``SKETCH`` (2e-10).

The documents' own shingles are looked up among the sketches. Every pair found is then verified: the item's shingles that
the document really holds are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.storage import stored
from marketframe.sources.tables import read_table

WORDS = 5
CONTAINMENT = 0.75
SKETCH = 16
EXACT_SHINGLES = 60


def with_shingles(df: DataFrame) -> DataFrame:
    """``df`` with ``shingles`` in place of ``text``: hashes of all runs of five words, in lower case.

    Fewer words make one run. Null texts and texts without words get no row. Take the arrays apart with the outer forms of
    explode: for the others Spark first tests that the array isn't empty, and splits the text again for every run.
    """
    words = df.withColumn("words", F.array_remove(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), "")).drop("text")
    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - WORDS, F.lit(0))),
                       lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WORDS)]))
    return words.where(F.size("words") > 0).withColumn("shingles", runs).drop("words")


def item_shingles(items: DataFrame) -> DataFrame:
    """item_id, n_shingles, shingle and whether the item's sketch holds it: one row per distinct shingle of an item."""
    sets = with_shingles(items.select("item_id", "text")).withColumn("shingles", F.array_sort(F.array_distinct("shingles")))
    size = F.size("shingles")
    missing = F.floor(size * (1 - CONTAINMENT) + 1e-9)
    sketched = F.when(size <= EXACT_SHINGLES, missing + 1).otherwise(SKETCH)
    return (sets.select("item_id", size.alias("n_shingles"), sketched.alias("sketched"), F.posexplode_outer("shingles").alias("place", "shingle"))
            .select("item_id", "n_shingles", "shingle", (F.col("place") < F.col("sketched")).alias("in_sketch")))


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document and a test item it holds: doc_id, item_id, n_shared, containment (0.75 or more).

    Items of fewer than five words are found only in documents of the same few words; inside longer ones they are
    ordinary phrases. Items without words are found nowhere. Rows without doc_id can't be named and aren't searched.
    Both item tables are written first, so that Spark knows their size and copies them to the executors only when small.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    shingles = stored(item_shingles(items), "item-shingles")
    sketches = stored(shingles.where("in_sketch").select("item_id", "shingle"), "item-sketches")
    pairs = stored(with_shingles(docs).select("doc_id", F.explode_outer("shingles").alias("shingle"))
                   .join(sketches, "shingle").select("doc_id", "item_id").distinct(), "contamination-candidates")
    suspects = stored(pairs.select("doc_id").distinct(), "contamination-suspects")
    held = (with_shingles(docs.join(suspects, "doc_id", "left_semi")).select("doc_id", F.explode_outer("shingles").alias("shingle"))
            .join(shingles.drop("in_sketch"), "shingle").join(pairs, ["doc_id", "item_id"], "left_semi"))
    shared = (held.groupBy("doc_id", "item_id", "n_shingles", "shingle").agg(F.lit(1).alias("one"))
              .groupBy("doc_id", "item_id", "n_shingles").agg(F.count("*").alias("n_shared")))
    return (shared.withColumn("containment", F.col("n_shared") / F.col("n_shingles")).where(F.col("containment") >= CONTAINMENT)
            .select("doc_id", "item_id", "n_shared", "containment"))


def decontaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no test item."""
    found = stored(contaminated(docs, items).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test items of the benchmark that documents hold: doc_id, item_id, n_shared, containment."""
    return contaminated(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
