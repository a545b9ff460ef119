"""Mixing sources to target weights by hash thresholds.

Every document has a fixed pseudo-random number. A source takes the documents whose number lies under its threshold,
so the mix is a filter: no sort, no sample, and the same on every run. The threshold comes from histograms of words by
source and leading digits of that number: find the bucket in which the budget runs out, then refine only that bucket.
A larger budget moves the threshold up, so a larger mix contains every smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.llm.storage import packed, stored, unpacked
from marketframe.sources.tables import read_table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEATS = 2
DIGIT_BITS = 10
LEVELS = 3


def words_in(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def draw(doc_id: Column, seed: int = 0) -> Column:
    """The document's pseudo-random number, from 0 to 2**30 - 1."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(f"mixture {seed}")), 64 - DIGIT_BITS * LEVELS)


def source_targets(sized: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: source, source_size, target.

    The sources, by code point and null last, weigh ``weights`` over and over, and share ``share`` times all words. No
    target passes ``max_repeats`` times its source's size; what is over goes to the other sources by weight. Both
    windows run over one row per source.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double"))
    # The level L at which targets min(cap, L * weight) add up: sources fill up in the order of cap / weight.
    cap = F.col("source_size") * float(max_repeats)
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    filled = weighted.withColumn("level", F.when(level <= cap / F.col("weight"), level))
    first = F.coalesce(F.max("level").over(everything), F.lit(float("inf")))  # from the first unfilled source on they fall
    return filled.select("source", "source_size", F.least(cap, first * F.col("weight")).alias("target"))


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``repeats`` (times every document is taken) and ``threshold`` (documents with a smaller number
    are taken once more)."""
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    found = stored(targets.withColumn("repeats", repeats)
                   .withColumn("budget", F.col("target") - F.col("repeats") * F.col("source_size"))
                   .withColumn("bucket", F.lit(0).cast("long")).withColumn("words", F.lit(0).cast("long")), "mixture-targets")
    for level in range(LEVELS):
        inner = DIGIT_BITS * (LEVELS - level)
        near = found.select(F.col("source").alias("of"), "bucket", "budget")
        histogram = (sized.join(near, F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("draw", inner) == F.col("bucket")))
                     .groupBy("source", "budget", F.shiftright("draw", inner - DIGIT_BITS).alias("bucket")).agg(F.sum("size").alias("words")))
        running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        edge = (histogram.withColumn("running", running).where(F.col("running") > F.col("budget"))
                .groupBy(F.col("source").alias("of")).agg(F.min(F.struct("bucket", "running", "words", "budget")).alias("edge")))
        found = stored(found.drop("bucket", "budget", "words").join(edge, F.col("source").eqNullSafe(F.col("of")), "left")
                       .select("source", "source_size", "target", "repeats", F.coalesce("edge.bucket", F.lit(0).cast("long")).alias("bucket"),
                               F.coalesce(F.expr("edge.budget - (edge.running - edge.words)"), F.lit(0.0)).alias("budget"),
                               F.coalesce("edge.words", F.lit(0).cast("long")).alias("words")), f"mixture-level{level}")
    closer = F.when(F.col("budget") * 2 > F.col("words"), 1).otherwise(0)
    return found.select("source", "source_size", "target", "repeats", (F.col("bucket") + closer).alias("threshold"))


def with_repeats(docs: DataFrame, sized: DataFrame, **options) -> DataFrame:
    """``docs`` with source_size, target and times_taken. ``sized`` holds source, size and draw of the same documents."""
    limits = thresholds(sized, source_targets(sized, **options)).withColumnRenamed("source", "of")
    extra = F.when(draw(F.col("doc_id")) < F.col("threshold"), 1).otherwise(0)
    return (docs.drop("source_size", "target", "times_taken").join(limits, F.col("source").eqNullSafe(F.col("of")), "left")
            .withColumn("times_taken", (F.col("repeats") + extra).cast("long")).drop("of", "repeats", "threshold"))


def sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source, size in words and pseudo-random number of every document, stored for the passes that follow."""
    return stored(docs.select("doc_id", "source", words_in(F.col("text")).alias("size"), draw(F.col("doc_id")).alias("draw")), "mixture-sizes")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as many times as it is taken, with the columns of ``docs``."""
    used = ("doc_id", "source")
    taken = with_repeats(packed(docs, *used), sizes(docs), **options)
    return unpacked(taken.where("times_taken > 0").withColumn("copy", F.explode(F.expr("sequence(1, times_taken)"))), docs, used)


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document the mix takes.

    Returns doc_id, size (words; null text: 0), source_size and target of its source, and taken: the words the mix takes
    of it, repeats counted. Null is a source of its own. Documents with equal doc_id are taken equally often.
    """
    sized = sizes(read_table(spark, sf_dir, "documents", ["doc_id", "source", "text"]))
    return with_repeats(sized, sized).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times_taken")).alias("taken"))
