"""Line deduplication over windows of three neighbouring lines.

Single lines repeat for good reasons, runs of lines rarely do. Every run of three lines is hashed; of a run that stands
at several places, only the first (by document, then line) stays. Later ones overlap, so their lines are merged into
spans that are cut out together. A text of one or two lines is a single run, so it goes when an earlier text is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.storage import packed, unpacked
from marketframe.sources.tables import read_table

WIDTH = 3


def line_windows(docs: DataFrame) -> DataFrame:
    """doc_id, at (number of the window's first line, from 0) and a 128-bit hash (a, b) of every window."""
    lines = docs.where("text is not null and doc_id is not null").select("doc_id", F.split("text", "\n").alias("lines"))

    def window(i, seed):  # lines past the end are null, and don't count
        return F.xxhash64(F.lit(seed), *[F.get("lines", i + k) for k in range(WIDTH)])

    hashes = F.transform(F.sequence(F.lit(0), F.greatest(F.size("lines") - WIDTH, F.lit(0))), lambda i: F.struct(window(i, 0).alias("a"), window(i, 1).alias("b")))
    # The outer form, or Spark would test for empty arrays first and split the text again for every window.
    return lines.select("doc_id", F.posexplode_outer(hashes).alias("at", "window")).select("doc_id", "at", "window.a", "window.b")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """doc_id and, in order, the first lines of its windows that stand at an earlier place too."""
    windows = line_windows(docs)
    place = F.struct("doc_id", "at")
    firsts = (windows.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last").drop("last"))
    return (windows.join(firsts, ["a", "b"]).where(place > F.col("first"))
            .groupBy("doc_id").agg(F.array_sort(F.collect_set("at")).alias("later")))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines of repeated windows, with n_lines (before) and n_removed.

    Every removed line still stands at an earlier place. Texts of fewer than three lines lose all of them or none; a
    null text stays null and has no lines. The new columns replace columns of the same name. Rows with equal doc_id count as one document; rows without one stay as they are.
    """
    later = repeated_windows(docs)
    used = ("doc_id", "text")
    cut = packed(docs.drop("n_lines", "n_removed"), *used).join(later, "doc_id", "left").withColumn("lines", F.split("text", "\n"))
    # The windows of a span overlap or touch. A span begins where no window does so before, and ends where none follows.
    begins = F.filter("later", lambda at, k: (k == 0) | (at > F.get("later", k - 1) + WIDTH))
    ends = F.transform(F.filter("later", lambda at, k: (k == F.size("later") - 1) | (F.get("later", k + 1) > at + WIDTH)), lambda at: F.least(at + WIDTH, F.size("lines")))
    cut = cut.withColumn("begins", F.concat(begins, F.array(F.size("lines")))).withColumn("ends", F.concat(F.array(F.lit(0)), ends))
    kept = F.flatten(F.zip_with("ends", "begins", lambda a, b: F.slice("lines", a + 1, b - a)))
    cut = cut.withColumn("kept", F.when(F.col("later").isNotNull(), kept).otherwise(F.col("lines")))
    cut = (cut.withColumn("n_lines", F.coalesce(F.size("lines"), F.lit(0))).withColumn("n_lines", F.greatest("n_lines", F.lit(0)))
            .withColumn("n_removed", F.col("n_lines") - F.greatest(F.coalesce(F.size("kept"), F.lit(0)), F.lit(0)))
            .withColumn("text", F.when(F.col("later").isNotNull(), F.array_join("kept", "\n")).otherwise(F.col("text"))))
    return unpacked(cut, docs, used, "n_lines", "n_removed")


def line_deduplication(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without repeated runs of lines: doc_id, text, n_lines, n_removed."""
    return without_repeated_lines(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
