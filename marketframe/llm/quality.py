"""Quality classifier: hashed word n-gram logistic regression, trained with follow-the-regularised-leader updates.

The features of a text are its words, its pairs of neighbouring words, and the same of the words' shapes (``Word%%``
has the shape ``Aa%``), each hashed to a slot of one weight vector. A score is the sparse dot product of the slots'
counts with the weights, so scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.storage import packed, unpacked
from marketframe.llm.words import shape_hashes, text_slices, word_hashes
from marketframe.session import ensure_importable
from marketframe.sources.tables import read_table

SLOTS_BITS = 18
MAX_TRAINING_ROWS = 20_000


def _pairs(h: np.ndarray) -> np.ndarray:
    """A hash for each word and its successor; the last word has none, which the next text's first word stands in for."""
    return (h * np.uint64(0x9E3779B97F4A7C15)) ^ np.roll(h, -1)


def features(texts: pa.Array, bits: int = SLOTS_BITS) -> tuple[list[np.ndarray], np.ndarray]:
    """Slots of every word for each kind of feature, and the bounds of each text's words."""
    words, bounds = word_hashes(texts)
    shapes = shape_hashes(texts)
    ends = bounds[1:][np.diff(bounds) > 0] - 1
    out = []
    for kind, h in enumerate((words, _pairs(words), shapes, _pairs(shapes))):
        if kind % 2 and len(h):
            h[ends] = kind
        out.append(((h * np.uint64(0xC2B2AE3D27D4EB4F) + np.uint64(kind << 40)) >> np.uint64(64 - bits)).astype(np.int64))
    return out, bounds


class FollowTheLeader:
    """Logistic regression whose weights follow the regularised leader, coordinate by coordinate."""

    def __init__(self, slots: int, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.z, self.n = np.zeros(slots + 1), np.zeros(slots + 1)  # the last slot is the constant
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0.0,
                        (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, at: np.ndarray, x: np.ndarray, y: int) -> None:
        w = self.weights(at)
        g = (sigmoid(w @ x) - y) * x
        self.z[at] += g - (np.sqrt(self.n[at] + g * g) - np.sqrt(self.n[at])) / self.alpha * w
        self.n[at] += g * g


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _rows(texts: pa.Array, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slots and values of each text: the shares of its words, scaled so that each kind of feature weighs the same."""
    slots, bounds = features(texts, bits)
    for a, b in zip(bounds[:-1], bounds[1:]):
        at, n = np.unique(np.concatenate([s[a:b] for s in slots]), return_counts=True)
        yield np.append(at, 1 << bits), np.append(n * (SCALE / max(b - a, 1)), 1.0)


SCALE = 10.0


def train(labelled: DataFrame, bits: int = SLOTS_BITS, passes: int = 3) -> np.ndarray:
    """Weights learned from rows of ``order`` (any sortable value that fixes the order), ``text`` and ``label``; all 0 without rows.

    Updates depend on their order, so one task makes them all; the caller bounds the number of rows.
    """
    ensure_importable(labelled.sparkSession)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, kept = FollowTheLeader(1 << bits), []
        for batch in batches:
            for part in text_slices(batch):
                for (at, x), y in zip(_rows(part.column("text"), bits), part.column("label").to_pylist()):
                    model.learn(at, x, y)
                    kept.append((at.astype(np.int32), x.astype(np.float32), y))
        for _ in range(passes - 1):
            for at, x, y in kept:
                model.learn(at, x, y)
        yield pa.RecordBatch.from_pydict({"weights": pa.array([model.weights().astype(np.float32).tobytes()], pa.binary())})

    rows = labelled.select("order", "text", F.col("label").cast("int").alias("label"))
    ordered = rows.repartition(1).sortWithinPartitions("order", "text", "label")
    fitted = ordered.mapInArrow(fit, "weights binary").first()
    return np.frombuffer(fitted[0], np.float32) if fitted else np.zeros((1 << bits) + 1, np.float32)


def score(docs: DataFrame, weights: np.ndarray, bits: int = SLOTS_BITS) -> DataFrame:
    """``docs`` (any columns, with ``text``) with ``score``, the chance of label 1; null texts count as empty."""
    ensure_importable(docs.sparkSession)
    schema = docs.drop("text", "score").schema.add("score", "double")

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for part in text_slices(batch):
                slots, bounds = features(part.column("text"), bits)
                total = np.concatenate(([0.0], np.cumsum(sum(weights[s].astype(np.float64) for s in slots))))
                n = np.maximum(np.diff(bounds), 1)
                scores.append(sigmoid((total[bounds[1:]] - total[bounds[:-1]]) * SCALE / n + weights[-1]))
            kept = [c for c in batch.schema.names if c not in ("text", "score")]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(np.concatenate(scores))], names=kept + ["score"])

    return docs.mapInArrow(rate, schema)


def held_out(doc_id: F.Column, folds: int, fold: int) -> F.Column:
    """Whether a document belongs to the fold that no label may be learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, held: F.Column, limit: int) -> DataFrame:
    """At most ``limit`` labelled rows outside the held-out fold, picked by a hash of their id."""
    picked = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held)
              .groupBy("doc_id").agg(F.max(label).alias("label"))
              .withColumn("order", F.xxhash64("doc_id")).orderBy("order", "doc_id").limit(limit))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("order", "text", "label")


def quality_weights(spark: SparkSession, sf_dir: str, max_training_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Weights fitted on at most ``max_training_rows`` of the folder's labelled documents, none from the held-out third."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    return train(training_rows(docs, labels, "quality", held_out(F.col("doc_id"), 3, 1), max_training_rows))


def keep_good(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """The rows of ``docs`` that score 0.5 or more, with all their columns."""
    rated = score(packed(docs, "text").withColumn("whole", F.col("text")), weights)
    return unpacked(rated.where("score >= 0.5").withColumnRenamed("whole", "text"), docs, ("text",))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's whole text for quality.

    Returns one row per document: doc_id, held_out (no label of it may be learned), score (0 to 1, higher is better) and
    predicted (1 from 0.5 on). A null text counts as empty and gets the score of an empty text; a null doc_id is not held
    out. Without labels every score is 0.5.
    """
    scored = score(read_table(spark, sf_dir, "documents", ["doc_id", "text"]), quality_weights(spark, sf_dir))
    return scored.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
