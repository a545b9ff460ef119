"""The stages of a corpus on awkward tables: empty ones, and ones whose extra columns are named like helper columns.

All texts and secrets are made up for the tests."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketframe.llm import quality, repeated_lines, secrets, sharding, toxicity

EXTRA = ["score", "copy", "target", "repeats", "threshold", "of", "lines", "kept", "begins", "later", "start", "__id", "others", "lang"]


@pytest.fixture()
def folder(tmp_path):
    """A folder of small documents, labels and benchmark items."""
    def write(name, **columns):
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")

    texts = [f"plain words number {k} that make a sentence of its own, as {k * 7} others do" for k in range(40)] + ["@@## 99 ~~ %%"] * 20 + [None, ""]
    n = len(texts)
    write("documents", doc_id=range(n), text=pa.array(texts), source=pa.array(["a", None] * (n // 2)), **{c: pa.array([f"{c}{k}" for k in range(n)]) for c in EXTRA})
    write("labels", doc_id=range(n), quality=pa.array([int(k < 40) for k in range(n)]), toxic=pa.array([0] * n))
    write("benchmark", item_id=pa.array([1, None]), text=pa.array([texts[3], None]))
    return str(tmp_path)


def test_extra_columns_come_through_every_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    own = {r.doc_id: r for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, folder)
        assert kept.columns[:len(docs.columns)] == docs.columns
        rows = kept.select(docs.columns).collect()
        assert rows and all(r == own[r.doc_id] for r in rows)
    lines = repeated_lines.without_repeated_lines(docs).drop("n_lines", "n_removed", "text")
    assert sorted(lines.collect()) == sorted(docs.drop("text").collect())


def test_pipeline(spark, folder):
    placed = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in placed}
    assert 3 not in kept and kept and kept <= set(range(40)) | {60, 61}  # no test item, no junk
    for shard in {r.shard for r in placed}:
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(sum(r.shard == shard for r in placed)))


def test_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(str(tmp_path / "none" / f"{name}.parquet"))
    none = str(tmp_path / "none")
    assert corpus_pipeline.run(spark, none).count() == 0
    for scores in (quality.quality_scores, toxicity.toxicity_scores):
        assert scores(spark, none).count() == 0
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    blank = quality.score(docs.select("doc_id", "text"), quality.quality_weights(spark, none))
    assert {r.score for r in blank.collect()} == {0.5}


def test_written_shards_keep_their_order(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    path = str(tmp_path / "shards")
    sharding.write_shards(docs, path, shards=3)
    want = {(r.doc_id, r.text, r.slot, r.shard) for r in sharding.shuffled_shards(docs, shards=3).collect()}
    assert {(r.doc_id, r.text, r.slot, r.shard) for r in spark.read.parquet(path).collect()} == want
    for part in (tmp_path / "shards").glob("shard=*/*.parquet"):
        slots = pq.read_table(part).column("slot").to_pylist()
        assert slots == sorted(slots)


def test_secret_counts(spark, tmp_path):
    texts = ["password = abcdefghijkl token: short " + "0a" * 9, "AKIA" + "Z" * 14 + " " + "f" * 16 + " " + "e" * 20, None, "secret=" + "ab12" * 5]
    pq.write_table(pa.table({"doc_id": range(4), "text": pa.array(texts)}), tmp_path / "documents.parquet")
    plain = [(re.compile("(?i:(password|passwd|secret|token|api_?key))[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)"), 2, 12), (re.compile("AKIA[A-Z0-9]+"), 0, 18), (re.compile("[0-9a-f]+"), 0, 16)]
    want = {k: tuple(sum(len(m.group(g)) >= least for m in p.finditer(t or "")) for p, g, least in plain) for k, t in enumerate(texts)}
    assert {r.doc_id: (r.n_assign, r.n_access, r.n_hex) for r in secrets.secret_scan(spark, str(tmp_path)).collect()} == want


def test_beginnings_of_words(spark):
    row = spark.range(1).select(*[toxicity.beginnings(F.array(F.lit("abcdefgh"), F.lit("abcde")), n).alias(f"n{n}") for n in (4, 5)]).first()
    assert (row.n4, row.n5) == (["abcd*"], ["abcde*"])
