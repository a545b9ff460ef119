"""Removal of repeated byte strings, found with suffix arrays.

Every 50-byte string of a document is filed under its anchor, the lowest hash among its 24-byte substrings. Equal strings
have equal anchors, wherever they stand, and neighbouring strings mostly share theirs. So:

1. Anchors that only one document has are dropped, and with them nearly all text that isn't repeated.
2. The stretches of text under the other anchors are cut out, and equal stretches are merged.
3. The stretches of a group of anchors are put in one suffix array. Neighbours in it that share 50 bytes are the same
   string, and the smallest doc_id among them is where the string first stands. Where a common passage begins or ends, the
   stretches run on into each document's own text, so one anchor can have too many for a task. Their strings are dealt out
   one by one instead.
4. Each document loses the bytes covered by strings that first stand in a smaller one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.storage import shuffles_freed, stored
from marketframe.llm.words import _powers, mix, text_slices
from marketframe.session import ensure_importable
from marketframe.sources.tables import read_table

LENGTH, GRAM = 50, 24
BLOCK = 1 << 19
GROUP_BYTES = 4 << 20
BASE = 0x9E3779B97F4A7C15
# Anchors keep 48 bits of their hash: two that fall together only cost some work, and all of them are shuffled.
ANCHOR_BITS = np.uint64((1 << 48) - 1)
# What a slice of texts knows of an anchor: one text has it, several have it, or several have it and another row says so.
ALONE, SHARED, MORE = 0, 1, 2
_UP, _DOWN = _powers(BASE, BLOCK + LENGTH), _powers(pow(BASE, -1, 1 << 64), BLOCK + LENGTH)


def anchors(data: np.ndarray) -> np.ndarray:
    """The anchor of each string of ``LENGTH`` bytes, by its start."""
    out = []
    for at in range(0, len(data) - LENGTH + 1, BLOCK):
        part = data[at:at + BLOCK + LENGTH - 1]
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _UP[:len(part)])))
        lowest = mix((total[GRAM:] - total[:-GRAM]) * _DOWN[:len(part) - GRAM + 1])
        width, wanted = 1, LENGTH - GRAM + 1
        while width < wanted:
            step = min(width, wanted - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width += step
        out.append(lowest)
    return (np.concatenate(out) & ANCHOR_BITS).view(np.int64) if out else np.zeros(0, np.int64)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of equal values."""
    edges = np.flatnonzero(values[1:] != values[:-1]) + 1
    return np.concatenate(([0], edges)), np.concatenate((edges, [len(values)]))


def in_order(starts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """``starts`` ordered by the ``LENGTH`` bytes from each; ``words`` reads eight bytes from each place.

    What is equal so far is sorted again by its next bytes, behind the number of its group in one 64-bit key."""
    key = words[starts].astype(np.uint64)
    order = np.argsort(key)
    starts, key = starts[order], key[order]
    begins = np.concatenate(([True], key[1:] != key[:-1]))[:len(starts)]
    depth = 8
    while depth < LENGTH and not begins.all():
        tied = np.flatnonzero(~begins | ~np.append(begins[1:], True))
        group = np.cumsum(begins[tied]).astype(np.uint64)
        width = (64 - int(group[-1]).bit_length()) // 8
        key = (group << np.uint64(8 * width)) | (words[starts[tied] + depth].astype(np.uint64) >> np.uint64(64 - 8 * width))
        order = np.argsort(key)
        starts[tied], key = starts[tied[order]], key[order]
        begins[tied[1:]] |= key[1:] != key[:-1]
        depth += width
    return starts


def suffix_array(text: np.ndarray, words: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Starts of the ``wanted`` suffixes and those they depend on, in order by their first ``LENGTH`` bytes at least.

    Two stages: suffixes smaller than their successor are sorted directly, by ``words`` (eight bytes from each place).
    Scanning the buckets of first bytes upwards then puts each remaining suffix in its place, since it is larger than its
    successor, whose place is known by then. So each wanted suffix needs those after it, up to the first sorted directly.
    """
    n = len(text)
    rises = np.diff(text.astype(np.int16), append=-1)
    decides = np.minimum.accumulate(np.where(rises != 0, np.arange(n), n)[::-1])[::-1]
    direct = rises[decides] > 0
    latest = np.maximum.accumulate(np.where(wanted, np.arange(n), -1))
    settled = np.maximum.accumulate(np.where(direct, np.arange(n), -1))
    needed = latest > np.append(-1, settled[:-1])
    needed |= wanted
    small = in_order(np.flatnonzero(direct & needed), words)
    induced = needed & ~direct
    begins = np.searchsorted(text[small], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.flatnonzero(induced[-1:]) + n - 1)
    order = []

    def before(found: np.ndarray) -> np.ndarray:
        """The larger suffixes that start one byte earlier."""
        earlier = found[found > 0] - 1
        return earlier[induced[earlier]]

    for byte in range(256):
        found = waiting[byte]
        now = np.concatenate(found) if found else np.zeros(0, np.int64)
        whole = [now]
        while len(now):
            now = before(now)
            now = now[text[now] == byte]
            whole.append(now)
        whole.append(small[begins[byte]:begins[byte + 1]])
        bucket = np.concatenate(whole)
        order.append(bucket)
        later = before(bucket)
        later = later[text[later] > byte]
        later = later[np.argsort(text[later], kind="stable")]
        if len(later):
            for a, b in zip(*_runs(text[later])):
                waiting[text[later[a]]].append(later[a:b])
    return np.concatenate(order)


def first_owners(stretches: list[bytes], owners: np.ndarray) -> list[np.ndarray]:
    """For each string of ``LENGTH`` bytes of each stretch, the smallest owner of a stretch that holds it."""
    sizes = np.array([len(s) for s in stretches])
    text = np.frombuffer(b"".join(stretches), np.uint8)
    padded = np.concatenate((text, np.zeros(LENGTH + 22, np.uint8)))
    words = np.ndarray(len(text) + LENGTH + 14, ">u8", padded, strides=(1,))
    starts = np.cumsum(sizes) - sizes
    of = np.repeat(np.arange(len(sizes)), sizes)
    whole = np.arange(len(text)) + LENGTH <= (starts + sizes)[of]
    order = suffix_array(text, words, whole)
    order = order[whole[order]]
    # The common prefix with the neighbour before: is it LENGTH bytes or more?
    same = np.ones(len(order) - 1, bool)
    for k in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        here = words[order + k]
        same &= here[1:] == here[:-1]
    group = np.concatenate(([0], np.cumsum(~same)))
    lowest = np.minimum.reduceat(owners[of[order]], np.flatnonzero(np.concatenate(([True], ~same))))
    first = np.zeros(len(text), np.int64)
    first[order] = lowest[group]
    return [first[a:a + n - LENGTH + 1] for a, n in zip(starts, sizes)]


def first_owners_by_string(distinct: DataFrame) -> DataFrame:
    """What ``first_owners`` finds, for stretches (key, stretch, owner, last) of anchors of any size: key, firsts.

    The strings are dealt out by their own bytes, after each task has merged its equal ones."""
    # The places are taken apart before the strings are cut, so that a long stretch never stands in memory string by string.
    strings = (distinct.select("key", "stretch", "owner", "last", F.explode(F.sequence(F.lit(0), F.length("stretch") - LENGTH)).alias("place"))
               .select("key", "owner", "last", "place", F.substring("stretch", F.col("place") + 1, F.lit(LENGTH)).alias("string")))
    firsts = strings.groupBy("string").agg(F.min("owner").alias("first"))
    found = (strings.join(firsts, "string").groupBy("key", "owner", "last")
             .agg(F.array_sort(F.collect_list(F.struct("place", "first"))).alias("found")).withColumn("firsts", F.col("found.first")))
    return found.where((F.col("last") > F.col("owner")) | (F.array_min("firsts") < F.col("owner"))).select("key", "firsts")


def shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows (anchor, doc_id, known), which come in order of their anchors, whose anchor is in several texts."""
    held = None
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        anchor = rows.column("anchor").to_numpy()
        equal = anchor[1:] == anchor[:-1]
        keep = rows.column("known").to_numpy() != ALONE
        keep[1:] |= equal
        keep[:-1] |= equal
        # The last row waits for its successor, and remembers whether it is shared.
        last = rows.slice(len(anchor) - 1)
        held = last.set_column(2, "known", pa.array([SHARED if keep[-1] else ALONE], pa.int8())).to_batches()[0]
        yield from rows.select(["anchor", "doc_id"]).slice(0, len(anchor) - 1).filter(pa.array(keep[:-1])).to_batches()
    if held is not None and held.column("known")[0].as_py() != ALONE:
        yield held.select(["anchor", "doc_id"])


def _bytes(text: pa.Scalar) -> bytes:
    return (text.as_py() or "").encode()


def hit_places(hits: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The places that the hits (start, later) of all rows mark, and where those of each row begin and end among them."""
    start, later = hits.flatten().flatten()
    sizes, marks = later.value_lengths().to_numpy(), later.flatten().to_numpy(zero_copy_only=False).astype(bool)
    ends = np.append(0, np.cumsum(sizes))
    places = np.arange(len(marks)) + np.repeat(start.to_numpy() - ends[:-1], sizes)
    of_row = np.append(0, np.cumsum(pc.fill_null(hits.value_lengths(), 0).to_numpy()))
    return places[marks], np.append(0, np.cumsum(marks))[ends[of_row]]


def repeated_places(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where strings of documents (doc_id, part, text) begin that a smaller document has: doc_id, part, hits (start, and for
    each place from there whether it is one). Beside it, doc_id and part of the texts that a smaller document has whole.
    ``part`` tells texts with one doc_id apart."""
    digest = F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest")
    digests = stored(docs.where("doc_id is not null and text is not null").select("doc_id", "part", digest), "text-digests")
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = stored(digests.join(firsts, "digest").where("doc_id > first").select("doc_id", "part").distinct(), "whole-copies")
    texts = docs.where("doc_id is not null and text is not null").join(copies, ["doc_id", "part"], "left_anti")

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = [np.unique(anchors(np.frombuffer(_bytes(text), np.uint8))) for text in part.column("text")]
                anchor, doc_id = np.concatenate(found), np.repeat(part.column("doc_id").to_numpy(), [len(f) for f in found])
                # What several texts of the slice have is known to be shared. One row of it tells the other slices.
                _, first, of, counts = np.unique(anchor, return_index=True, return_inverse=True, return_counts=True)
                known = np.where(counts[of] > 1, MORE, ALONE).astype(np.int8)
                known[first[counts > 1]] = SHARED
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(doc_id), pa.array(known)], names=["anchor", "doc_id", "known"])

    def cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, part, text, wanted in zip(*(batch.column(c) for c in ("doc_id", "part", "text", "anchors"))):
                data = _bytes(text)
                found = anchors(np.frombuffer(data, np.uint8))
                if not len(found):  # a short text beside a longer one with the same doc_id
                    continue
                a, b = _runs(found)
                keep = np.isin(found[a], wanted.values.to_numpy())
                a, b = a[keep], b[keep]
                yield pa.RecordBatch.from_arrays([*(pa.array(np.full(len(a), own.as_py())) for own in (doc_id, part)), pa.array(a), pa.array(found[a]),
                                                  pa.array([data[x:y + LENGTH - 1] for x, y in zip(a, b)], pa.binary())],
                                                 names=["doc_id", "part", "start", "anchor", "stretch"])

    # Anchors meet in one shuffle. The rows that a slice has too many of are spread by document, so a hot anchor fills no task.
    target = F.when(F.col("known") == MORE, F.xxhash64("doc_id", "anchor")).otherwise(F.col("anchor"))
    met = texts.mapInArrow(list_anchors, "anchor long, doc_id long, known byte").repartition(target).sortWithinPartitions("anchor")
    wanted = stored(met.mapInArrow(shared_anchors, "anchor long, doc_id long").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors")), "shared-anchors")
    stretches = stored(texts.join(wanted, "doc_id").select("doc_id", "part", "text", "anchors")
                       .mapInArrow(cut_stretches, "doc_id long, part long, start long, anchor long, stretch binary"), "stretches")
    # From here on a digest stands for a stretch, so that its bytes aren't shuffled again.
    key = F.unhex(F.md5("stretch")).alias("key")
    distinct = stored(stretches.groupBy("anchor", "stretch").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
                      .select("*", key), "distinct-stretches")
    sizes = stored(distinct.groupBy("anchor").agg(F.sum(F.length("stretch")).alias("size")), "anchor-sizes")
    large = stored(sizes.where(F.col("size") > GROUP_BYTES).select("anchor"), "large-anchors")
    small = distinct.join(large, "anchor", "left_anti")
    groups = max(1, math.ceil((sizes.where(F.col("size") <= GROUP_BYTES).agg(F.sum("size")).first()[0] or 0) / GROUP_BYTES))

    def judge(group: pa.Table) -> pa.Table:
        owners = group.column("owner").to_numpy()
        found = first_owners(group.column("stretch").to_pylist(), owners)
        # A stretch of one document, whose strings all stand there first, takes nothing away.
        used = np.flatnonzero((group.column("last").to_numpy() > owners) | (np.array([f.min() for f in found]) < owners))
        return pa.table({"key": group.column("key").take(pa.array(used)), "firsts": pa.array([found[k] for k in used], pa.list_(pa.int64()))})

    judged = small.groupBy(F.pmod("anchor", F.lit(groups)).alias("group")).applyInArrow(judge, "key binary, firsts array<long>")
    if not large.isEmpty():
        judged = judged.unionByName(first_owners_by_string(distinct.join(large, "anchor", "left_semi")))
    later = F.transform("firsts", lambda first: first < F.col("doc_id"))
    hits = (stretches.select("doc_id", "part", "start", key).join(judged, "key").withColumn("later", later).where(F.array_contains("later", True))
            .groupBy("doc_id", "part").agg(F.collect_list(F.struct("start", "later")).alias("hits")))

    return stored(hits, "repeated-places"), copies


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, kept (the bytes that stay), n_bytes, n_removed and n_spans (removed runs) for each row of ``docs``.

    A null text counts as empty. Matches never cross documents, and strings are judged on the texts as given. Rows with
    equal doc_id count as one document; rows without a doc_id neither lose bytes nor make others lose any.
    """
    ensure_importable(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("part"), "text")
    with shuffles_freed(docs.sparkSession):
        hits, copies = repeated_places(docs)

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, (places, bounds) = [], hit_places(batch.column("hits"))
            for doc_id, text, copy, a, b in zip(*(batch.column(c) for c in ("doc_id", "text", "copy")), bounds[:-1], bounds[1:]):
                data = _bytes(text)
                begun = np.zeros(len(data), np.int64)
                begun[places[a:b]] = 1
                if copy.as_py():
                    begun[:max(0, len(data) - LENGTH + 1)] = 1
                begun = np.cumsum(begun)
                begun[LENGTH:] -= begun[:-LENGTH]
                gone = begun > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append((doc_id.as_py(), kept, len(data), len(data) - len(kept), int(np.sum(np.diff(gone.astype(np.int8), prepend=0) == 1))))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), *[pa.int64()] * 3))],
                                             names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    marked = docs.join(hits, ["doc_id", "part"], "left").join(copies.withColumn("copy", F.lit(True)), ["doc_id", "part"], "left")
    return marked.select("doc_id", "text", "hits", "copy").mapInArrow(cut_out, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def byte_deduplication(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without 50-byte strings of smaller documents: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    found = without_repeats(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
