"""Jaccard self-join of documents on their sets of word n-grams, over prefix trees.

1. Every document becomes its set of 5-word shingles. Documents with equal sets count as one class.
2. MinHash bands deal the classes out to blocks. Two classes of similarity 0.75 miss each other in all ``BANDS`` bands
   with a chance of 6e-10; the rest never share a block unless they are somewhat alike.
3. Within a block the sets are put in one global order, frequent shingles first, and stored in a prefix tree. Each set is
   then matched with the whole tree at once: sets that begin alike share the count of their overlap, and a subtree is
   left as soon as what remains of both sides can't make up the overlap that is needed.
4. A block too large for a task is cut into tiles, and every pair of tiles is joined on its own.

Links are exact: no similarity is estimated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.components import connected_components
from marketframe.llm.storage import stored
from marketframe.llm.words import mix, shingles, text_slices, word_hashes
from marketframe.session import ensure_importable
from marketframe.sources.tables import read_table

BANDS, ROWS = 56, 4
TILE_BYTES = 24 << 20


def _odd_numbers(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)


def sketch_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest (d1, d2) of the set, and its MinHash bands; no bands for empty sets."""
    ensure_importable(docs.sparkSession)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = _odd_numbers(BANDS * ROWS)
        for batch in batches:
            for part in text_slices(batch):
                runs, bounds = shingles(*word_hashes(part.column("text")))
                sets = [np.unique(runs[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                digests, bands = np.zeros((2, len(sets)), np.uint64), np.zeros((len(full), BANDS), np.uint64)
                if len(full):
                    flat = np.concatenate(sets)
                    starts = (np.cumsum(sizes) - sizes)[full]
                    digests[0, full] = np.add.reduceat(mix(flat ^ np.uint64(0x5851F42D4C957F2D)), starts)
                    digests[1, full] = np.add.reduceat(mix(flat + np.uint64(0x14057B7EF767814F)), starts)
                    for k, factor in enumerate(factors):
                        lowest = np.minimum.reduceat(flat * factor, starts)
                        bands[:, k // ROWS] = mix(bands[:, k // ROWS] + lowest + np.uint64(k))
                held = np.zeros(len(sets) + 1, np.int32)
                held[1:] = np.cumsum(np.where(sizes > 0, BANDS, 0))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), *[pa.array(d.view(np.int64)) for d in digests],
                     pa.ListArray.from_arrays(pa.array(held), pa.array(bands.reshape(-1).view(np.int64)))],
                    names=["doc_id", "n_shingles", "d1", "d2", "bands"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, d1 long, d2 long, bands array<long>")


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items two arrays share."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


class PrefixTree:
    """A path-compressed tree of ordered sets, matched level by level."""

    def __init__(self, sets: list[np.ndarray]):
        order = sorted(range(len(sets)), key=lambda k: sets[k].astype(">u4").tobytes())
        depth, parent, example, leaf = [0], [-1], [order[0]], [-1]
        path, last = [0], None
        for k in order:
            shared = 0 if last is None else _shared(sets[last], sets[k])
            below = None
            while depth[path[-1]] > shared:
                below = path.pop()
            if depth[path[-1]] < shared:  # the new set leaves an edge half-way
                depth.append(shared), parent.append(path[-1]), example.append(k), leaf.append(-1)
                parent[below] = len(depth) - 1
                path.append(len(depth) - 1)
            depth.append(len(sets[k])), parent.append(path[-1]), example.append(k), leaf.append(k)
            path.append(len(depth) - 1)
            last = k
        n = len(depth)
        self.leaf, self.depth, parent = np.array(leaf), np.array(depth), np.array(parent)
        self.longest, self.shortest = np.where(self.leaf >= 0, self.depth, 0), np.where(self.leaf >= 0, self.depth, 1 << 30)
        level, children = np.zeros(n, np.int64), [[] for _ in range(n)]
        for node in range(1, n):
            children[parent[node]].append(node)
        self.levels, now = [], [0]
        while now := [c for node in now for c in children[node]]:
            self.levels.append(np.array(now))
        for nodes in reversed(self.levels):
            np.maximum.at(self.longest, parent[nodes], self.longest[nodes])
            np.minimum.at(self.shortest, parent[nodes], self.shortest[nodes])
        self.parent = parent
        self.edge = [sets[example[k]][depth[parent[k]] if k else 0:depth[k]] for k in range(n)]
        self.edge_size = np.array([len(e) for e in self.edge])
        self.edge_start = np.cumsum(self.edge_size) - self.edge_size
        self.items = np.concatenate(self.edge)
        self.last_item = np.array([e[-1] if len(e) else 0 for e in self.edge])

    def matches(self, probe: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """Numbers of the sets with 100 * intersection >= 75 * union. ``marks`` is false for all items, before and after."""
        marks[probe] = True
        overlap, alive, found = np.zeros(len(self.leaf), np.int64), np.zeros(len(self.leaf), bool), []
        alive[0] = True
        for nodes in self.levels:
            nodes = nodes[alive[self.parent[nodes]]]
            if not len(nodes):
                break
            sizes = self.edge_size[nodes]
            ends = np.cumsum(sizes)
            at = np.arange(ends[-1]) + np.repeat(self.edge_start[nodes] - ends + sizes, sizes)
            hits = np.concatenate(([0], np.cumsum(marks[self.items[at]])))
            overlap[nodes] = overlap[self.parent[nodes]] + hits[ends] - hits[ends - sizes]
            mine = len(probe) - np.searchsorted(probe, self.last_item[nodes], side="right")
            most = overlap[nodes] + np.minimum(mine, self.longest[nodes] - self.depth[nodes])
            alive[nodes] = 175 * most >= 75 * (len(probe) + self.shortest[nodes])
            leaves = nodes[self.leaf[nodes] >= 0]
            found.append(self.leaf[leaves[175 * overlap[leaves] >= 75 * (len(probe) + self.depth[leaves])]])
        marks[probe] = False
        return np.concatenate(found)


def join_sets(probes: list[np.ndarray], stored_sets: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each of ``probes`` the numbers of the similar ones among ``stored_sets``; all are sets of 64-bit hashes."""
    sets = [*stored_sets, *probes]
    _, items, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    ordered = [np.sort(s) for s in np.split(rank[items], np.cumsum([len(s) for s in sets])[:-1])]
    tree, marks = PrefixTree(ordered[:len(stored_sets)]), np.zeros(len(counts), bool)
    for probe in ordered[len(stored_sets):]:
        yield tree.matches(probe, marks)


def join_tile(key: tuple, tile: pa.Table) -> pa.Table:
    """Links of one pair of tiles: per class its number of linked documents, and edges that connect what is linked."""
    left, right = key[1].as_py(), key[2].as_py()
    ids, copies, own = (tile.column(c).to_numpy() for c in ("doc_id", "copies", "tile"))
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in tile.column("shingles").combine_chunks()]
    a, b = np.flatnonzero(own == left), np.flatnonzero(own == right)
    links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
    if len(a) and len(b):
        for probe, found in zip(a, join_sets([sets[k] for k in a], [sets[k] for k in b])):
            found = b[found]
            others = found[found != probe]
            links[probe] += copies[others].sum()
            if left != right:
                links[others] += copies[probe]
            met = np.unique(label[np.append(others, probe)])
            if len(met) > 1:
                label[np.isin(label, met)] = met[0]
    lowest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(lowest, label, ids)
    return pa.table({"doc_id": ids, "links": links, "root": lowest[label]})


def block_edges(classes: DataFrame) -> DataFrame:
    """Edges between each class (doc_id, bands) and the smallest class it shares a band with."""
    bands = classes.select("doc_id", F.explode("bands").alias("band"))
    lowest = bands.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last").drop("last")
    return bands.join(lowest, "band").where("doc_id > b").select(F.col("doc_id").alias("a"), "b").distinct()


def similar_documents(docs: DataFrame) -> DataFrame:
    """Components of documents (doc_id, text) under links of similarity 0.75.

    Returns one row per row of ``docs``: doc_id, n_shingles, n_links (other documents it is linked with) and component_id
    (the smallest doc_id it reaches over links, itself included). A text of fewer than five words is one shingle. Null
    texts and texts without words have no shingles and no links. Rows without a doc_id link with nothing, and their
    component_id is null.
    """
    ensure_importable(docs.sparkSession)
    sketched = stored(sketch_sets(docs), "shingle-sketches")
    linked = sketched.where("doc_id is not null and n_shingles > 0")
    members = stored(linked.groupBy("d1", "d2", "n_shingles").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "shingle-classes")
    firsts = linked.join(members, ["d1", "d2", "n_shingles"]).where("doc_id = first").dropDuplicates(["doc_id", "d1", "d2"])
    blocks = connected_components(block_edges(firsts))
    weight = blocks.join(firsts.select(F.col("doc_id").alias("node"), "n_shingles", "copies"), "node")
    tiles = weight.groupBy("root").agg(F.ceil(F.sum("n_shingles") * 8 / TILE_BYTES).cast("int").alias("tiles"))
    placed = stored(weight.join(tiles, "root").select(F.col("node").alias("doc_id"), "root", "copies", "tiles"), "shingle-blocks")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                runs, bounds = shingles(*word_hashes(part.column("text")))
                sets = [np.unique(runs[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in ("doc_id", "root", "copies", "tiles")] + [pa.array(sets, pa.binary())],
                                                 names=["doc_id", "root", "copies", "tiles", "shingles"])

    # The blocks grow with the corpus, so they are never broadcast: the join runs alike at every size.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(placed.hint("merge"), "doc_id").dropDuplicates(["doc_id"])
    sets = texts.select("doc_id", "root", "copies", "tiles", "text").mapInArrow(gather, "doc_id long, root long, copies long, tiles int, shingles binary")
    own = F.pmod(F.xxhash64("doc_id"), F.col("tiles")).cast("int")
    pairs = F.transform(F.expr("sequence(0, tiles - 1)"), lambda t: F.struct(F.least(t, F.col("tile")).alias("a"), F.greatest(t, F.col("tile")).alias("b")))
    joined = stored(sets.withColumn("tile", own).withColumn("pair", F.explode(pairs))
                    .select("root", "pair.a", "pair.b", "tile", "doc_id", "copies", "shingles")
                    .groupBy("root", "a", "b").applyInArrow(join_tile, "doc_id long, links long, root long"), "shingle-links")
    roots = connected_components(joined.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    links = joined.groupBy("doc_id").agg(F.sum("links").alias("links"))
    found = (members.join(links.withColumnRenamed("doc_id", "first"), "first", "left").join(roots.withColumnRenamed("node", "first"), "first", "left")
             .select("d1", "d2", "n_shingles", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "first").alias("component_id")))
    alone = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    return sketched.join(found, ["d1", "d2", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.when(alone, F.lit(0)).otherwise(F.col("n_links")).cast("long").alias("n_links"),
        F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per component: the one with the smallest doc_id. Rows without a doc_id all stay."""
    found = similar_documents(docs.select("doc_id", "text"))
    others = stored(found.where("doc_id != component_id").select("doc_id").distinct(), "near-duplicates")
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).union(kept.where("doc_id is null"))


def ngram_jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near duplicates among all documents: doc_id, n_shingles, n_links, component_id."""
    return similar_documents(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
