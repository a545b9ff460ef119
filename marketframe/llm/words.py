"""Words of whole texts as 64-bit hashes, computed with numpy over Arrow string columns.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return. Texts
are read as UTF-8 and never decoded, so a batch costs a few array passes instead of one Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32

# Kinds of byte for the shape of a word: lower and upper case letters, digits, then every other sign for itself.
SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[97:123] = SHAPE[128:] = ord("a")
SHAPE[65:91] = ord("A")
SHAPE[48:58] = ord("0")

BASE = 0x9E3779B97F4A7C15
BLOCK = 1 << 20
SLICE_BYTES = 4 << 20


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POW = {BLOCK: (_powers(BASE, BLOCK), _powers(pow(BASE, -1, 1 << 64), BLOCK))}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _hash_block(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of the words of a block that ends in white space."""
    size = BLOCK
    while size < len(block):
        size *= 2
    if size not in _POW:  # a single word longer than a block
        powers, inverse = _powers(BASE, size), _powers(pow(BASE, -1, 1 << 64), size)
    else:
        powers, inverse = _POW[size]
    space = np.concatenate(([True], SPACE[block]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((block.astype(np.uint64) + np.uint64(1)) * powers[:len(block)])))
    return starts, mix((total[ends] - total[starts]) * inverse[starts])


def hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of all words of ``data``, which must end in white space; works block by block."""
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        back = np.flatnonzero(SPACE[data[at:end]])
        while not len(back):
            end = min(end + BLOCK, len(data))
            back = np.flatnonzero(SPACE[data[at:end]])
        end = at + int(back[-1]) + 1
        s, h = _hash_block(data[at:end])
        starts.append(s + at)
        hashes.append(h)
        at = end
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts stay under ``limit`` bytes, or single rows."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield batch.slice(at, end - at)
        at = end


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, each followed by a line feed, and the bounds of each; null counts as empty."""
    end, nothing = (pa.scalar(x, pa.large_string()) for x in ("\n", ""))
    texts = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), nothing), end, nothing)
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, A-Z in lower case, and where each text's words begin and end in them."""
    data, bounds = joined_bytes(texts)
    starts, hashes = hash_words(FOLD[data])
    return hashes, np.searchsorted(starts, bounds)


def shape_hashes(texts: pa.Array) -> np.ndarray:
    """Hashes of the words' shapes, in the order of ``word_hashes``: runs of a kind of sign count as one sign."""
    data, _ = joined_bytes(texts)
    kinds = SHAPE[data]
    keep = np.ones(len(kinds), dtype=bool)
    keep[1:] = kinds[1:] != kinds[:-1]
    return hash_words(kinds[keep])[1]


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, repeats included, and the bounds of each text's runs.

    A text with fewer words has its whole sequence as its only run; one without words has none.
    """
    words = np.diff(bounds)
    runs = np.where(words > 0, np.maximum(words - width + 1, 1), 0)
    out = np.concatenate(([0], np.cumsum(runs)))
    first = np.arange(out[-1]) - np.repeat(out[:-1] - bounds[:-1], runs)
    last = np.repeat(bounds[1:], runs)
    total = np.zeros(len(first), np.uint64)
    for j, power in enumerate(_powers(0xD6E8FEB86659FD93, width + 1)[1:]):
        at = first + j
        inside = at < last
        total += np.where(inside, hashes[np.minimum(at, len(hashes) - 1)] if len(hashes) else 0, 0).astype(np.uint64) * power
    return mix(total), out
