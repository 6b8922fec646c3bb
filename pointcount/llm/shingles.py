"""Word shingles of whole Arrow columns as 64-bit hashes, without a loop over words.

Words are separated by ASCII white space, and A-Z count as a-z. A word's hash is a
polynomial over its bytes, read off running sums; a shingle's hash combines its words'.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed at a time, so that a very long text needs little memory.
PIECE = 1 << 18
# An odd base, so that it has an inverse modulo 2^64.
BASE = 0xD6E8FEB86659FD93
# Texts looked at together: at most so many, and about so many bytes.
MOST_TEXTS, MOST_BYTES = 50_000, 1 << 24


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A number for each byte (0 for white space), powers of the base and of its inverse, factors of words."""
    rng = np.random.Generator(np.random.PCG64(42))
    byte = rng.integers(1, 1 << 64, 256, dtype=np.uint64) | np.uint64(1)
    byte[ord("A"):ord("Z") + 1] = byte[ord("a"):ord("z") + 1]
    byte[[9, 10, 11, 12, 13, 32]] = 0

    def powers(base: int) -> np.ndarray:
        steps = np.full(PIECE, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return byte, powers(BASE), powers(pow(BASE, -1, 1 << 64)), rng.integers(1, 1 << 64, 64, dtype=np.uint64) | np.uint64(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    """The hashes with every bit depending on all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and how many words each text has; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    byte, up, down, _ = _tables()
    total, scale, unscale = np.uint64(0), 1, 1
    starts, before, back, after = [], [], [], []
    for p in range(0, len(data), PIECE):
        values = byte[data[p:p + PIECE]]
        q = p + len(values)
        solid = np.zeros(len(values) + 2, dtype=bool)
        solid[1:-1] = values != 0
        solid[0], solid[-1] = p > 0 and byte[data[p - 1]] != 0, q < len(data) and byte[data[q]] != 0
        edge = np.zeros(len(values) + 1, dtype=bool)
        edge[offsets[np.searchsorted(offsets, p):np.searchsorted(offsets, q, "right")] - p] = True
        sums = np.empty(len(values) + 1, dtype=np.uint64)
        sums[0] = total
        np.cumsum(values * up[:len(values)], out=sums[1:])
        sums[1:] = sums[1:] * np.uint64(scale) + total
        first = np.flatnonzero(solid[1:-1] & (~solid[:-2] | edge[:-1]))
        last = np.flatnonzero(solid[1:-1] & (~solid[2:] | edge[1:]))
        starts.append(first + p)
        before.append(sums[first])
        back.append(down[first] * np.uint64(unscale))
        after.append(sums[last + 1])
        total = sums[-1]
        scale = scale * pow(BASE, PIECE, 1 << 64) % (1 << 64)
        unscale = unscale * pow(BASE, -PIECE, 1 << 64) % (1 << 64)
    if not starts:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    hashes = _mixed((np.concatenate(after) - np.concatenate(before)) * np.concatenate(back))
    return hashes, np.diff(np.searchsorted(np.concatenate(starts), offsets))


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of `width` words, and the number of its text; repeats included.

    A text with fewer words has one shingle of all its words, a text without words none.
    """
    words, counts = word_hashes(texts)
    owner = np.repeat(np.arange(len(counts)), counts)
    h = np.zeros(len(words), dtype=np.uint64)
    for j, factor in enumerate(_tables()[3][:width]):
        n = max(len(words) - j, 0)
        h[:n] += np.where(owner[:n] == owner[j:], words[j:], np.uint64(0)) * factor
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    kept = place < np.repeat(np.maximum(counts - width + 1, 1), counts)
    return _mixed(h[kept]), owner[kept]


def distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """As `shingle_hashes`, but sorted by hash and each shingle once per text."""
    h, owner = shingle_hashes(texts, width)
    order = np.argsort(h, kind="stable")
    h, owner = h[order], owner[order]
    new = np.ones(len(h), dtype=bool)
    new[1:] = (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])
    return h[new], owner[new]


def in_parts(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, a bounded number of texts and bytes at a time; a longer text comes alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        done = ends[start - 1] if start else 0
        stop = min(max(int(np.searchsorted(ends, done + MOST_BYTES, "right")), start + 1), start + MOST_TEXTS)
        yield batch.slice(start, stop - start)
        start = stop
