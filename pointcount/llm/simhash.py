"""SimHash near-duplicate detection with Golay-code keys.

A document's 64-bit fingerprint has a bit set where more than half of its word
shingles' hashes have it set. Documents link when their fingerprints differ in at most
`max_bits` (4) bits, and linked documents form groups.

All pairs within 4 bits are found without comparing all pairs. A fingerprint is cut
into segments A (23 bits), B (23) and C (18). Of 4 errors, one of these must hold:

* A and B have at most 2 errors each: they share a Golay key in A and one in B.
* A has 3 or more, so at most one error lies in B and C: of three equal parts of B+C,
  two are free of errors and match exactly.
* B has 3 or more: the same with A and C.

Rows that share such a key are compared bit by bit. Equal fingerprints are compared
once, whatever the number of their documents, and each comparison task returns a
spanning set of links, not every pair of a dense group. A key with very many
fingerprints is split into blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointcount.llm.common import checked_broadcast, saved, without_ids
from pointcount.llm.components import components
from pointcount.llm.golay import nearby_codewords

MAX_BITS = 4
# Shingles counted at a time, so that a very long text needs little memory.
CHUNK = 1 << 16
# Links held by a comparison task before they are thinned out.
PENDING_LINKS = 1 << 20


def fingerprint(text: str | None, width: int = 4, seed: int = 42) -> int:
    """The fingerprint of one text as an unsigned number; 0 without words.

    Lower-cases A-Z, splits at ASCII white space and hashes each run of `width` words
    joined by spaces (all words, if there are fewer) with XXH64.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(len(words) - width + 1, 1)
    starts = [0, *(ends[:n - 1] + 1).tolist()]
    stops = ends[-n:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for i in range(0, n, CHUNK):
        h = np.array([digest(line[a:b], seed) for a, b in zip(starts[i:i + CHUNK], stops[i:i + CHUNK])],
                     dtype="<u8")
        bits = np.unpackbits(h.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, width: int = 4) -> Column:
    """The fingerprint as a signed 64-bit column."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, width) for t in texts], dtype=np.uint64).view(np.int64))
    return simhash(text)


def segment_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys of unsigned fingerprints; within 4 bits, two rows share a key."""
    p = prints.astype(np.uint64).view(np.int64)
    a, b, c = p & 0x7FFFFF, p >> 23 & 0x7FFFFF, p >> 46 & 0x3FFFF
    ka, kb = nearby_codewords(a), nearby_codewords(b)
    both = np.where((ka[:, :, None] >= 0) & (kb[:, None, :] >= 0), ka[:, :, None] << 12 | kb[:, None, :], -1)
    keys = [both.reshape(len(p), 36)]
    for tag, rest in ((1, c << 23 | b), (2, c << 23 | a)):
        parts = rest & 0x3FFF, rest >> 14 & 0x3FFF, rest >> 28
        for skip in range(3):
            left, right = (x for i, x in enumerate(parts) if i != skip)
            keys.append(((tag * 3 + skip) << 40 | left << 14 | right)[:, None])
    table = np.hstack(keys)
    rows, cols = np.nonzero(table >= 0)
    return rows, table[rows, cols]


def thinned(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that join the same nodes: each node to the smallest it is linked with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            break
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(up := root[root], root):
            root = up
    child = root != np.arange(len(nodes))
    return nodes[child], nodes[root[child]]


def links_in_cells(cells: np.ndarray, prints: np.ndarray, nodes: np.ndarray,
                   max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Thinned links of all rows within `max_bits` of a row of the same cell; rows lie sorted by cell."""
    found, pending = [(nodes[:0], nodes[:0])], 0
    at, step = np.arange(len(cells)), 1
    while True:
        at = at[:np.searchsorted(at, len(cells) - step)]
        at = at[cells[at] == cells[at + step]]
        if not at.size:
            break
        hit = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        found.append((nodes[hit], nodes[hit + step]))
        pending += hit.size
        if pending > PENDING_LINKS:
            found = [thinned(*map(np.concatenate, zip(*found)))]
            pending = 0
        step += 1
    return thinned(*map(np.concatenate, zip(*found)))


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = 4096) -> DataFrame:
    """Links (a, b) that join all nodes whose prints differ in at most `max_bits` bits.

    `prints` has the columns print (signed) and node, each print once. Pairs further
    down a chain of links may be left out, so the links give components, not distances.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")

    def explode_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for df in batches:
            for i in range(0, len(df), 10_000):
                part = df.iloc[i:i + 10_000]
                rows, keys = segment_keys(part["print"].to_numpy(np.int64).view(np.uint64))
                yield pd.DataFrame({"key": keys, "print": part["print"].to_numpy()[rows],
                                    "node": part["node"].to_numpy()[rows]})

    # Each print becomes some thirty keys, so a small table is spread out first.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = prints.select("print", "node").repartition(tasks, "print").mapInPandas(explode_keys, "key long, print long, node long")
    # Keys of more than `block` prints: part i meets part j in cell (i, j).
    large = checked_broadcast(saved(
        keyed.groupBy("key").count().where(F.col("count") > block)
        .select("key", F.ceil(F.col("count") / block).cast("int").alias("parts")), "large-keys"))
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    cells = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                    lambda j: F.least(own, j) * F.col("parts") + F.greatest(own, j)))
    dealt = keyed.join(large, "key", "left").withColumn("part", F.explode(cells)).select(
        F.xxhash64("key", "part").alias("cell"), "print", "node")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for df in batches:
            df = df if rest is None else pd.concat([rest, df])
            cut = int(np.searchsorted(df["cell"].to_numpy(), df["cell"].iloc[-1])) if len(df) else 0
            rest, ready = df.iloc[cut:], df.iloc[:cut]
            yield linked(ready)
        if rest is not None:
            yield linked(rest)

    def linked(df: pd.DataFrame) -> pd.DataFrame:
        a, b = links_in_cells(df["cell"].to_numpy(np.int64), df["print"].to_numpy(np.int64).view(np.uint64),
                              df["node"].to_numpy(np.int64), max_bits)
        return pd.DataFrame({"a": a, "b": b})

    return dealt.repartition("cell").sortWithinPartitions("cell").mapInPandas(compare, "a long, b long")


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      width: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    component_id is the smallest doc_id reachable over links, the document's own
    included. Null and empty texts have fingerprint zero and link like any other. A row
    with a null id gets a fingerprint and takes its group's component_id, but can't name
    or join a group. Repeated rows stay repeated; other columns are not read.
    """
    prints = saved(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                               fingerprint_column(F.col(text_col), width).alias("print")), "fingerprints")
    nodes = saved(prints.groupBy("print").agg(F.min("doc_id").alias("node"), F.count("*").alias("n"))
                  .where("node IS NOT NULL"), "fingerprint-nodes")
    groups = components(near_links(nodes, max_bits))
    # Prints of one unlinked document need no row here: the document is its own group.
    shared = saved(nodes.join(groups, "node", "left").where("n > 1 OR component IS NOT NULL")
                   .select("print", F.coalesce("component", "node").alias("component_id")), "print-groups")
    return prints.join(checked_broadcast(shared, 1_000_000), "print", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with one document of each group of near copies: the one with the smallest id."""
    groups = group_near_copies(docs, id_col, text_col)
    return without_ids(docs, groups.where("doc_id <> component_id").select(F.col("doc_id").alias(id_col)), id_col)
