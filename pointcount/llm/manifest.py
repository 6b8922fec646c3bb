"""A Merkle tree over the rows of a dataset, with a proof for each row.

Every row has a digest, its leaf. Two neighbouring nodes give one node above them, up to a
root for each part of the dataset and one root over all parts. Whoever has the root can check
a single row with the few digests beside its path, without reading the others.

The tree is stored in blocks, aligned subtrees of up to 2^`height` leaves, one row of a table each. A
block keeps its nodes in van Emde Boas order: the upper half of its levels comes first, then
each subtree below it, and each of these is again split at half its height. Nodes of one
path so lie close together at any scale, and their addresses follow from arithmetic alone. The
roots of the blocks are the leaves of the next layer, until one block is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointcount.llm.common import checked_broadcast, saved

HEIGHT = 12
DIGEST = 32
STEPS = "array<struct<left: string, right: string>>"


def digest_of(*values: Column) -> Column:
    """SHA-256 in hex over all values, each as its length in bytes, a colon and its text, or `-` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def combined(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def address(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Where the nodes `index` of a depth (root: 0) stand in the stored order of a tree of `levels` levels."""
    place = np.zeros_like(index)
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
            continue
        levels, depth = levels - upper, depth - upper
        subtree = index >> depth
        place += (1 << upper) - 1 + subtree * ((1 << levels) - 1)
        index = index - (subtree << depth)
    return place


def height_of(leaves: int, most: int) -> int:
    """Levels above the leaves of a block in a tree of so many leaves."""
    return min((leaves - 1).bit_length(), most)


def stored_nodes(leaves: list[str], height: int) -> bytes:
    """All nodes of a block; a node without a neighbour is hashed alone."""
    nodes = np.zeros(((2 << height) - 1, DIGEST), dtype=np.uint8)
    for depth in range(height, -1, -1):
        nodes[address(depth, np.arange(len(leaves)), height + 1)] = np.frombuffer(
            bytes.fromhex("".join(leaves)), np.uint8).reshape(-1, DIGEST)
        leaves = [combined(*leaves[i:i + 2]) for i in range(0, len(leaves), 2)]
    return nodes.tobytes()


def siblings(stored: bytes, leaves: int, height: int) -> list[list[tuple[str, str]]]:
    """For each leaf of a block, what stands left and right of its path, from the leaf upwards."""
    nodes = np.frombuffer(stored, np.uint8).reshape(-1, DIGEST)
    paths: list[list[tuple[str, str]]] = [[] for _ in range(leaves)]
    for up in range(height):
        count = (leaves + (1 << up) - 1) >> up
        text = nodes[address(height - up, np.arange(count), height + 1)].tobytes().hex()
        names = [text[i:i + 2 * DIGEST] for i in range(0, len(text), 2 * DIGEST)] + [""]
        for leaf, path in enumerate(paths):
            node = leaf >> up
            path.append((names[node - 1], "") if node % 2 else ("", names[node + 1]))
    return paths


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """`rows` with their place (from 0) within each `tree` in the given order, and the tree's `leaves`.

    The rows are sorted over all tasks by ranges; the sizes of the ranges then give the places,
    so that even a single tree is numbered by many tasks.
    """
    dealt = saved(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("row", F.monotonically_increasing_id()), "sorted-leaves").withColumn(
        "range", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = saved(dealt.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        "tree", "range", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("leaves")), "leaf-ranges")
    return dealt.join(checked_broadcast(ranges), ["tree", "range"]).withColumn("place", F.col("row") + F.col("shift")).drop(
        "row", "range", "shift")


def layers_over(leaves: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame]:
    """The saved layers of blocks over leaves (tree, place, leaves, leaf), and each tree's root."""
    def build(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        total = rows["leaves"][0].as_py()
        nodes = stored_nodes(rows["leaf"].to_pylist(), height_of(total, height))
        return pa.table({"tree": [key[0].as_py()], "block": [key[1].as_py()], "leaves": [total], "nodes": [nodes],
                         "root": [nodes[:DIGEST].hex()]})

    layers, roots = [], []
    while True:
        blocks = saved(leaves.select("tree", F.shiftright("place", height).alias("block"), "place", "leaves", "leaf")
                       .groupBy("tree", "block").applyInArrow(
            build, "tree string, block long, leaves long, nodes binary, root string"), "tree-blocks")
        layers.append(blocks)
        large = F.col("leaves") > 1 << height
        roots.append(blocks.where(~large).select("tree", "root"))
        leaves = blocks.where(large).select("tree", F.col("block").alias("place"), F.col("root").alias("leaf"),
                                            F.shiftright(F.col("leaves") + (1 << height) - 1, height).alias("leaves"))
        if leaves.isEmpty():
            break
    every = roots[0]
    for more in roots[1:]:
        every = every.unionByName(more)
    return layers, every


def steps_below(blocks: DataFrame, name: str, height: int) -> DataFrame:
    """For each leaf of the blocks, the steps from there to the root; `blocks` know theirs."""
    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                first = b["block"] << height
                held = min(b["leaves"] - first, 1 << height)
                paths = siblings(b["nodes"], held, height_of(b["leaves"], height))
                yield pa.RecordBatch.from_pylist([
                    {"tree": b["tree"], "block": first + i, "steps": [{"left": x, "right": y} for x, y in path] + b["steps"]}
                    for i, path in enumerate(paths)], schema=pa.schema([
                        ("tree", pa.string()), ("block", pa.int64()),
                        ("steps", pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))]))

    return saved(blocks.select("tree", "block", "leaves", "nodes", "steps").mapInArrow(
        steps, f"tree string, block long, steps {STEPS}"), name)


@dataclass
class Manifest:
    """The numbered leaves, the layers of blocks over each part, those over the parts, and the roots."""
    leaves: DataFrame
    layers: list[DataFrame]
    upper_layers: list[DataFrame]
    part_roots: DataFrame
    root: str | None
    height: int


def build_manifest(rows: DataFrame, part_col: str, id_col: str, leaf_col: str = "leaf",
                   height: int = HEIGHT) -> Manifest:
    """Trees over the rows of each part in the order of their ids, and one tree over the parts.

    `rows` hold the digests of their values in hex; further columns are carried along, such as
    what a later copy of the row claims to be. A null part comes first and is a part of its own. Rows
    with equal ids follow each other by digest. An empty table has no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(part_col).cast("string")), F.lit(""))
    leaves = numbered(rows.withColumns({"tree": tree, "leaf": F.col(leaf_col)}), id_col, "leaf")
    layers, roots = layers_over(leaves, height)
    parts = numbered(roots.select(F.lit("").alias("tree"), F.col("tree").alias("part"), F.col("root").alias("leaf")), "part")
    upper, top = layers_over(parts, height)
    found = top.first()
    return Manifest(leaves, layers, upper, parts, found["root"] if found else None, height)


def check_rows(manifest: Manifest, claim_col: str = "leaf") -> DataFrame:
    """Each row with its part's root, the dataset's root, a digest of its proof, and whether it holds.

    `folded_root` is what the digest in `claim_col` leads to along the row's path; only the row that
    was put into the manifest leads to the root. Adds subroot, root, proof_sha256, folded_root and verified.
    """
    height, top = manifest.height, F.array().cast(STEPS)
    above = manifest.upper_layers[-1].withColumn("steps", top)
    for lower in reversed(manifest.upper_layers[:-1]):
        above = lower.join(steps_below(above, "part-steps", height), ["tree", "block"])
    of_parts = steps_below(above, "part-steps", height).select(F.col("block").alias("place"), "steps")
    parts = saved(manifest.part_roots.select(F.col("part").alias("tree"), F.col("leaf").alias("subroot"), "place")
                  .join(of_parts, "place").drop("place"), "part-proofs")
    small = F.col("leaves") <= 1 << height
    below = None
    for layer in reversed(manifest.layers):
        # A part's own top block continues with the part's steps, any other with those of the block above.
        tops = layer.where(small).join(checked_broadcast(parts.select("tree", "steps")), "tree")
        blocks = tops if below is None else tops.unionByName(layer.where(~small).join(below, ["tree", "block"]))
        if layer is not manifest.layers[0]:
            below = steps_below(blocks, "block-steps", height)
    blocks = blocks.join(checked_broadcast(parts.select("tree", "subroot")), "tree")
    claims = manifest.leaves.withColumns({"block": F.shiftright("place", height), "claim": F.col(claim_col)}).drop("leaves")
    root = manifest.root

    def fold(rows: pa.Table, block: pa.Table) -> pa.Table:
        b = block.to_pylist()[0]
        held = min(b["leaves"] - (b["block"] << height), 1 << height)
        paths = siblings(b["nodes"], held, height_of(b["leaves"], height))
        shared = [(s["left"], s["right"]) for s in b["steps"]]
        proofs, folded = [], []
        for place, claim in zip(rows["place"].to_pylist(), rows["claim"].to_pylist()):
            path = paths[place & ((1 << height) - 1)] + shared
            proofs.append(combined(*(x for step in path for x in step)))
            for left, right in path if claim else ():
                claim = combined(left, claim, right)
            folded.append(claim)
        n = len(rows)
        kept = rows.drop_columns(["tree", "place", "block", "claim"])
        for name, values in {"subroot": [b["subroot"]] * n, "root": [root] * n, "proof_sha256": proofs, "folded_root": folded,
                             "verified": [f == root for f in folded]}.items():
            kept = kept.append_column(name, pa.array(values, pa.bool_() if name == "verified" else pa.string()))
        return kept

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in claims.schema if f.name not in ("tree", "place", "block", "claim"))
    return claims.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(
        fold, f"{kept}, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
