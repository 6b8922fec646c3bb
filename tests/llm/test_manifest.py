"""The manifest's roots and proofs against trees built plainly from lists."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointcount.llm.manifest import address, build_manifest, check_rows, digest_of


def joined(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([joined(*found[-1][i:i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


def path(tree: list[list[str]], i: int) -> list[tuple[str, str]]:
    steps = []
    for nodes in tree[:-1]:
        steps.append((nodes[i - 1], "") if i % 2 else ("", "".join(nodes[i + 1:i + 2])))
        i //= 2
    return steps


def test_each_node_has_its_own_address():
    for height in (1, 2, 5, 8, 13):
        places = np.concatenate([address(d, np.arange(1 << d), height) for d in range(height)])
        assert sorted(places) == list(range((1 << height) - 1))
    # Halves of four levels: the root's three nodes first, then each subtree of three.
    assert address(2, np.arange(4), 4).tolist() == [3, 6, 9, 12] and address(3, np.arange(4), 4).tolist() == [4, 5, 7, 8]


@pytest.mark.parametrize("height", [2, 12])
def test_roots_and_proofs(spark, height):
    sizes = {None: 1, "": 2, "a": 37, "b": 16, "z": 5, "é": 17}
    # The claims are made up: every third row pretends to hold another text.
    rows = [(i * 7 % 101, lang, f"{lang} {i}") for lang, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5).select(
        "doc_id", "lang", digest_of(F.col("doc_id"), F.col("text")).alias("leaf"),
        F.when(F.col("doc_id") % 3 == 0, F.sha2("text", 256)).alias("claim"), F.lit(1).alias("place_of_birth"))
    manifest = build_manifest(table.withColumn("claim", F.coalesce("claim", "leaf")), "lang", "doc_id", height=height)
    got = {(r["lang"], r["doc_id"]): r for r in check_rows(manifest, "claim").collect()}
    leaves = {}
    for i, lang, text in rows:
        digest = sha256(f"{len(str(i))}:{i}{len(text.encode())}:{text}".encode()).hexdigest()
        leaves.setdefault(lang, []).append((i, digest))
    trees = {lang: levels([d for _, d in sorted(leaves[lang])]) for lang in sizes}
    top = levels([t[-1][0] for t in trees.values()])
    assert len(got) == len(rows)
    for k, lang in enumerate(sizes):
        for place, (i, leaf) in enumerate(sorted(leaves[lang])):
            row, steps = got[lang, i], path(trees[lang], place) + path(top, k)
            assert (row["leaf"], row["subroot"], row["root"]) == (leaf, trees[lang][-1][0], top[-1][0])
            assert row["proof_sha256"] == joined(*(x for step in steps for x in step))
            assert row["verified"] == (i % 3 != 0) == (row["folded_root"] == row["root"])


def test_repeated_rows_and_no_rows(spark):
    table = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, "a", None)], "doc_id long, lang string, text string")
    leaves = table.select("doc_id", "lang", digest_of(F.col("text")).alias("leaf"))
    assert [r["verified"] for r in check_rows(build_manifest(leaves, "lang", "doc_id")).collect()] == [True] * 3
    assert check_rows(build_manifest(leaves.limit(0), "lang", "doc_id")).collect() == []
