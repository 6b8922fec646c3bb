"""Exact and near copies, components and the Golay keys, on small rows built here."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from pointcount.llm import exact_dedup, simhash
from pointcount.llm.components import components
from pointcount.llm.golay import nearby_codewords

DOCS = "doc_id long, text string, n int"


def test_exact_copies_keep_the_largest_id(spark):
    rows = [(1, "Ab É"), (2, "ab É"), (3, "ab é"), (4, None), (5, ""), (None, "x"), (6, "X"), (7, "x y"), (7, "x y")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], DOCS)
    got = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.mark_copies(docs).collect()}
    assert got == {(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 5, 2, False), (5, 5, 2, True),
                   (None, 6, 2, False), (6, 6, 2, True), (7, 7, 2, True)}
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 2, 3, 5, 6, 7, 7]


def test_exact_copies_digest_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "Straße ÄB", 0)], DOCS)
    assert exact_dedup.mark_copies(docs).first()["text_sha256"] == hashlib.sha256("straße Äb".encode()).hexdigest()
    assert exact_dedup.mark_copies(docs.limit(0)).count() == 0


def test_filter_misses_no_repeat(spark):
    random.seed(1)
    texts = [str(random.randrange(400)) for _ in range(1000)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS)
    got = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact_dedup.mark_copies(docs).collect()}
    last = {t: i for i, t in enumerate(texts)}
    assert got == {i: (last[t], texts.count(t)) for i, t in enumerate(texts)}


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(50)]
    links = chain + [(100, 120), (100, 110), (130, 110), (7, 7), (200, 200), (None, 3)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == dict.fromkeys(range(51), 0) | dict.fromkeys((100, 110, 120, 130), 100)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_golay_keys_meet_within_two_errors():
    rng = np.random.default_rng(0)
    words = rng.integers(0, 1 << 23, 3000)
    near = words ^ (1 << rng.integers(0, 23, 3000)) ^ (1 << rng.integers(0, 23, 3000))
    for a, b in zip(nearby_codewords(words), nearby_codewords(near)):
        assert set(a[a >= 0]) & set(b[b >= 0])


def test_segment_keys_meet_within_four_errors():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 1 << 63, 4000, dtype=np.uint64)
    near = prints.copy()
    for _ in range(4):
        near ^= np.uint64(1) << rng.integers(0, 64, 4000, dtype=np.uint64)
    keys = []
    for p in (prints, near):
        rows, k = simhash.segment_keys(p)
        keys.append([set(x) for x in np.split(k, np.flatnonzero(np.diff(rows)) + 1)])
    assert all(a & b for a, b in zip(*keys))


@pytest.mark.parametrize("block", [4096, 20])
def test_near_links_against_all_pairs(spark, block):
    """Dense groups of close prints and random ones; small blocks split the large keys."""
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    close = np.repeat(centres, 60)
    for _ in range(3):
        close = close ^ (np.uint64(1) << rng.integers(0, 64, len(close), dtype=np.uint64))
    prints = np.unique(np.concatenate([close, rng.integers(0, 1 << 63, 200, dtype=np.uint64)]))
    label = np.arange(len(prints))
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    while not np.array_equal(label, least := np.where(near, label, len(label)).min(axis=1)):
        label = least
    df = spark.createDataFrame([(int(p), i) for i, p in enumerate(prints.view(np.int64))], "print long, node long")
    found = dict(components(simhash.near_links(df, block=block)).collect())
    assert [found.get(i, i) for i in range(len(prints))] == label.tolist()


def test_near_copies_of_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(5, long), (3, long + " more"), (9, long.upper()), (8, None), (2, "\t "), (4, "one"), (None, "one"), (4, "one")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], DOCS)
    got = sorted((r["doc_id"] or 0, r["component_id"]) for r in simhash.group_near_copies(docs).collect())
    assert got == [(0, 4), (2, 2), (3, 3), (4, 4), (4, 4), (5, 3), (8, 2), (9, 3)]
    assert simhash.group_near_copies(docs.limit(0)).count() == 0
    assert simhash.fingerprint(None) == 0 and simhash.fingerprint("a b") == simhash.fingerprint("A\n B")
