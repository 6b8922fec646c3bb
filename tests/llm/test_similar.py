"""Groups of similar documents, against comparing all pairs of small texts built here."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from pointcount.llm import jaccard, shingles

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs(text: str | None, width: int = 5) -> list[tuple[str, ...]]:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return [tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, 1))] if words else []


def all_pairs(docs: list[tuple], percent: int = 80) -> list[tuple]:
    """What `group_similar` returns, by comparing every document with every other."""
    sets = [set(runs(text)) for _, text in docs]
    group = list(range(len(docs)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and 100 * len(x & y) >= percent * len(x | y):
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for g, (i, _) in zip(group, docs):
        if i is not None:
            least[g] = min(least.get(g, i), i)
    return sorted(((i, len(s), least.get(g)) for (i, _), s, g in zip(docs, sets, group)), key=str)


def edited(rng: random.Random, words: list[str], changes: int) -> str:
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = random.Random(5)
    passage = [f"p{i}" for i in range(40)]
    rows: list[str | None] = [None, "", " \t\n", "One", "one ", "a b", "A B", "a b c d e", "a b c d f", "É b", "é b"]
    for size in (30, 60, 200):
        base = [rng.choice("abcdefgh") * rng.randrange(1, 9) for _ in range(size)]
        rows += [edited(rng, base, rng.randrange(size // 20 + 2)) for _ in range(25)]
        rows += [" ".join(base), " ".join(base).upper(), " ".join(base + passage), " ".join(passage + base[:9])]
    rows += [" ".join([f"w{rng.randrange(500)}" for _ in range(30)] + passage) for _ in range(10)]
    return [*enumerate(rows, 10), (None, "One"), (None, "nothing like it anywhere else"), (12, "a repeated id"), (12, "a repeated id")]


@pytest.mark.parametrize("block", [2048, 5])
def test_groups_equal_those_of_all_pairs(spark, texts, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, node int")
    got = sorted((tuple(r) for r in jaccard.group_similar(docs.repartition(3)).collect()), key=str)
    assert got == all_pairs(texts)


def test_no_documents(spark):
    assert jaccard.group_similar(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    only = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert sorted(map(tuple, jaccard.group_similar(only).collect())) == [(1, 0, 1), (2, 0, 2)]


def test_hashes_stand_for_shingles(monkeypatch):
    rng = random.Random(3)
    texts = [None, "", *("".join(rng.choices("ab AB\tÉé\n ", k=rng.randrange(60))) for _ in range(800)), "z" * 900 + " q " * 9]
    expected = [(i, run) for i, t in enumerate(texts) for run in runs(t)]
    h, owner = shingles.shingle_hashes(pa.array(texts), 5)
    assert owner.tolist() == [i for i, _ in expected]
    names: dict = {}
    assert all(names.setdefault(x, run) == run for x, (_, run) in zip(h.tolist(), expected))
    assert len(names) == len({run for _, run in expected})
    # Words that lie across the pieces in which bytes are hashed keep their hash.
    monkeypatch.setattr(shingles, "PIECE", 64)
    shingles._tables.cache_clear()
    again, _ = shingles.shingle_hashes(pa.array(texts), 5)
    shingles._tables.cache_clear()
    assert np.array_equal(h, again)
