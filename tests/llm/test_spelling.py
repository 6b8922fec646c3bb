"""Near words against comparing every word with every other, on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

from pointcount.llm.spelling import group_spellings, words_in


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts: dict[str, int], ratio: int) -> list[tuple]:
    near = {w: [v for v in counts if v != w and one_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    rows = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return sorted(rows)


def test_near_words(spark):
    rng = random.Random(7)
    # Few letters give many near words, doubled letters, chains of forms and ties.
    words = ["".join(rng.choices("aabé", k=rng.randrange(1, 6))) for _ in range(160)]
    uses = [w for w in words for _ in range(rng.choice([1, 2, 5, 5, 30, 200]))]
    counts = {w: n for w, n in Counter(uses).items() if len(w) >= 2 and n >= 2}
    table = spark.createDataFrame([(w, 0) for w in uses] + [(None, 1)], "word string, start int")
    got = sorted(tuple(r) for r in group_spellings(table, 2, 2, 3).select("word", "form", "root", "n", "n_near", "form_n").collect())
    assert got == expected(counts, 3)
    assert any(form and root != form for _, form, root, *_ in got)


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Don't ÉTÉ, été2x"), (2, None), (3, ""), (None, "Z")], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["word"]) for r in words_in(docs).collect()) == [
        (0, "z"), (1, "don"), (1, "t"), (1, "x"), (1, "ÉtÉ"), (1, "été")]
    assert group_spellings(words_in(docs.limit(0))).collect() == []
