"""Mixing sources to target weights by min-cost flow.

A document may belong to several sources. Documents are summed up by membership
pattern, and a flow routes each pattern's words to the quotas of its sources. A word
may be used up to `repeats` times, each time at a higher cost, so nothing is repeated
while fresh words are left for a quota. The flow works on the sums only; documents are
then chosen in a seeded order, by comparing their hash with one cut per pattern and use.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from pyspark.sql.window import Window

from pointcount.llm.common import saved

# Weights of the sources in order of their names, null last, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
REPEATS = 3
# Slices of the seeded order; only those with a cut are sorted row by row.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: Mapping[str | None, int], weights: Sequence[float] = WEIGHTS,
                   repeats: int = REPEATS) -> dict[str | None, float]:
    """Words wanted of each source: the total shared by weight, none above `repeats` times its size.

    What a source can't take is shared anew among the others by their weights.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = float(sum(sizes.values())), set(names), dict.fromkeys(names, 0.0)
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * share >= repeats * sizes[s]}
        if not full:
            return target | {s: weight[s] * share for s in open_}
        target |= {s: float(repeats * sizes[s]) for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def route(capacity: Mapping[str, int], members: Mapping[str, Sequence[str | None]],
          quota: Mapping[str | None, int], repeats: int = REPEATS) -> dict[str, int]:
    """Words drawn from each pattern, repeats counted, by successive cheapest paths.

    A pattern's k-th use of its words costs k * k a word; a source takes its quota at most.
    """
    cost, room, out = {}, defaultdict(int), defaultdict(set)

    def arc(a, b, words: int, price: int) -> None:
        room[a, b] += words
        cost[a, b], cost[b, a] = price, -price
        out[a].add(b)
        out[b].add(a)

    total = sum(quota.values())
    for p, words in capacity.items():
        for k in range(1, repeats + 1):
            arc("start", ("use", p, k), words, k * k)
            arc(("use", p, k), ("pattern", p), words, 0)
        for s in members[p]:
            arc(("pattern", p), ("source", s), total, 0)
    for s, words in quota.items():
        arc(("source", s), "end", words, 0)
    while True:
        dist, back, queue = {"start": 0}, {}, ["start"]
        while queue:
            nxt = []
            for a in queue:
                for b in out[a]:
                    if room[a, b] > 0 and dist[a] + cost[a, b] < dist.get(b, math.inf):
                        dist[b], back[b] = dist[a] + cost[a, b], a
                        nxt.append(b)
            queue = list(dict.fromkeys(nxt))
        if "end" not in dist:
            return {p: sum(room[("use", p, k), "start"] for k in range(1, repeats + 1)) for p in capacity}
        path, b = [], "end"
        while b != "start":
            path.append((back[b], b))
            b = back[b]
        words = min(room[a] for a in path)
        for a, b in path:
            room[a, b] -= words
            room[b, a] += words


def seeded_order(id_col: str, seed: int) -> Column:
    """A document's place in the seeded order, a number from 0 to 2^63 - 1."""
    return F.xxhash64(F.col(id_col), F.lit(seed)).bitwiseAND(F.lit(2**63 - 1))


def pattern_of(docs: DataFrame, source_col: str) -> Column:
    """A document's membership pattern as text: its source names in order, [null] without any."""
    names = F.col(source_col)
    if not isinstance(docs.schema[source_col].dataType, ArrayType):
        names = F.array(names.cast("string"))
    return F.to_json(F.array_sort(F.array_distinct(F.coalesce(names, F.array(F.lit(None).cast("string"))))))


def plan_mix(sized: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """One row per membership pattern with its sources' sizes and targets, and its cuts.

    `sized` has the columns pattern, place (see `seeded_order`) and size, and should be a
    saved table. Each cut is (place, share): the k-th use takes all documents before the
    place and that share of the words of those at it. Only sums per pattern reach the
    driver. The result has few rows; an empty table gives none.
    """
    spark = sized.sparkSession
    capacity = {r["pattern"]: r["size"] for r in sized.groupBy("pattern").agg(F.sum("size").alias("size")).collect()}
    members = {p: json.loads(p) for p in capacity}
    sizes: dict[str | None, int] = defaultdict(int)
    for p, words in capacity.items():
        for s in members[p]:
            sizes[s] += words
    # Words of a pattern count for each of its sources, but the mix as a whole is as large as the input.
    scale = sum(capacity.values()) / (sum(sizes.values()) or 1)
    target = {s: t * scale for s, t in source_targets(sizes, weights, repeats).items()}
    drawn = route(capacity, members, {s: round(t) for s, t in target.items()}, repeats)

    ends = [(p, k, min(max(drawn[p] - k * words, 0), words))
            for p, words in capacity.items() for k in range(repeats)]
    wanted = F.broadcast(spark.createDataFrame(ends, "pattern string, use int, words long"))
    slice_ = F.shiftright("place", 51)
    slices = saved(sized.groupBy("pattern", slice_.alias("slice")).agg(F.sum("size").alias("size")), "mix-slices")
    before = Window.partitionBy("pattern").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    cut = (slices.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0))).join(wanted, "pattern")
           .where("words > start AND words <= start + size").select("pattern", "slice", "use", "start", "words"))
    inside = Window.partitionBy("pattern", "use").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    at = (sized.withColumn("slice", slice_).join(F.broadcast(cut), ["pattern", "slice"])
          .groupBy("pattern", "use", "place", "start", "words").agg(F.sum("size").alias("size"))
          .withColumn("start", F.col("start") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
          .where("words > start AND words <= start + size"))
    cuts = defaultdict(list)
    for r in at.collect():
        cuts[r["pattern"]].append((r["place"], (r["words"] - r["start"]) / r["size"]))
    rows = [(p, members[p], [sizes[s] for s in members[p]], [target[s] for s in members[p]], cuts[p])
            for p in capacity]
    return spark.createDataFrame(rows, "pattern string, sources array<string>, source_sizes array<long>, "
                                       "targets array<double>, cuts array<struct<place: long, share: double>>")


def uses(place: Column, cuts: Column) -> Column:
    """How many times the mix takes a document; a fraction for one that lies at a cut."""
    return F.aggregate(F.coalesce(cuts, F.array()), F.lit(0.0), lambda n, c: n + F.when(
        place < c["place"], 1.0).when(place == c["place"], c["share"]).otherwise(0.0))


def size_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", seed: int = 0) -> DataFrame:
    """The saved narrow table that planning needs: doc_id, pattern, place, size."""
    return saved(docs.select(F.col(id_col).alias("doc_id"), pattern_of(docs, source_col).alias("pattern"),
                             seeded_order(id_col, seed).alias("place"),
                             word_count(F.col(text_col)).alias("size")), "document-sizes")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        seed: int = 0) -> DataFrame:
    """One row per document: doc_id, size, sources, source_sizes, targets, taken.

    `taken` counts the words the mix takes of a document, repeats included, at most
    three times its size. At a cut, part of a document is taken, so that each source
    meets its target. Null texts have size 0; a null source is a source of its own.
    Repeated rows are treated alike. `source_col` may hold one name or an array of names.
    """
    sized = size_documents(docs, id_col, text_col, source_col, seed)
    taken = F.round(F.col("size") * uses(F.col("place"), F.col("cuts"))).cast("long")
    return sized.join(F.broadcast(plan_mix(sized)), "pattern", "left").select(
        "doc_id", "size", "sources", "source_sizes", "targets", taken.alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", seed: int = 0) -> DataFrame:
    """The mix itself: each document as often as it is taken, with all its columns.

    A document at a cut comes whole or not at all, whichever is nearer. Documents without
    words stay, once each: they have no part in any target.
    """
    plan = plan_mix(size_documents(docs, id_col, text_col, source_col, seed)).select(
        F.col("pattern").alias("_pattern"), F.col("cuts").alias("_cuts"))
    times = F.when(~F.coalesce(F.col(text_col), F.lit("")).rlike(r"[^\x20\x09-\x0D]"), 1).otherwise(
        F.round(uses(seeded_order(id_col, seed), F.col("_cuts"))).cast("int"))
    return (docs.withColumn("_pattern", pattern_of(docs, source_col)).join(F.broadcast(plan), "_pattern", "left")
            .withColumn("_times", times).where("_times > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
            .select(*docs.columns))
