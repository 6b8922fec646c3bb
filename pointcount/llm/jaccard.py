"""Near copies by the Jaccard similarity of their word shingles, found by prefix filtering.

Two documents link when their sets of shingles share at least `percent` of their union.
The join finds every such link between different sets without comparing all pairs:

1. A shingle that no other document has can't be shared. A document with too few others
   has no partner and leaves the join here, as most do.
2. The remaining sets, equal ones once, order their shingles from rare to frequent. Two
   similar sets share a shingle among the first few of both, their prefixes.
3. Sets that meet in a prefix shingle are candidates if their lengths, the places of that
   shingle and the shingles after it allow enough overlap. Each pair is verified once.

Dense groups are joined in two steps, so that no task lists all their pairs: each set is
first verified against the most typical set that it meets, and then only against sets
that this hasn't put into its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointcount.llm.common import checked_broadcast, saved
from pointcount.llm.components import components
from pointcount.llm.shingles import distinct_shingles, in_parts

# Shingles that one task looks at together when it searches for shared ones.
TOGETHER = 1 << 22
NO_OWNER = 0xFFFF
# Shingles are counted in so many bins to tell rare from frequent ones, and bins travel in slices.
BINS, SLICE = 1 << 20, 1 << 14
# Parts of the shingles after a place in a prefix; their sizes bound the overlap there.
PARTS = 8
# Sets that one task compares with each other; longer lists are dealt out in blocks.
BLOCK = 2048


def with_enough_shared(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """One row per document (doc_id, text): doc_id, n_shingles, and whether it may have a partner.

    Every task sorts the shingles of a few thousand documents and sends each one once, in
    packed form, to the task for its range of hashes. That one reports back which documents'
    shingles also came from elsewhere. A frequent shingle thus arrives once per sender, not
    once per document. Only 32 bits are sent, so a few shingles may count as shared in error;
    this keeps a document in the join, and never drops one.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = total // 6 // TOGETHER + 1
    bounds = np.array([(i << 64) // tasks for i in range(tasks)], dtype=np.uint64)
    shift = np.uint64(max(0, 64 - (tasks - 1).bit_length() - 32))
    parcel = "task int, sender long, shingles binary, owners binary, ids array<long>, sizes binary"

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = TaskContext.get().partitionId() << 32
        for part in (p for batch in batches for p in in_parts(batch, 1)):
            h, owner = distinct_shingles(part.column(1), width)
            first = np.ones(len(h), dtype=bool)
            first[1:] = h[1:] != h[:-1]
            several = ~first
            several[:-1] |= several[1:]
            sizes = np.stack([np.bincount(owner, minlength=len(part)), np.bincount(owner[several], minlength=len(part))])
            h, owner = h[first], np.where(several, NO_OWNER, owner)[first].astype(np.uint16)
            cuts = np.append(np.searchsorted(h, bounds), len(h))
            short = ((h - np.repeat(bounds, np.diff(cuts))) >> shift).astype(np.uint32)
            yield pa.RecordBatch.from_arrays([
                pa.array(range(tasks), pa.int32()), pa.array([sender] * tasks, pa.int64()),
                pa.array([short[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                pa.array([owner[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                pa.nulls(tasks, pa.list_(pa.int64())), pa.nulls(tasks, pa.binary())], names=NAMES)
            yield pa.RecordBatch.from_arrays([
                pa.array([sender % tasks], pa.int32()), pa.array([sender], pa.int64()), pa.nulls(1, pa.binary()),
                pa.nulls(1, pa.binary()), pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())),
                pa.array([sizes.astype(np.int64).tobytes()], pa.binary())], names=NAMES)
            sender += 1

    def report(parcels: pa.Table) -> pa.Table:
        keys = [np.frombuffer(b or b"", np.uint32) for b in parcels["shingles"].to_pylist()]
        owners = [np.frombuffer(b or b"", np.uint16) for b in parcels["owners"].to_pylist()]
        joined = np.concatenate(keys)
        order = np.argsort(joined)
        again = joined[order[1:]] == joined[order[:-1]]
        shared = np.zeros(len(joined), dtype=bool)
        shared[order[1:][again]] = shared[order[:-1][again]] = True
        ends = np.cumsum([len(k) for k in keys])
        found = [o[s & (o != NO_OWNER)].tobytes() for o, s in zip(owners, np.split(shared, ends[:-1]))]
        return pa.table([parcels["sender"], pa.array(found, pa.binary()), parcels["ids"], parcels["sizes"]],
                        names=["sender", "owners", "ids", "sizes"])

    def sum_up(reports: pa.Table) -> pa.Table:
        own = next(i for i, ids in enumerate(reports["ids"]) if ids.is_valid)
        ids = reports["ids"][own].as_py()
        sizes, shared = np.frombuffer(reports["sizes"][own].as_py(), np.int64).reshape(2, -1)
        found = np.frombuffer(b"".join(reports["owners"].to_pylist()), np.uint16)
        shared = shared + np.bincount(found, minlength=len(ids))
        return pa.table([pa.array(ids, pa.int64()), pa.array(sizes), pa.array((sizes > 0) & (100 * shared >= percent * sizes))],
                        names=["doc_id", "n_shingles", "candidate"])

    return (docs.select("doc_id", "text").mapInArrow(send, parcel).groupBy("task")
            .applyInArrow(report, "sender long, owners binary, ids array<long>, sizes binary").groupBy("sender")
            .applyInArrow(sum_up, "doc_id long, n_shingles long, candidate boolean"))


NAMES = ["task", "sender", "shingles", "owners", "ids", "sizes"]


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, the set's shingles, and `node`, a hash that equal sets share (null if empty)."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in in_parts(batch, 1)):
            h, owner = distinct_shingles(part.column(1), width)
            h = h[np.argsort(owner, kind="stable")].view(np.int64)
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(part)))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(ends).astype(np.int64)),
                                              pa.ListArray.from_arrays(pa.array(ends), pa.array(h))],
                                             names=["doc_id", "n_shingles", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(build, "doc_id long, n_shingles long, shingles array<long>").withColumn(
        "node", F.when(F.col("n_shingles") > 0, F.xxhash64("shingles")))


def frequencies(sets: DataFrame) -> np.ndarray:
    """How many shingles of all sets fall into each bin."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = np.zeros(BINS, dtype=np.int64)
        for batch in batches:
            bins += np.bincount(batch.column(0).flatten().to_numpy() & (BINS - 1), minlength=BINS)
        yield pa.RecordBatch.from_arrays([pa.array(range(BINS // SLICE), pa.int32()), pa.array(
            [s.tobytes() for s in bins.reshape(-1, SLICE)], pa.binary())], names=["slice", "counts"])

    def add(parts: pa.Table) -> pa.Table:
        counts = sum(np.frombuffer(b, np.int64) for b in parts["counts"].to_pylist())
        return pa.table([parts["slice"][:1], pa.array([counts.tobytes()], pa.binary())], names=["slice", "counts"])

    kind = "slice int, counts binary"
    rows = sets.select("shingles").mapInArrow(count, kind).groupBy("slice").applyInArrow(add, kind).collect()
    total = np.zeros((BINS // SLICE, SLICE), dtype=np.int64)
    for row in rows:
        total[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    return total.ravel()


def prefixes(sets: DataFrame, bins: np.ndarray, percent: int) -> DataFrame:
    """The rarest shingles of each set, as many as a similar set must share one of.

    `after` counts the shingles behind each one in a few parts; `typical` is high for sets
    whose rarest shingles are frequent elsewhere.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                found = [rarest(node, h) for node, h in zip(part.column(0).to_pylist(), part.column(1))]
                columns = [np.concatenate(c) for c in zip(*found)]
                after = pa.FixedSizeListArray.from_arrays(pa.array(columns.pop().ravel()), PARTS).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), after], names=[
                    "node", "n", "typical", "shingle", "after"])

    def rarest(node: int, shingles: pa.Scalar) -> tuple[np.ndarray, ...]:
        h = shingles.values.to_numpy()
        n, count = len(h), bins[h & (BINS - 1)]
        order = np.lexsort((h, count))
        size = n - (percent * n + 99) // 100 + 1
        part = np.zeros((n, PARTS), dtype=np.int32)
        part[np.arange(n), (h[order] >> 40) & (PARTS - 1)] = 1
        after = part.sum(axis=0, dtype=np.int32) - np.cumsum(part[:size], axis=0, dtype=np.int32)
        first = order[:size]
        return (np.full(size, node), np.full(size, n, np.int32),
                np.full(size, np.log(count[first]).mean()), h[first], after)

    return sets.select("node", "shingles").mapInArrow(
        cut, "node long, n int, typical double, shingle long, after array<int>")


def least_overlap(n: Column, m: Column, percent: int) -> Column:
    """How many shingles sets of n and m must share."""
    return F.ceil(percent * (n + m) / (100 + percent))


def possible(percent: int) -> Column:
    """Whether sets x and y may be similar, going by a shingle in both prefixes and what follows it."""
    behind = F.aggregate(F.zip_with("x.after", "y.after", lambda a, b: F.least(a, b)), F.lit(0), lambda a, b: a + b)
    return 1 + behind >= least_overlap(F.col("x.n"), F.col("y.n"), percent)


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of nodes whose sets are similar."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * shared >= percent * (F.size("left") + F.size("right") - shared)).select("a", "b"))


def typical_partners(places: DataFrame, percent: int) -> DataFrame:
    """Pairs of each node and the most typical one that it meets most often."""
    hubs = places.groupBy("shingle").agg(F.max_by(F.struct("node", "n", "after"), F.struct("typical", "node")).alias("y"),
                                         F.count("*").alias("nodes")).where("nodes > 1").select("shingle", "y.*")
    met = (places.alias("x").join(hubs.alias("y"), "shingle").where(F.col("x.node") != F.col("y.node"))
           .where(possible(percent)).groupBy(F.col("x.node").alias("a"), F.col("y.node").alias("b")).count())
    return met.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))


def partners_elsewhere(places: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All pairs of nodes of different groups that meet in a prefix and may be similar, each once."""
    grouped = places.join(checked_broadcast(groups), "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = saved(grouped.groupBy("shingle").agg(F.count("*").alias("nodes"), F.min("component").alias("low"),
                                                 F.max("component").alias("high"))
                  .where("low < high").select("shingle", F.ceil(F.col("nodes") / BLOCK).cast("int").alias("blocks")), "mixed-shingles")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda j: F.least(own, j) * F.col("blocks") + F.greatest(own, j))
    dealt = grouped.join(checked_broadcast(mixed), "shingle").withColumn("part", F.explode(cells)).select(
        F.xxhash64("shingle", "part").alias("cell"), "node", "n", "component", "after")

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch]).combine_chunks()
            cell = rows["cell"].to_numpy()
            cut = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
            yield from met(rows.slice(0, cut))
            rest = rows.slice(cut)
        if rest is not None:
            yield from met(rest)

    def met(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        if not len(rows):
            return
        cell, node, n, group = (rows[c].to_numpy() for c in ("cell", "node", "n", "component"))
        after = rows["after"].combine_chunks().flatten().to_numpy().reshape(-1, PARTS)
        at, step = np.arange(len(cell)), 1
        while True:
            at = at[:np.searchsorted(at, len(cell) - step)]
            at = at[cell[at] == cell[at + step]]
            if not at.size:
                return
            x = at[group[at] != group[at + step]]
            y = x + step
            need = -(-percent * (n[x].astype(np.int64) + n[y]) // (100 + percent))
            good = 1 + np.minimum(after[x], after[y]).sum(axis=1) >= need
            a, b = node[x[good]], node[y[good]]
            if a.size:
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])
            step += 1

    return dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(pair, "a long, b long").distinct()


def group_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                  percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    A-Z count as a-z, and words are separated by ASCII white space. A document with fewer
    than `width` words has one shingle of all its words. Null, empty and blank texts have none
    and link with nothing. component_id is the smallest id reachable over links, the
    document's own included. Repeated rows stay repeated and link like any equal texts; a
    null id takes its group's component_id and names none. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sized = saved(with_enough_shared(docs, width, percent), "shared-shingles")
    left = saved(sized.where("candidate").select(F.col("doc_id").alias("id")).distinct(), "candidates")
    ids, same = checked_broadcast(left, 1_000_000), F.col("doc_id").eqNullSafe(F.col("id"))
    members = saved(shingle_sets(docs.join(ids, same, "left_semi"), width), "shingle-sets")
    # Equal sets are one node; the join needs the shingles of one of them only.
    sets = saved(members.where("node IS NOT NULL").select("node", "shingles").dropDuplicates(["node"]), "distinct-sets")

    places = saved(prefixes(sets, frequencies(sets), percent), "prefixes")
    links = saved(verified(typical_partners(places, percent), sets, percent), "typical-links")
    more = verified(partners_elsewhere(places, saved(components(links), "typical-groups"), percent), sets, percent)
    groups = components(links.union(more))

    named = members.select("doc_id", "n_shingles", "node").join(checked_broadcast(saved(groups, "groups")), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = saved(named.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("least")), "group-names")
    grouped = named.join(checked_broadcast(least), "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
    alone = sized.join(ids, same, "left_anti").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return alone.unionByName(grouped)
