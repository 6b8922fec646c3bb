"""Exact top-k search by inner product, with bounds from segment statistics.

A vector is cut into segments. The means and deviations of two vectors' segments bound
their inner product from above (and so their distance from below): the means multiply,
and the deviations can't give more than the product of their lengths. Four segments give
a coarse bound for all pairs, sixteen a finer one for those that could still matter, and
only the survivors are multiplied out.

Queries and candidates are dealt into blocks of bounded size, and every pair of blocks is
a task. Each block pair returns its own best k, from which the overall best are taken.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

COARSE, FINE = 4, 16
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 8192


def scaled_integers(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of each component; null for vectors that are null or have a null or non-finite one."""
    x = F.transform(vector, lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(finite, F.transform(x, lambda v: F.floor(v * scale)))


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means, then deviations, per segment: their inner product bounds that of the vectors."""
    edges = np.unique(np.linspace(0, vectors.shape[1], segments + 1).astype(int))[:-1]
    if not len(edges):
        return np.zeros((len(vectors), 1))
    size = np.diff(np.append(edges, vectors.shape[1]))
    sums = np.add.reduceat(vectors, edges, axis=1)
    squares = np.add.reduceat(vectors**2, edges, axis=1)
    return np.hstack([sums / np.sqrt(size), np.sqrt(np.maximum(squares - sums**2 / size, 0))])


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> list[tuple[int, int, int]]:
    """(query id, vector id, score) of each query's k best in this block, ties to the smaller id."""
    exact_q, exact_v = queries.astype(np.int64), vectors.astype(np.int64)
    q, v = queries.astype(float), vectors.astype(float)
    coarse = segment_statistics(q, COARSE) @ segment_statistics(v, COARSE).T
    fine_q, fine_v = segment_statistics(q, FINE), segment_statistics(v, FINE)
    slack = 1e-9 * (np.linalg.norm(q, axis=1) * np.linalg.norm(v, axis=1).max(initial=0)) + 1e-6
    out = []
    for i, own in enumerate(query_ids):
        others = np.flatnonzero(ids != own)
        bound = coarse[i, others]
        if len(others) > k:
            # The k-th best of the most promising is a score that every result must reach.
            first = others[np.argpartition(-bound, min(4 * k, len(others)) - 1)[:4 * k]]
            least = np.partition(exact_v[first] @ exact_q[i], -k)[-k] - slack[i]
            others = others[bound >= least]
            others = others[fine_v[others] @ fine_q[i] >= least]
        score = exact_v[others] @ exact_q[i]
        best = np.lexsort((ids[others], -score))[:k]
        out += [(own, a, s) for a, s in zip(ids[others][best], score[best])]
    return out


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """Each query's k best vectors but its own: query_id, rank (from 1), vec_id, score.

    Vectors are arrays of integers, as `scaled_integers` gives them. Ties go to the smaller
    vec_id. Null vectors and null ids take no part, and vectors are compared with those of
    the same length only. Repeated rows are candidates once each.
    """
    def rows(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v")).where(
            "id IS NOT NULL AND v IS NOT NULL").withColumn("length", F.size("v"))

    q, v = rows(queries), rows(vectors)
    n_q, n_v = (max(-(-df.count() // size), 1) for df, size in ((q, QUERY_BLOCK), (v, CANDIDATE_BLOCK)))

    def deal(df: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    key = ["length", "q_block", "v_block"]
    result = "query_id long, vec_id long, score long"

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            found = best_in_block(np.stack(left["v"]), left["id"].to_numpy(), np.stack(right["v"]),
                                  right["id"].to_numpy(), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    found = (deal(q, "q_block", n_q, "v_block", n_v).groupBy(key)
             .cogroup(deal(v, "v_block", n_v, "q_block", n_q).groupBy(key)).applyInPandas(search, result))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
