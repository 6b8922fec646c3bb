"""Connected components of a link table, by repeated star contraction.

Every round hangs each node's larger neighbours, then its smaller ones, on the
smallest neighbour. Links end as stars around the smallest node of each component,
after a number of rounds that grows with the logarithm of its diameter. Links stay in
Spark throughout; each round is saved, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcount.llm.common import saved


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Columns node, component (its smallest node) for all nodes of the links (a, b).

    Null ends and links of a node to itself are ignored. Nodes must be integers.
    """
    stars = saved(links.where("a <> b").select("a", "b").distinct(), "links")
    mark = None
    while True:
        n, total = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (n, total) == mark or n == 0:
            break
        mark = (n, total)
        stars = saved(_small_star(_large_star(stars)), "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())
