"""Sorting, top-k and ordinal helpers with deterministic tie-breaks.

Rankings run on aggregated rows (one per group), never on detection rows, so a
single-partition window over them stays small. Top-k uses orderBy + limit, which
Spark executes as a distributed TakeOrderedAndProject.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sort_cols(metric: str | Sequence[str], keys: Sequence[str], ascending_metric: bool = False):
    metrics = [metric] if isinstance(metric, str) else list(metric)
    cols = [F.col(m).asc_nulls_last() if ascending_metric else F.col(m).desc_nulls_last()
            for m in metrics]
    return cols + [F.col(k).asc_nulls_first() for k in keys]


def with_position(df: DataFrame, order: Sequence[Column], name: str = "Position") -> DataFrame:
    """Number the (aggregated) rows 1..n in the given order."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k(df: DataFrame, metric: str | Sequence[str], keys: Sequence[str], k: int,
          rank_col: str | None = "Rank") -> DataFrame:
    """The k rows with the largest metric, ties to the lowest keys, numbered 1..k."""
    order = _sort_cols(metric, keys)
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def arg_max(df: DataFrame, key: str, metric: str, by: Sequence[str] = ()) -> DataFrame:
    """The key with the largest metric (ties to the lowest key), overall or per group.

    Expressed as an aggregate so it combines map-side: the minimum of
    (-metric, key) picks the largest metric and then the lowest key.
    """
    best = F.min_by(F.col(key), F.struct((-F.col(metric)).alias("m"), F.col(key).alias("k")))
    rows = df.where(F.col(key).isNotNull())
    return (rows.groupBy(*by) if by else rows.groupBy()).agg(best.alias(key))


def order_by_category(df: DataFrame, col: str, order: Sequence[str],
                      order_col: str | None = None) -> DataFrame:
    """Keep rows whose label is listed and sort by the label's position in `order`."""
    pos = F.array_position(F.array(*[F.lit(x) for x in order]), F.col(col)).cast("int")
    out = df.withColumn(order_col or "_order", pos).where(F.col(order_col or "_order") > 0)
    out = out.orderBy(order_col or "_order")
    return out if order_col else out.drop("_order")
