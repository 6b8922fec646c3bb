"""Exact quantiles of groups of any size.

Spark's own `percentile` keeps all distinct values of a group in one task. Here equal values are
counted first, and the counts stay spread over the cluster. Groups with more distinct values than
one task should sort are cut into ranges of values; only the ranges that hold a wanted position
are cut again, until each is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointcount.operators.joins import join_small
from pointcount.operators.warehouse import written_copy

# Ranges into which a pass cuts the values of a group.
CUTS = 256


def exact_quantiles(rows: DataFrame, by: Sequence[str], col: str, fractions: Sequence[float],
                    most_values: int = 500_000) -> DataFrame:
    """One row per group: the columns `by`, and Quantiles in the order of `fractions`.

    Quantiles interpolate linearly at position fraction * (n - 1). Null values don't count; a
    group that has no others gets nulls. Null is a group key like any other. No task sorts more
    than about `most_values` distinct values.
    """
    counted = written_copy(rows.groupBy(F.struct(*by).alias("group"), F.col(col).cast("double").alias("value"))
                           .agg(F.count(col).alias("rows")), "value-counts")
    ranges = counted.withColumns({"range": F.lit(0), "before": F.lit(0).cast("bigint")})
    if _largest_range(ranges) <= most_values:
        ranges = ranges.withColumn("total", F.sum("rows").over(Window.partitionBy("group", "range")))
    else:
        ranges = join_small(ranges, counted.groupBy("group").agg(F.sum("rows").alias("total")), on="group", how="inner")
        while _largest_range(ranges) > most_values:
            ranges = written_copy(_narrowed(ranges, fractions), "value-ranges")

    upto = F.col("before") + F.sum("rows").over(Window.partitionBy("group", "range").orderBy("value"))
    places = {f"{side}{i}": place for i, f in enumerate(fractions) for side, place in zip(("low", "high"), _places(f))}
    found = ranges.withColumn("upto", upto).groupBy("group").agg(F.max("total").alias("total"), *[
        F.max(F.when((F.col("upto") - F.col("rows") <= place) & (place < F.col("upto")), F.col("value"))).alias(name)
        for name, place in places.items()])
    return found.select("group.*", F.array(*[_between(i, f) for i, f in enumerate(fractions)]).alias("Quantiles"))


def _position(fraction: float) -> Column:
    return (F.col("total") - 1) * F.lit(float(fraction))


def _places(fraction: float) -> tuple[Column, Column]:
    """The two ranks, from 0, between which a quantile lies."""
    return F.floor(_position(fraction)), F.ceil(_position(fraction))


def _between(i: int, fraction: float) -> Column:
    low, high = F.col(f"low{i}"), F.col(f"high{i}")
    first, last = _places(fraction)
    return F.when(low == high, low).otherwise(
        (last - _position(fraction)) * low + (_position(fraction) - first) * high)


def _largest_range(ranges: DataFrame) -> int:
    return ranges.groupBy("group", "range").count().agg(F.max("count")).first()[0] or 0


def _narrowed(ranges: DataFrame, fractions: Sequence[float]) -> DataFrame:
    """Cut each range at quantiles of its distinct values; keep the parts that hold a wanted rank."""
    cuts = ranges.groupBy("group", "range").agg(
        F.percentile_approx("value", [i / CUTS for i in range(1, CUTS)], 20 * CUTS).alias("cuts"))
    # Null values form a part of their own, or one of them could keep a range from ever shrinking.
    part = F.when(F.col("value").isNull(), -1).otherwise(F.size(F.filter("cuts", lambda c: c < F.col("value"))))
    cut = join_small(ranges, cuts, on=["group", "range"], how="inner").withColumn("part", part).drop("cuts")

    parts = cut.groupBy("group", "range", "part").agg(
        F.sum("rows").alias("inside"), F.first("before").alias("start"), F.first("total").alias("total"))
    earlier = Window.partitionBy("group", "range").orderBy("part")
    parts = parts.withColumn("start", F.col("start") + F.sum("inside").over(earlier) - F.col("inside"))
    wanted = F.col("total") == 0
    for place in (p for f in fractions for p in _places(f)):
        wanted |= (F.col("start") <= place) & (place < F.col("start") + F.col("inside"))
    # Ranges are numbered anew within their group, by the rank at which they start.
    parts = parts.where(wanted).withColumn("next", F.row_number().over(Window.partitionBy("group").orderBy("start")))
    return (join_small(cut, parts.select("group", "range", "part", "start", "next"), on=["group", "range", "part"], how="inner")
            .select("group", "value", "rows", "total", F.col("next").alias("range"), F.col("start").alias("before")))
