"""Aggregate expressions shared by the analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_mean(c, scale: int = 1) -> Column:
    """Mean of a measure recorded to `scale` decimals, summed exactly.

    The sum runs over decimals, so the result does not depend on the order in
    which partial sums are combined; the quotient is a double. Null when no value.
    """
    total = F.sum(_col(c).cast(f"decimal(38,{scale})")).cast("double")
    return F.try_divide(total, F.count(_col(c)).cast("double"))


def richness(c="Scientific_Name") -> Column:
    """Exact number of distinct non-null values (species richness)."""
    return F.count_distinct(_col(c))


def distinct_where(cond: Column, c) -> Column:
    """Exact number of distinct non-null values among rows meeting `cond`."""
    return F.count_distinct(F.when(cond, _col(c)))


def count_where(cond: Column) -> Column:
    """Rows meeting `cond` (null counts as not met), as bigint."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def pearson_parts(x, y, prefix: str = "") -> list[Column]:
    """Aggregates needed for the sample Pearson correlation over complete pairs."""
    both = _col(x).isNotNull() & _col(y).isNotNull()
    xs, ys = F.when(both, _col(x)), F.when(both, _col(y))
    return [
        F.count(F.when(both, F.lit(1))).alias(prefix + "n"),
        F.covar_samp(xs, ys).alias(prefix + "cov"),
        F.stddev_samp(xs).alias(prefix + "sx"),
        F.stddev_samp(ys).alias(prefix + "sy"),
    ]


def pearson_from_parts(prefix: str = "") -> Column:
    """r from `pearson_parts`; null with fewer than 2 pairs or a constant variable."""
    n, cov, sx, sy = (F.col(prefix + s) for s in ("n", "cov", "sx", "sy"))
    r = F.try_divide(cov, sx * sy)
    # Clamp rounding noise into [-1, 1]; greatest/least skip nulls, so guard them.
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return F.when((n >= 2) & (sx > 0) & (sy > 0) & r.isNotNull(), clamped)
