"""Rounding and ratio helpers with explicit, documented semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int = 1) -> Column:
    """Round a double to `digits` decimals, ties to even, the way array libraries do.

    Computed as rint(x * 10^d) / 10^d on the binary value.
    """
    scale = 10.0 ** digits
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def round_half_away(c, digits: int = 0) -> Column:
    """Round to `digits` decimals, ties away from zero (SQL ROUND semantics)."""
    return F.round(_col(c), digits)


def ratio(num, den) -> Column:
    """num / den as a double; null when den is 0 or null, never an error."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def percent(num, den) -> Column:
    """100 * num / den; null when den is 0."""
    return ratio(num, den) * F.lit(100.0)
