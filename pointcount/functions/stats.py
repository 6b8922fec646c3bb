"""Statistical functions Spark lacks, evaluated on aggregated rows only.

The p-value of a correlation needs the regularised incomplete beta function. It
is applied through an Arrow-batched pandas UDF to the one row that holds the
aggregated r and n, never to detection rows.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Ship this module's code with the UDF so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EPS = 1e-15
_TINY = 1e-300
_MAX_TERMS = 20_000


def _beta_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta (modified Lentz evaluation)."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, _MAX_TERMS + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        step = d * c
        h *= step
        if abs(step - 1.0) < _EPS:
            break
    return h


def regularized_incomplete_beta(x: float, a: float, b: float) -> float:
    """I_x(a, b) for 0 <= x <= 1 and a, b > 0."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_fraction(a, b, x) / a
    return 1.0 - front * _beta_fraction(b, a, 1.0 - x) / b


def correlation_p_value(r: float | None, n: int | None) -> float | None:
    """Two-sided p-value of the t-test for zero correlation with n - 2 degrees of freedom."""
    if r is None or n is None or n < 3 or (isinstance(r, float) and math.isnan(r)):
        return None
    if abs(r) >= 1.0:
        return 0.0
    return regularized_incomplete_beta(1.0 - r * r, (n - 2) / 2.0, 0.5)


@F.pandas_udf(DoubleType())
def _p_value_udf(r: pd.Series, n: pd.Series) -> pd.Series:
    out = []
    for rv, nv in zip(r, n):
        rv = None if pd.isna(rv) else float(rv)
        nv = None if pd.isna(nv) else int(nv)
        out.append(correlation_p_value(rv, nv))
    return pd.Series(out, dtype="float64")


def p_value(r: Column, n: Column) -> Column:
    """Column of correlation p-values; apply to aggregated rows only."""
    return _p_value_udf(r, n.cast("long"))
