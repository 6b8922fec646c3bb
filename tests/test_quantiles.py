"""Exact quantiles against Spark's own percentile, with ranges small enough to need several passes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pointcount.operators.quantiles import exact_quantiles

FRACTIONS = (0.0, 0.25, 0.5, 0.9, 1.0)


def by_percentile(rows):
    found = rows.groupBy("g").agg(F.percentile("v", F.array(*map(F.lit, FRACTIONS))).alias("q"))
    return {r["g"]: r["q"] or [None] * len(FRACTIONS) for r in found.collect()}


@pytest.mark.parametrize("most", [500_000, 1])
def test_quantiles_equal_percentile(spark, most):
    rng = random.Random(5)
    values = [("wide", rng.gauss(0, 1) * 10 ** rng.randint(-9, 9)) for _ in range(3000)]
    values += [("tied", rng.choice([1.0, 1.0, 1.0, 2.5, 1e300])) for _ in range(500)]
    values += [(None, float(i)) for i in range(10)] + [(None, None)] * 3 + [("one", -0.5), ("none", None), ("none", None)]
    rows = spark.createDataFrame(values, "g string, v double")
    got = {r["g"]: r["Quantiles"] for r in exact_quantiles(rows, ["g"], "v", FRACTIONS, most).collect()}
    assert got == by_percentile(rows)


def test_quantiles_of_no_rows(spark):
    assert exact_quantiles(spark.createDataFrame([], "g string, v double"), ["g"], "v", (0.5,)).count() == 0
