"""Closed-form checks of the statistical and window operators on small built rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pointcount.functions.stats import correlation_p_value, regularized_incomplete_beta
from pointcount.operators import environment as E
from pointcount.operators import geo as G
from pointcount.operators import star as V
from pointcount.operators.warehouse import number_rows


def test_pearson_closed_form(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (4.0, 4.0), (None, 9.0)],
                               "Temperature double, Humidity double")
    r = E.pearson_test(df).collect()[0]
    assert r["n"] == 4
    assert r["r"] == pytest.approx(0.8)
    assert r["p"] == pytest.approx(0.2)
    assert r["Significant"] is False


def test_pearson_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 3.0), (1.0, 2.0)], "Temperature double, Humidity double")
    r = E.pearson_test(df).collect()[0]
    assert r["r"] is None and r["p"] is None and r["Significant"] is None


def test_incomplete_beta_against_closed_forms():
    # I_x(a, 1) = x^a and I_x(1, b) = 1 - (1 - x)^b.
    for x in (0.1, 0.5, 0.9):
        assert regularized_incomplete_beta(x, 3.0, 1.0) == pytest.approx(x ** 3)
        assert regularized_incomplete_beta(x, 1.0, 2.5) == pytest.approx(1 - (1 - x) ** 2.5)
    assert correlation_p_value(1.0, 10) == 0.0
    assert correlation_p_value(0.5, 2) is None


def test_shannon(spark):
    rows = [("A", "H", "s1")] * 5 + [("A", "H", "s2")] * 5 + [("B", "H", "s1")] * 3
    df = spark.createDataFrame(rows, "Admin_Unit_Code string, Habitat_Source string, Scientific_Name string")
    h = {r["Admin_Unit_Code"]: r for r in E.shannon_diversity(df).collect()}
    assert h["A"]["Shannon_H"] == pytest.approx(math.log(2), abs=1e-9)
    assert abs(h["B"]["Shannon_H"]) < 1e-9
    assert h["A"]["Position"] == 1


def test_hotspot_threshold(spark):
    card = spark.createDataFrame([(c, n, 0.0, 0.0) for c, n in [("a", 1), ("b", 2), ("c", 4), ("d", 10)]],
                                 "Admin_Unit_Code string, AtRisk_Observations bigint, lat double, lon double")
    out = {r["Admin_Unit_Code"]: r["Threshold"] for r in G.conservation_hotspots(card).collect()}
    assert set(out) == {"c", "d"} and out["c"] == pytest.approx(3.6)


def fact_rows(spark, rows, cols):
    return spark.createDataFrame(rows, cols)


def test_observers_above_average(spark):
    fact = fact_rows(spark, [(x,) for x in "abbcccc"], "Observer string")
    obs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "Observer_ID int, Observer_Name string")
    out = V.observers_above_average(fact, obs).collect()
    assert [(r["Observer_Name"], r["total_obs"], r["avg_obs"]) for r in out] == [("c", 4, 2)]


def test_sex_ratio(spark):
    fact = fact_rows(spark, [("X", "Male")] * 3 + [("Y", "Male")] * 3 + [("Y", "Female")] * 2
                     + [("Y", "male")], "AOU_Code string, Sex string")
    species = spark.createDataFrame([("X", "x sp"), ("Y", "y sp")], "AOU_Code string, Scientific_Name string")
    out = {r["Scientific_Name"]: r for r in V.sex_ratio(fact, species).collect()}
    assert out["x sp"]["ratio"] is None and out["x sp"]["male_count"] == 3
    assert out["y sp"]["ratio"] == pytest.approx(1.5)


def test_yoy_uses_previous_observed_year(spark):
    dates = spark.createDataFrame([(20160501, 2016, 5), (20180501, 2018, 5)],
                                  "Date_Key int, Year smallint, Month smallint")
    fact = fact_rows(spark, [(20160501,)] * 5 + [(20180501,)] * 8, "Date_Key int")
    out = {r["year"]: r for r in V.yoy_change(fact, dates).collect()}
    assert out[2016]["prev_year"] is None
    assert (out[2018]["prev_year"], out[2018]["yoy_change"]) == (5, 3)


def test_method_ties_kept(spark):
    fact = fact_rows(spark, [("p", "Singing"), ("p", "Calling"), ("p", None), ("p", None)],
                     "Plot_Name string, ID_Method string")
    plots = spark.createDataFrame([("p", "Forest")], "Plot_Name string, Location_Type string")
    top = V.top_method_by_location(fact, plots).collect()
    assert [(r["ID_Method"], r["cnt"]) for r in top] == [(None, 2)]
    dense = {r["ID_Method"]: r["dense_rnk"] for r in V.method_dense_rank(fact, plots).collect()}
    assert dense == {None: 1, "Singing": 2, "Calling": 2}


def test_number_rows_matches_sorted_order(spark):
    ids = [7, 3, 1_000_005, 42, 2_500_000, 0, 999_999]
    df = spark.createDataFrame([(i, "F") for i in ids], "row_id bigint, Habitat_Source string")
    got = {r["row_id"]: r["Observation_ID"] for r in number_rows(df, bucket=1000).collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(ids))}


def test_number_rows_default_width_with_gaps_and_ties(spark):
    # Sparse ids, a repeated id (split by habitat) and a negative id.
    rows = [(5, "G"), (5, "F"), (-3, "F"), (10_000_000, "F"), (77, "G"), (2, "F"), (3_000_001, "G")]
    df = spark.createDataFrame(rows, "row_id bigint, Habitat_Source string")
    got = sorted((r["row_id"], r["Habitat_Source"], r["Observation_ID"])
                 for r in number_rows(df).collect())
    expected = [(rid, hab, i + 1) for i, (rid, hab) in enumerate(sorted(rows))]
    assert got == expected


def test_number_rows_empty(spark):
    df = spark.createDataFrame([], "row_id bigint, Habitat_Source string")
    assert number_rows(df).count() == 0


def test_spread_keeps_rows_and_widens_scan(spark):
    from pointcount.sources.tables import spread
    df = spark.range(0, 1000, numPartitions=1).withColumnRenamed("id", "row_id")
    wide = spread(df, min_partitions=4)
    assert wide.rdd.getNumPartitions() == 4
    assert sorted(r[0] for r in wide.collect()) == list(range(1000))
    many = spark.range(0, 1000, numPartitions=3).withColumnRenamed("id", "row_id")
    assert spread(many, min_partitions=4) is many


def test_histogram_counts_sum(spark, small_dir):
    from pointcount.plans.inputs import clean_rows
    obs = clean_rows(spark, small_dir)
    hist = E.histogram(obs).groupBy("Habitat_Source").sum("Count").collect()
    totals = {r[0]: r[1] for r in hist}
    expected = {r[0]: r[1] for r in obs.where("Temperature IS NOT NULL")
                .groupBy("Habitat_Source").count().collect()}
    assert totals == expected


def test_rows_are_numbered_without_moving_them(spark):
    # The ids fill words of 64 bits to their last bit, and some are negative.
    ids = [*range(-70, 200), 4095, 4096, 8191, 1 << 40]
    df = spark.createDataFrame([(i, "F") for i in reversed(ids)], "row_id bigint, Habitat_Source string").repartition(3)
    numbered = number_rows(df)
    assert {r["row_id"]: r["Observation_ID"] for r in numbered.collect()} == {v: i + 1 for i, v in enumerate(ids)}
    # Only the ids before each block are summed in order, not the rows.
    assert "row_number" not in numbered._jdf.queryExecution().optimizedPlan().toString()


def test_cleaning_copies_a_row_twice(spark):
    from pointcount import schema
    from pointcount.operators.clean import parse_fields
    rows = spark.createDataFrame([], ", ".join(f"{c} string" for c in schema.ALIGNED_COLUMNS)).repartition(2)
    plan = parse_fields(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert sum(line.lstrip(" +-:").startswith("Project") for line in plan.splitlines()) == 2
