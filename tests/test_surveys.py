"""Hand-worked cases of the survey analyses, the star queries, the merge and the published views."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pointcount.operators import environment, species, star, surveys, warehouse
from pointcount.plans import jobs
from pointcount.session import shared_work_dir

OBS = ("Plot_Name string, Date date, Start_Time string, Observer string, Admin_Unit_Code string, Season string, "
       "Common_Name string, Scientific_Name string, Habitat_Source string, Wind_Category string, "
       "Disturbance_Level string, Sex string, Month int, At_Risk boolean")
D19, D20, D21 = dt.date(2019, 6, 1), dt.date(2020, 6, 1), dt.date(2021, 5, 1)


def row(plot="P1", date=D19, start="06:00:00", who="Ann", unit="ANTI", name="Wren", latin="T. t.", habitat="Forest",
        wind="Calm", disturbance="None", sex="Male", risk=False):
    return (plot, date, start, who, unit, "Summer", name, latin, habitat, wind, disturbance, sex,
            date.month if date else None, risk)


def test_observer_effort(spark):
    obs = spark.createDataFrame([row(), row(plot=" p1 "), row(who=" ann", start="07:00:00"), row(unit="anti", date=D20),
                                 row(who=" "), row(who=None), row(start=None), row(plot="")], OBS)
    got = {tuple(r) for r in surveys.observer_effort(obs).collect()}
    assert got == {("ANN", "ANTI", 2019, "Summer", 2, 3, 1.5), ("ANN", "ANTI", 2020, "Summer", 1, 1, 1.0)}


def test_population_trends(spark):
    obs = spark.createDataFrame([row(), row(), row(date=D20), row(date=D20, start="07:00:00", name=None),
                                 row(date=D21, name="Owl"), row(habitat="Grassland", name=" Wren ")], OBS)
    got = {(r[0], r[1]): r[2:] for r in surveys.population_trends(obs).collect()}
    assert got["Forest", "Wren"] == pytest.approx((3, 3, 2.5 / 3, -1.0, -120.0))
    assert got["Forest", "Owl"] == pytest.approx((3, 1, 1 / 3, 0.5, 150.0))
    assert got["Grassland", "Wren"] == (1, 1, 1.0, None, None)


def test_conditions_effect(spark):
    obs = spark.createDataFrame([row(), row(latin="O. o."), row(start="07:00:00", latin=None), row(wind="Strong"),
                                 row(wind="Unknown", disturbance=None)], OBS)
    got = {tuple(r) for r in surveys.conditions_effect(obs).collect()}
    assert got == {("Wind", "Calm", "Forest", 1, 2, 3, 1.5, 1.0), ("Wind", "Strong", "Forest", 5, 1, 1, 1.0, 1.0),
                   ("Disturbance", "None", "Forest", 1, 2, 4, 2.0, 1.0)}


def test_species_scorecard(spark):
    obs = spark.createDataFrame([row(), row(name=" Wren", plot="p1", sex="Juvenile", date=D21, risk=True), row(name="Owl"),
                                 row(name="Owl", habitat="Grassland", date=None, unit=None), row(name=" ")], OBS)
    got = [tuple(r) for r in surveys.species_scorecard(obs).orderBy("Rank").collect()]
    assert got == [("Owl", 2, 1, 2, 0, 0, 1, 1, 1, 1, D19, D19, 6, False),
                   ("Wren", 2, 2, 1, 0, 0, 2, 0, 1, 1, D19, D21, 5, True)]


def test_listed_categories_and_rank_before_filter(spark):
    obs = spark.createDataFrame([row(), row(wind="Unknown"), row(wind="Strong", name="Owl", sex=None),
                                 row(name="Owl", sex=None), row(name="Owl", sex=None)], OBS)
    wind = environment.wind_by_habitat(obs, ["Strong", "Calm"], listed_only=True).collect()
    assert [(r["Wind_Category"], r["Observations"]) for r in wind] == [("Strong", 1), ("Calm", 3)]
    level = environment.disturbance_impact(obs, ["High"], listed_only=True)
    assert level.count() == 0
    assert [tuple(r) for r in species.sex_distribution(obs, k=1).collect()] == [("Wren", "Male", 2)]
    assert species.sex_distribution(obs, k=1, rank_all=True).count() == 0


def test_running_totals_visits_and_watchlist(spark):
    days = spark.createDataFrame([(20190601,), (20190602,)], "Date_Key int")
    plots = spark.createDataFrame([("A",), ("B",)], "Plot_Name string")
    codes = spark.createDataFrame([("X", "x", True), ("Y", "y", True), ("Z", "z", True), ("W", "w", False)],
                                  "AOU_Code string, Scientific_Name string, PIF_Watchlist_Status boolean")
    fact = spark.createDataFrame(
        [("A", 20190601, 1, "X"), ("A", 20190601, 1, "Y"), ("A", 20190602, 2, "X"), ("B", 20190602, 2, "Y"), ("C", 20190602, None, "Z"),
         ("A", 19990101, None, "W")], "Plot_Name string, Date_Key int, Visit smallint, AOU_Code string")
    assert {tuple(r) for r in star.plot_running_total(fact, plots, days).collect()} == {
        ("A", 20190601, 2, 2), ("A", 20190602, 1, 3), ("B", 20190602, 1, 1)}
    assert {tuple(r) for r in star.richness_by_visit(fact, codes).collect()} == {(None, 2, None), (1, 2, 2), (2, 2, 2)}
    assert {tuple(r) for r in star.watchlist_rank(fact, codes).collect()} == {("x", 2, 1), ("y", 2, 1), ("z", 1, 3)}


def test_constraint_violations_counts_bad_rows(spark):
    table = spark.createDataFrame([("A", "n"), ("A", None), (None, "x" * 151)], "AOU_Code string, Common_Name string")
    table = table.withColumns({"Scientific_Name": F.lit("s"), "PIF_Watchlist_Status": F.lit(True),
                               "Regional_Stewardship_Status": F.lit(None).cast("boolean")})
    got = {r["Rule"]: r["Violations"] for r in warehouse.constraint_violations({"dim_species": table}).collect()}
    assert got == {"primary_key": 3, "not_null:AOU_Code": 1, "not_null:Common_Name": 1, "not_null:Scientific_Name": 0,
                   "not_null:PIF_Watchlist_Status": 0, "not_null:Regional_Stewardship_Status": 3, "length:AOU_Code": 0,
                   "length:Common_Name": 1, "length:Scientific_Name": 0}


def test_late_workbook_and_stopped_run(spark, small_dir):
    """One workbook arrives after all others; a run stops after the fact and before the list."""
    work = shared_work_dir(spark, "merge-test")
    end = dt.datetime(2100, 1, 1)
    tables = {t: spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("forest_counts", "grassland_counts")}
    late = tables["forest_counts"].orderBy("file_modified_at").first()["source_file"]
    for name, df in tables.items():
        df.write.parquet(f"{work}/all/{name}.parquet")
        df.where(F.col("source_file") != late).write.parquet(f"{work}/early/{name}.parquet")
    first = jobs.merge_workbooks(spark, f"{work}/early", f"{work}/out", end)
    second = jobs.merge_workbooks(spark, f"{work}/all", f"{work}/out", end)
    assert first > 0 and second > 0
    assert jobs.merge_workbooks(spark, f"{work}/all", f"{work}/out", end) == 0
    spark.read.parquet(f"{work}/out/fact_observations").write.partitionBy("Habitat_Source").parquet(
        f"{work}/stopped/fact_observations")
    assert jobs.merge_workbooks(spark, f"{work}/all", f"{work}/stopped", end) == 0
    assert spark.read.parquet(f"{work}/stopped/dims/dim_species").count() > 0


def test_rejected_rows_and_fact_make_up_all_rows(spark, small_dir):
    from pointcount.plans.inputs import detections
    bad = jobs.rejected_observations(spark, small_dir)
    clean = detections(spark, small_dir)
    fact = warehouse.typed_fact(clean)
    assert bad.select("row_id").distinct().count() + fact.count() == clean.count()
    assert bad.join(fact, "row_id").count() == 0
    assert {r[0] for r in bad.select("Problem").distinct().collect()} <= {"missing", "invalid"}
