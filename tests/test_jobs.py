"""Laws and round trips of the writing jobs, de-duplication, sketches and streaming."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from compare import assert_same, duckdb_result
from pointcount import schema
from pointcount.operators.clean import normalize_loaded
from pointcount.operators.joins import drop_rows
from pointcount.plans import analyses, jobs, reference_sql
from pointcount.plans.inputs import clean_rows


def test_dropping_many_rows_in_ranges(spark):
    rows = spark.range(-50, 1000).withColumn("text", F.lit("x")).union(spark.createDataFrame([(None, "y")], "id long, text string"))
    dropped = spark.range(-50, 1000, 3)
    for most in (10_000, 20):
        left = drop_rows(rows, dropped, "id", max_rows=most)
        assert sorted(r["id"] for r in left.where("id IS NOT NULL").collect()) == [i for i in range(-50, 1000) if (i + 50) % 3]
        assert left.where("id IS NULL").count() == 1
        assert "hashpartitioning(id" not in left._jdf.queryExecution().toString()


def test_dropping_many_rows_scans_once(spark):
    rows = spark.createDataFrame([(i, "x") for i in [*range(-9000, 9000, 7), 5, 5, 2**40, None]], "id long, text string")
    dropped = spark.range(-9000, 9000, 3).union(spark.createDataFrame([(2**40,)], "id long"))
    left = drop_rows(rows, dropped, "id", max_rows=20)
    expected = [i for i in range(-9000, 9000, 7) if i % 3] + [5, 5]
    assert left._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1
    for result in (left, drop_rows(rows, dropped, "id", max_rows=20, max_blocks=1)):
        assert sorted(r["id"] for r in result.where("id IS NOT NULL").collect()) == sorted(expected)
        assert result.where("id IS NULL").count() == 1 and result.columns == rows.columns


def test_normalize_loaded_picks_date_column_and_defaults_flags(spark):
    df = spark.createDataFrame([("2019-06-02", "True"), ("bad", None)],
                               "Observation_Date string, PIF_Watchlist_Status string")
    out = normalize_loaded(df).collect()
    assert (out[0]["Month_Name"], out[0]["Year"], out[0]["At_Risk"]) == ("Jun", 2019, True)
    assert (out[1]["Date"], out[1]["Month"], out[1]["At_Risk"]) == (None, None, False)
    assert out[0]["Regional_Stewardship_Status"] is False


def test_approx_richness_within_tolerance(spark, medium_dir):
    obs = clean_rows(spark, medium_dir)
    est = {(r[0], r[1]): r[2] for r in analyses.approx_richness_by_unit(spark, medium_dir).collect()}
    exact = {(r[0], r[1]): r[2] for r in analyses.unit_richness(spark, medium_dir).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v
    assert obs.count() > 0


def test_star_load_matches_sql_fact(spark, small_dir):
    fact = jobs.load_star_schema(spark, small_dir).drop("Loaded_At")
    sql = reference_sql.statement("star_detail").replace(
        reference_sql.statement("star_detail").split("\n")[-1], "")
    expected = duckdb_result(small_dir, sql.rsplit("SELECT f.Observation_ID", 1)[0]
                             + "SELECT * FROM fact_rows")
    assert_same(fact, expected)


def test_append_runs_equal_full_load(spark, small_dir):
    merged = jobs.append_new_workbooks(spark, small_dir)
    keys = ["source_file", "Source_Sheet", "sheet_row"]
    assert merged.groupBy(*keys).count().where("count > 1").count() == 0
    full = jobs.load_star_schema(spark, small_dir)
    assert merged.count() == full.count()
    ids = full.select("row_id", "Admin_Unit_Code", "Plot_Name", "Date_Key", "AOU_Code", "At_Risk")
    raw = spark.read.parquet(f"{small_dir}/forest_counts.parquet").select("row_id", *keys).unionByName(
        spark.read.parquet(f"{small_dir}/grassland_counts.parquet").select("row_id", *keys))
    expected = ids.join(raw, "row_id").drop("row_id")
    got = merged.select(*keys, "Admin_Unit_Code", "Plot_Name", "Date_Key", "AOU_Code", "At_Risk")
    assert got.exceptAll(expected.select(*got.columns)).count() == 0


def test_wide_rows_run_compiled(spark, small_dir):
    setting = "spark.sql.codegen.hugeMethodLimit"
    other = spark.newSession()
    clean_rows(other, small_dir)
    assert other.conf.get(setting) == "8000"
    other.conf.set(setting, "4000")
    clean_rows(other, small_dir)
    assert other.conf.get(setting) == "4000"
