"""Published releases of the star, repeated ids, and imports of uploaded workbooks."""

from __future__ import annotations

import pytest

from pointcount.operators.warehouse import repeated_ids
from pointcount.plans import jobs, star
from pointcount.session import shared_work_dir
from pointcount.sources.tables import read_workbook_files


def test_releases_of_the_tables(spark, small_dir):
    releases = sorted(jobs.publish_star_releases(spark, small_dir).collect())
    counts = {r["Table"]: r["Rows"] for r in star.table_row_counts(spark, small_dir).collect()}
    assert tuple(releases[-1])[1:] == (counts["fact_observations"], counts["dim_species"], counts["dim_plot"], counts["dim_observer"], True)
    for earlier, later in zip(releases, releases[1:]):
        assert not earlier["Is_Current"] and all(a <= b for a, b in zip(earlier[:5], later[:5]))


def test_repeated_ids(spark):
    ids = [*range(-5, 70_000, 7), 2, 9, 9, 65_000, None, None]
    df = spark.createDataFrame([(i,) for i in ids], "n bigint").repartition(3)
    counts = repeated_ids(df, "n").groupBy("n").count().where("count > 1")
    assert {tuple(r) for r in counts.collect()} == {(2, 2), (9, 3), (None, 2)} | ({(65_000, 2)} if 65_005 % 7 == 0 else set())
    assert repeated_ids(spark.range(100_000).withColumnRenamed("id", "n"), "n").count() == 0


def test_imports_are_repeatable(spark, small_dir):
    files = read_workbook_files(spark, small_dir)
    target = shared_work_dir(spark, "import-test")
    jobs.import_workbooks(spark, files.where("file_id % 2 = 0"), target)
    log = jobs.import_workbooks(spark, files, target)
    once = sorted(map(tuple, log.collect()))
    facts = jobs.imported_facts(spark, target)
    assert len(once) == files.count() and facts.count() == sum(r["Rows_Loaded"] for r in log.collect()) > 0
    read = {r["file_id"]: r["count"] for r in jobs.read_survey_workbooks(spark, small_dir).groupBy("file_id").count().collect()}
    for r in log.collect():
        assert r["Rows_Loaded"] + r["Rows_Rejected"] == r["Rows_Read"] == read.get(r["file_id"], 0)
        assert r["Readable"] or r["Sheets"] == r["Rows_Read"] == 0
    assert not all(r["Readable"] for r in log.collect())
    assert sorted(map(tuple, jobs.import_workbooks(spark, files, target).collect())) == once
    assert jobs.imported_facts(spark, target).count() == facts.count()
