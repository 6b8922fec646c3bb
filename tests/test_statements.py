"""Statements typed by users: queries run, everything that changes something is refused."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pointcount.operators.statements import RefusedStatement, changes_something, read_only_sql, run_statements

QUERIES = [
    "SELECT * FROM bird_data", "WITH x AS (SELECT 1 AS a) SELECT a FROM x", "TABLE bird_data", "VALUES (1)", "SELECT 'DROP VIEW x' AS note",
    "SELECT 1 AS `INSERT INTO t`", "SHOW TABLES", "DESCRIBE bird_data", "EXPLAIN SELECT 1", "SELECT (SELECT max(id) FROM bird_data)",
]
CHANGES = [
    "DROP VIEW bird_data", "CREATE TABLE mine AS SELECT 1", "INSERT INTO t SELECT 1", "SET spark.sql.shuffle.partitions = 1", "USE default",
    "FROM bird_data INSERT INTO a SELECT 1 INSERT INTO b SELECT 2", "EXECUTE IMMEDIATE 'DROP VIEW bird_data'", "CACHE TABLE bird_data",
    "BEGIN DROP VIEW bird_data; END", "CREATE TEMPORARY FUNCTION f AS 'x'", "SELECT reflect('java.lang.System', 'gc')",
    "SELECT * FROM (SELECT TRANSFORM(id) USING 'cat' AS (a) FROM bird_data)", "SELECT (SELECT max(java_method('java.lang.System', 'gc')))",
    "WITH x AS (SELECT TRANSFORM(id) USING 'cat' AS (a) FROM bird_data) SELECT * FROM x",
]


def test_only_queries_and_reports_run(spark):
    assert [q for q in QUERIES if changes_something(spark, q)] == []
    assert [q for q in CHANGES if not changes_something(spark, q)] == []
    with pytest.raises(RefusedStatement):
        read_only_sql(spark, "DROP TABLE survey.fact_observations")


def test_a_bad_statement_does_not_stop_the_next(spark):
    spark.range(2).createOrReplaceTempView("bird_data")
    rows = spark.range(7).withColumnRenamed("id", "n")
    got = run_statements(rows, ["SELECT n FROM bird_data", "DROP VIEW bird_data", "SELEC 1", "SELECT nothing FROM bird_data",
                                "SELECT raise_error('x') FROM bird_data", "SELECT n, 1 FROM bird_data WHERE n > 4"])
    assert got == [(1, "result", 7, 1), (2, "refused", None, None), (3, "error", None, None), (4, "error", None, None),
                   (5, "error", None, None), (6, "result", 2, 2)]
    # The caller's own view of that name is as before.
    assert spark.table("bird_data").columns == ["id"]
    assert run_statements(rows.limit(0), []) == []


def test_only_columns_in_use_are_worked_out(spark):
    rows = spark.range(3).select("id", F.raise_error(F.lit("not needed")).cast("string").alias("costly"))
    assert run_statements(rows, ["SELECT id FROM bird_data", "SELECT * FROM bird_data"]) == [(1, "result", 3, 1), (2, "error", None, None)]
    assert spark.sql("SHOW VIEWS IN global_temp LIKE 'user_rows*'").count() == 0
