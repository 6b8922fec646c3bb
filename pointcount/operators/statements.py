"""Runs SQL that users type: it may read whatever it likes, but change nothing."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pointcount.session import compile_wide_rows

# Commands that only report something, by the start of their names in a parsed statement.
REPORTS = ("Show", "Describe", "Explain", "List")
# Parts of a query that write, run other programs or run text as a statement.
CHANGES = {"InsertIntoStatement", "ScriptTransformation", "UnresolvedExecuteImmediate", "Call"}
# Functions that call any Java method.
JAVA_CALLS = {"reflect", "java_method", "try_reflect"}


class RefusedStatement(ValueError):
    """Raised for a statement that would create, change or drop something."""


def _parts(node) -> Iterator:
    """A parsed statement with all queries inside it and their expressions."""
    yield node
    inside = [node.children()]
    if hasattr(node, "getClass") and "plans" in node.getClass().getName():
        inside += [node.innerChildren(), node.expressions(), node.subqueries()]
    for group in inside:
        for i in range(group.size()):
            part = group.apply(i)
            if "catalyst" in part.getClass().getName():
                yield from _parts(part)


def changes_something(spark: SparkSession, statement: str) -> bool:
    """Whether a statement is more than a query or a report, judged by Spark's own parser.

    Words inside texts or names don't matter. A statement that can't be parsed raises the parser's error.
    """
    jvm = spark.sparkContext._jvm
    command = jvm.java.lang.Class.forName("org.apache.spark.sql.catalyst.plans.logical.Command")
    plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
    if command.isInstance(plan):
        return not plan.getClass().getSimpleName().startswith(REPORTS)
    for part in _parts(plan):
        name = part.getClass().getSimpleName()
        if name in CHANGES or command.isInstance(part):
            return True
        if name == "UnresolvedFunction" and part.nameParts().last().lower() in JAVA_CALLS:
            return True
    return False


def read_only_sql(spark: SparkSession, statement: str) -> DataFrame:
    """The result of a query or report; anything else is refused before it runs."""
    if changes_something(spark, statement):
        raise RefusedStatement(f"only queries may run here: {statement[:80]}")
    return spark.sql(statement)


def run_statements(obs: DataFrame, statements: Sequence[str], view: str = "bird_data") -> list[tuple]:
    """Run statements in order over the rows of `obs`, exposed as `view`.

    Gives (Statement, Outcome, Rows, Columns) for each: 'refused', 'error' or 'result' with its size. They
    run in a session of their own, so none sees or touches the caller's views and settings. Only the
    columns that a statement reads are worked out, and for a preview only its first rows.
    """
    spark = obs.sparkSession
    shared = f"user_rows_{uuid.uuid4().hex}"
    obs.createGlobalTempView(shared)
    reader, outcomes = spark.newSession(), []
    compile_wide_rows(reader)
    reader.table(f"global_temp.{shared}").createOrReplaceTempView(view)
    for number, statement in enumerate(statements, 1):
        try:
            result = read_only_sql(reader, statement)
            # Counting alone would skip columns, and with them their errors.
            counted = Observation()
            result.observe(counted, F.count("*").alias("rows")).write.format("noop").mode("overwrite").save()
            outcomes.append((number, "result", counted.get["rows"], len(result.columns)))
        except RefusedStatement:
            outcomes.append((number, "refused", None, None))
        except PySparkException:
            outcomes.append((number, "error", None, None))
    reader.catalog.dropTempView(view)
    spark.catalog.dropGlobalTempView(shared)
    return outcomes
