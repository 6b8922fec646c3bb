"""Dashboard selections, filter domains, text search and ad-hoc SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointcount.operators.statements import read_only_sql

UNIT, HABITAT = "Admin_Unit_Code", "Habitat_Source"


class NoMatchingRows(ValueError):
    """Raised when a selection leaves no detection rows."""


def _membership(col: str, values: Sequence | None):
    if values is None:
        return F.col(col).isNotNull()
    values = list(values)
    if not values:
        return F.lit(False)
    return F.col(col).isin(*values)


def filter_observations(obs: DataFrame, units: Sequence[str] | None = None,
                        habitats: Sequence[str] | None = None,
                        years: Sequence[int] | None = None, species: Sequence[str] = (),
                        at_risk_only: bool = False) -> DataFrame:
    """AND of the user's selections.

    `None` for units, habitats or years means every non-null value; an empty list
    selects nothing. An empty species list means all species. Rows with a null
    unit, habitat or year never pass.
    """
    cond = _membership(UNIT, units) & _membership(HABITAT, habitats) & _membership("Year", years)
    if species:
        cond = cond & F.col("Common_Name").isin(*list(species))
    if at_risk_only:
        cond = cond & F.col("At_Risk")
    return obs.where(cond)


def register_selection(filtered: DataFrame, view: str = "bird_data",
                       require_rows: bool = True) -> DataFrame:
    """Expose the selected rows to SQL as `view`; stop when the selection is empty."""
    if require_rows and filtered.isEmpty():
        raise NoMatchingRows("No observations match the selected filters.")
    filtered.createOrReplaceTempView(view)
    return filtered


def filter_domains(obs: DataFrame) -> DataFrame:
    """Selectable values of the unit, habitat, year and species filters, in order."""
    domains = [("unit", F.col(UNIT), F.lit(None).cast("bigint")),
               ("habitat", F.col(HABITAT), F.lit(None).cast("bigint")),
               ("year", F.col("Year").cast("string"), F.col("Year").cast("bigint")),
               ("species", F.col("Common_Name"), F.lit(None).cast("bigint"))]
    entries = F.array(*[F.struct(F.lit(d).alias("Domain"), v.alias("Value"), n.alias("_n"))
                        for d, v, n in domains])
    values = (obs.select(F.explode(entries).alias("e")).select("e.*")
              .where(F.col("Value").isNotNull()).distinct())
    w = Window.partitionBy("Domain").orderBy(F.col("_n").asc_nulls_last(), F.col("Value"))
    return values.select("Domain", "Value", F.row_number().over(w).cast("int").alias("Position"))


def search_text(obs: DataFrame, col: str = "Wind", pattern: str = "%leaves in motion%",
                n: int = 3, order: str = "row_id") -> DataFrame:
    """The first n rows (by `order`) whose text matches a case-insensitive LIKE pattern."""
    return (obs.where(F.col(col).ilike(pattern)).select(order, col)
            .orderBy(order).limit(n))


def run_sql(obs: DataFrame, query: str, view: str = "bird_data") -> DataFrame:
    """Run a user's query (Spark SQL dialect) over the selected rows exposed as `view`.

    Statements that would create, change or drop anything are refused.
    """
    obs.createOrReplaceTempView(view)
    return read_only_sql(obs.sparkSession, query)


# Preset queries offered next to the ad-hoc SQL box.
PREVIEW_SQL = "SELECT * FROM bird_data LIMIT 50"
TOP_SPECIES_SQL = (
    "SELECT Common_Name, COUNT(*) AS Observations FROM bird_data "
    "GROUP BY Common_Name ORDER BY Observations DESC, Common_Name LIMIT 10")
# Statements to try out what users may do: queries run, the rest is refused.
SAMPLE_STATEMENTS = [
    PREVIEW_SQL,
    "SELECT Common_Name, COUNT(*) AS obs FROM bird_data GROUP BY Common_Name ORDER BY obs DESC LIMIT 10",
    "SELECT 'DROP VIEW bird_data' AS note",
    "DROP VIEW bird_data",
    "CREATE TABLE mine AS SELECT * FROM bird_data",
    "SELECT Wingspan FROM bird_data",
]
