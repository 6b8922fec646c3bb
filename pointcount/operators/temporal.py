"""Temporal and per-park richness analyses over the clean detection rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointcount import schema
from pointcount.functions.aggregates import distinct_where, exact_mean, richness
from pointcount.functions.labels import order_of
from pointcount.functions.numeric import round_half_even
from pointcount.operators.ranking import with_position

UNIT, HABITAT = "Admin_Unit_Code", "Habitat_Source"


def _peak_flag(counts: DataFrame, key: str, metric: str = "Observations") -> DataFrame:
    w = Window.orderBy(F.col(metric).desc(), F.col(key).asc())
    return counts.withColumn("Is_Peak", F.row_number().over(w) == 1)


def monthly_counts(obs: DataFrame) -> DataFrame:
    """Detections per calendar month, with the peak month flagged (ties to the lowest)."""
    counts = (obs.where(F.col("Month").isNotNull())
              .groupBy("Month", "Month_Name").agg(F.count(F.lit(1)).alias("Observations")))
    return _peak_flag(counts, "Month").select("Month", "Month_Name", "Observations", "Is_Peak")


def hourly_activity(obs: DataFrame) -> DataFrame:
    """Detections per survey start hour, with the peak hour flagged (ties to the lowest)."""
    counts = (obs.where(F.col("Start_Hour").isNotNull())
              .groupBy("Start_Hour").agg(F.count(F.lit(1)).alias("Observations")))
    return _peak_flag(counts, "Start_Hour").select("Start_Hour", "Observations", "Is_Peak")


def year_month_pivot(obs: DataFrame, months=schema.MONTH_ABBREVIATIONS) -> DataFrame:
    """Year x month grid of detection counts, always twelve month columns, zero-filled."""
    grid = (obs.where(F.col("Year").isNotNull() & F.col("Month").isNotNull())
            .groupBy("Year").pivot("Month", list(range(1, 13)))
            .agg(F.count(F.lit(1))))
    cols = [F.coalesce(F.col(str(i + 1)), F.lit(0)).cast("bigint").alias(name)
            for i, name in enumerate(months)]
    return grid.select("Year", *cols)


def season_by_habitat(obs: DataFrame) -> DataFrame:
    """Detections per season and habitat, with the Spring-to-Winter position."""
    return (obs.where(F.col("Season").isNotNull() & F.col(HABITAT).isNotNull())
            .groupBy("Season", HABITAT).agg(F.count(F.lit(1)).alias("Observations"))
            .withColumn("Season_Order", order_of("Season", schema.SEASON_ORDER)))


def yearly_trend(obs: DataFrame) -> DataFrame:
    """Named detections and species richness per year and habitat."""
    return (obs.where(F.col("Year").isNotNull() & F.col(HABITAT).isNotNull())
            .groupBy("Year", HABITAT)
            .agg(F.count("Common_Name").alias("Named_Observations"),
                 richness().alias("Species")))


def unit_richness(obs: DataFrame) -> DataFrame:
    """Species richness per park unit and habitat, richest first."""
    agg = (obs.where(F.col(UNIT).isNotNull() & F.col(HABITAT).isNotNull())
           .groupBy(UNIT, HABITAT).agg(richness().alias("Species")))
    return with_position(agg, [F.col("Species").desc(), F.col(UNIT), F.col(HABITAT)])


def unit_summary(obs: DataFrame) -> DataFrame:
    """Per park unit and habitat: named detections, richness, at-risk species, mean weather."""
    return (obs.where(F.col(UNIT).isNotNull() & F.col(HABITAT).isNotNull())
            .groupBy(UNIT, HABITAT)
            .agg(F.count("Common_Name").alias("Named_Observations"),
                 richness().alias("Species"),
                 distinct_where(F.col("At_Risk"), "Common_Name").alias("AtRisk_Species"),
                 round_half_even(exact_mean("Temperature"), 1).alias("Avg_Temperature"),
                 round_half_even(exact_mean("Humidity"), 1).alias("Avg_Humidity")))


def richness_rollup(obs: DataFrame) -> DataFrame:
    """Habitat -> unit hierarchy where a parent is the sum of its units' richness."""
    leaves = unit_richness(obs).drop("Position")
    rolled = (leaves.rollup(HABITAT, UNIT)
              .agg(F.sum("Species").cast("bigint").alias("Species"),
                   F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, F.lit("unit"))
             .when(F.col("_g") == 1, F.lit("habitat")).otherwise(F.lit("all")))
    return rolled.select(level.alias("Level"), HABITAT, UNIT, "Species")
