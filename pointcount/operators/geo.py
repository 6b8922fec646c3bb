"""Park-level map analyses: scorecards, hotspots, species ranges, footprints.

Detections are aggregated per park before any join, so the park table (a small
seed) only ever meets aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointcount.functions.aggregates import count_where, exact_mean, richness
from pointcount.functions.numeric import percent, ratio
from pointcount.operators.joins import join_small

UNIT, HABITAT = "Admin_Unit_Code", "Habitat_Source"


def attach_geo(df: DataFrame, parks: DataFrame) -> DataFrame:
    """Add lat, lon, park name (map name, else official name) and state (empty when null).

    Rows whose unit has no park row, and so no coordinates, are dropped.
    """
    geo = parks.select(UNIT, "lat", "lon",
                       F.coalesce("Park_Name", "Admin_Unit_Name").alias("Park_Name"),
                       F.coalesce("State", F.lit("")).alias("State"))
    return join_small(df, geo, on=UNIT, how="inner").where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull())


def park_scorecard(obs: DataFrame, parks: DataFrame) -> DataFrame:
    """Per park: named detections, richness, at-risk detections and share, mean weather,
    modal species and location. Units without a park row are dropped."""
    named = F.col("Common_Name").isNotNull()
    per_unit = (obs.where(F.col(UNIT).isNotNull()).groupBy(UNIT)
                .agg(F.count("Common_Name").alias("Named_Observations"),
                     richness().alias("Species"),
                     count_where(F.col("At_Risk") & named).alias("AtRisk_Observations"),
                     exact_mean("Temperature").alias("Avg_Temperature"),
                     exact_mean("Humidity").alias("Avg_Humidity"),
                     F.mode("Common_Name", True).alias("Top_Species")))
    geo = parks.select(UNIT, F.coalesce("Park_Name", UNIT).alias("Park_Name"),
                       "State", "lat", "lon")
    card = join_small(per_unit, geo, on=UNIT, how="inner")
    return card.select(UNIT, "Named_Observations", "Species", "AtRisk_Observations",
                       percent("AtRisk_Observations", "Named_Observations").alias("AtRisk_Pct"),
                       "Avg_Temperature", "Avg_Humidity", "Top_Species", "Park_Name", "State",
                       "lat", "lon")


def conservation_hotspots(scorecard: DataFrame, q: float = 0.6) -> DataFrame:
    """Parks whose at-risk count is at or above the interpolated q quantile across parks."""
    threshold = F.percentile(F.col("AtRisk_Observations"), F.lit(q)).over(Window.partitionBy())
    return (scorecard.withColumn("Threshold", threshold)
            .where(F.col("AtRisk_Observations") >= F.col("Threshold"))
            .select(UNIT, "AtRisk_Observations", "Threshold", "lat", "lon"))


def most_seen_species(obs: DataFrame) -> DataFrame:
    """One-row frame with the most frequent non-null Common_Name (ties to the lowest)."""
    return (obs.where(F.col("Common_Name").isNotNull())
            .agg(F.mode("Common_Name", True).alias("Common_Name")))


def species_range(obs: DataFrame, parks: DataFrame, species: str | None = None,
                  habitat: str | None = None) -> DataFrame:
    """Where one species was recorded, per surveyed park (parks present in the rows).

    Without `species`, the most seen species is used; it is found by an aggregate
    and applied through a semi join, so the plan stays distributed.
    """
    rows = obs.where(F.col("Common_Name").isNotNull())
    if species is None:
        rows = rows.join(F.broadcast(most_seen_species(obs)), on="Common_Name", how="left_semi")
    else:
        rows = rows.where(F.col("Common_Name") == F.lit(species))
    if habitat is not None:
        rows = rows.where(F.col(HABITAT) == F.lit(habitat))
    found = (rows.where(F.col(UNIT).isNotNull()).groupBy(UNIT)
             .agg(F.count(F.lit(1)).alias("_n"),
                  F.array_join(F.array_sort(F.collect_set(HABITAT)), " + ").alias("_h")))
    units = obs.where(F.col(UNIT).isNotNull()).select(UNIT).distinct()
    surveyed = join_small(parks.select(UNIT, "lat", "lon"), units, on=UNIT, how="left_semi")
    out = join_small(surveyed, found, on=UNIT, how="left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return out.select(UNIT, n.alias("Named_Observations"),
                      F.when(F.col("_h") != "", F.col("_h")).alias("Habitats"),
                      (n > 0).alias("Recorded"), "lat", "lon")


def habitat_footprint(obs: DataFrame, parks: DataFrame, offset: float = 0.018) -> DataFrame:
    """Per park and habitat: named detections, richness, at-risk rows, offset map position."""
    named = F.col("Common_Name").isNotNull()
    agg = (obs.where(F.col(UNIT).isNotNull() & F.col(HABITAT).isNotNull())
           .groupBy(UNIT, HABITAT)
           .agg(F.count("Common_Name").alias("Named_Observations"),
                richness().alias("Species"),
                count_where(F.col("At_Risk") & named).alias("AtRisk_Observations")))
    placed = join_small(agg, parks.select(UNIT, "lat", "lon"), on=UNIT, how="inner")
    shift = F.when(F.col(HABITAT) == "Forest", F.lit(offset)).otherwise(F.lit(-offset))
    return placed.select(UNIT, HABITAT, "Named_Observations", "Species", "AtRisk_Observations",
                         (F.col("lat") + shift).alias("Plot_lat"), F.col("lon").alias("Plot_lon"))


def geo_centroid(obs: DataFrame, parks: DataFrame) -> DataFrame:
    """Unweighted mean latitude and longitude of the parks present in the rows."""
    units = obs.where(F.col(UNIT).isNotNull()).select(UNIT).distinct()
    present = join_small(parks.select(UNIT, "lat", "lon"), units, on=UNIT, how="left_semi")
    return present.agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))


def scale_to_max(df: DataFrame, col: str = "Named_Observations", span: float = 55.0,
                 base: float = 14.0, out: str = "Size") -> DataFrame:
    """Marker size col / max(col) * span + base over (aggregated) rows; null when max is 0."""
    top = F.max(col).over(Window.partitionBy())
    return df.withColumn(out, ratio(F.col(col), top) * F.lit(span) + F.lit(base))
