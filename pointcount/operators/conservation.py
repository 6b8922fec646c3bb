"""Conservation analyses: watchlisted and at-risk species over the clean rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointcount.functions.text import strip
from pointcount.functions.aggregates import count_where, distinct_where
from pointcount.functions.numeric import percent, ratio
from pointcount.operators.ranking import with_position

UNIT, HABITAT = "Admin_Unit_Code", "Habitat_Source"


def watchlist_share(obs: DataFrame) -> DataFrame:
    """Detections and percentage of watchlisted versus not watchlisted species."""
    status = F.when(F.col("PIF_Watchlist_Status"), F.lit("Watchlisted")).otherwise(
        F.lit("Not Watchlisted"))
    counts = (obs.where(F.col("PIF_Watchlist_Status").isNotNull())
              .groupBy(status.alias("Status")).agg(F.count(F.lit(1)).alias("Rows")))
    return counts.withColumn("Percent", percent(F.col("Rows"), F.sum("Rows").over(Window.partitionBy())))


def _distinct_at_risk_by(obs: DataFrame, key: str) -> DataFrame:
    agg = (obs.where(F.col("At_Risk") & F.col(key).isNotNull()).groupBy(key)
           .agg(F.count_distinct("Common_Name").alias("AtRisk_Species")))
    return with_position(agg, [F.col("AtRisk_Species").desc(), F.col(key)])


def at_risk_species_by_unit(obs: DataFrame) -> DataFrame:
    """Distinct at-risk species per park unit, most first; units with none are absent."""
    return _distinct_at_risk_by(obs, UNIT)


def at_risk_species_by_observer(obs: DataFrame) -> DataFrame:
    """Distinct at-risk species recorded by each observer (as stored), most first."""
    return _distinct_at_risk_by(obs, "Observer")


def at_risk_vs_safe(obs: DataFrame, by: Sequence[str] = (UNIT, HABITAT)) -> DataFrame:
    """At-risk rows, safe rows and distinct at-risk species per group."""
    cond = F.lit(True)
    for k in by:
        cond = cond & F.col(k).isNotNull()
    return (obs.where(cond).groupBy(*by)
            .agg(count_where(F.col("At_Risk")).alias("AtRisk_Rows"),
                 count_where(~F.col("At_Risk")).alias("Safe_Rows"),
                 distinct_where(F.col("At_Risk"), "Common_Name").alias("AtRisk_Species")))


def at_risk_long(obs: DataFrame, by: Sequence[str] = (UNIT, HABITAT)) -> DataFrame:
    """The at-risk and safe row counts per group as (Status, Observations) rows."""
    wide = at_risk_vs_safe(obs, by).withColumnsRenamed({"AtRisk_Rows": "At Risk",
                                                        "Safe_Rows": "Safe"})
    return wide.unpivot(list(by), ["At Risk", "Safe"], "Status", "Observations")


def at_risk_registry(obs: DataFrame) -> DataFrame:
    """At-risk species per habitat: detections, parks, and the lists that flag them."""
    keys = ["Common_Name", "Scientific_Name", HABITAT]
    cond = F.col("At_Risk")
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (obs.where(cond).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("Named_Observations"),
                 F.count_distinct(UNIT).alias("Units"),
                 F.bool_or(F.col("PIF_Watchlist_Status").eqNullSafe(True)).alias("Any_Watchlist"),
                 F.bool_or(F.col("Regional_Stewardship_Status").eqNullSafe(True))
                 .alias("Any_Regional")))


def conservation_status_counts(obs: DataFrame) -> DataFrame:
    """Species per conservation class; inconsistent flags count once per combination."""
    w = F.coalesce(F.col("PIF_Watchlist_Status"), F.lit(False))
    r = F.coalesce(F.col("Regional_Stewardship_Status"), F.lit(False))
    triples = (obs.where(F.col("Common_Name").isNotNull())
               .select("Common_Name", w.alias("w"), r.alias("r")).distinct())
    status = (F.when(F.col("w") & F.col("r"), F.lit("Both Watchlists"))
              .when(F.col("r"), F.lit("Regional Priority"))
              .when(F.col("w"), F.lit("PIF Watchlist"))
              .otherwise(F.lit("Not At-Risk")))
    return triples.groupBy(status.alias("Status")).agg(F.count(F.lit(1)).alias("Species"))


def observer_species_bias(obs: DataFrame) -> DataFrame:
    """Observer-by-species detection shares against the overall species share.

    Detections are first reduced to one count per (observer, species); observer,
    species and grand totals are windows over those aggregated rows.
    """
    observer = strip("Observer")
    pairs = (obs.where(F.col("Observer").isNotNull() & F.col("Common_Name").isNotNull())
             .groupBy(observer.alias("Observer"), "Common_Name")
             .agg(F.count(F.lit(1)).alias("Observations")))
    per_observer = F.sum("Observations").over(Window.partitionBy("Observer"))
    per_species = F.sum("Observations").over(Window.partitionBy("Common_Name"))
    total = F.sum("Observations").over(Window.partitionBy())
    out = pairs.withColumns({"Observer_Share": ratio(F.col("Observations"), per_observer),
                             "Overall_Share": ratio(per_species, total)})
    return out.withColumn("Lift", ratio("Observer_Share", "Overall_Share"))
