"""Species and plot rankings over the clean detection rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcount import schema
from pointcount.functions.aggregates import richness
from pointcount.operators.joins import join_small
from pointcount.operators.ranking import top_k
from pointcount.sources.tables import HABITAT_TABLES

UNIT, HABITAT = "Admin_Unit_Code", "Habitat_Source"


def _counts(obs: DataFrame, key: str) -> DataFrame:
    return (obs.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("Observations")))


def top_species(obs: DataFrame, k: int = 20) -> DataFrame:
    """The k most seen common names (as stored), ties to the lowest name."""
    return top_k(_counts(obs, "Common_Name"), "Observations", ["Common_Name"], k).select(
        "Rank", "Common_Name", "Observations")


def top_at_risk_codes(obs: DataFrame, k: int = 10) -> DataFrame:
    """The k species codes most often recorded among at-risk detections."""
    return top_k(_counts(obs.where(F.col("At_Risk")), "AOU_Code"), "Observations",
                 ["AOU_Code"], k).select("Rank", "AOU_Code", "Observations")


def top_plots(obs: DataFrame, k: int = 15, by: Sequence[str] = ("Plot_Name",)) -> DataFrame:
    """The k plots with the most species, ties to the lowest plot."""
    cond = F.lit(True)
    for c in by:
        cond = cond & F.col(c).isNotNull()
    agg = obs.where(cond).groupBy(*by).agg(richness().alias("Species"))
    return top_k(agg, "Species", list(by), k).select("Rank", *by, "Species")


def top_species_flagged(obs: DataFrame, k: int = 25) -> DataFrame:
    """The k most seen species, each marked if any of its rows is at risk."""
    agg = (obs.where(F.col("Common_Name").isNotNull()).groupBy("Common_Name")
           .agg(F.count(F.lit(1)).alias("Observations"),
                F.bool_or(F.col("At_Risk")).alias("Any_AtRisk")))
    return top_k(agg, "Observations", ["Common_Name"], k).select(
        "Rank", "Common_Name", "Observations", "Any_AtRisk")


def habitat_preference(obs: DataFrame, k: int = 12) -> DataFrame:
    """Detections per habitat for the k most seen species, zero-filled.

    The top species are a top-k over per-species counts; the species x habitat
    counts are pivoted on the survey's habitats and
    unpivoted back, which fills the zeros without pairing rows.
    """
    named = obs.where(F.col("Common_Name").isNotNull())
    top = top_k(_counts(named, "Common_Name"), "Observations", ["Common_Name"], k,
                rank_col="Species_Rank").select("Common_Name", "Species_Rank")
    labels = sorted(HABITAT_TABLES.values())
    counts = (join_small(named.where(F.col(HABITAT).isNotNull()), top.select("Common_Name"),
                         on="Common_Name", how="left_semi")
              .groupBy("Common_Name").pivot(HABITAT, labels).agg(F.count(F.lit(1))))
    wide = join_small(top, counts, on="Common_Name", how="left")
    filled = wide.select("Common_Name", "Species_Rank",
                         *[F.coalesce(F.col(f"`{h}`"), F.lit(0)).cast("bigint").alias(h)
                           for h in labels])
    long = filled.unpivot(["Common_Name", "Species_Rank"], labels, HABITAT, "Observations")
    return long.select("Common_Name", HABITAT, "Observations", "Species_Rank")


def sex_distribution(obs: DataFrame, k: int = 10, labels=schema.SEX_LABELS,
                     rank_all: bool = False) -> DataFrame:
    """Detections by sex for the k most seen species among sexed records.

    With `rank_all`, the k species are those most seen in all records; one without any
    sexed record then has no row.
    """
    kept = obs.where(F.col("Sex").isin(*labels) & F.col("Common_Name").isNotNull())
    top = top_k(_counts(obs if rank_all else kept, "Common_Name"), "Observations", ["Common_Name"], k,
                rank_col=None).select("Common_Name")
    return (join_small(kept, top, on="Common_Name", how="left_semi")
            .groupBy("Common_Name", "Sex").agg(F.count(F.lit(1)).alias("Observations")))
