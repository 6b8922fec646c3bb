"""Named queries over the star schema built from the landed survey tables.

Each function derives the dimensions and fact rows it needs from the clean rows and
returns one view or analysis. Only the queries that show observation ids write the clean
rows first and number them; all others read just the columns they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcount import schema
from pointcount.operators import star as V
from pointcount.operators import warehouse as W
from pointcount.plans.inputs import clean_rows, detections, parks


def star_tables(spark: SparkSession, data_dir: str, weather: bool = False) -> W.Star:
    """Staging, dimensions and fact as lazy DataFrames; temperature and humidity on request."""
    rows = clean_rows if weather else detections
    return W.read_star(rows(spark, data_dir), parks(spark, data_dir))


def build_dim_admin_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Park-unit dimension from the park seed."""
    return W.build_dim_admin_unit(parks(spark, data_dir))


def build_dim_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species dimension from the staged clean rows."""
    return star_tables(spark, data_dir).dim_species


def build_dim_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plot dimension from the staged clean rows."""
    return star_tables(spark, data_dir).dim_plot


def build_dim_observer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observer dimension: distinct trimmed names with ids 1..n."""
    return star_tables(spark, data_dir).dim_observer


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of staging, the four loaded dimensions and the fact table."""
    return W.table_row_counts(star_tables(spark, data_dir))


def orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows lacking a species, plot or date dimension row."""
    s = star_tables(spark, data_dir)
    return W.orphan_counts(s.fact, s.dim_species, s.dim_plot, s.dim_date)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the declared keys, uniqueness, not-null and length rules.

    Columns that no rule looks at stay null, so they are neither parsed nor written.
    """
    checked = {*DETAIL_COLUMNS, *W.STRING_BOUNDS, "At_Risk"}
    rows = detections(spark, data_dir).select("row_id", *[
        F.col(c) if c in checked else F.lit(None).cast(schema.clean_type(c)).alias(c) for c in schema.CLEAN_COLUMNS])
    return W.constraint_violations(W.build_star(rows, parks(spark, data_dir)).tables())


def vw_diversity_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diversity view per unit, habitat and year."""
    return V.vw_diversity_by_unit(star_tables(spark, data_dir, weather=True).fact)


def vw_temporal_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temporal heat-map view per year, month, season, unit and habitat."""
    s = star_tables(spark, data_dir)
    return V.vw_temporal_heatmap(s.fact, s.dim_date)


def vw_top_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species view per unit and habitat with survey days."""
    s = star_tables(spark, data_dir)
    return V.vw_top_species(s.fact, s.dim_species)


def vw_environmental_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Environment view per unit, habitat, sky, wind, disturbance and whole degree."""
    return V.vw_environmental_impact(star_tables(spark, data_dir, weather=True).fact)


def top_diverse_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten unit-habitat-years with most species codes."""
    return V.top_diverse_units(vw_diversity_by_unit(spark, data_dir))


def richness_by_location_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct species per plot location type."""
    s = star_tables(spark, data_dir)
    return V.richness_by_location_type(s.fact, s.dim_species, s.dim_plot)


def sex_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Male and female counts per species and their ratio."""
    s = star_tables(spark, data_dir)
    return V.sex_ratio(s.fact, s.dim_species)


def distance_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections per distance band and season."""
    return V.distance_by_season(star_tables(spark, data_dir).fact)


def richness_by_habitat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct species per habitat."""
    s = star_tables(spark, data_dir)
    return V.richness_by_habitat(s.fact, s.dim_species)


def flyover_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of fact detections that were flyovers."""
    return V.flyover_pct(star_tables(spark, data_dir).fact)


def monthly_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections and distinct species per calendar year and month."""
    s = star_tables(spark, data_dir)
    return V.monthly_sightings(s.fact, s.dim_date, s.dim_species)


def yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of monthly sightings."""
    s = star_tables(spark, data_dir)
    return V.yoy_change(s.fact, s.dim_date)


def plot_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily detections per plot with their running total."""
    s = star_tables(spark, data_dir)
    return V.plot_running_total(s.fact, s.dim_plot, s.dim_date)


def top_method_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent detection method per location type, ties kept."""
    s = star_tables(spark, data_dir)
    return V.top_method_by_location(s.fact, s.dim_plot)


def method_dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection methods dense-ranked within each location type."""
    s = star_tables(spark, data_dir)
    return V.method_dense_rank(s.fact, s.dim_plot)


def observers_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observers with more detections than the mean observer."""
    s = star_tables(spark, data_dir)
    return V.observers_above_average(s.fact, s.dim_observer)


def richness_by_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct species per visit and the previous visit's value."""
    s = star_tables(spark, data_dir)
    return V.richness_by_visit(s.fact, s.dim_species)


def watchlist_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings per watchlisted species, ranked with gaps."""
    s = star_tables(spark, data_dir)
    return V.watchlist_rank(s.fact, s.dim_species)


def flyover_share_by_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flyover percentage per species."""
    s = star_tables(spark, data_dir)
    return V.flyover_share_by_species(s.fact, s.dim_species)


# Clean columns that the detail rows and their dimensions come from.
DETAIL_COLUMNS = ["Admin_Unit_Code", "Sub_Unit_Code", "Site_Name", "Plot_Name", "Location_Type", "Year", "Date", "Observer",
                  "Common_Name", "Scientific_Name", "AcceptedTSN", "TaxonCode", "AOU_Code", "PIF_Watchlist_Status",
                  "Regional_Stewardship_Status", "Habitat_Source"]


def star_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows enriched with all four dimensions; only the columns they need are written and numbered."""
    rows = W.written_copy(detections(spark, data_dir).select("row_id", *DETAIL_COLUMNS), "detail-rows")
    stg = W.stage_clean(rows, DETAIL_COLUMNS)
    observers = W.build_dim_observer(stg)
    return V.star_detail(W.fact_keys(stg, observers), W.build_dim_date(spark), W.build_dim_species(stg), W.build_dim_plot(stg), observers)
