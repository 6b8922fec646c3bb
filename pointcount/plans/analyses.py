"""Named analyses over the clean detection rows.

Every function takes `(spark, data_dir)`, derives the clean rows from the landed
survey tables of that folder and returns the analysis as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcount.operators import communities as CO
from pointcount.operators import conservation as R
from pointcount.operators import environment as E
from pointcount.operators import filters as FL
from pointcount.operators import geo as G
from pointcount.operators import prediction
from pointcount.operators import profile as P
from pointcount.operators import species as S
from pointcount.operators import surveys as SV
from pointcount.operators import temporal as A
from pointcount.operators.clean import coerce_numeric
from pointcount.operators.ranking import with_position
from pointcount.operators.statements import run_statements
from pointcount.operators.variants import label_variants
from pointcount.plans.inputs import aligned_rows, clean_rows, detections, parks
from pointcount.sources.tables import read_detections, read_sheets

UNIT, HABITAT = "Admin_Unit_Code", "Habitat_Source"


# ------------------------------------------------------------------ profiling
def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the clean detections."""
    return P.kpi_summary(detections(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count per clean column, only columns with nulls, most first."""
    return P.null_profile(clean_rows(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each habitat, detection method, interval and distance band."""
    return P.value_counts(detections(spark, data_dir))


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column catalogue of the clean table."""
    return P.describe_table(clean_rows(spark, data_dir).drop("row_id"))


def empty_sheet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheets listed as delivered that hold no detection rows, per workbook and park."""
    return P.empty_sheets(read_sheets(spark, data_dir), read_detections(spark, data_dir))


def preprocessing_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row quality report at the end of cleaning."""
    return P.quality_report(detections(spark, data_dir))


def eda_key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row key findings of the exploratory analysis."""
    return P.key_findings(clean_rows(spark, data_dir))


# ------------------------------------------------------------------ temporal
def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections per calendar month, peak month flagged."""
    return A.monthly_counts(detections(spark, data_dir))


def year_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year x month grid of detection counts."""
    return A.year_month_pivot(detections(spark, data_dir))


def season_by_habitat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections per season and habitat."""
    return A.season_by_habitat(detections(spark, data_dir))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections per start hour, peak hour flagged."""
    return A.hourly_activity(detections(spark, data_dir))


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named detections and richness per year and habitat."""
    return A.yearly_trend(detections(spark, data_dir))


def unit_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Richness per park unit and habitat, richest first."""
    return A.unit_richness(detections(spark, data_dir))


def unit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per park unit and habitat: named detections, richness, at-risk species, weather."""
    return A.unit_summary(clean_rows(spark, data_dir))


def richness_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Habitat -> unit richness hierarchy, parents summing their units."""
    return A.richness_rollup(detections(spark, data_dir))


def shannon_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shannon index per park unit and habitat, most diverse first."""
    return E.shannon_diversity(detections(spark, data_dir))


def park_diversity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which park and habitat is most diverse: unit summary with the Shannon index."""
    obs = clean_rows(spark, data_dir)
    summary = A.unit_summary(obs)
    shannon = E.shannon_diversity(obs).select(UNIT, HABITAT, "Shannon_H")
    joined = summary.join(shannon, on=[UNIT, HABITAT], how="left")
    order = [F.col("Shannon_H").desc_nulls_last(), F.col("Species").desc(), F.col(UNIT), F.col(HABITAT)]
    return with_position(joined, order).select(
        UNIT, HABITAT, "Named_Observations", "Species", "AtRisk_Species", "Avg_Temperature",
        "Avg_Humidity", "Shannon_H", "Position")


# ------------------------------------------------------------------ surveys
def observer_effort_by_park(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surveys and detections per observer, park and season."""
    return SV.observer_effort(detections(spark, data_dir))


def species_population_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly change of each species' detections per survey in each habitat."""
    return SV.population_trends(detections(spark, data_dir))


def survey_conditions_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections and species per survey at each level of wind and disturbance."""
    return SV.conditions_effect(detections(spark, data_dir))


def species_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything counted about each species, in one row."""
    return SV.species_scorecard(detections(spark, data_dir))


def detection_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that a count notices a bird, per species, and the number of birds that implies."""
    return SV.detection_probability(detections(spark, data_dir))


def predict_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each detection of the latest year is of a conservation-priority species."""
    return prediction.predict_at_risk(clean_rows(spark, data_dir))


def resolve_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of parks, observers, species and plots, each with the one to use instead."""
    return label_variants(aligned_rows(spark, data_dir))


# ------------------------------------------------------------------ environment
def describe_temperature_by_habitat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of cleaned temperature per habitat."""
    return E.describe_by_group(clean_rows(spark, data_dir))


def temperature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin temperature histogram per habitat over its own range."""
    return E.histogram(clean_rows(spark, data_dir))


def pearson_temperature_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of temperature and humidity with p-value and significance."""
    return E.pearson_test(clean_rows(spark, data_dir))


def hexbin_temperature_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature-humidity pair counts per hexagonal cell."""
    return E.hexbin(clean_rows(spark, data_dir))


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature x humidity counts per habitat on a shared 25 x 25 grid."""
    return E.density_grid(clean_rows(spark, data_dir))


def sky_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named detections and richness per sky class."""
    return E.sky_impact(detections(spark, data_dir))


def wind_by_habitat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections per wind class and habitat."""
    return E.wind_by_habitat(detections(spark, data_dir))


def disturbance_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named detections and richness per disturbance level."""
    return E.disturbance_impact(detections(spark, data_dir))


def unit_temperature_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per park unit: mean temperature, richness, named detections."""
    return E.unit_temperature_richness(clean_rows(spark, data_dir))


def flyover_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flyover percentage per park unit and habitat."""
    return E.flyover_rate(detections(spark, data_dir))


def weather_count_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation matrix of temperature, humidity and detections per survey."""
    return E.weather_count_correlation(clean_rows(spark, data_dir))


def distance_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean detection distance rank per wind class and 5-degree temperature band."""
    return E.distance_by_weather(clean_rows(spark, data_dir))


def near_far_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near (within 50 m) versus farther detections per species."""
    return E.near_far_species(detections(spark, data_dir))


def approx_richness_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based richness estimate per park unit and habitat."""
    return E.approx_richness(detections(spark, data_dir))


def approx_temperature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate temperature quartiles and fences per habitat."""
    values = coerce_numeric(aligned_rows(spark, data_dir), ["Temperature"])
    return E.approx_quartiles(values)


# ------------------------------------------------------------------ conservation
def watchlist_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlisted versus not watchlisted detections."""
    return R.watchlist_share(detections(spark, data_dir))


def at_risk_species_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct at-risk species per park unit."""
    return R.at_risk_species_by_unit(detections(spark, data_dir))


def at_risk_vs_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """At-risk and safe rows and at-risk species per park unit and habitat."""
    return R.at_risk_vs_safe(detections(spark, data_dir))


def at_risk_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """At-risk and safe row counts as status rows."""
    return R.at_risk_long(detections(spark, data_dir))


def at_risk_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry of at-risk species per habitat."""
    return R.at_risk_registry(detections(spark, data_dir))


def conservation_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species per conservation status class."""
    return R.conservation_status_counts(detections(spark, data_dir))


def at_risk_species_by_observer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct at-risk species per observer."""
    return R.at_risk_species_by_observer(detections(spark, data_dir))


def observer_species_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observer-by-species shares against overall shares."""
    return R.observer_species_bias(detections(spark, data_dir))


# ------------------------------------------------------------------ geography
def park_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-park scorecard with map location."""
    return G.park_scorecard(clean_rows(spark, data_dir), parks(spark, data_dir))


def conservation_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parks at or above the 0.6 quantile of at-risk detections."""
    return G.conservation_hotspots(park_scorecard(spark, data_dir))


def species_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the most seen species was recorded, per surveyed park."""
    return G.species_range(detections(spark, data_dir), parks(spark, data_dir))


def habitat_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per park and habitat figures with habitat-offset map positions."""
    return G.habitat_footprint(detections(spark, data_dir), parks(spark, data_dir))


def geo_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean position of the parks present in the detections."""
    return G.geo_centroid(detections(spark, data_dir), parks(spark, data_dir))


def scale_to_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Park marker sizes scaled against the park with most named detections."""
    card = park_scorecard(spark, data_dir).select(UNIT, "Named_Observations")
    return G.scale_to_max(card)


def attach_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit summaries placed on the map."""
    summary = A.unit_summary(clean_rows(spark, data_dir)).select(
        UNIT, HABITAT, "Named_Observations", "Species")
    return G.attach_geo(summary, parks(spark, data_dir)).select(
        UNIT, HABITAT, "Named_Observations", "Species", "lat", "lon", "Park_Name", "State")


# ------------------------------------------------------------------ rankings
def top_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most seen species."""
    return S.top_species(detections(spark, data_dir))


def top_at_risk_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 most recorded species codes among at-risk detections."""
    return S.top_at_risk_codes(detections(spark, data_dir))


def top_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 plots with most species."""
    return S.top_plots(detections(spark, data_dir))


def top_species_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 most seen species with their at-risk mark."""
    return S.top_species_flagged(detections(spark, data_dir))


def habitat_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections per habitat for the 12 most seen species."""
    return S.habitat_preference(detections(spark, data_dir))


def sex_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections by sex for the 10 most seen species among sexed records."""
    return S.sex_distribution(detections(spark, data_dir))


# ------------------------------------------------------------------ dashboard
def filtered_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default dashboard selection, registered for SQL as bird_data."""
    selected = FL.filter_observations(clean_rows(spark, data_dir))
    return FL.register_selection(selected)


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selectable values of the dashboard filters."""
    return FL.filter_domains(detections(spark, data_dir))


def search_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """First rows whose wind note contains 'leaves in motion'."""
    return FL.search_text(detections(spark, data_dir))


def run_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-species preset of the SQL box over the default selection."""
    selected = FL.filter_observations(clean_rows(spark, data_dir))
    return FL.run_sql(selected, FL.TOP_SPECIES_SQL)


def run_user_statements(spark: SparkSession, data_dir: str, statements: Sequence[str] = FL.SAMPLE_STATEMENTS) -> DataFrame:
    """What becomes of each statement typed by a user, run over the default selection."""
    selected = FL.filter_observations(clean_rows(spark, data_dir))
    return spark.createDataFrame(run_statements(selected, statements), "Statement int, Outcome string, Rows bigint, Columns int")


# ------------------------------------------------------------------ communities
def richness_at_equal_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species richness of parks and habitats as if each had been surveyed ten times."""
    return CO.richness_at_effort(detections(spark, data_dir))


def species_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of sites that each species occupies, seen there or not."""
    return CO.species_occupancy(detections(spark, data_dir))


def community_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike the bird communities of each two parks and habitats are."""
    return CO.community_similarity(detections(spark, data_dir))
