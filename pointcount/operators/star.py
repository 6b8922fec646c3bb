"""Analyses over the star schema: the four survey views and the analytical SQL set.

Dimension joins go through `join_small`: a dimension is broadcast after its row
count is checked, so fact rows stream through map-side hash joins. Windows run
over aggregated rows only (per plot-day, per year-month, per observer).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointcount.functions.aggregates import count_where, distinct_where, exact_mean
from pointcount.functions.numeric import percent, ratio, round_half_away
from pointcount.operators.joins import join_small
from pointcount.operators.ranking import top_k, with_position

UNIT, HABITAT = "Admin_Unit_Code", "Habitat_Source"


def vw_diversity_by_unit(fact: DataFrame) -> DataFrame:
    """Per unit, habitat and year: detections, codes, at-risk detections and codes, weather."""
    return (fact.groupBy(UNIT, HABITAT, "Year")
            .agg(F.count(F.lit(1)).alias("Total_Observations"),
                 F.count_distinct("AOU_Code").alias("Unique_Species"),
                 count_where(F.col("At_Risk")).alias("AtRisk_Observations"),
                 distinct_where(F.col("At_Risk"), "AOU_Code").alias("AtRisk_Species"),
                 exact_mean("Temperature").alias("Avg_Temperature"),
                 exact_mean("Humidity").alias("Avg_Humidity")))


def vw_temporal_heatmap(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Detections and codes per fact year, calendar month and season, unit and habitat."""
    dates = dim_date.select("Date_Key", F.col("Month").alias("_m"),
                            F.col("Month_Name").alias("_mn"), F.col("Season").alias("_s"))
    joined = join_small(fact.select("Date_Key", "Year", UNIT, HABITAT, "AOU_Code"), dates,
                        on="Date_Key", how="inner")
    return (joined.groupBy("Year", "_m", "_mn", "_s", UNIT, HABITAT)
            .agg(F.count(F.lit(1)).alias("Observations"),
                 F.count_distinct("AOU_Code").alias("Unique_Species"))
            .select("Year", F.col("_m").alias("Month"), F.col("_mn").alias("Month_Name"),
                    F.col("_s").alias("Season"), UNIT, HABITAT, "Observations", "Unique_Species"))


SPECIES_ATTRS = ["Common_Name", "Scientific_Name", "AOU_Code", "PIF_Watchlist_Status",
                 "Regional_Stewardship_Status"]


def vw_top_species(fact: DataFrame, dim_species: DataFrame) -> DataFrame:
    """Per unit, habitat and species: detections and distinct survey days. No limit."""
    joined = join_small(fact.select(UNIT, HABITAT, "AOU_Code", "Date_Key"),
                        dim_species.select(*SPECIES_ATTRS), on="AOU_Code", how="inner")
    return (joined.groupBy(UNIT, HABITAT, *SPECIES_ATTRS)
            .agg(F.count(F.lit(1)).alias("Observations"),
                 F.count_distinct("Date_Key").alias("Survey_Days")))


def vw_environmental_impact(fact: DataFrame) -> DataFrame:
    """Detections and codes per unit, habitat, sky, wind, disturbance and whole degree."""
    temp = round_half_away(F.col("Temperature").cast("double"), 0).alias("Temp_Rounded")
    return (fact.groupBy(UNIT, HABITAT, "Sky_Clean", "Wind_Category", "Disturbance_Level", temp)
            .agg(F.count(F.lit(1)).alias("Observations"),
                 F.count_distinct("AOU_Code").alias("Unique_Species")))


def top_diverse_units(diversity: DataFrame, k: int = 10) -> DataFrame:
    """The k unit-habitat-years with most species codes; mean temperature as decimal(5,1)."""
    top = top_k(diversity, "Unique_Species", [UNIT, HABITAT, "Year"], k)
    return top.select("Rank", UNIT, HABITAT, "Year", "Total_Observations", "Unique_Species",
                      "AtRisk_Species",
                      F.col("Avg_Temperature").cast("decimal(5,1)").alias("Avg_Temp_C"))


def _with_species(fact: DataFrame, dim_species: DataFrame, cols) -> DataFrame:
    return join_small(fact, dim_species.select("AOU_Code", *cols), on="AOU_Code", how="inner")


def _with_plot(fact: DataFrame, dim_plot: DataFrame, cols) -> DataFrame:
    return join_small(fact, dim_plot.select("Plot_Name", *cols), on="Plot_Name", how="inner")


def _with_date(fact: DataFrame, dim_date: DataFrame, cols) -> DataFrame:
    return join_small(fact, dim_date.select("Date_Key", *cols), on="Date_Key", how="inner")


def richness_by_location_type(fact: DataFrame, dim_species: DataFrame,
                              dim_plot: DataFrame) -> DataFrame:
    """Distinct scientific names per plot location type."""
    rows = _with_plot(_with_species(fact.select("AOU_Code", "Plot_Name"), dim_species,
                                    ["Scientific_Name"]), dim_plot, ["Location_Type"])
    return rows.groupBy("Location_Type").agg(
        F.count_distinct("Scientific_Name").alias("Unique_Species"))


def sex_ratio(fact: DataFrame, dim_species: DataFrame) -> DataFrame:
    """Male and female detections per species and their ratio (null without females)."""
    rows = _with_species(fact.where(F.col("Sex").isin("Male", "Female")).select("AOU_Code", "Sex"),
                         dim_species, ["Scientific_Name"])
    agg = rows.groupBy("Scientific_Name").agg(
        count_where(F.col("Sex") == "Male").alias("male_count"),
        count_where(F.col("Sex") == "Female").alias("female_count"))
    return agg.withColumn("ratio", ratio("male_count", "female_count"))


def distance_by_season(fact: DataFrame) -> DataFrame:
    """Detections per raw distance band and season, largest first."""
    agg = fact.groupBy("Distance", "Season").agg(F.count(F.lit(1)).alias("observations"))
    return with_position(agg, [F.col("observations").desc(), F.col("Distance").asc_nulls_first(),
                               F.col("Season").asc_nulls_first()])


def richness_by_habitat(fact: DataFrame, dim_species: DataFrame) -> DataFrame:
    """Distinct scientific names per habitat."""
    rows = _with_species(fact.select(HABITAT, "AOU_Code"), dim_species, ["Scientific_Name"])
    return rows.groupBy(HABITAT).agg(F.count_distinct("Scientific_Name").alias("species_count"))


def flyover_pct(fact: DataFrame) -> DataFrame:
    """100 x flyover rows / all rows over the fact table; null without rows."""
    return fact.agg(percent(count_where(F.col("Flyover_Observed")), F.count(F.lit(1)))
                    .alias("flyover_pct"))


def monthly_sightings(fact: DataFrame, dim_date: DataFrame, dim_species: DataFrame) -> DataFrame:
    """Detections and distinct scientific names per calendar year and month, in order."""
    rows = _with_species(_with_date(fact.select("Date_Key", "AOU_Code"), dim_date,
                                    ["Year", "Month"]), dim_species, ["Scientific_Name"])
    return (rows.groupBy("Year", "Month")
            .agg(F.count(F.lit(1)).alias("total_sightings"),
                 F.count_distinct("Scientific_Name").alias("unique_species"))
            .orderBy("Year", "Month"))


def yoy_change(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Sightings per year and month against the same month of the previous observed year."""
    rows = _with_date(fact.select("Date_Key"), dim_date, ["Year", "Month"])
    agg = rows.groupBy(F.col("Year").alias("year"), F.col("Month").alias("month")).agg(
        F.count(F.lit(1)).alias("total_sightings"))
    prev = F.lag("total_sightings").over(Window.partitionBy("month").orderBy("year"))
    return (agg.withColumn("prev_year", prev)
            .withColumn("yoy_change", F.col("total_sightings") - F.col("prev_year")))


def plot_running_total(fact: DataFrame, dim_plot: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Daily detections per plot and their running total over the plot's survey days."""
    rows = _with_date(_with_plot(fact.select("Plot_Name", "Date_Key"), dim_plot, []),
                      dim_date, [])
    daily = rows.groupBy(F.col("Plot_Name").alias("plot_name"), "Date_Key").agg(
        F.count(F.lit(1)).alias("daily_count"))
    w = Window.partitionBy("plot_name").orderBy("Date_Key")
    return daily.withColumn("running_total", F.sum("daily_count").over(w).cast("bigint"))


def _method_counts(fact: DataFrame, dim_plot: DataFrame) -> DataFrame:
    rows = _with_plot(fact.select("Plot_Name", "ID_Method"), dim_plot, ["Location_Type"])
    return rows.groupBy("Location_Type", "ID_Method").agg(F.count(F.lit(1)).alias("cnt"))


def top_method_by_location(fact: DataFrame, dim_plot: DataFrame) -> DataFrame:
    """Most frequent detection method per location type; ties are all kept."""
    w = Window.partitionBy("Location_Type").orderBy(F.col("cnt").desc())
    ranked = _method_counts(fact, dim_plot).withColumn("rnk", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rnk") == 1)


def method_dense_rank(fact: DataFrame, dim_plot: DataFrame) -> DataFrame:
    """Detection methods dense-ranked by frequency within each location type."""
    w = Window.partitionBy("Location_Type").orderBy(F.col("cnt").desc())
    return _method_counts(fact, dim_plot).withColumn("dense_rnk", F.dense_rank().over(w).cast("int"))


def observers_above_average(fact: DataFrame, dim_observer: DataFrame) -> DataFrame:
    """Observers whose detection count exceeds the mean per observer (mean truncated)."""
    rows = join_small(fact.select(F.col("Observer").alias("Observer_Name")), dim_observer.select("Observer_Name"),
                      on="Observer_Name", how="inner")
    per = rows.groupBy("Observer_Name").agg(F.count(F.lit(1)).alias("total_obs"))
    mean = F.avg("total_obs").over(Window.partitionBy())
    return (per.withColumn("_mean", mean).where(F.col("total_obs") > F.col("_mean"))
            .select("Observer_Name", "total_obs", F.col("_mean").cast("bigint").alias("avg_obs")))


def richness_by_visit(fact: DataFrame, dim_species: DataFrame) -> DataFrame:
    """Distinct scientific names per visit number and the previous visit's value."""
    rows = _with_species(fact.select("Visit", "AOU_Code"), dim_species, ["Scientific_Name"])
    agg = rows.groupBy("Visit").agg(F.count_distinct("Scientific_Name").alias("unique_species"))
    prev = F.lag("unique_species").over(Window.orderBy(F.col("Visit").asc_nulls_first()))
    return agg.withColumn("prev_visit_species", prev)


def watchlist_rank(fact: DataFrame, dim_species: DataFrame) -> DataFrame:
    """Sightings per watchlisted species, ranked with gaps for ties."""
    watch = dim_species.where(F.col("PIF_Watchlist_Status"))
    rows = _with_species(fact.select("AOU_Code"), watch, ["Scientific_Name"])
    agg = rows.groupBy("Scientific_Name").agg(F.count(F.lit(1)).alias("sightings"))
    return agg.withColumn("sighting_rank",
                          F.rank().over(Window.orderBy(F.col("sightings").desc())).cast("int"))


def flyover_share_by_species(fact: DataFrame, dim_species: DataFrame) -> DataFrame:
    """Share of each species' detections that were flyovers, in percent."""
    rows = _with_species(fact.select("AOU_Code", "Flyover_Observed"), dim_species,
                         ["Scientific_Name"])
    agg = rows.groupBy("Scientific_Name").agg(
        F.count(F.lit(1)).alias("Rows"), count_where(F.col("Flyover_Observed")).alias("Flyovers"))
    return agg.withColumn("Flyover_Pct", percent("Flyovers", "Rows"))


def star_detail(fact: DataFrame, dim_date: DataFrame, dim_species: DataFrame,
                dim_plot: DataFrame, dim_observer: DataFrame) -> DataFrame:
    """Fact rows with date, species, plot and observer attributes; orphans drop out."""
    rows = fact.select("Observation_ID", "Date_Key", "AOU_Code", "Plot_Name", "Observer_ID", HABITAT)
    rows = _with_date(rows, dim_date, ["Date_Value"])
    rows = _with_species(rows, dim_species, ["Common_Name", "Scientific_Name"])
    rows = _with_plot(rows, dim_plot, ["Location_Type"])
    rows = join_small(rows, dim_observer, on="Observer_ID", how="inner")
    return rows.select("Observation_ID", "Date_Value", "Common_Name", "Scientific_Name",
                       "Location_Type", "Observer_Name", HABITAT)
