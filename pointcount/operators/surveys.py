"""Analyses per survey: effort, population trends, survey conditions, species scorecards.

A survey is one visit to a plot: its plot, date and start time. Every step per survey or
species is an aggregate that combines map-side, so a frequent species never lands in one
task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointcount.functions.aggregates import count_where
from pointcount.functions.numeric import ratio
from pointcount.functions.text import strip

UNIT, HABITAT = "Admin_Unit_Code", "Habitat_Source"
# Levels from the mildest to the strongest; others, such as Unknown, take no part.
CONDITIONS = {
    "Wind": ("Wind_Category", ["Calm", "Light Air", "Light Breeze", "Gentle Breeze", "Strong"]),
    "Disturbance": ("Disturbance_Level", ["None", "Slight", "Moderate", "High", "Other"]),
}


def same_name(c: str) -> Column:
    """A name without outer white space and in upper case, so that its spellings compare equal."""
    return F.upper(strip(c))


def with_survey(obs: DataFrame) -> DataFrame:
    """Rows that belong to a survey, with its key as column `survey`."""
    known = F.col("Plot_Name").isNotNull() & F.col("Date").isNotNull() & F.col("Start_Time").isNotNull()
    return obs.where(known).withColumn("survey", F.struct(same_name("Plot_Name").alias("plot"), "Date", "Start_Time"))


def observer_effort(obs: DataFrame) -> DataFrame:
    """Surveys and detections per observer, park, year and season; blank names count as null."""
    rows = with_survey(obs).withColumns({c: same_name(c) for c in ("Observer", UNIT)})
    named = (F.col("Observer") != "") & (F.col(UNIT) != "") & (F.col("survey.plot") != "")
    return (rows.where(named).groupBy("Observer", UNIT, F.year("Date").alias("Year"), "Season")
            .agg(F.count_distinct("survey").alias("Surveys"), F.count("*").alias("Detections"))
            .withColumn("Detections_Per_Survey", ratio("Detections", "Surveys")))


def population_trends(obs: DataFrame) -> DataFrame:
    """Per habitat and species, the yearly change of its detections per survey.

    A year with surveys but without the species has index 0. Such years add nothing to
    the sums behind the least-squares line, so they need no rows of their own.
    """
    rows = with_survey(obs).withColumns({"name": strip("Common_Name"), "year": F.year("Date") - 2000})
    effort = rows.groupBy(HABITAT, "year").agg(F.count_distinct("survey").alias("surveys"))
    years = effort.groupBy(HABITAT).agg(F.count("*").alias("Years"), F.sum("year").alias("x"),
                                        F.sum(F.col("year") * F.col("year")).alias("xx"))
    index = F.col("rows") / F.col("surveys")
    sums = (rows.where(F.col("name") != "").groupBy(HABITAT, "name", "year").agg(F.count("*").alias("rows"))
            .join(effort, [HABITAT, "year"]).groupBy(HABITAT, F.col("name").alias("Common_Name"))
            .agg(F.sum("rows").alias("Observations"), F.sum(index).alias("y"), F.sum(index * F.col("year")).alias("xy")))
    n = F.col("Years")
    slope = F.when(n > 1, (n * F.col("xy") - F.col("x") * F.col("y")) / (n * F.col("xx") - F.col("x") * F.col("x")))
    return (sums.join(years, HABITAT).withColumn("Mean_Index", F.col("y") / n).withColumn("Slope", slope)
            .select(HABITAT, "Common_Name", "Years", "Observations", "Mean_Index", "Slope",
                    (100 * F.col("Slope") / F.col("Mean_Index")).alias("Annual_Change_Pct")))


def conditions_effect(obs: DataFrame) -> DataFrame:
    """Detections and species per survey at each level of wind and disturbance, per habitat.

    A survey whose rows disagree about a condition counts at each of its levels.
    """
    levels = F.array(*[F.struct(F.lit(factor).alias("Factor"), F.col(col).alias("Level"), F.array_position(
        F.lit(order), F.col(col)).cast("int").alias("Level_Order")) for factor, (col, order) in CONDITIONS.items()])
    per_survey = (with_survey(obs).select("survey", HABITAT, "Scientific_Name", F.inline(levels)).where("Level_Order > 0")
                  .groupBy("Factor", "Level", HABITAT, "Level_Order", "survey")
                  .agg(F.count("*").alias("rows"), F.count_distinct("Scientific_Name").alias("species")))
    return (per_survey.groupBy("Factor", "Level", HABITAT, "Level_Order")
            .agg(F.count("*").alias("Surveys"), F.sum("rows").alias("Observations"),
                 F.avg("species").alias("Species_Per_Survey"))
            .withColumn("Observations_Per_Survey", ratio("Observations", "Surveys"))
            .select("Factor", "Level", HABITAT, "Level_Order", "Surveys", "Observations",
                    "Observations_Per_Survey", "Species_Per_Survey"))


def species_scorecard(obs: DataFrame) -> DataFrame:
    """One row per species: detections and rank, sexes, habitats, places, dates and status."""
    name = strip("Common_Name")
    counts = [count_where(F.col("Sex") == s).alias(s) for s in ("Male", "Female", "Undetermined")]
    counts += [count_where(F.col(HABITAT) == h).alias(h) for h in ("Forest", "Grassland")]
    card = obs.where(name != "").groupBy(name.alias("Common_Name")).agg(
        F.count("*").alias("Observations"), *counts, F.count_distinct(same_name(UNIT)).alias("Units"),
        F.count_distinct(same_name("Plot_Name")).alias("Plots"), F.min("Date").alias("First_Date"),
        F.max("Date").alias("Last_Date"), F.mode("Month", True).alias("Peak_Month"),
        F.bool_or("At_Risk").alias("Any_AtRisk"))
    rank = F.row_number().over(Window.orderBy(F.desc("Observations"), "Common_Name"))
    return card.withColumn("Rank", rank).select(
        "Common_Name", "Observations", "Rank", "Male", "Female", "Undetermined", "Forest", "Grassland", "Units",
        "Plots", "First_Date", "Last_Date", "Peak_Month", "Any_AtRisk")


def detection_probability(obs: DataFrame) -> DataFrame:
    """Per species, how likely a count notices a bird that is present, and the birds that implies.

    A bird is recorded in the first of four intervals that notices it. If each interval
    notices it with chance p, fewer birds are left for later ones. The most likely p is where
    the expected interval of a noticed bird equals the mean one. That is a cubic in q = 1 - p
    with a single root from 0 to 1, found by halving. Birds spread evenly, or later, give p = 0.
    """
    name, interval = strip("Common_Name"), ((F.col("Interval_Mid_Min") - 1.25) / 2.5).cast("int")
    counts = (obs.where((name != "") & interval.isNotNull()).groupBy(name.alias("Common_Name"))
              .agg(F.count("*").alias("Observations"), F.sum(interval).alias("waited")))
    n, w = F.col("Observations"), F.col("waited")

    def halve(span: Column, _: Column) -> Column:
        q = (span["low"] + span["high"]) / 2
        above = (((3 * n - w) * q + (2 * n - w)) * q + (n - w)) * q > w
        return F.struct(F.when(above, span["low"]).otherwise(q).alias("low"),
                        F.when(above, q).otherwise(span["high"]).alias("high"))

    missed = F.aggregate(F.sequence(F.lit(1), F.lit(60)), F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high")),
                         halve, lambda span: span["high"])
    share = 1 - F.pow(1 - F.col("p"), F.lit(4))
    return (counts.withColumn("p", F.when(2 * w >= 3 * n, 0.0).otherwise(1 - missed))
            .select("Common_Name", "Observations", "p", share.alias("Detected_Share"),
                    F.when(F.col("p") > 0, n / share).alias("Birds_Present")))
