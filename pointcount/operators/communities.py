"""What surveys say about whole communities: survey table, fair richness, occupancy, similarity.

Detections are first reduced to one row per survey or species of a place, so the statistics
run over small tables. Repeated rows and frequent species combine map-side.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointcount.functions.aggregates import count_where, exact_mean
from pointcount.functions.text import strip
from pointcount.operators.surveys import HABITAT, UNIT, same_name, with_survey

# Ship this module's code with the task so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Clean label -> sheet column that it was derived from.
SOURCES = {"Sky_Clean": "Sky", "Wind_Category": "Wind", "Disturbance_Level": "Disturbance"}


def survey_table(obs: DataFrame) -> DataFrame:
    """One row per survey: where, who, its conditions and what it found.

    Of rows that disagree about the survey, the most frequent value counts (ties: the lowest);
    `Conflicts` tells for how many of the seven columns they do. Blank text is no value, nor is a
    label made from a blank one. Rows are brought together by survey once, with only the columns
    needed: counts of single values would take several times the space of the rows. A survey is one
    short count of birds, so its rows and species are few.
    """
    labels: dict[str, Column] = {UNIT: same_name(UNIT), HABITAT: F.col(HABITAT), "Observer": same_name("Observer")}
    labels |= {c: F.when(strip(source) != "", F.col(c)) for c, source in SOURCES.items()}
    values = {c: F.when(strip(v) != "", v) for c, v in labels.items()} | {"Visit": F.col("Visit")}
    rows = (with_survey(obs).withColumns(values).select("survey", *values, "Temperature", "Humidity", "Scientific_Name", "At_Risk")
            .repartition("survey"))
    agreed = [F.mode(c, True).alias(c) for c in values]
    conflicts = sum((F.coalesce((F.min(c) < F.max(c)).cast("int"), F.lit(0)) for c in values), F.lit(0))
    return (rows.groupBy("survey").agg(
        *agreed, conflicts.alias("Conflicts"), exact_mean("Temperature").alias("Temperature"), exact_mean("Humidity").alias("Humidity"),
        F.count("*").alias("Observations"), F.size(F.collect_set("Scientific_Name")).cast("bigint").alias("Species"),
        count_where(F.col("At_Risk")).alias("AtRisk_Observations"))
        .select(F.col("survey.plot").alias("Plot_Name"), "survey.Date", "survey.Start_Time", UNIT, HABITAT, "Observer", "Visit",
                "Sky_Clean", "Wind_Category", "Disturbance_Level", "Conflicts", "Temperature", "Humidity", "Observations", "Species",
                "AtRisk_Observations"))


def richness_at_effort(obs: DataFrame, surveys: int = 10) -> DataFrame:
    """Species per park and habitat, made comparable between places surveyed more and less often.

    `Expected_Species` is the mean richness of all sets of `surveys` surveys, null where there are fewer.
    It needs no sampling: a species found by q of n surveys is missing from a set with the chance that
    all of the set's surveys are among the other n - q. `Estimated_Species` adds an estimate of those never
    seen, from the species found by only one or two surveys.
    """
    place = [UNIT, HABITAT]
    seen = (with_survey(obs).withColumn(UNIT, same_name(UNIT)).where(F.col(UNIT) != "")
            .select(*place, "survey", "Scientific_Name").distinct())
    effort = seen.groupBy(*place).agg(F.count_distinct("survey").alias("Surveys"))
    n, q = F.col("Surveys"), F.col("q")
    missing = F.aggregate(F.sequence(F.lit(0), F.lit(surveys - 1)), F.lit(1.0),
                          lambda chance, i: chance * F.greatest(n - q - i, F.lit(0)) / F.greatest(n - i, F.lit(1)))
    found = seen.where("Scientific_Name IS NOT NULL").groupBy(*place, "Scientific_Name").agg(F.count("*").alias("q"))
    sums = found.join(effort, place).groupBy(*place).agg(
        F.count("*").alias("Species"), F.sum(1 - missing).alias("expected"), F.count_if(q == 1).alias("q1"), F.count_if(q == 2).alias("q2"))
    unseen = (n - 1) / n * F.col("q1") * (F.col("q1") - 1) / (2 * (F.col("q2") + 1))
    return (effort.join(sums, place, "left").fillna(0, ["Species", "expected", "q1", "q2"])
            .select(*place, "Surveys", "Species", F.when(n >= surveys, F.least("expected", F.col("Species").cast("double"))).alias("Expected_Species"),
                    (F.col("Species") + unseen).alias("Estimated_Species")))


def community_similarity(obs: DataFrame) -> DataFrame:
    """How alike the species shares of each two communities are: the sum of the lower share of each species.

    A community is a park and habitat. Only their species counts are compared, never detections.
    """
    rows = obs.withColumn("unit", same_name(UNIT)).where((F.col("unit") != "") & (strip("Scientific_Name") != ""))
    community = F.struct(F.col("unit").alias("Unit"), F.col(HABITAT).alias("Habitat"))
    counts = rows.groupBy(community.alias("c"), "Scientific_Name").agg(F.count("*").alias("n"))
    listed = (counts.groupBy("c").agg(F.sum("n").alias("total"), F.collect_list(F.struct("Scientific_Name", "n")).alias("species"))
              .select("c", F.size("species").alias("size"), F.map_from_entries(F.transform(
                  "species", lambda s: F.struct(s["Scientific_Name"], s["n"] / F.col("total")))).alias("shares")))
    every = listed.agg(F.array_sort(F.collect_list("c")).alias("all"))
    # Communities are few, and each is paired with those behind it in their sorted list.
    pairs = every.select(F.posexplode("all").alias("place", "a"), "all").select("a", F.explode(
        F.slice("all", F.col("place") + 2, F.size("all"))).alias("b"))
    a, b = (listed.select(F.col("c").alias(x), F.col("size").cast("bigint").alias(f"Species_{x.upper()}"), F.col("shares").alias(f"of_{x}"))
            for x in "ab")
    shared = F.array_intersect(F.map_keys("of_a"), F.map_keys("of_b"))
    overlap = F.aggregate(F.array_sort(shared), F.lit(0.0), lambda total, s: total + F.least(F.col("of_a")[s], F.col("of_b")[s]))
    return pairs.join(a, "a").join(b, "b").select(
        F.col("a.Unit").alias("Unit_A"), F.col("a.Habitat").alias("Habitat_A"), F.col("b.Unit").alias("Unit_B"),
        F.col("b.Habitat").alias("Habitat_B"), "Species_A", "Species_B", F.size(shared).cast("bigint").alias("Shared_Species"),
        F.least(overlap, F.lit(1.0)).alias("Similarity"))


def most_likely(found: int, missed: int, seen: int, unseen: dict[int, int]) -> tuple[float, float]:
    """The shares of sites occupied and of surveys there that find the species, which fit best.

    `found` and `missed` are the surveys with and without it at the `seen` sites; `unseen` counts the other
    sites by their number of surveys. For each detection chance the best occupancy is found by
    halving; the chances are searched on a grid that closes in on the best one.
    """
    visits, sites = (np.array(x, dtype=float) for x in (list(unseen), list(unseen.values())))
    if not seen:
        return 0.0, 0.0
    low, high, best = 0.0, 1.0, (0.0, 0.0)
    for _ in range(8):
        p = np.linspace(low, high, 101)
        p = p[p > 0]
        empty = (1 - p[:, None]) ** visits
        left, right = np.zeros(len(p)), np.ones(len(p))
        for _ in range(40):
            psi = (left + right) / 2
            slope = seen / psi - (sites * (1 - empty) / np.maximum(1 - psi[:, None] * (1 - empty), 1e-300)).sum(axis=1)
            left, right = np.where(slope > 0, psi, left), np.where(slope > 0, right, psi)
        with np.errstate(divide="ignore", invalid="ignore"):
            fit = seen * np.log(right) + found * np.log(p) + (missed * np.log(1 - p) if missed else 0)
            fit += np.where(sites > 0, sites * np.log(np.maximum(1 - right[:, None] * (1 - empty), 0)), 0).sum(axis=1)
        top = int(np.nanargmax(fit))
        best, step = (float(right[top]), float(p[top])), (high - low) / 100
        low, high = max(p[top] - 2 * step, 0.0), min(p[top] + 2 * step, 1.0)
    return best


def species_occupancy(obs: DataFrame) -> DataFrame:
    """The share of sites that each species occupies in a habitat, corrected for surveys that missed it.

    A site is a plot in one year. Only counts of sites by their number of surveys enter the estimate.
    """
    site = F.struct("survey.plot", F.year("Date").alias("year"))
    rows = with_survey(obs).select(HABITAT, site.alias("site"), "survey", strip("Common_Name").alias("Common_Name")).distinct()
    visits = rows.groupBy(HABITAT, "site").agg(F.count_distinct("survey").alias("visits"))
    sizes = visits.groupBy(HABITAT, "visits").agg(F.count("*").alias("sites"))
    sizes = sizes.groupBy(HABITAT).agg(F.sum("sites").alias("Sites"), F.map_from_entries(F.collect_list(F.struct("visits", "sites"))).alias("all"))
    seen = (rows.where("Common_Name <> ''").groupBy(HABITAT, "Common_Name", "site").agg(F.count("*").alias("found"))
            .join(visits, [HABITAT, "site"]).groupBy(HABITAT, "Common_Name", "visits")
            .agg(F.count("*").alias("sites"), F.sum("found").alias("found"))
            .groupBy(HABITAT, "Common_Name").agg(
                F.sum("sites").alias("Sites_Seen"), F.sum("found").alias("found"), F.sum(F.col("visits") * F.col("sites")).alias("surveys"),
                F.map_from_entries(F.collect_list(F.struct("visits", "sites"))).alias("seen")))
    unseen = F.map_zip_with("all", "seen", lambda _, n, m: n - F.coalesce(m, F.lit(0)))

    def estimate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for df in batches:
            fits = [most_likely(f, s - f, n, dict(u)) for f, s, n, u in zip(df["found"], df["surveys"], df["Sites_Seen"], df["unseen"])]
            yield df[[HABITAT, "Common_Name", "Sites", "Sites_Seen"]].assign(
                Occupancy=[psi for psi, _ in fits], Detection=[p for _, p in fits])

    # A few hundred species would fit into one task, but each takes a while.
    tasks = obs.sparkSession.sparkContext.defaultParallelism
    return seen.join(sizes, HABITAT).withColumn("unseen", unseen).drop("all", "seen").repartition(tasks, "Common_Name").mapInPandas(
        estimate, f"{HABITAT} string, Common_Name string, Sites bigint, Sites_Seen bigint, Occupancy double, Detection double")
