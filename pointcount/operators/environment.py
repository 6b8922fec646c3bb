"""Weather, environment and diversity statistics over the clean detection rows."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointcount import schema
from pointcount.functions.aggregates import (count_where, exact_mean, pearson_from_parts,
                                             pearson_parts, richness)
from pointcount.functions.labels import order_of
from pointcount.functions.numeric import percent, ratio, round_half_even
from pointcount.functions.stats import p_value
from pointcount.operators.joins import join_small
from pointcount.operators.quantiles import exact_quantiles
from pointcount.operators.ranking import order_by_category, with_position

UNIT, HABITAT = "Admin_Unit_Code", "Habitat_Source"


def describe_by_group(obs: DataFrame, col: str = "Temperature",
                      by: Sequence[str] = (HABITAT,)) -> DataFrame:
    """Count, mean, sample standard deviation, min, quartiles and max, to one decimal."""
    obs, group = obs.where(F.col(col).isNotNull()), F.struct(*by).alias("_group")
    quartiles = exact_quantiles(obs, by, col, (0.25, 0.5, 0.75)).select(group, F.col("Quantiles").alias("_q"))
    agg = (obs.groupBy(group)
           .agg(F.count(F.lit(1)).alias("n"), exact_mean(col).alias("mean"),
                F.stddev_samp(col).alias("std"), F.min(col).alias("min"), F.max(col).alias("max"))
           .join(quartiles, "_group").select("_group.*", "n", "mean", "std", "min", "max", "_q"))

    def r(c):
        return round_half_even(c, 1)

    return agg.select(*by, "n", r(F.col("mean")).alias("mean"), r(F.col("std")).alias("std"),
                      r(F.col("min")).alias("min"), r(F.col("_q")[0]).alias("q25"),
                      r(F.col("_q")[1]).alias("median"), r(F.col("_q")[2]).alias("q75"),
                      r(F.col("max")).alias("max"))


def histogram(obs: DataFrame, col: str = "Temperature", by: Sequence[str] = (HABITAT,),
              bins: int = 30) -> DataFrame:
    """Equal-width counts over each group's own range; the maximum falls in the last bin."""
    values = obs.where(F.col(col).isNotNull())
    ranges = values.groupBy(*by).agg(F.min(col).alias("_a"), F.max(col).alias("_b"))
    width = (F.col("_b") - F.col("_a")) / F.lit(float(bins))
    bin_no = F.when(width == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col(col) - F.col("_a")) / width) + 1, F.lit(bins)))
    binned = (join_small(values.select(*by, col), ranges, on=list(by), how="inner")
              .withColumn("Bin", bin_no.cast("int"))
              .groupBy(*by, "Bin", "_a", "_b").agg(F.count(F.lit(1)).alias("Count")))
    return binned.select(*by, "Bin",
                         (F.col("_a") + (F.col("Bin") - 1) * width).alias("Lower"),
                         (F.col("_a") + F.col("Bin") * width).alias("Upper"), "Count")


def pearson_test(obs: DataFrame, x: str = "Temperature", y: str = "Humidity") -> DataFrame:
    """Pearson r over complete pairs, two-sided p-value and significance at 0.05."""
    parts = obs.agg(*pearson_parts(x, y))
    r = pearson_from_parts()
    out = parts.select(F.col("n").cast("bigint").alias("n"), r.alias("r"))
    p = F.when(F.col("r").isNotNull() & (F.col("n") >= 3), p_value(F.col("r"), F.col("n")))
    return (out.withColumn("p", p)
            .withColumn("Significant", F.when(F.col("p").isNotNull(), F.col("p") < 0.05)))


def _axis_ranges(df: DataFrame, x: str, y: str):
    return df.agg(F.min(x).alias("x0"), F.max(x).alias("x1"),
                  F.min(y).alias("y0"), F.max(y).alias("y1")).first()


def hexbin(obs: DataFrame, x: str = "Temperature", y: str = "Humidity",
           gridsize: int = 30) -> DataFrame:
    """Counts of complete (x, y) pairs per hexagonal cell.

    Cells are the nearest centres of two offset rectangular lattices spanning the
    data range: `gridsize` columns and floor(gridsize / sqrt(3)) rows, with distance
    dx^2 + 3 dy^2 in lattice units. Each non-empty cell is reported with its centre.
    """
    pairs = obs.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    rng = _axis_ranges(pairs, x, y)
    if rng["x0"] is None:
        return obs.sparkSession.createDataFrame(
            [], "Lattice int, Col int, Row int, Center_X double, Center_Y double, Count bigint")
    nx, ny = gridsize, max(1, int(math.floor(gridsize / math.sqrt(3))))
    sx = (rng["x1"] - rng["x0"]) / nx or 1.0
    sy = (rng["y1"] - rng["y0"]) / ny or 1.0
    u = (F.col(x) - F.lit(rng["x0"])) / F.lit(sx)
    v = (F.col(y) - F.lit(rng["y0"])) / F.lit(sy)
    i1, j1 = F.round(u), F.round(v)
    i2, j2 = F.floor(u), F.floor(v)
    d1 = (u - i1) ** 2 + 3.0 * (v - j1) ** 2
    d2 = (u - i2 - 0.5) ** 2 + 3.0 * (v - j2 - 0.5) ** 2
    first = d1 < d2
    cells = pairs.select(
        F.when(first, 1).otherwise(2).alias("Lattice"),
        F.when(first, i1).otherwise(i2).cast("int").alias("Col"),
        F.when(first, j1).otherwise(j2).cast("int").alias("Row"))
    counts = cells.groupBy("Lattice", "Col", "Row").agg(F.count(F.lit(1)).alias("Count"))
    offset = F.when(F.col("Lattice") == 2, F.lit(0.5)).otherwise(F.lit(0.0))
    return counts.select(
        "Lattice", "Col", "Row",
        (F.lit(rng["x0"]) + (F.col("Col") + offset) * F.lit(sx)).alias("Center_X"),
        (F.lit(rng["y0"]) + (F.col("Row") + offset) * F.lit(sy)).alias("Center_Y"),
        "Count")


def density_grid(obs: DataFrame, x: str = "Temperature", y: str = "Humidity",
                 by: Sequence[str] = (HABITAT,), bins: int = 25) -> DataFrame:
    """2-D counts per group on one grid shared by all groups, over complete rows."""
    pairs = obs.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    rng = _axis_ranges(pairs, x, y)
    if rng["x0"] is None:
        return obs.sparkSession.createDataFrame(
            [], f"{', '.join(f'{b} string' for b in by)}, X_Bin int, Y_Bin int, Count bigint")

    def bin_of(c, lo, hi):
        w = (hi - lo) / bins
        if w == 0:
            return F.lit(1)
        return F.least(F.floor((F.col(c) - F.lit(lo)) / F.lit(w)) + 1, F.lit(bins)).cast("int")

    return (pairs.select(*by, bin_of(x, rng["x0"], rng["x1"]).alias("X_Bin"),
                         bin_of(y, rng["y0"], rng["y1"]).alias("Y_Bin"))
            .groupBy(*by, "X_Bin", "Y_Bin").agg(F.count(F.lit(1)).alias("Count")))


def sky_impact(obs: DataFrame) -> DataFrame:
    """Named detections and species richness per standardised sky class."""
    return (obs.groupBy("Sky_Clean")
            .agg(F.count("Common_Name").alias("Named_Observations"), richness().alias("Species")))


def wind_by_habitat(obs: DataFrame, order: Sequence[str] = schema.WIND_ORDER,
                    listed_only: bool = False) -> DataFrame:
    """Detections per wind class and habitat, with the wind-strength position.

    With `listed_only`, classes missing from `order` drop out and rows come in its order.
    """
    counts = (obs.where(F.col(HABITAT).isNotNull())
              .groupBy("Wind_Category", HABITAT).agg(F.count(F.lit(1)).alias("Observations")))
    if listed_only:
        return order_by_category(counts, "Wind_Category", order, "Wind_Order")
    return counts.withColumn("Wind_Order", order_of("Wind_Category", order))


def disturbance_impact(obs: DataFrame,
                       order: Sequence[str] = schema.DISTURBANCE_ORDER,
                       listed_only: bool = False) -> DataFrame:
    """Named detections and richness per disturbance level, with the severity position.

    With `listed_only`, levels missing from `order` drop out and rows come in its order.
    """
    counts = obs.groupBy("Disturbance_Level").agg(
        F.count("Common_Name").alias("Named_Observations"), richness().alias("Species"))
    if listed_only:
        return order_by_category(counts, "Disturbance_Level", order, "Level_Order")
    return counts.withColumn("Level_Order", order_of("Disturbance_Level", order))


def unit_temperature_richness(obs: DataFrame) -> DataFrame:
    """Per park unit (both habitats): mean temperature, richness, named detections."""
    return (obs.where(F.col(UNIT).isNotNull()).groupBy(UNIT)
            .agg(exact_mean("Temperature").alias("Avg_Temperature"),
                 richness().alias("Species"),
                 F.count("Common_Name").alias("Named_Observations")))


def flyover_rate(obs: DataFrame) -> DataFrame:
    """Flyover percentage of detections per park unit and habitat, to one decimal."""
    agg = (obs.where(F.col(UNIT).isNotNull() & F.col(HABITAT).isNotNull())
           .groupBy(UNIT, HABITAT)
           .agg(F.count(F.lit(1)).alias("Rows"),
                count_where(F.col("Flyover_Observed")).alias("Flyovers")))
    return agg.withColumn("Flyover_Pct", round_half_even(percent("Flyovers", "Rows"), 1))


def shannon_diversity(obs: DataFrame, by: Sequence[str] = (UNIT, HABITAT),
                      species: str = "Scientific_Name", eps: float = 1e-12) -> DataFrame:
    """Shannon index H = -sum p ln(p + eps) of species shares per group, most diverse first.

    Detections are first reduced to one count per group and species (combined
    map-side), so the per-group totals are windows over species rows only.
    """
    keys = list(by)
    cond = F.col(species).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    per_species = obs.where(cond).groupBy(*keys, species).agg(F.count(F.lit(1)).alias("_c"))
    p = F.col("_c") / F.sum("_c").over(Window.partitionBy(*keys))
    h = (per_species.withColumn("_p", p)
         .groupBy(*keys)
         .agg((-F.sum(F.col("_p") * F.log(F.col("_p") + F.lit(eps)))).alias("Shannon_H"),
              F.count(F.lit(1)).alias("Species")))
    return with_position(h, [F.col("Shannon_H").desc()] + [F.col(k) for k in keys])


def weather_count_correlation(obs: DataFrame) -> DataFrame:
    """Correlation matrix of temperature, humidity and detections per survey.

    A survey is a distinct (plot, date, start time, observer). Detections are first
    aggregated to surveys; the matrix is one global aggregate over survey rows.
    """
    key = ["Plot_Name", "Date", "Start_Time", "Observer"]
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    surveys = (obs.where(cond).groupBy(*key)
               .agg(F.count(F.lit(1)).cast("double").alias("Observations"),
                    exact_mean("Temperature").alias("Temperature"),
                    exact_mean("Humidity").alias("Humidity")))
    variables = ["Temperature", "Humidity", "Observations"]
    parts = []
    for a, b in itertools.combinations_with_replacement(variables, 2):
        parts += pearson_parts(a, b, prefix=f"{a}__{b}__")
    agg = surveys.agg(*parts)
    cells = []
    for a in variables:
        for b in variables:
            x, y = sorted([a, b], key=variables.index)
            pre = f"{x}__{y}__"
            cells.append(F.struct(F.lit(a).alias("Var_X"), F.lit(b).alias("Var_Y"),
                                  F.col(pre + "n").cast("bigint").alias("n"),
                                  pearson_from_parts(pre).alias("r")))
    return agg.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def distance_by_weather(obs: DataFrame, band: int = 5) -> DataFrame:
    """Mean distance rank per wind class and temperature band of `band` degrees."""
    rows = obs.where(F.col("Distance_Rank").isNotNull() & F.col("Temperature").isNotNull())
    temp_band = (F.floor(F.col("Temperature") / band) * band).cast("int")
    return (rows.groupBy("Wind_Category", temp_band.alias("Temp_Band"))
            .agg(F.count(F.lit(1)).alias("Observations"),
                 F.avg(F.col("Distance_Rank").cast("double")).alias("Avg_Distance_Rank")))


def near_far_species(obs: DataFrame) -> DataFrame:
    """Per species: detections within 50 m versus farther, and the near share."""
    rows = obs.where(F.col("Scientific_Name").isNotNull() & F.col("Distance_Rank").isNotNull())
    agg = rows.groupBy("Scientific_Name").agg(
        count_where(F.col("Distance_Rank") == 1).alias("Near"),
        count_where(F.col("Distance_Rank").isin(2, 3)).alias("Far"))
    return agg.withColumn("Near_Share", ratio("Near", F.col("Near") + F.col("Far")))


def approx_richness(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated richness per park unit and habitat with HyperLogLog++ sketches."""
    return (obs.where(F.col(UNIT).isNotNull() & F.col(HABITAT).isNotNull())
            .groupBy(UNIT, HABITAT)
            .agg(F.approx_count_distinct("Scientific_Name", rsd).cast("bigint")
                 .alias("Species_Estimate")))


def approx_quartiles(values: DataFrame, col: str = "Temperature",
                     by: Sequence[str] = (HABITAT,), accuracy: int = 10_000,
                     k: float = 1.5) -> DataFrame:
    """Approximate quartiles (rank error <= n / accuracy) and the fences they imply."""
    q = F.percentile_approx(F.col(col), [0.25, 0.5, 0.75], accuracy)
    agg = (values.groupBy(*by)
           .agg(F.count(F.col(col)).alias("n"), q.alias("_q")))
    q1, q3 = F.col("_q")[0], F.col("_q")[2]
    return agg.select(*by, "n", q1.alias("Q1"), F.col("_q")[1].alias("Median"), q3.alias("Q3"),
                      (q1 - F.lit(k) * (q3 - q1)).alias("Lower_Fence"),
                      (q3 + F.lit(k) * (q3 - q1)).alias("Upper_Fence"))
