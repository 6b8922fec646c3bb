"""Predicts whether a detection is of a conservation-priority species from place, time and weather."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointcount.functions.text import strip
from pointcount.operators.warehouse import written_copy

LABELS = ["Habitat_Source", "Admin_Unit_Code", "Location_Type", "Month", "Start_Hour", "Sky_Clean", "Wind_Category",
          "Disturbance_Level"]
# Widths of the bands, in degrees and percent.
BANDS = {"Temperature": 4, "Humidity": 10}
INPUTS = [*LABELS, *BANDS]
# Keeps the weights of rare labels near zero.
PENALTY = 0.001


def with_inputs(obs: DataFrame) -> DataFrame:
    """The rows with each input as a label, `unknown` where it is null; weather falls into bands."""
    labels = {c: F.upper(strip(F.col(c).cast("string"))) for c in LABELS}
    bands = {c: F.floor(F.col(c) / width).cast("string") for c, width in BANDS.items()}
    return obs.withColumns({f"in_{c}": F.coalesce(F.when(v != "", v), F.lit("unknown"))
                            for c, v in (labels | bands).items()})


def label_weight(column: str, labels: list[str], weights: list[float]) -> Column:
    """The weight of the row's label; labels that weren't learned share the last weight."""
    known = F.create_map(*[F.lit(v) for pair in zip(labels, weights) for v in pair])
    return F.coalesce(F.try_element_at(known, F.col(column)), F.lit(weights[-1]))


def predict_at_risk(obs: DataFrame) -> DataFrame:
    """The chance that each detection of the latest year is at risk, learned from all earlier years.

    Returns row_id, At_Risk and Score; nothing when there are no earlier years. Equal detections
    are counted before the logistic regression sees them, so its passes run over the
    combinations of labels that occur, not over the detections.
    """
    inputs = [f"in_{c}" for c in INPUTS]
    rows = with_inputs(obs)
    counted = written_copy(rows.where("Year IS NOT NULL").groupBy("Year", *inputs, F.col("At_Risk").cast("double").alias("label"))
                           .agg(F.count("*").cast("double").alias("rows")), "at-risk-counts")
    latest = counted.agg(F.max("Year")).first()[0]
    earlier = counted.where(F.col("Year") < F.lit(latest))
    if earlier.isEmpty():
        return obs.select("row_id", "At_Risk", F.lit(0.0).alias("Score")).where(F.lit(False))
    indexed, coded = [f"{c}_index" for c in inputs], [f"{c}_code" for c in inputs]
    model = Pipeline(stages=[
        StringIndexer(inputCols=inputs, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=coded, dropLast=False),
        VectorAssembler(inputCols=coded, outputCol="features"),
        LogisticRegression(family="binomial", weightCol="rows", regParam=PENALTY),
    ]).fit(earlier)
    # The score is written with column expressions: a fitted model can't be sent to the tasks of every session.
    regression, start, total = model.stages[-1], 0, F.lit(model.stages[-1].intercept)
    weights = regression.coefficients.toArray().tolist()
    for column, labels in zip(inputs, model.stages[0].labelsArray):
        total += label_weight(column, list(labels), weights[start:start + len(labels) + 1])
        start += len(labels) + 1
    return rows.where(F.col("Year") == F.lit(latest)).select("row_id", "At_Risk", (1 / (1 + F.exp(-total))).alias("Score"))
