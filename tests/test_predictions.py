"""Detection chances, label spellings and at-risk predictions on small made-up rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from pointcount.operators.prediction import INPUTS, predict_at_risk
from pointcount.operators.surveys import detection_probability
from pointcount.operators.variants import label_variants
from pointcount.plans import analyses
from pointcount.plans.inputs import clean_rows


def test_detection_probability(spark):
    species = {"Wren": (8, 4, 2, 1), " Owl": (5, 0, 0, 0), "Jay": (3, 3, 3, 3), "Kite": (0, 0, 0, 2), " ": (1, 1, 1, 1)}
    rows = [(name, 1.25 + 2.5 * j) for name, counts in species.items() for j, n in enumerate(counts) for _ in range(n)]
    obs = spark.createDataFrame([*rows, ("Wren", None), (None, 1.25)], "Common_Name string, Interval_Mid_Min double")
    got = {r[0]: tuple(r)[1:] for r in detection_probability(obs).collect()}
    assert set(got) == {"Wren", "Owl", "Jay", "Kite"}
    assert got["Wren"] == pytest.approx((15, 0.5, 0.9375, 16.0))
    assert got["Owl"] == (5, 1.0, 1.0, 5.0)
    assert got["Jay"] == (12, 0.0, 0.0, None) and got["Kite"] == (2, 0.0, 0.0, None)


def test_label_variants(spark):
    names = ["Ann  Lee", "ann lee ", "ann lee", "Ann Lee", "Ånn Lee", " ", None, "BOB", "bob"]
    rows = spark.createDataFrame([(n,) for n in names], "Observer string")
    got = {r["Value"]: tuple(r)[2:] for r in label_variants(rows, {"observer": "Observer"}).collect()}
    assert got == {"Ann  Lee": (1, "Ann Lee", True), "ann lee ": (1, "Ann Lee", True), "ann lee": (1, "Ann Lee", True),
                   "Ann Lee": (1, "Ann Lee", False), "Ånn Lee": (1, "Ånn Lee", False), "BOB": (1, "BOB", False),
                   "bob": (1, "BOB", True)}


def test_label_variants_of_the_tables(spark, odd_dir):
    got = analyses.resolve_label_variants(spark, odd_dir)
    again = got.alias("a").join(got.alias("b"), F.expr("a.Domain = b.Domain AND a.Canonical = b.Value"))
    assert again.where("b.Is_Variant").count() == 0
    assert got.count() == got.select("Domain", "Value").distinct().count() > 0


def test_predictions_beat_the_habitat_share(spark, medium_dir):
    obs = clean_rows(spark, medium_dir)
    # Observed metrics stay with the session; a later prediction must not depend on them.
    counted = Observation("rows")
    obs.observe(counted, F.count("*").alias("n")).write.format("noop").mode("overwrite").save()
    assert counted.get["n"] > 0
    shares = obs.where(F.col("Year") < obs.agg(F.max("Year")).first()[0]).groupBy("Habitat_Source").agg(
        F.avg(F.col("At_Risk").cast("double")).alias("share"))
    scored = analyses.predict_at_risk(spark, medium_dir).join(obs.drop("At_Risk"), "row_id").join(shares, "Habitat_Source")

    def loss(p):
        p = F.least(F.greatest(F.col(p), F.lit(1e-6)), F.lit(1 - 1e-6))
        return F.avg(-F.log(F.when(F.col("At_Risk"), p).otherwise(1 - p)))

    model, share, rows, nulls = scored.agg(loss("Score"), loss("share"), F.count("*"), F.count_if(F.isnull("Score"))).first()
    assert rows > 0 and nulls == 0 and math.isfinite(model) and model <= share + 0.01
    assert scored.groupBy(*INPUTS).agg(F.count_distinct("Score").alias("n")).where("n > 1").count() == 0


def test_predictions_of_few_rows(spark):
    columns = ("row_id bigint, Year int, At_Risk boolean, Habitat_Source string, Admin_Unit_Code string, Location_Type string, "
               "Month int, Start_Hour int, Sky_Clean string, Wind_Category string, Disturbance_Level string, "
               "Temperature double, Humidity double")

    def detection(key, year, risk=False, unit="ANTI"):
        return (key, year, risk, "Forest", unit, *[None] * 8)

    for rows in ([], [detection(1, None)], [detection(1, 2020), detection(2, 2020, True)]):
        assert predict_at_risk(spark.createDataFrame(rows, columns)).collect() == []
    got = predict_at_risk(spark.createDataFrame(
        [detection(1, 2019), detection(2, 2020, True, unit="NEW"), detection(3, 2020), detection(4, None)], columns)).collect()
    assert {r["row_id"] for r in got} == {2, 3} and all(0 <= r["Score"] <= 0.5 for r in got)
