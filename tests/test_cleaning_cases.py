"""Hand-written edge cases of the cleaning steps, on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pointcount.functions import text as T
from pointcount import schema
from pointcount.operators import clean as C
from pointcount.operators.align import align_schema

TEXT_COLS = [c for c in schema.ALIGNED_COLUMNS if c != "Habitat_Source"]


def raw_rows(spark, rows, habitat="Forest"):
    """Aligned sheet rows; unspecified columns are null text."""
    records = []
    for i, values in enumerate(rows):
        rec = {c: None for c in TEXT_COLS}
        rec.update(values)
        rec["row_id"] = i
        records.append(rec)
    ddl = "row_id bigint, " + ", ".join(f"{c} string" for c in TEXT_COLS)
    df = spark.createDataFrame([tuple(r[c] for c in ["row_id", *TEXT_COLS]) for r in records], ddl)
    return align_schema(df, habitat)


def by_id(df, col):
    return {r["row_id"]: r[col] for r in df.select("row_id", col).collect()}


def test_fences_cap_and_count(spark):
    temps = ["10", "11", "12", "13", "100", None]
    parsed = C.coerce_numeric(raw_rows(spark, [{"Temperature": t, "Admin_Unit_Code": "U"} for t in temps]))
    stats = C.survey_statistics(parsed)
    f = stats.fences.collect()[0]
    assert (f["Q1"], f["Q3"], f["Lower_Fence"], f["Upper_Fence"]) == (11.0, 13.0, 8.0, 16.0)
    capped = by_id(C.cap_outliers(parsed, stats.fences), "Temperature")
    assert capped[4] == 16.0 and capped[0] == 10.0 and capped[5] is None
    assert len(capped) == 6


def test_median_fill_and_empty_group(spark):
    rows = [{"Humidity": "40", "Admin_Unit_Code": "A"}, {"Humidity": "50", "Admin_Unit_Code": "A"},
            {"Humidity": None, "Admin_Unit_Code": "A"}, {"Humidity": None, "Admin_Unit_Code": "B"},
            {"Humidity": "33.3", "Admin_Unit_Code": None}, {"Humidity": None, "Admin_Unit_Code": None}]
    parsed = C.coerce_numeric(raw_rows(spark, rows))
    stats = C.survey_statistics(parsed)
    filled = by_id(C.impute_group_median(parsed, stats.medians), "Humidity")
    assert filled == {0: 40.0, 1: 50.0, 2: 45.0, 3: None, 4: 33.3, 5: None}
    many = C.survey_statistics(parsed, max_rows=2)
    assert many.few_habitats and not many.few_units
    assert by_id(C.apply_statistics(parsed, many), "Humidity") == filled


def test_rounding_half_even(spark):
    parsed = C.coerce_numeric(raw_rows(spark, [{"Humidity": "0.25", "Admin_Unit_Code": "A"}]))
    stats = C.survey_statistics(parsed)
    assert by_id(C.impute_group_median(parsed, stats.medians), "Humidity")[0] == 0.2


@pytest.mark.parametrize("text,expected", [
    ("CALM 4-7", "Calm"), ("21-30 mph", "Light Air"), ("Gale", "Strong"), ("  ", "Unknown"),
    (None, "Unknown"), ("Gentle breeze (8-12 mph), leaves in motion", "Gentle Breeze"),
])
def test_wind_classes(spark, text, expected):
    df = C.classify_wind(raw_rows(spark, [{"Wind": text}]))
    assert by_id(df, "Wind_Category")[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("No effect on count", "None"), ("Serious effect", "Other"), ("High noise level", "High"),
    ("SLIGHT effect", "Slight"), ("", "Unknown"),
])
def test_disturbance_levels(spark, text, expected):
    df = C.classify_disturbance(raw_rows(spark, [{"Disturbance": text}]))
    assert by_id(df, "Disturbance_Level")[0] == expected


def test_booleans_and_at_risk(spark):
    values = ["True", "0", "1.0", "yes", None, " TRUE ", "0.0"]
    df = C.flag_at_risk(C.normalize_booleans(raw_rows(
        spark, [{"PIF_Watchlist_Status": v} for v in values])))
    assert by_id(df, "PIF_Watchlist_Status") == {0: True, 1: False, 2: True, 3: None, 4: None,
                                                 5: True, 6: False}
    assert by_id(df, "At_Risk") == {0: True, 1: False, 2: True, 3: False, 4: False, 5: True, 6: False}


def test_times(spark):
    values = ["6:05:00", "06:05", "06:05:00.5", "dawn", " 23:59:59 ", "24:00:00", None]
    df = C.parse_times(raw_rows(spark, [{"Start_Time": v} for v in values]))
    assert by_id(df, "Start_Time") == {0: "06:05:00", 1: None, 2: None, 3: None, 4: "23:59:59",
                                       5: None, 6: None}
    assert by_id(df, "Start_Hour")[0] == 6


def test_integral_text(spark):
    df = C.coerce_integral(raw_rows(spark, [{"AcceptedTSN": v} for v in ["179276.0", "abc", " 12 ", "1.5"]]))
    assert by_id(df, "AcceptedTSN") == {0: 179276, 1: None, 2: 12, 3: None}


def test_integral_text_is_cut_at_its_point(spark):
    texts = ["2019.", "-5.00", "+7", "007.0", "1.0.0", "2019.0\u2028", "99999999999", ".0"]
    got = spark.createDataFrame([(t,) for t in texts], "c string").select(T.integral_value("c", "int"))
    assert [r[0] for r in got.collect()] == [2019, -5, 7, 7, None, None, None, None]
    assert "regexp_replace" not in got._jdf.queryExecution().analyzed().toString()


def test_dates_and_seasons(spark):
    values = ["2019-06-02", "2019-06-02 00:00:00", "bad date", "TBD", "", "2019-02-30", "2019-12-01"]
    df = C.derive_calendar(raw_rows(spark, [{"Date": v} for v in values]))
    got = {r["row_id"]: (str(r["Date"]) if r["Date"] else None, r["Month_Name"], r["Season"])
           for r in df.collect()}
    assert got[0] == ("2019-06-02", "Jun", "Summer") and got[1] == got[0]
    assert got[2] == got[3] == got[4] == got[5] == (None, None, None)
    assert got[6] == ("2019-12-01", "Dec", "Winter")


def test_labels(spark):
    rows = [{"Sex": None, "Sky": " Partly Cloudy ", "Distance": " 50 - 100 Meters ",
             "Interval_Length": "0-2.5 min"},
            {"Sex": " Male ", "Sky": "Hail", "Distance": None, "Interval_Length": "0 - 2.5 min"}]
    df = (raw_rows(spark, rows).transform(C.fill_default).transform(C.standardize_sky)
          .transform(C.rank_distance).transform(C.interval_midpoint))
    r = {x["row_id"]: x for x in df.collect()}
    assert (r[0]["Sex"], r[0]["Sky_Clean"], r[0]["Distance_Rank"], r[0]["Interval_Mid_Min"]) == \
        ("Undetermined", "Partly Cloudy", 2, 1.25)
    assert (r[1]["Sex"], r[1]["Sky_Clean"], r[1]["Distance_Clean"], r[1]["Interval_Mid_Min"]) == \
        ("Male", "Other", None, None)


def test_cleaning_keeps_every_row(spark, small_dir):
    from pointcount.plans.inputs import aligned_rows, clean_rows
    aligned = aligned_rows(spark, small_dir)
    clean = clean_rows(spark, small_dir)
    assert clean.count() == aligned.count()
    assert clean.columns == ["row_id", *schema.CLEAN_COLUMNS]
    fences = {r["Habitat_Source"]: r for r in C.survey_statistics(
        C.coerce_numeric(aligned)).fences.collect()}
    outside = clean.where(F.col("Temperature").isNotNull()).collect()
    for r in outside:
        f = fences[r["Habitat_Source"]]
        assert f["Lower_Fence"] <= r["Temperature"] <= f["Upper_Fence"]


def test_white_space_is_looked_for_before_it_is_cut(spark):
    texts = ["", " ", "a", " a", "a ", "\ta b\n", "\x0b\x0ca\r", "\x01a", "a\x01 ", "\u00a0a\u00a0", "é \n\t", None]
    got = spark.createDataFrame([(t,) for t in texts], "c string").select("c", T.strip("c").alias("s"))
    assert [r["s"] for r in got.collect()] == [t if t is None else t.strip(T.WHITE_SPACE) for t in texts]
    assert "CASE WHEN" in got._jdf.queryExecution().analyzed().toString()
