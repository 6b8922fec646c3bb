"""Cleaning operators: typed, standardised detection rows from aligned sheet text.

Each operator is a DataFrame -> DataFrame transform that adds or replaces
columns and never drops a row. `clean_observations` chains them. Two steps need
statistics over all rows (temperature fences per habitat, humidity medians per
habitat and park unit); those are small aggregates computed in one pass and
broadcast back after a size check, so detection rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcount import schema
from pointcount.functions.labels import (first_match, lookup, month_abbreviation,
                                         season_of_month)
from pointcount.functions.numeric import round_half_even
from pointcount.functions.text import (date_value, decimal_value, hour_of, integral_value,
                                       strip, text_flag, time_text)
from pointcount.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_lookup
from pointcount.operators.quantiles import exact_quantiles

HABITAT = "Habitat_Source"
UNIT = "Admin_Unit_Code"


def derive_calendar(df: DataFrame, col: str = "Date") -> DataFrame:
    """Parse the survey date (bad -> null) and add Month, Month_Name and Season."""
    return add_calendar(df.withColumn(col, date_value(col)), col)


def add_calendar(df: DataFrame, col: str = "Date") -> DataFrame:
    """Add Month, Month_Name and Season of a date column."""
    month = F.month(col)
    return df.withColumns({
        "Month": month,
        "Month_Name": month_abbreviation(month),
        "Season": season_of_month(month),
    })


def parse_times(df: DataFrame, start: str = "Start_Time", end: str = "End_Time") -> DataFrame:
    """Normalise both survey times to 'HH:mm:ss' text (bad -> null) and add Start_Hour."""
    df = df.withColumns({start: time_text(start), end: time_text(end)})
    return df.withColumn("Start_Hour", hour_of(start))


def coerce_numeric(df: DataFrame, cols: Sequence[str] = ("Temperature", "Humidity")) -> DataFrame:
    """Turn plain decimal text into doubles; words, units and 'NaN' become null."""
    return df.withColumns({c: decimal_value(c) for c in cols})


def coerce_integral(df: DataFrame, cols: dict[str, str] | None = None) -> DataFrame:
    """Turn integral text (a zero fraction accepted) into integers; else null."""
    cols = cols or {"Year": "int", "Visit": "int", "AcceptedTSN": "bigint", "TaxonCode": "bigint"}
    return df.withColumns({c: integral_value(c, t) for c, t in cols.items()})


# --------------------------------------------------------------------------- statistics

def iqr_fences(df: DataFrame, col: str = "Temperature", by: Sequence[str] = (HABITAT,),
               k: float = 1.5) -> DataFrame:
    """Per group: interpolated Q1 and Q3 of the non-null values and the IQR fences.

    Quartiles interpolate linearly at position p*(n-1). Fences are
    Q1 - k*IQR and Q3 + k*IQR rounded to one decimal, ties to even.
    """
    return _fences_from_quartiles(exact_quantiles(df, by, col, (0.25, 0.75)), k)


def _fences_from_quartiles(quart: DataFrame, k: float) -> DataFrame:
    q1 = F.col("Quantiles")[0]
    q3 = F.col("Quantiles")[1]
    iqr = q3 - q1
    return (quart
            .withColumns({"Q1": q1, "Q3": q3,
                          "Lower_Fence": round_half_even(q1 - F.lit(k) * iqr, 1),
                          "Upper_Fence": round_half_even(q3 + F.lit(k) * iqr, 1)})
            .drop("Quantiles"))


@dataclass
class SurveyStatistics:
    """Small per-group statistics that cleaning joins back onto detection rows."""
    fences: DataFrame        # Habitat_Source, Q1, Q3, Lower_Fence, Upper_Fence
    medians: DataFrame       # Habitat_Source, Admin_Unit_Code, Humidity_Median
    few_habitats: bool       # whether the fences are small enough to broadcast
    few_units: bool          # whether the medians are


def survey_statistics(parsed: DataFrame, temperature: str = "Temperature",
                      humidity: str = "Humidity", k: float = 1.5,
                      max_rows: int = DEFAULT_BROADCAST_ROWS) -> SurveyStatistics:
    """Temperature fences per habitat and humidity medians per habitat and unit.

    One scan counts the values of both, and the counts give exact quantiles however many
    different values there are. `parsed` must hold numeric Temperature and Humidity (see
    `coerce_numeric`). The result is checked for size and, when small, held as local
    relations so every later join broadcasts it. The few fences are checked on their own when
    there are too many medians: without a broadcast, that join would shuffle all rows on two
    habitats.
    """
    measures = parsed.select(F.inline(F.array(
        F.struct(F.lit("t").alias("Measure"), HABITAT, F.lit(None).cast("string").alias(UNIT), F.col(temperature).alias("Value")),
        F.struct(F.lit("h").alias("Measure"), HABITAT, UNIT, F.col(humidity).alias("Value")))))
    stats = exact_quantiles(measures, ["Measure", HABITAT, UNIT], "Value", (0.25, 0.5, 0.75))
    stats, small = bounded_lookup(stats, max_rows)
    fences = _fences_from_quartiles(
        stats.where("Measure = 't'").select(HABITAT, F.array(F.col("Quantiles")[0], F.col("Quantiles")[2]).alias("Quantiles")), k)
    few_habitats = small
    if not small:
        fences, few_habitats = bounded_lookup(fences, max_rows)
    medians = (stats.where((F.col("Measure") == "h") & F.col(UNIT).isNotNull())
               .select(HABITAT, UNIT, F.col("Quantiles")[1].alias("Humidity_Median")))
    return SurveyStatistics(fences, medians, few_habitats, small)


def _hint(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def cap_outliers(df: DataFrame, fences: DataFrame, col: str = "Temperature",
                 by: Sequence[str] = (HABITAT,), small: bool = True) -> DataFrame:
    """Clip values into their group's fences and round to one decimal (ties to even).

    Rows are never dropped and a null value stays null.
    """
    f = fences.select(*by, F.col("Lower_Fence").alias("_lo"), F.col("Upper_Fence").alias("_hi"))
    v = F.col(col)
    clipped = F.when(v.isNotNull(),
                     round_half_even(F.least(F.greatest(v, F.col("_lo")), F.col("_hi")), 1))
    return df.join(_hint(f, small), on=list(by), how="left").withColumn(col, clipped).drop("_lo", "_hi")


def impute_group_median(df: DataFrame, medians: DataFrame, col: str = "Humidity",
                        by: Sequence[str] = (HABITAT, UNIT), small: bool = True) -> DataFrame:
    """Fill nulls with the group median and round every value to one decimal (ties to even).

    A group without values stays null; a row with a null key keeps its own value.
    """
    m = medians.select(*by, F.col("Humidity_Median").alias("_med"))
    filled = round_half_even(F.coalesce(F.col(col), F.col("_med")), 1)
    return df.join(_hint(m, small), on=list(by), how="left").withColumn(col, filled).drop("_med")


# --------------------------------------------------------------------------- labels

def fill_default(df: DataFrame, col: str = "Sex", value: str = schema.SEX_DEFAULT) -> DataFrame:
    """Null becomes the default, then white space is stripped (blank stays empty)."""
    return df.withColumn(col, strip(F.coalesce(F.col(col), F.lit(value))))


def normalize_booleans(df: DataFrame, cols: Iterable[str] = schema.FLAG_COLUMNS) -> DataFrame:
    """'true'/'1'/'1.0' -> true, 'false'/'0'/'0.0' -> false (any case), anything else -> null."""
    return df.withColumns({c: text_flag(c, schema.TRUE_SPELLINGS, schema.FALSE_SPELLINGS)
                           for c in cols})


def standardize_sky(df: DataFrame, col: str = "Sky", out: str = "Sky_Clean") -> DataFrame:
    """Map trimmed sky labels to their class; unmatched or null is 'Other'."""
    return df.withColumn(out, lookup(strip(col), schema.SKY_CLASSES, "Other"))


def rank_distance(df: DataFrame, col: str = "Distance") -> DataFrame:
    """Distance_Clean is the trimmed band; Distance_Rank is 1, 2, 3 or null."""
    df = df.withColumn("Distance_Clean", strip(col))
    return df.withColumn("Distance_Rank",
                         lookup("Distance_Clean", schema.DISTANCE_RANKS).cast("int"))


def interval_midpoint(df: DataFrame, col: str = "Interval_Length") -> DataFrame:
    """Midpoint in minutes of an exact count-interval label; else null."""
    return df.withColumn("Interval_Mid_Min",
                         lookup(col, schema.INTERVAL_MIDPOINTS).cast("double"))


def classify_wind(df: DataFrame, col: str = "Wind", out: str = "Wind_Category") -> DataFrame:
    """Wind class by first matching phrase; blank is 'Unknown', no match is 'Strong'."""
    return df.withColumn(out, first_match(col, schema.WIND_RULES, schema.WIND_DEFAULT))


def classify_disturbance(df: DataFrame, col: str = "Disturbance",
                         out: str = "Disturbance_Level") -> DataFrame:
    """Disturbance level by first matching phrase; blank is 'Unknown', no match 'Other'."""
    return df.withColumn(out, first_match(col, schema.DISTURBANCE_RULES,
                                          schema.DISTURBANCE_DEFAULT))


def flag_at_risk(df: DataFrame) -> DataFrame:
    """At_Risk: watchlisted or regional stewardship species; null flags count as false."""
    return df.withColumn("At_Risk",
                         F.col("PIF_Watchlist_Status").eqNullSafe(True)
                         | F.col("Regional_Stewardship_Status").eqNullSafe(True))


# --------------------------------------------------------------------------- whole job

def parse_fields(aligned: DataFrame) -> DataFrame:
    """Every row-local cleaning step (no statistics): types, vocabularies, classes.

    Values are parsed before any column is derived from them. Spark then works out all columns in
    two steps; each further one would copy the whole row.
    """
    return (aligned
            .withColumns({"Date": date_value("Date"), "Start_Time": time_text("Start_Time"), "End_Time": time_text("End_Time")})
            .transform(coerce_numeric)
            .transform(coerce_integral)
            .transform(fill_default)
            .transform(normalize_booleans)
            .transform(rank_distance)
            .transform(add_calendar)
            .withColumn("Start_Hour", hour_of("Start_Time"))
            .transform(standardize_sky)
            .transform(classify_wind)
            .transform(classify_disturbance)
            .transform(interval_midpoint)
            .transform(flag_at_risk))


def apply_statistics(parsed: DataFrame, stats: SurveyStatistics) -> DataFrame:
    """Cap temperature to its habitat fences and fill humidity from the unit medians."""
    return (parsed
            .transform(lambda d: cap_outliers(d, stats.fences, small=stats.few_habitats))
            .transform(lambda d: impute_group_median(d, stats.medians, small=stats.few_units)))


def clean_observations(aligned: DataFrame, carry: Sequence[str] = ("row_id",),
                       stats: SurveyStatistics | None = None) -> DataFrame:
    """The whole cleaning job: aligned sheet text -> the 43 typed clean columns.

    Statistics are computed over all rows of `aligned` (repeats included) unless
    given. Columns listed in `carry` (reader metadata) are kept in front.
    """
    parsed = parse_fields(aligned)
    stats = stats or survey_statistics(parsed)
    cleaned = apply_statistics(parsed, stats)
    return cleaned.select(*carry, *schema.CLEAN_COLUMNS)


# --------------------------------------------------------------------------- reloading

DATE_CANDIDATES = ("Observation_Date", "Date", "date", "OBS_DATE")


def normalize_loaded(df: DataFrame, date_candidates: Sequence[str] = DATE_CANDIDATES) -> DataFrame:
    """Normalise a reloaded clean table for the dashboard.

    Takes the first present date column (error if none), parses it as yyyy-MM-dd,
    recomputes Month, Month_Name and Year from it, defaults absent conservation
    flags to false and recomputes At_Risk (null counting as false).
    """
    date_col = next((c for c in date_candidates if c in df.columns), None)
    if date_col is None:
        raise ValueError(f"no date column among {list(date_candidates)}")
    date = F.try_to_date(F.col(date_col).cast("string"), "yyyy-MM-dd")
    out = df.withColumn("Date", date)
    out = out.withColumns({"Month": F.month("Date"), "Month_Name": month_abbreviation(F.month("Date")),
                           "Year": F.year("Date")})
    for flag in ("PIF_Watchlist_Status", "Regional_Stewardship_Status"):
        if flag not in out.columns:
            out = out.withColumn(flag, F.lit(False))
        else:
            out = out.withColumn(flag, text_flag(F.col(flag).cast("string"),
                                                 schema.TRUE_SPELLINGS, schema.FALSE_SPELLINGS))
    return flag_at_risk(out)
