"""Star-schema loading: staging text, dimensions, the observation fact, integrity checks.

Staging binds the clean columns by name and turns every value into trimmed text
(empty as null), the way a bulk text load would. Dimensions take the row with the
lowest row_id per key through `min_by` aggregates, which combine map-side, so a
key holding a large share of the rows never lands in one task whole.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from pointcount import schema
from pointcount.functions.labels import season_of_month
from pointcount.functions.text import blank_to_null, date_value, integral_value, iso_date_prefix
from pointcount.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_lookup, join_small, with_rank
from pointcount.session import shared_work_dir

UNIT, HABITAT = "Admin_Unit_Code", "Habitat_Source"

# Columns a staged row needs before it can load into the fact table.
REQUIRED_FOR_LOAD = [UNIT, "Plot_Name", "AOU_Code", "Observer", "Date", HABITAT, "Year"]


# --------------------------------------------------------------------------- staging

def stage_clean(clean: DataFrame, columns: Sequence[str] = schema.CLEAN_COLUMNS,
                carry: Sequence[str] = ("row_id",)) -> DataFrame:
    """Clean rows as text bound by column name: trimmed, empty as null.

    Booleans become 'True'/'False', dates 'yyyy-MM-dd', numbers their plain text.
    """
    types = {f.name: f.dataType for f in clean.schema.fields}
    out = [F.col(c) for c in carry]
    for c in columns:
        t = types[c]
        if isinstance(t, BooleanType):
            text = F.when(F.col(c), F.lit("True")).when(~F.col(c), F.lit("False"))
        else:
            text = F.col(c).cast("string")
        out.append(blank_to_null(text).alias(c))
    return clean.select(*out)


def filter_required(stg: DataFrame, required: Sequence[str] = REQUIRED_FOR_LOAD) -> DataFrame:
    """Staged rows with every required value present and a valid yyyy-MM-dd date prefix."""
    cond = iso_date_prefix("Date").isNotNull()
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return stg.where(cond)


def rejected_rows(aligned: DataFrame) -> DataFrame:
    """The sheet rows that can't load, as typed, with an array `Faults` of (Column, Problem, Value).

    A value is missing if it is null or only spaces; a date or year is invalid if cleaning
    gets nothing from other text.
    """
    invalid = {"Date": date_value("Date").isNull(), "Year": integral_value("Year", "int").isNull()}
    faults = [F.when(blank_to_null(c).isNull(), F.lit("missing")).when(invalid.get(c, F.lit(False)), F.lit("invalid"))
              for c in (UNIT, "Plot_Name", "AOU_Code", "Observer", "Date", "Year")]
    listed = F.array(*[F.struct(F.lit(c).alias("Column"), problem.alias("Problem"), F.col(c).alias("Value"))
                       for c, problem in zip((UNIT, "Plot_Name", "AOU_Code", "Observer", "Date", "Year"), faults)])
    return aligned.withColumn("Faults", F.filter(listed, lambda f: f["Problem"].isNotNull())).where(F.size("Faults") > 0)


# --------------------------------------------------------------------------- dimensions

def build_dim_admin_unit(parks: DataFrame) -> DataFrame:
    """Park units from the park seed; Park_Name falls back to the official name."""
    return parks.select(UNIT, "Admin_Unit_Name", "Region",
                        F.coalesce("Park_Name", "Admin_Unit_Name").alias("Park_Name"),
                        "State", "lat", "lon")


def build_dim_date(spark: SparkSession, start: str = schema.CALENDAR_START,
                   end: str = schema.CALENDAR_END) -> DataFrame:
    """One row per calendar day between start and end, with its calendar attributes."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("Date_Value"))
    d = F.col("Date_Value")
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("Date_Key"),
        d,
        F.year(d).cast("smallint").alias("Year"),
        F.month(d).cast("smallint").alias("Month"),
        F.date_format(d, "MMMM").alias("Month_Name"),
        F.quarter(d).cast("smallint").alias("Quarter"),
        season_of_month(F.month(d)).alias("Season"),
        F.date_format(d, "EEEE").alias("Day_of_Week"))


def _first_by_row_id(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Per key, the values of `cols` from the row with the lowest row_id.

    A first pass finds those ids with a hash aggregate, so only the rows that carry them are
    sorted by the second, which keeps whole rows.
    """
    df = join_small(df, df.groupBy(key).agg(F.min("row_id").alias("row_id")), on=[key, "row_id"], how="left_semi")
    pick = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("row_id")).alias("_first")
    return df.groupBy(key).agg(pick).select(key, *[F.col(f"_first.{c}").alias(c) for c in cols])


def build_dim_species(stg: DataFrame) -> DataFrame:
    """One row per species code among staged rows with code and both names present."""
    named = stg.where(F.col("AOU_Code").isNotNull() & F.col("Common_Name").isNotNull()
                      & F.col("Scientific_Name").isNotNull())
    first = _first_by_row_id(named, "AOU_Code", [
        "Common_Name", "Scientific_Name", "AcceptedTSN", "TaxonCode",
        "PIF_Watchlist_Status", "Regional_Stewardship_Status"])
    return first.select(
        "AOU_Code", "Common_Name", "Scientific_Name",
        integral_value("AcceptedTSN").alias("AcceptedTSN"),
        integral_value("TaxonCode").alias("TaxonCode"),
        F.col("PIF_Watchlist_Status").eqNullSafe("True").alias("PIF_Watchlist_Status"),
        F.col("Regional_Stewardship_Status").eqNullSafe("True").alias("Regional_Stewardship_Status"))


def build_dim_plot(stg: DataFrame) -> DataFrame:
    """One row per plot among staged rows with plot and location type present."""
    placed = stg.where(F.col("Plot_Name").isNotNull() & F.col("Location_Type").isNotNull())
    return _first_by_row_id(placed, "Plot_Name",
                            ["Site_Name", UNIT, "Sub_Unit_Code", "Location_Type"])


def build_dim_observer(stg: DataFrame) -> DataFrame:
    """Distinct staged observer names numbered 1..n in code-point order of the name.

    The numbering window runs over distinct names only, never over detections.
    """
    names = stg.where(F.col("Observer").isNotNull()).select(
        F.col("Observer").alias("Observer_Name")).distinct()
    return names.select(F.row_number().over(Window.orderBy("Observer_Name")).cast("int")
                        .alias("Observer_ID"), "Observer_Name")


# --------------------------------------------------------------------------- fact

def number_rows(df: DataFrame, order_col: str = "row_id", out: str = "Observation_ID",
                tie_break: Sequence[str] = (HABITAT,), bucket: int | None = None,
                max_bucket: int = 1 << 20, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Number rows 1..n in `order_col` order without a single-partition window.

    Unless ids repeat or are widely scattered, each row counts the ids before its own (see
    `with_rank`) and stays where it is. Otherwise, or if `bucket` is given, rows fall into fixed-width buckets of the order column; bucket sizes give each
    bucket's offset (a running sum over bucket rows only), and a row_number within
    the bucket finishes the number. Unless `bucket` is given, the width comes from
    the order column's range: narrow enough for at least eight buckets per core,
    never wider than `max_bucket` values, so no task receives an unbounded group
    and a small table is still numbered by every core.
    """
    ranked = with_rank(df, order_col, out) if bucket is None else None
    if ranked is not None:
        return ranked
    if bucket is None:
        lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
        cores = df.sparkSession.sparkContext.defaultParallelism
        span = 1 if lo is None else hi - lo + 1
        bucket = max(1, min(max_bucket, -(-span // (8 * cores))))
    b = F.floor(F.col(order_col) / F.lit(bucket)).cast("long")
    keyed = df.withColumn("_bucket", b)
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(running), F.lit(0))
                           .alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(order_col, *tie_break)
    numbered = join_small(keyed, offsets, on="_bucket", how="inner", max_rows=max_rows)
    return numbered.withColumn(out, (F.col("_offset") + F.row_number().over(within))
                               .cast("bigint")).drop("_bucket", "_offset")


def build_fact(stg: DataFrame, dim_observer: DataFrame, loaded_at: dt.datetime | None = None,
               with_ids: bool = True, carry: Sequence[str] = ()) -> DataFrame:
    """Observation fact rows: required staged rows, typed, with surrogate keys.

    Observation_ID numbers the loading rows 1..n by row_id (skipped when
    `with_ids` is false, for analyses that do not need it). Observer_ID comes
    from the observer dimension by name. Loaded_At is one timestamp for the load.
    Staged columns named in `carry` come last, unchanged.
    """
    loaded_at = loaded_at or dt.datetime.now().replace(microsecond=0)
    rows = filter_required(stg)
    observers = dim_observer.select(F.col("Observer_Name").alias("Observer"), "Observer_ID")
    rows = join_small(rows, observers, on="Observer", how="inner")

    def flag(c):
        return F.when(F.col(c) == "True", F.lit(True)).when(F.col(c) == "False", F.lit(False))

    date = iso_date_prefix("Date")
    fact = rows.select(
        "row_id", UNIT, "Plot_Name",
        (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int").alias("Date_Key"),
        "Observer_ID", "AOU_Code", HABITAT,
        F.col("Year").try_cast("smallint").alias("Year"),
        F.col("Visit").try_cast("smallint").alias("Visit"),
        "Interval_Length",
        F.col("Interval_Mid_Min").try_cast("decimal(5,2)").alias("Interval_Mid_Min"),
        "ID_Method", "Start_Time", "End_Time",
        F.col("Start_Hour").try_cast("smallint").alias("Start_Hour"),
        "Season", "Distance",
        F.col("Distance_Rank").try_cast("smallint").alias("Distance_Rank"),
        flag("Flyover_Observed").alias("Flyover_Observed"), "Sex",
        flag("Previously_Obs").alias("Previously_Obs"),
        flag("Initial_Three_Min_Cnt").alias("Initial_Three_Min_Cnt"),
        F.col("Temperature").try_cast("decimal(5,1)").alias("Temperature"),
        F.col("Humidity").try_cast("decimal(5,1)").alias("Humidity"),
        "Sky", "Sky_Clean", "Wind", "Wind_Category", "Disturbance", "Disturbance_Level",
        F.coalesce(flag("At_Risk"), F.lit(False)).alias("At_Risk"),
        F.lit(loaded_at).cast("timestamp").alias("Loaded_At"),
        "Source_Sheet", *carry)
    if not with_ids:
        return fact.withColumn("Observation_ID", F.lit(None).cast("bigint")).select(
            "Observation_ID", *[c for c in fact.columns])
    numbered = number_rows(fact)
    return numbered.select("Observation_ID", *[c for c in fact.columns])


def fact_keys(stg: DataFrame, dim_observer: DataFrame) -> DataFrame:
    """The ids and keys of the rows that `build_fact` gives, without their other columns."""
    observers = dim_observer.select(F.col("Observer_Name").alias("Observer"), "Observer_ID")
    date = iso_date_prefix("Date")
    keys = join_small(filter_required(stg), observers, on="Observer", how="inner").select(
        "row_id", UNIT, "Plot_Name", (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int").alias("Date_Key"),
        "Observer_ID", "AOU_Code", HABITAT)
    return number_rows(keys)


def typed_fact(clean: DataFrame) -> DataFrame:
    """The rows of `build_fact` typed straight from clean rows, for analyses.

    It has no surrogate ids but the observer's name, and no load time. Nothing is written
    or collected, so a query reads only the columns it uses. Weather columns that `clean`
    lacks are left out.
    """
    def text(c):
        return blank_to_null(c).alias(c)

    def number(c, kind):
        return F.col(c).try_cast(kind).alias(c)

    date = F.col("Date")
    required = date.isNotNull() & F.col("Year").isNotNull()
    for c in (UNIT, "Plot_Name", "AOU_Code", "Observer", HABITAT):
        required = required & (F.trim(c) != "")
    weather = [number(c, "decimal(5,1)") for c in ("Temperature", "Humidity") if c in clean.columns]
    return clean.where(required).select(
        "row_id", text(UNIT), text("Plot_Name"),
        (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int").alias("Date_Key"),
        text("Observer"), text("AOU_Code"), HABITAT, number("Year", "smallint"), number("Visit", "smallint"),
        text("Interval_Length"), number("Interval_Mid_Min", "decimal(5,2)"), text("ID_Method"),
        "Start_Time", "End_Time", number("Start_Hour", "smallint"), "Season", text("Distance"),
        number("Distance_Rank", "smallint"), "Flyover_Observed", text("Sex"), "Previously_Obs",
        "Initial_Three_Min_Cnt", *weather, text("Sky"), "Sky_Clean", text("Wind"), "Wind_Category",
        text("Disturbance"), "Disturbance_Level", "At_Risk", text("Source_Sheet"))


@dataclass
class Star:
    """The staged rows, five dimensions and the fact table of one load."""
    stg: DataFrame
    dim_admin_unit: DataFrame
    dim_date: DataFrame
    dim_species: DataFrame
    dim_plot: DataFrame
    dim_observer: DataFrame
    fact: DataFrame

    def tables(self) -> Mapping[str, DataFrame]:
        return {"dim_admin_unit": self.dim_admin_unit, "dim_date": self.dim_date,
                "dim_species": self.dim_species, "dim_plot": self.dim_plot,
                "dim_observer": self.dim_observer, "fact_observations": self.fact}


def written_copy(df: DataFrame, name: str) -> DataFrame:
    """Write a frame once under the shared checkpoint folder and read it back.

    The star's dimensions and fact table each scan the clean rows; without a
    written copy every scan would re-parse the raw text, and the fact's load filter
    would be rewritten through every cleaning expression down to the raw scan.
    The written table is computed once, in parallel; later scans read typed
    columns with pruning, and a lost executor recomputes from the written files
    rather than from the raw tables.
    """
    spark = df.sparkSession
    path = shared_work_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def build_star(clean: DataFrame, parks: DataFrame, loaded_at: dt.datetime | None = None,
               with_ids: bool = True, materialize: bool = True) -> Star:
    """Stage the clean rows and build every dimension and the fact table (lazily).

    With `materialize`, the clean rows are written once first (see `written_copy`).
    """
    spark = clean.sparkSession
    if materialize:
        clean = written_copy(clean, "clean-rows")
    stg = stage_clean(clean)
    observers, _ = bounded_lookup(build_dim_observer(stg))
    return Star(stg=stg, dim_admin_unit=build_dim_admin_unit(parks), dim_date=build_dim_date(spark),
                dim_species=build_dim_species(stg), dim_plot=build_dim_plot(stg),
                dim_observer=observers,
                fact=build_fact(stg, observers, loaded_at, with_ids=with_ids))


def read_star(clean: DataFrame, parks: DataFrame) -> Star:
    """The star for analyses that show no surrogate ids: lazy, without any written copy."""
    stg = stage_clean(clean, [c for c in schema.CLEAN_COLUMNS if c in clean.columns])
    return Star(stg=stg, dim_admin_unit=build_dim_admin_unit(parks), dim_date=build_dim_date(clean.sparkSession),
                dim_species=build_dim_species(stg), dim_plot=build_dim_plot(stg),
                dim_observer=build_dim_observer(stg), fact=typed_fact(clean))


# --------------------------------------------------------------------------- checks

def table_row_counts(star: Star) -> DataFrame:
    """(Table, Rows) for staging, the four loaded dimensions and the fact table."""
    tables = [("stg", star.stg), ("dim_admin_unit", star.dim_admin_unit),
              ("dim_species", star.dim_species), ("dim_plot", star.dim_plot),
              ("dim_observer", star.dim_observer), ("fact_observations", star.fact)]
    frames = [df.agg(F.count(F.lit(1)).alias("Rows")).select(F.lit(name).alias("Table"), "Rows")
              for name, df in tables]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def orphan_counts(fact: DataFrame, dim_species: DataFrame, dim_plot: DataFrame,
                  dim_date: DataFrame) -> DataFrame:
    """Fact rows whose species code, plot or date key has no dimension row."""
    checks = [("species", "AOU_Code", dim_species), ("plot", "Plot_Name", dim_plot),
              ("date", "Date_Key", dim_date)]
    frames = []
    for name, key, dim in checks:
        missing = join_small(fact.select(key), dim.select(key).distinct(), on=key, how="left_anti")
        frames.append(missing.agg(F.count(F.lit(1)).alias("Orphans"))
                      .select(F.lit(name).alias("Check"), "Orphans"))
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


# Declared keys, not-null columns and string bounds of the star schema.
PRIMARY_KEYS = {"dim_admin_unit": UNIT, "dim_species": "AOU_Code", "dim_plot": "Plot_Name",
                "dim_observer": "Observer_ID", "dim_date": "Date_Key",
                "fact_observations": "Observation_ID"}
NOT_NULL = {
    "dim_admin_unit": [UNIT],
    "dim_species": ["AOU_Code", "Common_Name", "Scientific_Name", "PIF_Watchlist_Status",
                    "Regional_Stewardship_Status"],
    "dim_plot": ["Plot_Name", UNIT, "Location_Type"],
    "dim_observer": ["Observer_Name"],
    "dim_date": ["Date_Key", "Date_Value", "Year", "Month", "Month_Name", "Quarter", "Season", "Day_of_Week"],
    "fact_observations": [UNIT, "Plot_Name", "Date_Key", "Observer_ID", "AOU_Code", HABITAT,
                          "Year", "At_Risk", "Loaded_At"],
}
STRING_BOUNDS = {
    "Admin_Unit_Code": 10, "Plot_Name": 20, "AOU_Code": 10, "Common_Name": 150,
    "Scientific_Name": 200, "Habitat_Source": 20, "Interval_Length": 20, "ID_Method": 30,
    "Season": 10, "Distance": 30, "Sex": 20, "Sky": 50, "Sky_Clean": 30, "Wind": 100,
    "Wind_Category": 20, "Disturbance": 100, "Disturbance_Level": 20, "Source_Sheet": 10,
    "Site_Name": 100, "Location_Type": 30, "Observer_Name": 150,
}
UNIQUE = {"dim_observer": ["Observer_Name"]}


def repeated_ids(df: DataFrame, key: str) -> DataFrame:
    """The rows of `df` among which any repeated value of `key`, a whole number, must lie; nulls too.

    Ids fall into ranges, and each task marks those that it sees in one bitmap per range. Merged, a
    range with more rows than marks has a repeated id. Only the rows of such ranges are left.
    """
    marked = (df.select(key).groupBy(F.bitmap_bucket_number(key).alias("_range"))
              .agg(F.count("*").alias("_rows"), F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(key))).alias("_ids"))
              .where("_range IS NULL OR _rows > _ids").select("_range"))
    ranges, small = bounded_lookup(marked)
    same = F.bitmap_bucket_number(key).eqNullSafe(F.col("_range"))
    return df.select(key).join(F.broadcast(ranges) if small else ranges, same, "left_semi")


def _key_violations(df: DataFrame, key: str) -> DataFrame:
    if dict(df.dtypes)[key] == "bigint":
        df = repeated_ids(df, key)
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    bad = F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n")).otherwise(F.lit(0))
    return per_key.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("bigint").alias("Violations"))


def constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violations per table and declared rule: key, unique, not null, string length."""
    frames = []
    for table, df in tables.items():
        key = PRIMARY_KEYS[table]
        frames.append(_key_violations(df, key).select(
            F.lit(table).alias("Table"), F.lit("primary_key").alias("Rule"), "Violations"))
        for col in UNIQUE.get(table, []):
            dup = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
            frames.append(dup.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0))
                                  .cast("bigint").alias("Violations"))
                          .select(F.lit(table).alias("Table"), F.lit("unique").alias("Rule"),
                                  "Violations"))
        rules = [(f"not_null:{c}", F.col(c).isNull()) for c in NOT_NULL[table]]
        rules += [(f"length:{c}", F.char_length(F.col(c)) > F.lit(n))
                  for c, n in STRING_BOUNDS.items() if c in df.columns]
        if rules:
            counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint").alias(name)
                              for name, cond in rules])
            frames.append(counts.unpivot([], [name for name, _ in rules], "Rule", "Violations")
                          .select(F.lit(table).alias("Table"), "Rule", "Violations"))
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result
