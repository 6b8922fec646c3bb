"""Named jobs that write: the clean table, its CSV export, the star schema, merges.

Every job writes into a folder it is given (or a fresh run folder under the
session's shared `spark.checkpoint.dir`) and returns what it wrote, read back,
which also cuts the lineage of the computation that produced it.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from pointcount import schema
from pointcount.operators import clean as C
from pointcount.operators import warehouse as W
from pointcount.operators.align import align_habitats, union_sources
from pointcount.operators.communities import survey_table
from pointcount.operators.dedup import dedup_by_key, repeated_rows
from pointcount.operators.joins import drop_rows, join_small
from pointcount.operators.profile import null_profile
from pointcount.session import remove_work_dir, shared_work_dir
from pointcount.sources import catalog
from pointcount.sources.csv import read_clean_csv, read_text_csv, write_clean_csv
from pointcount.sources.tables import HABITAT_TABLES, read_detections, read_parks, read_sheets, read_workbook_files
from pointcount.sources.workbooks import FILE_COLUMNS, read_workbooks

log = logging.getLogger("pointcount.jobs")
HABITAT = "Habitat_Source"


@dataclass
class CleanReport:
    """What the cleaning job prints at its end."""
    rows: int
    fences: list = field(default_factory=list)
    capped_rows: int = 0
    filled_humidity: int = 0
    null_profile: list = field(default_factory=list)
    rows_before_dedup: int | None = None
    rows_after_exact_dedup: int | None = None


def write_clean_table(spark: SparkSession, data_dir: str, out_dir: str,
                      dedup: bool = False) -> CleanReport:
    """Ingest both habitat tables, clean every field and write the clean table as Parquet.

    Sheets without detection rows contribute nothing by construction. The table is
    partitioned by habitat. With `dedup`, exact repeats and then key repeats are
    removed after cleaning (statistics are taken before de-duplication). The clean rows
    are then written once as a working copy, which is removed after the final write;
    copies are found on its digests, and the ids to leave out give the row counts.
    Habitats are written one by one, so no row is sorted.
    """
    aligned = align_habitats(read_detections(spark, data_dir))
    parsed = C.parse_fields(aligned)
    stats = C.survey_statistics(parsed)
    fences = stats.fences.select(HABITAT, "Lower_Fence", "Upper_Fence")
    outside = ~F.col("Temperature").between(F.col("Lower_Fence"), F.col("Upper_Fence"))
    before = after_exact = None
    copies = [shared_work_dir(spark, "clean-before-dedup")] if dedup else []
    counts = []
    for habitat in HABITAT_TABLES.values():
        marked = join_small(parsed.where(F.col(HABITAT) == habitat), fences, on=HABITAT).withColumns(
            {"_capped": outside, "_unfilled": F.col("Humidity").isNull()})
        # Both counts are taken while the rows are written.
        counts.append(Observation(f"cleaning {habitat}"))
        result = C.apply_statistics(marked, stats).observe(
            counts[-1], F.count_if("_capped").alias("capped"),
            F.count_if(F.col("_unfilled") & F.col("Humidity").isNotNull()).alias("filled"),
        ).select("row_id", *schema.CLEAN_COLUMNS)
        _write_habitat(result, habitat, copies[0] if dedup else out_dir)
    if dedup:
        result = read_clean_table(spark, copies[0])
        before = result.count()
        repeats = W.written_copy(repeated_rows(result, schema.CLEAN_COLUMNS), "exact-repeats")
        after_exact = before - repeats.count()
        result = dedup_by_key(drop_rows(result, repeats, "row_id"))
        for habitat in HABITAT_TABLES.values():
            _write_habitat(result.where(F.col(HABITAT) == habitat), habitat, out_dir)
    written = spark.read.parquet(out_dir)
    for path in copies:
        remove_work_dir(spark, path)
    report = CleanReport(rows=written.count(), fences=[r.asDict() for r in stats.fences.collect()],
                         capped_rows=sum(c.get["capped"] for c in counts), filled_humidity=sum(c.get["filled"] for c in counts),
                         null_profile=[tuple(r) for r in null_profile(written).collect()],
                         rows_before_dedup=before, rows_after_exact_dedup=after_exact)
    if dedup:
        log.info("de-duplication: %d rows before, %d after exact, %d after key",
                 before, after_exact, report.rows)
    log.info("clean table: %s", report)
    return report


def _write_habitat(rows: DataFrame, habitat: str, out_dir: str) -> None:
    """Write the rows of one habitat as a partition of the clean table."""
    rows.drop(HABITAT).write.mode("errorifexists").parquet(f"{out_dir}/{HABITAT}={habitat}")


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """The clean table written by `write_clean_table`, in clean column order."""
    return spark.read.parquet(path).select("row_id", *schema.CLEAN_COLUMNS)


def clean_survey_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job into a fresh run folder and return the written table."""
    out = shared_work_dir(spark, "clean")
    write_clean_table(spark, data_dir, out)
    return read_clean_table(spark, out)


def clean_survey_workbooks_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job with de-duplication on; logs row counts around each step."""
    out = shared_work_dir(spark, "clean-dedup")
    write_clean_table(spark, data_dir, out, dedup=True)
    return read_clean_table(spark, out)


def export_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean rows as a headed CSV folder and return them read back by name."""
    from pointcount.plans.inputs import clean_rows
    out = shared_work_dir(spark, "clean-csv")
    write_clean_csv(clean_rows(spark, data_dir), out)
    return read_clean_csv(spark, out)


def normalize_loaded_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the exported clean CSV the way the dashboard does and normalise it."""
    from pointcount.plans.inputs import clean_rows
    out = shared_work_dir(spark, "clean-csv")
    write_clean_csv(clean_rows(spark, data_dir), out)
    loaded = C.normalize_loaded(read_text_csv(spark, out))
    return loaded.select(F.col("row_id").try_cast("bigint").alias("row_id"), "Date", "Month",
                         "Month_Name", "Year", "At_Risk")


def build_survey_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the survey table, one row per survey with its conditions and what it found."""
    from pointcount.plans.inputs import clean_rows
    return W.written_copy(survey_table(clean_rows(spark, data_dir)), "surveys")


def read_survey_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded XLSX workbooks into one table of detection rows, all values as text.

    Files that can't be read are listed in a table of their own, beside the rows.
    """
    out = shared_work_dir(spark, "workbooks")
    read_workbooks(read_workbook_files(spark, data_dir)).write.parquet(f"{out}/all")
    read = spark.read.parquet(f"{out}/all")
    read.where("Problem IS NOT NULL").select(*FILE_COLUMNS, "Problem").write.parquet(f"{out}/unreadable")
    log.info("%d workbooks can't be read: see %s", spark.read.parquet(f"{out}/unreadable").count(), f"{out}/unreadable")
    return read.where("Problem IS NULL").drop("Problem")


# --------------------------------------------------------------------------- warehouse

FACT_COLUMNS = [
    "Observation_ID", "row_id", "Admin_Unit_Code", "Plot_Name", "Date_Key", "Observer_ID",
    "AOU_Code", "Habitat_Source", "Year", "Visit", "Interval_Length", "Interval_Mid_Min",
    "ID_Method", "Start_Time", "End_Time", "Start_Hour", "Season", "Distance", "Distance_Rank",
    "Flyover_Observed", "Sex", "Previously_Obs", "Initial_Three_Min_Cnt", "Temperature",
    "Humidity", "Sky", "Sky_Clean", "Wind", "Wind_Category", "Disturbance", "Disturbance_Level",
    "At_Risk", "Loaded_At", "Source_Sheet",
]


def load_star(spark: SparkSession, data_dir: str, database: str = "survey",
              location: str | None = None, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Stage the clean rows, publish the dimension and fact tables at once, register the views.

    Logs the table row counts and the orphan counts after loading; returns the
    fact table as stored in the catalog.
    """
    from pointcount.plans.inputs import clean_rows
    star = W.build_star(clean_rows(spark, data_dir), read_parks(spark, data_dir), loaded_at)
    names = catalog.write_star(spark, star.tables(), database, location)
    catalog.register_views(spark, database)
    stored = {k: spark.table(v) for k, v in names.items()}
    log.info("row counts: %s", W.table_row_counts(W.Star(
        stg=star.stg, fact=stored["fact_observations"],
        **{k: stored[k] for k in ("dim_admin_unit", "dim_date", "dim_species", "dim_plot",
                                  "dim_observer")})).collect())
    log.info("orphans: %s", W.orphan_counts(stored["fact_observations"], stored["dim_species"],
                                            stored["dim_plot"], stored["dim_date"]).collect())
    return stored["fact_observations"].select(*FACT_COLUMNS)


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema into a survey database placed in a fresh run folder."""
    return load_star(spark, data_dir, database="survey",
                     location=shared_work_dir(spark, "survey-db"))


def publish_survey_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, publish its views and report what another session reads in them."""
    database = "survey_views"
    load_star(spark, data_dir, database, location=shared_work_dir(spark, "survey-views-db"))
    reader, rows = spark.newSession(), []
    for view in catalog.SURVEY_VIEWS:
        data = reader.table(f"`{database}`.`{view}`")
        total = next(c for c in ("Total_Observations", "Observations") if c in data.columns)
        rows.append((view, *data.agg(F.count("*"), F.coalesce(F.sum(total), F.lit(0))).first()))
    return spark.createDataFrame(rows, "View string, Rows bigint, Observations bigint")


def find_species_records(spark: SparkSession, data_dir: str, codes: Sequence[str] | None = None,
                         at_risk_only: bool = False) -> DataFrame:
    """Load the star schema and look up the records of some species in it."""
    database = "survey_lookup"
    load_star(spark, data_dir, database, location=shared_work_dir(spark, "survey-lookup-db"))
    return catalog.species_records(spark, database, codes, at_risk_only).select(
        "Observation_ID", "AOU_Code", "Admin_Unit_Code", "Plot_Name", "Date_Key", "Observer_ID", HABITAT, "At_Risk")


def publish_star_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star as it stood at the end of each year, and count what every release holds.

    A release is loaded from the workbooks saved up to the end of its year, with the weather statistics
    of those rows. The rows are parsed and written once for all releases; a release only adds its statistics.
    """
    home = shared_work_dir(spark, "star-releases")
    database = home.rsplit("/", 1)[-1].replace("-", "_")
    carry = ("row_id", "file_modified_at")
    parsed = W.written_copy(C.parse_fields(align_habitats(read_detections(spark, data_dir), carry)), "parsed-rows")
    saved = F.year("file_modified_at")
    for (year,) in parsed.select(saved).distinct().orderBy(saved).collect():
        rows = parsed.where(saved <= year)
        clean = C.apply_statistics(rows, C.survey_statistics(rows)).select("row_id", *schema.CLEAN_COLUMNS)
        star = W.build_star(clean, read_parks(spark, data_dir), materialize=False)
        catalog.write_star(spark, star.tables(), database, home, release=year)
    counted = {"fact_observations": "Facts", "dim_species": "Species", "dim_plot": "Plots", "dim_observer": "Observers"}
    if not spark.catalog.databaseExists(database):
        return spark.createDataFrame([], f"Release int, {', '.join(f'{c} bigint' for c in counted.values())}, Is_Current boolean")
    found = catalog.star_releases(spark, database)
    for name, column in counted.items():
        sizes = spark.table(f"`{database}`.`{name}_loads`").groupBy("Load").agg(F.count("*").alias(column))
        found = found.join(sizes, "Load", "left").fillna(0, [column])
    return found.select("Release", *counted.values(), "Is_Current")


def rejected_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the detections that can't load to a quarantine table and list their faulty values.

    The table keeps every value as typed. The result has one row per detection and faulty
    column, with the place in the workbooks where to mend it.
    """
    aligned = align_habitats(read_detections(spark, data_dir), ("row_id", "source_file", "sheet_row"))
    out = shared_work_dir(spark, "quarantine")
    W.rejected_rows(aligned).write.parquet(out)
    return spark.read.parquet(out).select("row_id", "source_file", "Source_Sheet", "sheet_row", F.inline("Faults"))


# --------------------------------------------------------------------------- imports

SHEET_ROW = ("row_id", "file_id", "source_file", "sheet_row")


def import_workbooks(spark: SparkSession, files: DataFrame, target: str) -> DataFrame:
    """Import uploaded workbooks that `target` doesn't have yet; returns the log of all imports.

    The folder holds the fact rows, the dimensions, the rejected rows as typed, and the log, one row
    per file. Facts and rejected rows carry the id of their import, and only imports in the log count.
    It is written last, so what a stopped import left behind is never read.
    """
    log_dir, dims, run = f"{target}/import_log", f"{target}/dims", uuid.uuid4().hex
    done = _read_if_present(spark, log_dir)
    new = files if done is None else join_small(files, done.select("file_id"), on="file_id", how="left_anti")
    read = W.written_copy(read_workbooks(new), "uploaded-rows")
    # Rows are numbered within their file, so that ids stay the same whatever else is imported.
    place = F.row_number().over(Window.partitionBy("file_id").orderBy("Source_Sheet", "sheet_row"))
    aligned = (read.where("Problem IS NULL").withColumn("row_id", F.shiftleft("file_id", 32) + place)
               .select(*SHEET_ROW, *schema.ALIGNED_COLUMNS))
    stg = W.stage_clean(W.written_copy(C.clean_observations(aligned, SHEET_ROW), "uploaded-clean"), carry=SHEET_ROW)
    observers = _extend_observers(spark, stg, f"{dims}/dim_observer")
    _extend_dim(spark, W.build_dim_species(stg), "AOU_Code", f"{dims}/dim_species")
    _extend_dim(spark, W.build_dim_plot(stg), "Plot_Name", f"{dims}/dim_plot")
    facts = W.build_fact(stg, observers, with_ids=False, carry=SHEET_ROW[1:]).drop("Observation_ID")
    facts.withColumn("Import", F.lit(run)).write.mode("append").parquet(f"{target}/fact_observations")
    W.rejected_rows(aligned).withColumn("Import", F.lit(run)).write.mode("append").parquet(f"{target}/rejected")

    def written(name: str) -> DataFrame:
        return spark.read.parquet(f"{target}/{name}").where(F.col("Import") == run)

    day = F.to_date(F.col("Date_Key").cast("string"), "yyyyMMdd")
    found = read.groupBy("file_id").agg(F.bool_and(F.isnull("Problem")).alias("Readable"),
                                        F.count_distinct("Source_Sheet").alias("Sheets"), F.count("sheet_row").alias("Rows_Read"))
    loaded = written("fact_observations").groupBy("file_id").agg(
        F.count("*").alias("Rows_Loaded"), F.min(day).alias("First_Date"), F.max(day).alias("Last_Date"))
    rejected = written("rejected").groupBy("file_id").agg(F.count("*").alias("Rows_Rejected"))
    counts = ["Sheets", "Rows_Read", "Rows_Loaded", "Rows_Rejected"]
    entries = (new.select(*FILE_COLUMNS).join(found, "file_id", "left").join(loaded, "file_id", "left").join(rejected, "file_id", "left")
               .fillna(0, counts).fillna(True, ["Readable"])
               .select(*FILE_COLUMNS, "Readable", *counts, "First_Date", "Last_Date", F.lit(run).alias("Import")))
    entries.write.mode("append").parquet(log_dir)
    return spark.read.parquet(log_dir)


def imported_facts(spark: SparkSession, target: str) -> DataFrame:
    """The fact rows of all finished imports."""
    finished = spark.read.parquet(f"{target}/import_log").select("Import").distinct()
    return join_small(spark.read.parquet(f"{target}/fact_observations"), finished, on="Import", how="left_semi")


def import_uploaded_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the uploaded workbooks and return the import log, one row per file."""
    target = shared_work_dir(spark, "import")
    return import_workbooks(spark, read_workbook_files(spark, data_dir), target).drop("Import")


# --------------------------------------------------------------------------- merges

SHEET_KEY = ["source_file", "Source_Sheet", "sheet_row"]
WORKBOOK = ["source_file", "file_modified_at"]
READER_CARRY = ("row_id", "source_file", "sheet_row", "file_modified_at")


def merge_workbooks(spark: SparkSession, data_dir: str, target: str,
                    cutoff: dt.datetime) -> int:
    """Merge the detection rows of workbooks saved up to `cutoff` into a fact folder.

    A list of loaded workbooks tells which ones are new, however late they arrive. Rows
    are keyed by (source_file, Source_Sheet, sheet_row); keys already present are left
    untouched. The dimensions are extended first, then the fact, and the list last, so a
    run that stops anywhere is completed by running it again. New observers get ids after
    the largest existing one. Returns the number of fact rows appended.
    """
    fact_dir, dims_dir, list_dir = (f"{target}/{x}" for x in ("fact_observations", "dims", "loaded_workbooks"))
    tables = {h: t.where(F.col("file_modified_at") <= _ntz(cutoff)) for h, t in read_detections(spark, data_dir).items()}
    delivered = union_sources(t.select(*WORKBOOK) for t in tables.values()).distinct()
    loaded = _read_if_present(spark, list_dir)
    if loaded is not None:
        delivered = delivered.join(loaded, on=WORKBOOK, how="left_anti")
    new = W.written_copy(delivered, "new-workbooks")
    if new.isEmpty():
        return 0
    batch = align_habitats({h: join_small(t, new, on=WORKBOOK, how="left_semi") for h, t in tables.items()}, READER_CARRY)
    stg = W.stage_clean(W.written_copy(C.clean_observations(batch, READER_CARRY), "merge-batch"), carry=READER_CARRY)
    observers = _extend_observers(spark, stg, f"{dims_dir}/dim_observer")
    _extend_dim(spark, W.build_dim_species(stg), "AOU_Code", f"{dims_dir}/dim_species")
    _extend_dim(spark, W.build_dim_plot(stg), "Plot_Name", f"{dims_dir}/dim_plot")

    fact = W.build_fact(stg, observers, with_ids=False, carry=("source_file", "sheet_row")).drop("Observation_ID")
    existing, offset = _read_if_present(spark, fact_dir), 0
    if existing is not None:
        # Only a stopped run or a changed workbook leaves rows of these files in the fact.
        present = join_small(existing.select(*SHEET_KEY), new.select("source_file").distinct(),
                             on="source_file", how="left_semi")
        if not present.isEmpty():
            fact = fact.join(present, on=SHEET_KEY, how="left_anti")
        offset = existing.agg(F.max("Observation_ID")).first()[0] or 0
    added = Observation("merge")
    numbered = W.number_rows(fact).withColumn("Observation_ID", F.col("Observation_ID") + F.lit(offset))
    (numbered.observe(added, F.count("*").alias("rows"))
     .write.mode("append").partitionBy(HABITAT).parquet(fact_dir))
    new.write.mode("append").parquet(list_dir)
    return added.get["rows"]


def _ntz(value: dt.datetime):
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _extend_dim(spark: SparkSession, new: DataFrame, key: str, path: str) -> None:
    current = _read_if_present(spark, path)
    if current is not None:
        new = new.join(current.select(key), on=key, how="left_anti")
    new.write.mode("append").parquet(path)


def _extend_observers(spark: SparkSession, stg: DataFrame, path: str) -> DataFrame:
    names = stg.where(F.col("Observer").isNotNull()).select(
        F.col("Observer").alias("Observer_Name")).distinct()
    current = _read_if_present(spark, path)
    start = 0
    if current is not None:
        names = names.join(current.select("Observer_Name"), on="Observer_Name", how="left_anti")
        start = current.agg(F.max("Observer_ID")).first()[0] or 0
    numbered = names.select(
        (F.lit(start) + F.row_number().over(Window.orderBy("Observer_Name"))).cast("int")
        .alias("Observer_ID"), "Observer_Name")
    numbered.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def delivery_cutoffs(spark: SparkSession, data_dir: str, runs: int = 4) -> list[dt.datetime]:
    """Save-time cutoffs splitting the delivered workbooks into `runs` deliveries."""
    sheets = read_sheets(spark, data_dir)
    qs = [i / runs for i in range(1, runs)]
    row = sheets.agg(F.percentile_approx("file_modified_at", qs, 10_000).alias("q"),
                     F.max("file_modified_at").alias("last")).first()
    return sorted(set(row["q"])) + [row["last"]]


def append_new_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge workbook deliveries run by run (the last run repeated) into one fact folder."""
    target = shared_work_dir(spark, "fact-merge")
    cutoffs = delivery_cutoffs(spark, data_dir)
    for cutoff in cutoffs + cutoffs[-1:]:
        appended = merge_workbooks(spark, data_dir, target, cutoff)
        log.info("merge up to %s: %d rows appended", cutoff, appended)
    fact = spark.read.parquet(f"{target}/fact_observations")
    return fact.select(*SHEET_KEY, "Admin_Unit_Code", "Plot_Name", "Date_Key", "AOU_Code",
                       HABITAT, "At_Risk")
