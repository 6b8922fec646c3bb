"""Readers of the survey tables landed as Parquet by the workbook reader.

Each detection table holds one row per detected bird with reader metadata
(row_id, source_file, Source_Sheet, sheet_row, file_modified_at) followed by the
sheet columns, all text. Readers only declare the scan; Catalyst prunes the columns
and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointcount.session import compile_wide_rows

FOREST = "forest_counts"
GRASSLAND = "grassland_counts"
SHEETS = "workbook_sheets"
PARKS = "parks"
WORKBOOKS = "workbook_files"

# Habitat label of each detection table.
HABITAT_TABLES = {FOREST: "Forest", GRASSLAND: "Grassland"}

# Reader metadata columns carried by every detection row.
READER_COLUMNS = ["row_id", "source_file", "Source_Sheet", "sheet_row", "file_modified_at"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table of the survey folder."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame, key: str = "row_id", min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that would leave most of the cluster's cores idle.

    A table landed as a few large files (or one row group) is read by a few tasks,
    and every row-local parsing step would then run on those few cores. A scan with
    fewer partitions than half the session's default parallelism is
    hash-partitioned on its unique row key to that parallelism: a unique key
    spreads evenly, and unlike a round-robin split it needs no sort to stay
    deterministic when a task is retried. Any larger scan is returned unchanged, so
    a large input never pays a shuffle of its raw rows for a small gain. Filters and
    column pruning still reach the scan.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > target:
        return df
    return df.repartition(target, key)


def read_detections(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Both habitat detection tables keyed by habitat label, spread over the cores."""
    compile_wide_rows(spark)
    return {habitat: spread(read_table(spark, data_dir, name))
            for name, habitat in HABITAT_TABLES.items()}


def read_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PARKS)


def read_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SHEETS)


def read_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uploaded workbooks, spread over the cores: unpacking one costs far more than moving it."""
    return spread(read_table(spark, data_dir, WORKBOOKS), "file_id")
