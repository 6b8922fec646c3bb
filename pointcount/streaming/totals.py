"""Detections and exact species counts for every grouping of park, habitat and year, kept up to date.

Each batch of newly landed detections is reduced to one small row per park, habitat and year: its
number of detections, and a bitmap with a bit for each species. Species counts can't be added
up, but bitmaps can be merged, so any coarser grouping is exact without reading a
detection again.

The state is a folder per batch, named by the batch id; a batch replayed after a failure
replaces its own folder and so counts nothing twice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pointcount.functions.text import integral_value
from pointcount.operators.align import align_schema
from pointcount.operators.joins import join_small

GROUPS = ["Admin_Unit_Code", "Habitat_Source", "Year"]
SPECIES = "Species_ID bigint, Scientific_Name string"
PARTIAL = "Admin_Unit_Code string, Habitat_Source string, Year int, Bucket bigint, Observations bigint, Species binary"


def _batches(spark: SparkSession, folder: str, columns: str) -> DataFrame:
    """All batch folders below `folder`, with the id of each as `batch`."""
    return spark.read.schema(f"{columns}, batch bigint").option("basePath", folder).parquet(f"{folder}/batch=*")


def count_batch(rows: DataFrame, batch_id: int, state_dir: str) -> None:
    """Add one batch of rows (park, habitat, year, species) to the state.

    Species new to the state get the next free numbers. Bitmaps hold 32,768 of them each; a
    group with species of several ranges has a row for each.
    """
    spark = rows.sparkSession
    names = rows.where("Scientific_Name IS NOT NULL").select("Scientific_Name").distinct()
    first = 0
    if batch_id > 0:
        # A replayed batch must number its species as it did before, so only earlier ones count.
        known = _batches(spark, f"{state_dir}/species", SPECIES).where(F.col("batch") < batch_id)
        names = names.join(known, "Scientific_Name", "left_anti")
        first = known.agg(F.coalesce(F.max("Species_ID") + 1, F.lit(0))).first()[0]
    number = F.row_number().over(Window.orderBy("Scientific_Name")) - 1 + F.lit(first)
    names.select(number.cast("bigint").alias("Species_ID"), "Scientific_Name").write.mode("overwrite").parquet(
        f"{state_dir}/species/batch={batch_id}")
    species = _batches(spark, f"{state_dir}/species", SPECIES).where(F.col("batch") <= batch_id).drop("batch")
    numbered = join_small(rows, species, on="Scientific_Name")
    (numbered.groupBy(*GROUPS, F.coalesce(F.bitmap_bucket_number("Species_ID"), F.lit(0)).alias("Bucket"))
     .agg(F.count("*").alias("Observations"), F.bitmap_construct_agg(F.bitmap_bit_position("Species_ID")).alias("Species"))
     .write.mode("overwrite").parquet(f"{state_dir}/totals/batch={batch_id}"))


def start_totals(spark: SparkSession, landing: Mapping[str, str], schemas: Mapping[str, StructType], state_dir: str,
                 files_per_batch: int = 50) -> StreamingQuery:
    """Count what has landed (habitat label -> folder) since the last run, then stop."""
    rows = None
    for habitat, folder in landing.items():
        stream = spark.readStream.schema(schemas[habitat]).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
        part = (align_schema(stream, habitat).withColumn("Year", integral_value("Year", "int"))
                .select(*GROUPS, "Scientific_Name").dropna(subset=GROUPS))
        rows = part if rows is None else rows.unionByName(part)
    return (rows.writeStream.foreachBatch(lambda batch, batch_id: count_batch(batch, batch_id, state_dir))
            .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start())


def diversity_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """Observations and distinct species for each combination of park, habitat and year.

    All eight subsets of the three columns are there; columns outside a subset are null.
    """
    partial = _batches(spark, f"{state_dir}/totals", PARTIAL)
    merged = (partial.cube(*GROUPS, "Bucket").agg(F.sum("Observations").alias("Observations"), F.bitmap_or_agg("Species").alias("Species"),
                                                  F.grouping_id().alias("subset"))
              .where("subset % 2 = 0"))
    return (merged.groupBy("subset", *GROUPS).agg(F.sum("Observations").alias("Observations"),
                                                  F.sum(F.bitmap_count("Species")).cast("bigint").alias("Species"))
            .drop("subset"))
