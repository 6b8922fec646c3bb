"""Continuous ingestion of detection rows as workbooks land.

Each habitat has a landing folder of Parquet files (one or more per delivered
workbook). A Structured Streaming file source picks up new files oldest first;
`foreachBatch` cleans every micro-batch and appends it to the clean table.

Exactly-once results rest on two things: the stream checkpoint records which
files were processed, and each batch writes a folder of its own, named by its batch
id. A batch replayed after a failure between the write and the checkpoint commit
replaces that folder, so it adds nothing twice, and no batch reads earlier ones.

Temperature capping and humidity filling use the statistics of the rows in the
micro-batch itself; the remaining columns equal the batch cleaning job's.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pointcount import schema
from pointcount.operators.align import align_schema
from pointcount.operators.clean import clean_observations

log = logging.getLogger("pointcount.streaming")


def clean_batch_writer(habitat: str, clean_dir: str):
    """The foreachBatch function for one habitat's landing stream.

    Each habitat appends only to its own partition folder, so the streams of
    different habitats never commit into the same directory.
    """
    target = f"{clean_dir.rstrip('/')}/Habitat_Source={habitat}"

    def write(batch: DataFrame, batch_id: int) -> None:
        aligned = align_schema(batch, habitat)
        cleaned = clean_observations(aligned).drop("Habitat_Source")
        cleaned.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
        log.info("batch %s of %s written", batch_id, habitat)

    return write


def start_ingest(spark: SparkSession, landing: Mapping[str, str], schemas: Mapping[str, StructType],
                 clean_dir: str, checkpoint_dir: str, files_per_batch: int = 50,
                 available_now: bool = True) -> list[StreamingQuery]:
    """Start one stream per habitat (habitat label -> landing folder).

    With `available_now`, each stream processes what has landed and stops, which
    suits scheduled runs; otherwise the streams keep running and poll for files.
    """
    queries = []
    for habitat, folder in landing.items():
        stream = (spark.readStream.schema(schemas[habitat])
                  .option("maxFilesPerTrigger", files_per_batch).parquet(folder))
        writer = (stream.writeStream.foreachBatch(clean_batch_writer(habitat, clean_dir))
                  .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{habitat}")
                  .queryName(f"ingest_{habitat.lower()}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime="1 minute")
        queries.append(writer.start())
    return queries


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait for available-now streams to finish, raising any stream failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def read_ingested(spark: SparkSession, clean_dir: str) -> DataFrame:
    """The clean table built by the streams, in clean column order."""
    return spark.read.parquet(clean_dir).select("row_id", *schema.CLEAN_COLUMNS)
