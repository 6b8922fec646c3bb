"""Inputs shared by the named queries: aligned rows, clean rows, star tables.

Every query reads the landed survey tables of a data folder and derives what it
needs with Spark, so its work grows with the tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pointcount import schema
from pointcount.operators.align import align_habitats
from pointcount.operators.clean import clean_observations, parse_fields
from pointcount.sources.tables import read_detections, read_parks


def aligned_rows(spark: SparkSession, data_dir: str,
                 carry: Sequence[str] = ("row_id",)) -> DataFrame:
    """Both habitat tables stacked with the 32 aligned columns, reader columns in front."""
    return align_habitats(read_detections(spark, data_dir), carry)


def clean_rows(spark: SparkSession, data_dir: str,
               carry: Sequence[str] = ("row_id",)) -> DataFrame:
    """The clean detection rows: row_id plus the 43 clean columns."""
    return clean_observations(aligned_rows(spark, data_dir, carry), carry)


def detections(spark: SparkSession, data_dir: str,
               carry: Sequence[str] = ("row_id",)) -> DataFrame:
    """The clean detection rows without Temperature and Humidity.

    Those two need statistics of all rows, so leaving them out saves a pass over the data.
    """
    columns = [c for c in schema.CLEAN_COLUMNS if c not in ("Temperature", "Humidity")]
    return parse_fields(aligned_rows(spark, data_dir, carry)).select(*carry, *columns)


def parks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parks(spark, data_dir)
