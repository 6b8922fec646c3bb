"""Schema alignment of the habitat workbooks and bag union of their rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcount import schema


def align_schema(df: DataFrame, habitat: str, carry: Iterable[str] = ("row_id",),
                 columns: list[str] = schema.ALIGNED_COLUMNS,
                 renames: Mapping[str, str] = schema.HABITAT_RENAMES) -> DataFrame:
    """Give one habitat's sheet rows the aligned column set and order.

    Renames habitat-specific columns (the forest taxon code), adds columns the
    habitat lacks as null text, drops extras, tags `Habitat_Source`, and keeps the
    reader columns named in `carry` in front. Values are not modified.
    """
    present = {renames.get(c, c): c for c in df.columns}
    out = [F.col(c) for c in carry]
    for name in columns:
        if name == "Habitat_Source":
            out.append(F.lit(habitat).alias(name))
        elif name in present:
            out.append(F.col(present[name]).cast("string").alias(name))
        else:
            out.append(F.lit(None).cast("string").alias(name))
    return df.select(*out)


def union_sources(frames: Iterable[DataFrame]) -> DataFrame:
    """Bag union by column name; columns missing from a frame become null."""
    frames = list(frames)
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f, allowMissingColumns=True)
    return result


def align_habitats(tables: Mapping[str, DataFrame], carry: Iterable[str] = ("row_id",)) -> DataFrame:
    """Stack the habitat tables (habitat label -> sheet rows) into one aligned table."""
    carry = list(carry)
    return union_sources(align_schema(df, habitat, carry) for habitat, df in tables.items())
