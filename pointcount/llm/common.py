"""Helpers shared by the text operators: folding case, saved tables, checked broadcasts."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointcount.session import shared_work_dir

# Largest table, in rows of a few short columns, that is sent to every executor.
BROADCAST_ROWS = 200_000


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else.

    `lower` does the same on pure ASCII text and is much faster there; any other text
    goes through `translate`, which leaves letters such as É alone.
    """
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(folded)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once under the shared checkpoint folder and return it read back.

    The written files cut the lineage: a lost executor costs a re-read, not a re-run of
    all that led here, and every later use sees the same rows.
    """
    path = shared_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checked_broadcast(table: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a saved table for broadcasting when it has at most `max_rows` rows.

    A larger table is returned as it is, to be joined with a shuffle.
    """
    return F.broadcast(table) if table.count() <= max_rows else table


def without_ids(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of `docs` whose id isn't in `dropped` (one column of that name).

    Rows with a null id always stay: nothing tells them apart. While the dropped ids
    are few enough to broadcast, no document text is shuffled.
    """
    gone = saved(dropped.where(F.col(id_col).isNotNull()).distinct(), "dropped-ids")
    return docs.join(checked_broadcast(gone, 1_000_000), id_col, "left_anti")


def bounded_sample(df: DataFrame, max_rows: int, *key: str, per: str | None = None) -> DataFrame:
    """About `max_rows` rows of `df`, the same ones on every run; all rows if there are fewer.

    Rows are chosen by a hash of the key columns, so a retry picks the same rows. With
    `per`, the bound holds for each value of that column, and rows with a null there are left out.
    """
    place = F.xxhash64(*key, F.lit("sample"))
    if per:
        sizes = saved(df.groupBy(per).agg(F.count("*").alias("_total")), "sample-sizes")
        return df.join(checked_broadcast(sizes), per).where(F.pmod(place, "_total") < max_rows).select(*df.columns)
    total = df.count()
    if total <= max_rows:
        return df
    return df.where(F.pmod(place, F.lit(total)) < max_rows)
