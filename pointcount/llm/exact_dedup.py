"""Exact de-duplication: a Bloom filter singles out hashes that may repeat.

Texts are equal when they are identical after lower-casing A-Z. Each text is hashed
once into a narrow table. A first pass over the hashes fills a Bloom filter made of
64-bit words: a hash sets one bit of one word, and each word counts its hashes. A word
with more hashes than set bits has taken some bit twice, so it may hold a repeated
hash. A second pass tests every row against those words. Only rows that hit one are
shuffled and grouped by their digest; the rest are unique and pass straight through.

The filter never misses a repeat: equal texts always meet in the same bit. A false
alarm only sends a unique row through the grouping, which then finds it alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcount.llm.common import checked_broadcast, lower_ascii, saved, without_ids


def repeated_words(hashed: DataFrame) -> DataFrame:
    """The filter words that took some bit twice; `hashed` has columns word and bit."""
    return (hashed.groupBy("word")
            .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"), F.count("*").alias("hashes"))
            .where(F.col("hashes") > F.bit_count("bits")).select("word"))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest id stays. A null text counts as empty, and
    empty texts equal each other. Null ids lose against any other id; a group of null
    ids only has a null keep_id and stays whole, as do several rows that all carry the
    largest id. An empty table gives an empty result; other columns are not read.
    """
    digests = saved(docs.select(
        F.col(id_col).alias("doc_id"),
        F.sha2(lower_ascii(F.coalesce(F.col(text_col), F.lit(""))), 256).alias("text_sha256")),
        "digests")
    # One filter word per row keeps false alarms near one row in a hundred.
    h = F.xxhash64("text_sha256")
    hashed = (digests.withColumn("word", F.pmod(h, F.lit(max(digests.count(), 1))))
              .withColumn("bit", F.shiftrightunsigned(h, 58).cast("int")))
    hit = checked_broadcast(saved(repeated_words(hashed), "repeated-words"), 1_000_000)

    alone = hashed.join(hit, "word", "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    suspects = hashed.join(hit, "word", "left_semi").select("doc_id", "text_sha256")
    groups = saved(suspects.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "copy-groups")
    grouped = suspects.join(checked_broadcast(groups), "text_sha256").select(*alone.columns)
    return alone.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without the rows that `mark_copies` drops; all columns stay as they are."""
    marked = mark_copies(docs, id_col, text_col)
    return without_ids(docs, marked.where(~F.col("kept")).select(F.col("doc_id").alias(id_col)), id_col)
