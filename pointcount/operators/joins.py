"""Joins of detection rows to small lookup or statistics tables.

Statistics such as per-habitat fences or per-park medians are aggregates whose
size depends on the number of groups, not on the number of detections. They are
broadcast only after their row count has been checked; beyond the limit the join
falls back to an ordinary shuffle join chosen by the planner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointcount.session import shared_work_dir

# Largest lookup table (rows) that is shipped to every executor.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_lookup(table: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Materialise a small table on the driver when it has at most `max_rows` rows.

    Returns `(frame, is_small)`. A small table comes back as a local relation built
    from Arrow batches, so later plans neither recompute it nor guess its size, and
    broadcasting it runs no job. A larger table is returned unchanged, to be joined
    with a shuffle.
    """
    batch = table.limit(max_rows + 1).toArrow()
    if batch.num_rows > max_rows:
        return table, False
    spark = table.sparkSession
    return spark.createDataFrame(batch, table.schema), True


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left",
               max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join `small` onto `big`, broadcasting it when its row count is within `max_rows`."""
    frame, is_small = bounded_lookup(small, max_rows)
    return big.join(F.broadcast(frame) if is_small else frame, on=on, how=how)


def _key_blocks(keys: DataFrame, key: str) -> DataFrame:
    """The keys as bits: one row per 4,096 neighbouring numbers, with 64 words of 64 bits and the number of rows."""
    words = keys.groupBy(F.shiftright(key, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(`{key}` & 63 AS int))")).alias("bits"), F.count("*").alias("rows"))
    found = words.groupBy(F.shiftright("word", 6).alias("_block")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("word").bitwiseAND(63), "bits"))).alias("found"), F.sum("rows").alias("_rows"))
    every = F.sequence(F.lit(0).cast("bigint"), F.lit(63).cast("bigint"))
    return found.select("_block", F.transform(every, lambda i: F.coalesce(F.try_element_at("found", i), F.lit(0))).alias("_words"), "_rows")


def with_rank(rows: DataFrame, key: str, out: str, max_blocks: int = 200_000) -> DataFrame | None:
    """`rows` with their place 1..n in the order of `key`, a whole number, without shuffling or sorting them.

    The keys are broadcast as bits, and a row counts those before its own, which takes about 850 bytes
    per 4,096 neighbouring numbers. Gives None if keys repeat or are too scattered for `max_blocks`
    such blocks. Rows without a key are left out.
    """
    spark = rows.sparkSession
    keys = rows.select(F.col(key).cast("bigint").alias("key")).where("key IS NOT NULL")
    path = shared_work_dir(spark, "ranked-keys")
    before = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.aggregate(
        F.slice("_words", F.lit(1), i), F.lit(0), lambda total, word: total + F.bit_count(word)))
    (_key_blocks(keys, "key").withColumn("_before", before)
     .withColumn("_keys", F.element_at("_before", -1) + F.bit_count(F.element_at("_words", -1))).write.parquet(path))
    blocks = spark.read.parquet(path)
    found = blocks.agg(F.count("*").alias("blocks"), F.count_if(F.col("_rows") > F.col("_keys")).alias("repeated")).first()
    if found["repeated"] or found["blocks"] > max_blocks:
        return None
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_block", F.coalesce(F.sum("_keys").over(earlier), F.lit(0)).alias("_offset"))
    blocks = blocks.select("_block", "_words", "_before").join(F.broadcast(offsets), "_block")
    number = F.col(key).cast("bigint")
    word = F.shiftright(number, 6).bitwiseAND(63).cast("int")
    lower = F.expr(f"~shiftleft(-1L, cast(`{key}` & 63 AS int))")
    rank = F.col("_offset") + F.get("_before", word) + F.bit_count(F.get("_words", word).bitwiseAND(lower)) + 1
    return (rows.join(F.broadcast(blocks), F.shiftright(number, 12) == F.col("_block"))
            .select(*rows.columns, rank.cast("bigint").alias(out)))


def drop_rows(rows: DataFrame, dropped: DataFrame, key: str, max_rows: int = 2_000_000,
              max_blocks: int = 400_000) -> DataFrame:
    """`rows` without those whose `key`, a whole number, is in `dropped` (one column of that name).

    The rows are scanned once and not shuffled: the dropped keys are broadcast, above `max_rows` of
    them as bits, which takes about 512 bytes per 4,096 neighbouring numbers. Only keys too
    scattered for `max_blocks` such blocks lead to a shuffle join.
    """
    path = shared_work_dir(rows.sparkSession, "dropped-rows")
    dropped.write.parquet(path)
    dropped = rows.sparkSession.read.parquet(path)
    count = dropped.count()
    if count <= max_rows:
        return rows.join(F.broadcast(dropped), key, "left_anti")
    path = shared_work_dir(rows.sparkSession, "dropped-blocks")
    _key_blocks(dropped.select(F.col(key).cast("bigint").alias(key)).where(F.col(key).isNotNull()), key).write.parquet(path)
    blocks = rows.sparkSession.read.parquet(path)
    if blocks.count() > max_blocks:
        return rows.join(dropped, key, "left_anti")
    number = F.col(key).cast("bigint")
    word = F.get("_words", F.shiftright(number, 6).bitwiseAND(63).cast("int"))
    marked = rows.join(F.broadcast(blocks), F.shiftright(number, 12) == F.col("_block"), "left")
    return marked.where(F.coalesce(F.getbit(word, number.bitwiseAND(63).cast("int")), F.lit(0)) == 0).select(*rows.columns)
