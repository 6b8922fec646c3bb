"""URL filters with dated lists: what a list said when a page was fetched.

A list entry names a domain ("example.com", which covers its subdomains) or a path
("example.com/ads", which covers what lies below). Additions and removals carry a date.
They become validity intervals, and each capture is joined with the entries that were
active at its fetch time, so a page fetched before its domain was listed stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pointcount.llm.common import checked_broadcast, saved


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Columns list, key, valid_from, valid_to (exclusive; null while the entry stands).

    `entries` has list, entry, action ('add' or 'remove') and dated. On one date a
    removal comes last. Rows with a null in any of them, and removals of what isn't
    listed, have no effect; a repeated addition only splits an interval in two.
    """
    by_entry = Window.partitionBy("list", "key").orderBy("dated", "action")
    return (entries.select("list", F.lower(F.rtrim(F.trim("entry"), F.lit("/"))).alias("key"), "action",
                           F.col("dated").cast("timestamp").alias("dated")).dropna().distinct()
            .withColumn("valid_to", F.lead("dated").over(by_entry)).where("action = 'add'")
            .where("valid_to IS NULL OR valid_to > dated")
            .select("list", "key", F.col("dated").alias("valid_from"), "valid_to"))


def lookup_keys(url: Column) -> Column:
    """All entries that would cover a URL: its host and parent domains, and its host with each parent path."""
    plain = F.lower(F.regexp_replace(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?|[?#].*$|\s+$", ""))
    host = F.regexp_extract(plain, r"^([^/:]*)", 1)
    labels = F.split(F.rtrim(host, F.lit(".")), r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    steps = F.filter(F.split(F.regexp_extract(plain, r"^[^/]*/(.*)$", 1), "/"), lambda s: s != "")
    paths = F.transform(steps, lambda _, i: F.concat_ws("/", host, F.slice(steps, F.lit(1), i + 1)))
    return F.array_distinct(F.concat(domains, paths))


def match_lists(captures: DataFrame, entries: DataFrame, url_col: str = "url",
                time_col: str = "fetched_at") -> DataFrame:
    """`captures` with an array column `listed_on`: the lists that covered the URL at its fetch time.

    URLs fetched several times at once are looked up once. Captures with a null URL or
    time match no list. A column named listed_on is replaced; others are carried along.
    """
    active = checked_broadcast(saved(validity_intervals(entries), "list-intervals"))
    asked = captures.select(F.col(url_col).alias("_url"), F.col(time_col).alias("_at")).dropna().distinct()
    found = (asked.withColumn("key", F.explode(lookup_keys(F.col("_url")))).join(active, "key")
             .where("_at >= valid_from AND (valid_to IS NULL OR _at < valid_to)")
             .groupBy("_url", "_at").agg(F.array_sort(F.collect_set("list")).alias("listed_on")))
    return (captures.drop("listed_on").join(
        checked_broadcast(saved(found, "listed-urls")),
        (F.col(url_col) == F.col("_url")) & (F.col(time_col) == F.col("_at")), "left").drop("_url", "_at")
        .withColumn("listed_on", F.coalesce("listed_on", F.array().cast("array<string>"))))
