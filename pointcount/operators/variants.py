"""Spellings of the same name, and one to use for all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointcount.functions.text import WHITE_SPACE, strip

# The columns whose values name something, by what they name.
DOMAINS = {"unit": "Admin_Unit_Code", "observer": "Observer", "species": "Common_Name", "code": "AOU_Code",
           "plot": "Plot_Name"}


def tidy(c: str) -> Column:
    """A text without outer white space and with single spaces inside."""
    return F.regexp_replace(strip(c), f"[{WHITE_SPACE}]+", " ")


def label_variants(rows: DataFrame, domains: dict[str, str] = DOMAINS) -> DataFrame:
    """Each value of the `domains` columns with its rows and the spelling to use instead.

    Values belong together when only white space and case tell them apart. The tidied
    spelling with most rows stands for all, ties to the lowest by code point. Null and blank
    values take no part. Detections are counted per value first, so later steps only see
    distinct values.
    """
    named = F.array(*[F.struct(F.lit(d).alias("Domain"), F.col(c).alias("Value")) for d, c in domains.items()])
    values = (rows.select(F.inline(named)).where(strip("Value") != "")
              .groupBy("Domain", "Value").agg(F.count("*").alias("Observations"))
              .withColumn("tidy", tidy("Value")).withColumn("same", F.lower("tidy")))
    chosen = (values.groupBy("Domain", "same", "tidy").agg(F.sum("Observations").alias("n"))
              .groupBy("Domain", "same").agg(F.min(F.struct(-F.col("n"), "tidy"))["tidy"].alias("Canonical")))
    return values.join(chosen, ["Domain", "same"]).select(
        "Domain", "Value", "Observations", "Canonical", (F.col("Value") != F.col("Canonical")).alias("Is_Variant"))
