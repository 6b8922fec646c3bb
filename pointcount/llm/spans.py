"""Positions of pattern matches in a text, with Spark's own functions only."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start: int, end: int, value: string>>"


def matches(text: Column, pattern: str, likely: Column, taken: int | None = None) -> Column:
    """All matches from left to right as (start, end, value); code points, end exclusive.

    The text between matches gives their positions. `likely` is a cheap test that must
    hold for every text with a match; others aren't searched. Write repeated groups with
    possessive quantifiers: they match long runs without recursion.

    With `taken`, the pattern matches that many characters and looks ahead for the value,
    its group 1; the search goes on right after the characters taken, so values may overlap.
    """
    gaps = F.split(text, pattern, -1)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0 if taken is None else 1))
    steps = F.arrays_zip(F.transform(F.slice(gaps, F.lit(1), F.size(values)), F.char_length).alias("gap"),
                         values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + step["gap"]
        end = begin + F.char_length(step["value"])
        return F.struct((end if taken is None else begin + taken).alias("at"), F.concat(state["found"], F.array(F.struct(
            begin.alias("start"), end.alias("end"), step["value"].alias("value")))).alias("found"))

    return F.when(likely, F.aggregate(steps, start, add, lambda s: s["found"])).otherwise(F.array().cast(SPAN))


def merged(kinds: Mapping[str, Column]) -> Column:
    """The spans of several kinds in one array, by start, then in the order of the kinds."""
    def tagged(rank: int, kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"),
            s["value"].alias("value")))

    parts = [tagged(rank, kind, spans) for rank, (kind, spans) in enumerate(kinds.items())]
    return F.array_sort(F.concat(*parts))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def counted(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
