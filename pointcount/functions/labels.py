"""Vocabulary lookups and rule-based classifiers as Column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pointcount import schema
from pointcount.functions.text import strip


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lookup(c, mapping: Mapping, default=None) -> Column:
    """Exact lookup of a value in a literal map; unmatched or null gives `default`."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    found = F.try_element_at(F.create_map(*pairs), _col(c))
    return found if default is None else F.coalesce(found, F.lit(default))


def first_match(c, rules: Sequence, default: str, blank: str = schema.UNKNOWN) -> Column:
    """Classify free text by the first rule whose phrase the lower-cased text contains.

    Null or white-space-only text gives `blank`; text matching no rule gives `default`.
    """
    text = F.lower(_col(c))
    expr = F.when(_col(c).isNull() | (strip(c) == ""), F.lit(blank))
    for phrases, label in rules:
        cond = None
        for ph in phrases:
            cond = text.contains(ph) if cond is None else (cond | text.contains(ph))
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def order_of(c, order: Sequence[str]) -> Column:
    """1-based position of a label in an ordering; 0 when absent."""
    return F.array_position(F.array(*[F.lit(x) for x in order]), _col(c)).cast("int")


def season_of_month(month) -> Column:
    """Meteorological season of a month number; null for null."""
    m = _col(month)
    expr = None
    for season, months in schema.SEASON_MONTHS.items():
        expr = (F.when(m.isin(*months), F.lit(season)) if expr is None
                else expr.when(m.isin(*months), F.lit(season)))
    return expr


def month_abbreviation(month) -> Column:
    """English three-letter name of a month number ('Jan'..'Dec'); null for null."""
    names = F.array(*[F.lit(x) for x in schema.MONTH_ABBREVIATIONS])
    return F.try_element_at(names, _col(month))
