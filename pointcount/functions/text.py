"""Parsing of survey values that arrive as text exactly as typed.

Every function returns a Column expression built from Spark built-ins, so parsing
stays inside whole-stage code generation. Anything that does not parse becomes
null instead of raising, because the sheets are dirty by nature.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal number with an optional sign: "12", "-3.5", "+0.25", ".5", "7.".
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Integral number, optionally with a zero fraction such as "2019.0".
INTEGRAL_PATTERN = r"^[+-]?[0-9]+(\.0*)?\z"
# ISO calendar date, optionally followed by a space and a time of day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"
# Time of day H:mm:ss or HH:mm:ss with hour 0-23.
TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"
# The white space characters a regular expression's \s matches: space, tab,
# line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing white space (any kind, not only spaces).

    Most texts have none, and looking at their ends is many times faster than a trim by a set of
    characters, which copies each character. Texts below '!' start with white space or a control character.
    """
    text = _col(c)
    padded = text < "!"
    for space in WHITE_SPACE:
        padded = padded | text.endswith(space)
    return F.when(padded, F.btrim(text, F.lit(WHITE_SPACE))).otherwise(text)


def trim_spaces(c) -> Column:
    """Remove leading and trailing spaces only, as a SQL LTRIM/RTRIM pair does."""
    return F.trim(_col(c))


def blank_to_null(c) -> Column:
    """Trim spaces and turn the empty string into null (staging semantics)."""
    t = trim_spaces(c)
    return F.when(t != "", t)


def decimal_value(c) -> Column:
    """Double value of trimmed plain decimal text; words, units, 'NaN' and blanks are null."""
    t = strip(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def integral_value(c, type_name: str = "bigint") -> Column:
    """Integer value of trimmed text, accepting a zero fraction ('2019.0'); else null."""
    t = strip(c)
    return F.when(t.rlike(INTEGRAL_PATTERN), F.substring_index(t, ".", 1).try_cast(type_name))


def date_value(c) -> Column:
    """Date of trimmed 'yyyy-MM-dd' text, optionally with ' HH:mm:ss'; impossible dates are null."""
    t = strip(c)
    return F.when(t.rlike(DATE_PATTERN),
                  F.substring(t, 1, 10).try_cast("date"))


def iso_date_prefix(c) -> Column:
    """Date of the first 10 characters of text when they form a valid 'yyyy-MM-dd'."""
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  head.try_cast("date"))


def time_text(c) -> Column:
    """Zero-padded 'HH:mm:ss' for trimmed H:mm:ss or HH:mm:ss text; anything else is null."""
    t = strip(c)
    # A matching text is 'H:mm:ss' or 'HH:mm:ss', so left-padding to eight
    # characters zero-pads the hour and leaves the rest as it is.
    return F.when(t.rlike(TIME_PATTERN), F.lpad(t, 8, "0"))


def hour_of(time_col) -> Column:
    """Hour of a normalised 'HH:mm:ss' text as an integer; null stays null."""
    return F.substring(_col(time_col), 1, 2).cast("int")


def text_flag(c, true_values, false_values) -> Column:
    """Three-valued flag: trimmed, lower-cased text in the true or false list, else null."""
    t = F.lower(strip(c))
    return (F.when(t.isin(*true_values), F.lit(True))
            .when(t.isin(*false_values), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))
