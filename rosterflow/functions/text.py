"""Text cleaning expressions.

Source columns come from fixed-width CHAR fields, so trailing spaces are noise
while leading spaces, tabs and inner spaces are data.  Spark's ``rtrim`` and
``trim`` remove the space character only, which is exactly that rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def right_trim(col: Column) -> Column:
    """Remove trailing spaces only; tabs and leading spaces stay."""
    return F.rtrim(col)


def strip_hyphens(col: Column) -> Column:
    """Remove every '-' and change nothing else; NULL stays NULL."""
    return F.replace(col, F.lit("-"), F.lit(""))


def null_to_empty(col: Column) -> Column:
    """NULL becomes ''."""
    return F.coalesce(col, F.lit(""))


def empty_to_null(col: Column) -> Column:
    """Turn '' into NULL, so that an optional XML element is left out."""
    return F.nullif(col, F.lit(""))


def code_key(col: Column) -> Column:
    """Comparison key of a coded value: trailing spaces removed, upper case."""
    return F.upper(F.rtrim(col))


def compared_id(col: Column) -> Column:
    """An id as people compare it: upper case, without white space around it; NULL becomes ''."""
    return F.regexp_replace(F.upper(null_to_empty(col)), r"^\s+|\s+$", "")


def split_list(col: Column, sep: str = ",") -> Column:
    """Split on every separator without trimming; '' gives one empty item."""
    return F.split(col, sep, -1)
