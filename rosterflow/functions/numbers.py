"""Parsing of the free-text years-of-teaching fields.

Invalid values fail the job by default, the way the source query would; with
``on_error='null'`` they become NULL instead, so a report can list them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_YEARS = 255  # the state field is an unsigned byte


def _fail(message: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.coalesce(value, F.lit("NULL"))))


def _is_decimal(col: Column) -> Column:
    return F.trim(col).rlike(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$")


def _whole_part(text: Column) -> Column:
    """Digits before the point as a number; NULL if there are too many for any range of years."""
    digits = F.regexp_extract(text, r"^[+-]?0*([0-9]*)", 1)
    return F.concat(F.lit("0"), digits).try_cast("decimal(18,0)")


def rounded_years_value(col: Column) -> Column:
    """Decimal text rounded half away from zero to a whole number, by its first decimal.

    NULL if it is no plain decimal number or far too large.
    """
    text = F.trim(col)
    size = _whole_part(text) + text.rlike(r"[.][5-9]").cast("int")
    return F.when(_is_decimal(col), F.when(text.startswith("-"), -size).otherwise(size))


def rounded_years_problem(col: Column) -> Column:
    """'not_a_number', 'out_of_range' or NULL for a non-NULL rounded-years text."""
    value = rounded_years_value(col)
    return (F.when(col.isNull(), F.lit(None).cast("string"))
            .when(~_is_decimal(col), F.lit("not_a_number"))
            .when(value.isNull() | (value < 0) | (value > MAX_YEARS), F.lit("out_of_range")))


def round_years(col: Column, on_error: str = "fail") -> Column:
    """Years as a smallint: rounded decimal text, NULL gives 0, invalid fails."""
    value = rounded_years_value(col)
    bad = F.lit(None).cast("smallint") if on_error == "null" else _fail("invalid years value: ", col)
    return (F.when(col.isNull(), F.lit(0).cast("smallint"))
            .when(value.between(0, MAX_YEARS), value.cast("smallint"))
            .otherwise(bad))


def integer_years_problem(col: Column) -> Column:
    """'not_a_number', 'out_of_range' or NULL for an integer-years text."""
    text = F.trim(col)
    size = _whole_part(text)
    return (F.when(col.isNull() | (text == ""), F.lit(None).cast("string"))
            .when(~text.rlike(r"^[+-]?[0-9]+$"), F.lit("not_a_number"))
            .when(size.isNull() | (size > MAX_YEARS) | (text.startswith("-") & (size > 0)), F.lit("out_of_range")))


def integer_years(col: Column, on_error: str = "fail") -> Column:
    """Years as a smallint from integer text; NULL, empty or blank give 0."""
    text = F.trim(col)
    bad = F.lit(None).cast("smallint") if on_error == "null" else _fail("invalid years value: ", col)
    return (F.when(col.isNull() | (text == ""), F.lit(0).cast("smallint"))
            .when(integer_years_problem(col).isNull(), _whole_part(text).cast("smallint"))
            .otherwise(bad))
