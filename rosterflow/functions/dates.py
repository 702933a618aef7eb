"""Date and time expressions: birth dates, file stamps and the backdated stamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_DATE = "MMddyyyy"
STAMP_FORMAT = "yyyyMMddHHmm"


def calendar_date(col: Column) -> Column:
    """Date part of a local timestamp, with no time-zone shift."""
    return col.cast("date")


def _compact_value(col: Column) -> Column:
    return F.when(col.rlike(r"^[0-9]{8}$"), F.try_to_date(col, COMPACT_DATE))


def compact_date_problem(col: Column) -> Column:
    """'bad_date' for non-empty text that is not a valid MMddyyyy date, else NULL."""
    return (F.when(col.isNull() | (col == ""), F.lit(None).cast("string"))
            .when(_compact_value(col).isNull(), F.lit("bad_date")))


def compact_date(col: Column, on_error: str = "fail") -> Column:
    """Parse MMddyyyy text (four-digit year); NULL or '' gives NULL, invalid fails."""
    value = _compact_value(col)
    bad = (F.lit(None).cast("date") if on_error == "null"
           else F.raise_error(F.concat(F.lit("invalid MMddyyyy date: "), col)))
    return (F.when(col.isNull() | (col == ""), F.lit(None).cast("date"))
            .when(value.isNotNull(), value)
            .otherwise(bad))


def backdated_stamp(run_ts: Column, years: int = 100) -> Column:
    """``run_ts`` minus ``years`` calendar years as yyyyMMddHHmm.

    A 29 February with no counterpart becomes 28 February; the time is kept.
    Date and time are taken as text, so no time zone can shift them.
    """
    day = (run_ts.cast("date") - F.make_ym_interval(F.lit(years), F.lit(0))).cast("date")
    clock = F.replace(F.substring(run_ts.cast("string"), 12, 5), F.lit(":"), F.lit(""))
    return F.concat(F.replace(day.cast("string"), F.lit("-"), F.lit("")), clock)


def file_stamp(file_name: Column, field: int = 4) -> Column:
    """The yyyyMMddHHmm stamp in the given '_' field of an interchange file name."""
    part = F.split_part(file_name, F.lit("_"), F.lit(field))

    def num(start: int, length: int) -> Column:
        return F.substring(part, start, length).cast("int")

    return F.when(part.rlike(r"^[0-9]{12}$"),
                  F.try_make_timestamp_ntz(num(1, 4), num(5, 2), num(7, 2), num(9, 2), num(11, 2),
                                           F.lit(0)))
