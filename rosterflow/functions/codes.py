"""State code tables and the expressions that decode source codes with them.

The tables are small and fixed, so a decode is a CASE expression over the
literal rows rather than a join: it stays inside whole-stage codegen and never
shuffles.  Keys compare with trailing spaces removed and ignoring case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.functions.text import code_key

# Degree levels (state table DC077): (state code, label, ERP dtype key).
DEGREE_CODES = (
    ("01", "No Degree", "0"),
    ("02", "Bachelor's", "1"),
    ("03", "Master's", "2"),
    ("04", "Doctorate", "3"),
)

# Races (state table DC097): (state code, label, ERP race_code key, staged flag column).
RACE_CODES = (
    ("01", "American Indian - Alaskan Native", "I", "indian"),
    ("02", "Asian", "A", "asian"),
    ("03", "Black - African American", "B", "black"),
    ("04", "Native Hawaiian - Pacific Islander", "P", "hawaiian"),
    ("05", "White", "W", "white"),
)

# Sex (state table DC119): (state code, label, ERP sex key).
SEX_CODES = (
    ("01", "Female", "F"),
    ("02", "Male", "M"),
)

# Generation code suffixes (state table DC148):
# (state code, label, ERP name_suffix key, staged gen_code key).
# The labels I, IX and X have no name_suffix key.
SUFFIX_CODES = (
    ("01", "Jr", "JR", "1"),
    ("02", "Sr", "SR", "2"),
    ("03", "II", "II", "3"),
    ("04", "III", "III", "4"),
    ("05", "IV", "IV", "5"),
    ("06", "V", "V", "6"),
    ("07", "VI", "VI", "7"),
    ("08", "VII", "VII", "8"),
    ("09", "VIII", "VIII", "9"),
    ("10", "I", None, "A"),
    ("11", "IX", None, "B"),
    ("12", "X", None, "C"),
)


def decode(col: Column, pairs: Sequence[tuple[str | None, str]],
           default: Column | str | None = None) -> Column:
    """Look ``col`` up in ``(key, label)`` pairs; keys with no value never match.

    The source value is compared as ``code_key`` (trailing spaces removed,
    upper case); unmatched and NULL values give ``default``.
    """
    key = code_key(col)
    out = None
    for k, label in pairs:
        if k is None:
            continue
        cond = key == F.lit(k.upper())
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    fallback = default if isinstance(default, Column) else F.lit(default).cast("string")
    return out.otherwise(fallback) if out is not None else fallback


def degree_label(col: Column, default=None) -> Column:
    """Degree label of a dtype code, ``default`` when it does not decode."""
    return decode(col, [(dtype, label) for _, label, dtype in DEGREE_CODES], default)


def sex_label(col: Column) -> Column:
    """Female or Male for the sex code; NULL otherwise."""
    return decode(col, [(key, label) for _, label, key in SEX_CODES])


def race_label(col: Column) -> Column:
    """Race label of a race code; NULL otherwise."""
    return decode(col, [(key, label) for _, label, key, _ in RACE_CODES])


def suffix_label_by_name(col: Column) -> Column:
    """Suffix label looked up by the ERP name suffix (JR, SR, II ... VIII); else ''."""
    return decode(col, [(key, label) for _, label, key, _ in SUFFIX_CODES], "")


def suffix_label_by_gen_code(col: Column) -> Column:
    """Suffix label looked up by the staged generation code (1 ... 9, A, B, C); else ''."""
    return decode(col, [(gen, label) for _, label, _, gen in SUFFIX_CODES], "")


def flag_to_text(col: Column, true_code: str) -> Column:
    """'true' when the coded value equals ``true_code``; 'false' otherwise, NULL included."""
    return F.when(code_key(col) == F.lit(true_code.upper()), F.lit("true")).otherwise(F.lit("false"))


_TABLES = {
    "degree": (DEGREE_CODES, "code string, label string, dtype string"),
    "race": (RACE_CODES, "code string, label string, race_code string, race string"),
    "sex": (SEX_CODES, "code string, label string, sex string"),
    "suffix": (SUFFIX_CODES, "code string, label string, name_suffix string, gen_code string"),
}


def code_table(spark, name: str):
    """One state code table as a small DataFrame, for reports and joins by hand."""
    rows, ddl = _TABLES[name]
    return spark.createDataFrame(list(rows), ddl)
