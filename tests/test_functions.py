"""Column expressions on small made-up values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rosterflow.functions import codes
from rosterflow.functions.dates import backdated_stamp, compact_date, file_stamp
from rosterflow.functions.numbers import integer_years, integer_years_problem, round_years, rounded_years_problem
from rosterflow.sources.xml_documents import stamp_col
from rosterflow.functions.text import right_trim, split_list, strip_hyphens


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first().r


def test_right_trim_removes_trailing_spaces_only(spark):
    assert one(spark, right_trim, "  a \t  ") == "  a \t"
    assert one(spark, right_trim, None) is None


def test_strip_hyphens_changes_nothing_else(spark):
    assert one(spark, strip_hyphens, " 900-11-2222 ") == " 900112222 "
    assert one(spark, strip_hyphens, None) is None


@pytest.mark.parametrize("value,label", [("JR ", "Jr"), ("jr", "Jr"), ("iii", "III"), ("IX", ""),
                                         ("Jr.", ""), ("", ""), (None, "")])
def test_suffix_by_name(spark, value, label):
    assert one(spark, codes.suffix_label_by_name, value) == label


@pytest.mark.parametrize("value,label", [("1", "Jr"), ("a", "I"), ("C ", "X"), ("JR", ""), (None, "")])
def test_suffix_by_gen_code(spark, value, label):
    assert one(spark, codes.suffix_label_by_gen_code, value) == label


@pytest.mark.parametrize("value,label", [("f", "Female"), ("M  ", "Male"), ("U", None), (None, None)])
def test_sex_label(spark, value, label):
    assert one(spark, codes.sex_label, value) == label


@pytest.mark.parametrize("value,flag", [("H", "true"), ("h ", "true"), ("N", "false"), (None, "false")])
def test_flag_to_text(spark, value, flag):
    assert one(spark, lambda c: codes.flag_to_text(c, "H"), value) == flag


@pytest.mark.parametrize("value,years", [("2.5", 3), ("3.4", 3), ("12.5", 13), (" 7 ", 7), (None, 0),
                                         ("200", 200), ("-0.4", 0), ("0.49999999999", 0), ("255.49999999999", 255),
                                         ("00000000000000000000012.50", 13), (".5", 1), ("7.", 7)])
def test_round_years(spark, value, years):
    assert one(spark, round_years, value) == years


@pytest.mark.parametrize("value", ["256", "-1", "abc", "  ", "1000"])
def test_round_years_fails_on_invalid(spark, value):
    with pytest.raises(Exception):
        one(spark, round_years, value)
    assert one(spark, lambda c: round_years(c, "null"), value) is None


@pytest.mark.parametrize("value,years", [("12", 12), (" 4", 4), ("", 0), ("   ", 0), (None, 0), ("0007", 7)])
def test_integer_years(spark, value, years):
    assert one(spark, integer_years, value) == years


@pytest.mark.parametrize("value", ["5.0", "256", "x"])
def test_integer_years_fails_on_invalid(spark, value):
    with pytest.raises(Exception):
        one(spark, integer_years, value)


def test_compact_date(spark):
    assert one(spark, compact_date, "07041980") == dt.date(1980, 7, 4)
    assert one(spark, compact_date, "") is None
    assert one(spark, compact_date, None) is None
    with pytest.raises(Exception):
        one(spark, compact_date, "02301980")
    with pytest.raises(Exception):
        one(spark, compact_date, "070480")
    assert one(spark, lambda c: compact_date(c, "null"), "02301980") is None


@pytest.mark.parametrize("ts,stamp", [(dt.datetime(2020, 3, 6, 14, 5), "192003061405"),
                                      (dt.datetime(2000, 2, 29, 14, 5), "190002281405")])
def test_backdated_stamp(spark, ts, stamp):
    assert one(spark, backdated_stamp, ts, "v timestamp_ntz") == stamp


def test_stamp_keeps_the_time_in_every_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        # 02:30 did not exist there on 24 April 1927
        for ts, stamp in ((dt.datetime(2027, 4, 24, 2, 30), "192704240230"), (dt.datetime(2020, 3, 6, 2, 30), "192003060230")):
            assert spark.range(1).select(stamp_col(ts)).first()[0] == stamp
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("value,problem", [
    ("7", None), ("12.5", None), ("255.4", None), (".5", None), (None, None), ("999.5", "out_of_range"),
    ("1200", "out_of_range"), ("-1", "out_of_range"), ("9" * 60, "out_of_range"), ("1e2", "not_a_number"),
    ("TBD", "not_a_number"), ("", "not_a_number")])
def test_years_problems(spark, value, problem):
    assert one(spark, rounded_years_problem, value) == problem


@pytest.mark.parametrize("value,problem", [("0" * 40 + "7", None), ("9" * 40, "out_of_range"), ("-1", "out_of_range"),
                                           ("-0", None), ("5.0", "not_a_number"), (" ", None)])
def test_integer_years_problems(spark, value, problem):
    assert one(spark, integer_years_problem, value) == problem


def test_file_stamp(spark):
    name = "101912_104_2020TSDS_202002120058_0000001_InterchangeStaffAssociationExtension.xml"
    assert one(spark, file_stamp, name) == dt.datetime(2020, 2, 12, 0, 58)
    assert one(spark, file_stamp, "bad_name") is None


def test_split_list_keeps_empty_items(spark):
    assert one(spark, split_list, "") == [""]
    assert one(spark, split_list, "a,,b") == ["a", "", "b"]


def test_code_tables_as_frames(spark):
    suffix = codes.code_table(spark, "suffix").orderBy("code").collect()
    assert [r.label for r in suffix][:3] == ["Jr", "Sr", "II"]
    assert suffix[9].name_suffix is None and suffix[9].gen_code == "A"
    assert codes.code_table(spark, "race").count() == 5
