"""Both extracts on hand-worked rows, and their failure rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rosterflow.plans.live_extract import build_live_extract, race_lists
from rosterflow.schemas import EXTRACT_COLUMNS, EXTRACT_SCHEMA, TABLE_SCHEMAS
from rosterflow.sources.tsv import ExtractFileError, read_tsv, write_tsv
from tests import fixtures


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0], str(r)))


def test_live_extract_golden_rows(spark):
    t = fixtures.live_tables(spark)
    got = build_live_extract(**t)
    assert tuple(got.columns) == EXTRACT_COLUMNS
    assert [f.dataType for f in got.schema.fields] == [f.dataType for f in EXTRACT_SCHEMA.fields]
    assert sorted_rows(got) == fixtures.LIVE_EXPECTED


def test_live_extract_fails_on_bad_years(spark):
    t = fixtures.live_tables(spark)
    t["empuser"] = t["empuser"].union(fixtures.frame(spark, "empuser", [(3, 32001, "0000000033", "256")]))
    with pytest.raises(Exception):
        build_live_extract(**t).collect()
    lenient = build_live_extract(**t, on_error="null")
    assert lenient.where(F.col("YearsOfPriorTeachingExperience").isNull()).count() == 1


def test_live_extract_ignores_junk_on_other_pages(spark):
    t = fixtures.live_tables(spark)
    t["empuser"] = t["empuser"].union(fixtures.frame(spark, "empuser", [(1, 32002, "N/A", "TBD")]))
    assert sorted_rows(build_live_extract(**t)) == fixtures.LIVE_EXPECTED


def test_empty_district_profile_loses_no_rows(spark):
    t = fixtures.live_tables(spark)
    t["pem_prof"] = fixtures.frame(spark, "pem_prof", [])
    got = build_live_extract(**t)
    assert got.count() == 5
    assert {r.DistrictId for r in got.collect()} == {""}
    t["pem_prof"] = fixtures.frame(spark, "pem_prof", [("2", None, None), (None, None, None), ("1", None, None)])
    assert {r.DistrictId for r in build_live_extract(**t).collect()} == {"1"}


def test_race_list_keeps_repeats_in_code_order(spark):
    races = fixtures.frame(spark, "empl_races", [(9, "w"), (9, "I "), (9, "W"), (9, None), (9, "Z")])
    row = race_lists(races).first()
    assert row.race == "American Indian - Alaskan Native,White,White"
    assert row.race_count == 3


def test_tsv_round_trip_keeps_text(spark, scratch):
    extract = build_live_extract(**fixtures.live_tables(spark))
    path = f"{scratch}/extract"
    write_tsv(extract, path, single_file=True)
    back = read_tsv(spark, path, EXTRACT_COLUMNS)
    assert tuple(back.columns) == EXTRACT_COLUMNS
    rows = {r.Employee: r for r in back.collect()}
    assert rows["2"].LastName == "Peña & <R>"
    assert rows["2"].Sex == ""
    assert rows["1"].UniqueStateId == "0000000001"
    assert rows["1"].DateOfBirth == "1980-07-04"
    assert rows["7"].DateOfBirth == ""
    assert rows["4"].YearsOfPriorTeachingExperience == "200"


def test_tsv_reader_rejects_missing_column_and_header_only(spark, scratch):
    frame = spark.createDataFrame([("1", "x")], "Employee string, UniqueStateId string")
    write_tsv(frame, f"{scratch}/partial")
    with pytest.raises(ExtractFileError):
        read_tsv(spark, f"{scratch}/partial", EXTRACT_COLUMNS)
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in EXTRACT_COLUMNS))
    write_tsv(empty, f"{scratch}/header_only", single_file=True)
    with pytest.raises(ExtractFileError):
        read_tsv(spark, f"{scratch}/header_only", EXTRACT_COLUMNS)


def test_table_schemas_cover_every_table():
    assert set(TABLE_SCHEMAS) >= {"employee", "empuser", "person", "empl_races", "emp_degree",
                                  "pem_prof", "pem_040", "pem_043", "assoc_xml"}


def test_later_line_wins_in_a_long_file(spark, scratch):
    """The later of two lines for an id wins, however small the splits of other files are."""
    from rosterflow.plans.interchange import extract_lookup

    # made-up extract lines: the id "DUP" appears first and last in one file
    rows = [("1", "DUP", "first")] + [(str(i), f"ID{i:06d}", "x" * 40) for i in range(2, 4000)] + \
        [("2", "dup", "last")]
    lines = ["Employee\tUniqueStateId\tFirstName"] + ["\t".join(r) for r in rows]
    path = f"{scratch}/big.tsv"
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        text = read_tsv(spark, path, ["Employee", "UniqueStateId", "FirstName"], with_position=True)
        assert text.rdd.getNumPartitions() == 1  # values may hold line breaks, so a file is never split
        winner = extract_lookup(text, order=("_pos",)).where("lookup_key = 'DUP'").first()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert (winner.Employee, winner.UniqueStateId, winner.FirstName) == ("2", "dup", "last")
