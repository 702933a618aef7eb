"""Ingest of association records that are missing, doubled or followed by other text."""

from __future__ import annotations

import datetime as dt

from rosterflow.operators.relational import first_seen
from rosterflow.plans import association_reports
from rosterflow.schemas import TABLE_SCHEMAS

ROOT = "TeacherSectionAssociation"
RECORD = f"<{ROOT}><ClassroomPosition>x</ClassroomPosition></{ROOT}>"


def ingest(spark, scratch, texts):
    rows = [("file", i, text, dt.datetime(2020, 1, 1)) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, TABLE_SCHEMAS["assoc_xml"]).write.parquet(f"{scratch}/assoc_xml.parquet")
    return {r.rec_no for r in association_reports.association_ingest(spark, scratch).collect()}


def test_empty_table_gives_no_rows(spark, scratch):
    assert ingest(spark, scratch, []) == set()


def test_only_single_elements_are_records(spark, scratch):
    texts = [RECORD, f" {RECORD}\n<!-- end -->", f"<{ROOT}/>", RECORD + RECORD, RECORD + "<Other/>", RECORD + "text", "text"]
    assert ingest(spark, scratch, texts) == {0, 1, 2}


def test_first_seen_hashes_before_it_sorts(spark):
    rows = spark.createDataFrame([("t", "b", 1), ("t", "a", 9), ("t", "a", 4), ("u", "b", 2)], "id string, file string, n long")
    found = first_seen(rows, "id", ["file", "n"], count_name="rows")
    assert sorted(map(tuple, found.collect())) == [("t", "a", 4, 3), ("u", "b", 2, 1)]
    steps = [line for line in first_seen(rows, "id", ["file", "n"])._jdf.queryExecution().sparkPlan().toString().splitlines()
             if "Aggregate" in line]
    assert "HashAggregate" in steps[-1]  # the innermost step sees all rows
