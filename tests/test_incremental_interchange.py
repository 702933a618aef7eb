"""Incremental runs equal full ones; all records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from glob import glob

from pyspark.sql import functions as F

from rosterflow.plans.incremental_interchange import update_interchange
from rosterflow.plans.interchange import interchange_records
from rosterflow.plans.live_extract import build_live_extract
from rosterflow.schemas import STAFF_RECORD_COLUMNS
from tests import fixtures

RUN = dt.datetime(2020, 3, 6, 14, 0)


def test_only_changed_sources_are_rebuilt(spark, scratch):
    hr = fixtures.live_tables(spark)
    ids = ["0000000002", "0000000001", "0000000003", "0000000009", "0000000001"]
    runs = iter(range(100))

    def run(teachers, **changed):
        assoc, extract = fixtures.associations(spark, teachers), build_live_extract(**{**hr, **changed})
        out = f"{scratch}/out-{next(runs)}"
        rows = update_interchange(assoc, extract, f"{scratch}/store", out, RUN).orderBy("seq").collect()
        full = interchange_records(assoc, extract).orderBy("seq").collect()
        assert [tuple(r)[:len(STAFF_RECORD_COLUMNS)] for r in rows] == [tuple(r) for r in full]
        with open(glob(f"{out}/*.xml")[0], encoding="utf-8") as document:
            assert document.read().count("<Staff>") == len(rows)
        return [(r.teacher_id, r.rebuilt) for r in rows]

    assert run(ids) == [("0000000002", True), ("0000000001", True), ("0000000003", True)]
    assert run(ids) == [("0000000002", False), ("0000000001", False), ("0000000003", False)]
    # a new name, a new order and a repeated row
    renamed = hr["employee"].withColumn("l_name", F.when(F.col("empl_no") == 1, "Rock").otherwise(F.col("l_name")))
    again = hr["person"].unionByName(hr["person"].where("empl_no = 2"))
    assert run(["0000000007", *reversed(ids)], employee=renamed, person=again) == [
        ("0000000007", True), ("0000000001", True), ("0000000003", False), ("0000000002", False)]
    # Only the highest employee number counts: 4 leaves and 3 takes over
    assert run(ids, person=hr["person"].where("empl_no not in (2, 4)")) == [("0000000001", True), ("0000000003", True)]
    assert run(ids) == [("0000000002", True), ("0000000001", False), ("0000000003", True)]


def test_interrupted_version_does_not_count(spark, scratch):
    assoc, extract = fixtures.associations(spark, ["0000000001"]), build_live_extract(**fixtures.live_tables(spark))
    update_interchange(assoc, extract, f"{scratch}/store", f"{scratch}/a", RUN)
    os.makedirs(f"{scratch}/store/batch-1-whole-unfinished")
    again = update_interchange(assoc, extract, f"{scratch}/store", f"{scratch}/b", RUN).collect()
    assert [(r.teacher_id, r.rebuilt) for r in again] == [("0000000001", False)]
