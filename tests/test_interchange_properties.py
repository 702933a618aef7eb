"""Interchange records against a plain-Python model, on generated association lists."""

from __future__ import annotations

import datetime as dt
import xml.etree.ElementTree as ET

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterflow.operators.records import render_staff_xml
from rosterflow.plans.interchange import interchange_records
from rosterflow.plans.live_extract import build_live_extract
from rosterflow.sources.xml_documents import document_name, stamp_col
from tests import fixtures

# made-up ids: matching ones, a case variant, padded, empty and unknown
POOL = ["0000000001", "0000000003", "0000000007", "0000000002", "0000000099", " 0000000001",
        "", None]
FILES = ["a.xml", "b.xml"]


def model(associations):
    """Expected (seq, StaffUniqueStateId, ID) from the hand-worked extract rows."""
    extract = {}
    for row in fixtures.LIVE_EXPECTED:
        key = row[1].upper()
        if key not in extract or row > extract[key]:
            extract[key] = row
    first = {}
    for file_name, rec_no, teacher in associations:
        if teacher is None:
            continue
        pos = (file_name, rec_no)
        if teacher not in first or pos < first[teacher]:
            first[teacher] = pos
    matched = sorted((pos, t) for t, pos in first.items() if t.upper() in extract)
    return [(i + 1, extract[t.upper()][1], extract[t.upper()][2]) for i, (_, t) in enumerate(matched)]


def frame(spark, associations):
    rows = [(f, n, fixtures.association_xml(t), dt.datetime(2020, 3, 6)) for f, n, t in associations]
    return fixtures.frame(spark, "assoc_xml", rows)


associations_strategy = st.lists(
    st.tuples(st.sampled_from(FILES), st.integers(1, 50), st.sampled_from(POOL)),
    min_size=1, max_size=25, unique_by=lambda a: (a[0], a[1]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(associations=associations_strategy, parts=st.integers(1, 5))
def test_records_match_model_and_ignore_repeats(spark, associations, parts):
    extract = build_live_extract(**fixtures.live_tables(spark))
    assoc = frame(spark, associations).repartition(parts)
    got = [(r.seq, r.StaffUniqueStateId, r.ID)
           for r in interchange_records(assoc, extract).orderBy("seq").collect()]
    assert got == model(associations)
    repeated = assoc.unionByName(frame(spark, associations[:1]))
    again = [(r.seq, r.StaffUniqueStateId, r.ID)
             for r in interchange_records(repeated, extract).orderBy("seq").collect()]
    assert again == got


def test_fragments_parse_back_to_the_record(spark):
    extract = build_live_extract(**fixtures.live_tables(spark))
    assoc = frame(spark, [("a.xml", 1, "0000000001"), ("a.xml", 2, "0000000002")])
    rows = interchange_records(assoc, extract).select("*", render_staff_xml().alias("xml")).collect()
    for row in rows:
        staff = ET.fromstring(row.xml)
        assert staff.tag == "Staff"
        assert staff.find("StaffUniqueStateId").text == row.StaffUniqueStateId
        assert staff.find("Name/LastSurname").text == row.LastSurname
        assert [(c.text or "") for c in staff.find("Race")] == row.RacialCategory
        assert (staff.find("Name/MiddleName") is None) == (row.MiddleName is None)


def test_document_name_and_stamp(spark):
    run = dt.datetime(2000, 2, 29, 14, 5)
    row = spark.range(1).select(stamp_col(run).alias("s"), document_name(F.lit("099901"), run).alias("n")).first()
    assert row.s == "190002281405"
    assert row.n == "099901_000_2020TSDS_190002281405_InterchangeStaffAssociationExtension.xml"
