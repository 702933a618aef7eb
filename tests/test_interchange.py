"""Interchange records and documents on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import os
import xml.etree.ElementTree as ET

import pytest

from rosterflow.plans.interchange import (EmptyInputError, checked_records, extract_lookup,
                                          interchange_records, roster, write_interchange)
from rosterflow.plans.live_extract import build_live_extract
from rosterflow.session import local_path
from rosterflow.sources.xml_documents import NAMESPACE, XSI_NAMESPACE
from tests import fixtures

RUN = dt.datetime(2020, 3, 6, 14, 5)
NAME = "099901_000_2020TSDS_192003061405_InterchangeStaffAssociationExtension.xml"
NS = {"t": NAMESPACE}


@pytest.fixture()
def extract(spark):
    return build_live_extract(**fixtures.live_tables(spark))


def test_records_follow_first_appearance(spark, extract):
    assoc = fixtures.associations(spark, ["0000000003", "0000000001", "0000000003", "0000000002",
                                          "0000000099"])
    records = interchange_records(assoc, extract).orderBy("seq").collect()
    assert [r.seq for r in records] == [1, 2, 3]
    assert [r.LastSurname for r in records] == ["New", "Stone", "Peña & <R>"]
    kim = records[2]
    assert kim.MiddleName is None and kim.GenerationCodeSuffix is None
    assert kim.Sex == "" and kim.RacialCategory == [""]
    assert kim.HighestLevelOfEducationCompleted is None
    assert kim.YearsOfPriorTeachingExperience == "0"
    assert kim.StateOrganizationId == "099901"


def test_case_variants_give_separate_records(spark, extract):
    assoc = fixtures.associations(spark, ["0000000007", "0000000007"])
    assert interchange_records(assoc, extract).count() == 1
    upper = fixtures.frame(spark, "assoc_xml", [
        (fixtures.ASSOC_FILE, 1, fixtures.association_xml("a1"), fixtures.TS(2020, 3, 6)),
        (fixtures.ASSOC_FILE, 2, fixtures.association_xml("A1"), fixtures.TS(2020, 3, 6)),
    ])
    extract_a1 = extract.limit(1).selectExpr("Employee", "'A1' AS UniqueStateId",
                                             *[c for c in extract.columns[2:]])
    records = interchange_records(upper, extract_a1).collect()
    assert len(records) == 2
    assert {r.StaffUniqueStateId for r in records} == {"A1"}


def test_padded_ids_do_not_match(spark, extract):
    assoc = fixtures.associations(spark, [" 0000000001 "])
    assert interchange_records(assoc, extract).count() == 0


def test_lookup_keeps_highest_employee(spark, extract):
    lookup = {r.lookup_key: r for r in extract_lookup(extract, with_counts=True).collect()}
    assert lookup["0000000003"].Employee == 4
    assert lookup["0000000003"].extract_rows == 2
    assert lookup["0000000003"].employees == 2


def parse(path):
    tree = ET.parse(path)
    return tree.getroot()


def test_document_tree(spark, extract, scratch):
    assoc = fixtures.associations(spark, ["0000000003", "0000000001", "0000000003", "0000000002",
                                          "0000000099"])
    records, empty = checked_records(assoc, extract)
    written = write_interchange(records, f"{scratch}/out", RUN, empty=empty)
    assert [os.path.basename(local_path(p)) for p in written] == [NAME]
    with open(local_path(written[0]), encoding="utf-8") as handle:
        assert handle.readline().startswith('<?xml version="1.0" encoding="UTF-8"?>')
    root = parse(local_path(written[0]))
    assert root.tag == f"{{{NAMESPACE}}}InterchangeStaffAssociation"
    assert root.attrib[f"{{{XSI_NAMESPACE}}}schemaLocation"] == (
        f"{NAMESPACE} InterchangeStaffAssociationExtension.xsd")
    staff = root.findall("t:Staff", NS)
    assert [s.find("t:Name/t:LastSurname", NS).text for s in staff] == ["New", "Stone", "Peña & <R>"]
    kim = staff[2]
    assert [c.tag.split("}")[1] for c in kim] == [
        "StaffUniqueStateId", "StaffIdentificationCode", "Name", "Sex", "BirthDate",
        "HispanicLatinoEthnicity", "Race", "YearsOfPriorTeachingExperience", "TX-LEAReference",
        "TX-StaffTypeCode"]
    assert kim.find("t:StaffIdentificationCode", NS).attrib == {"IdentificationSystem": "State"}
    assert kim.find("t:StaffIdentificationCode/t:ID", NS).text == "000000002"
    assert [c.tag.split("}")[1] for c in kim.find("t:Name", NS)] == ["FirstName", "LastSurname"]
    assert (kim.find("t:Sex", NS).text or "") == ""
    assert [(c.text or "") for c in kim.find("t:Race", NS)] == [""]
    assert kim.find("t:TX-LEAReference/t:EducationalOrgIdentity/t:StateOrganizationId", NS).text == "099901"
    ada = staff[1]
    assert [c.text for c in ada.find("t:Race", NS)] == ["Asian", "White"]
    assert ada.find("t:Name/t:MiddleName", NS).text == "B"
    assert ada.find("t:Name/t:GenerationCodeSuffix", NS).text == "Jr"
    assert ada.find("t:HighestLevelOfEducationCompleted", NS).text == "Master's"


def test_no_match_writes_root_only_document(spark, extract, scratch):
    assoc = fixtures.associations(spark, ["0000000099"])
    records, empty = checked_records(assoc, extract)
    assert empty
    written = write_interchange(records, f"{scratch}/out", RUN, empty=empty)
    assert [os.path.basename(local_path(p)) for p in written] == [
        "_000_2020TSDS_192003061405_InterchangeStaffAssociationExtension.xml"]
    root = parse(local_path(written[0]))
    assert len(root) == 0


def test_empty_inputs_fail_before_writing(spark, extract):
    with pytest.raises(EmptyInputError):
        checked_records(fixtures.associations(spark, []), extract)
    with pytest.raises(EmptyInputError):
        checked_records(fixtures.associations(spark, ["0000000001"]), extract.limit(0))


def test_one_association_is_enough(spark, extract):
    records, empty = checked_records(fixtures.associations(spark, ["0000000001"]), extract)
    assert not empty and records.count() == 1


def test_interchange_from_files(spark, extract, scratch):
    from rosterflow.plans.interchange import interchange_from_files
    from rosterflow.sources.tsv import write_tsv

    # a made-up association interchange file, split over two files
    head = ('<?xml version="1.0" encoding="UTF-8"?>\n'
            f'<InterchangeStaffAssociation xmlns="{NAMESPACE}">\n')
    first = [fixtures.association_xml(t) for t in ["0000000003", "0000000001"]]
    second = [fixtures.association_xml(t) for t in ["0000000003", "0000000002", "0000000099"]]
    os.makedirs(f"{scratch}/sis")
    for name, recs in (("a_1.xml", first), ("a_2.xml", second)):
        with open(f"{scratch}/sis/{name}", "w", encoding="utf-8") as handle:
            handle.write(head + "\n".join(recs) + "\n</InterchangeStaffAssociation>\n")
    write_tsv(extract, f"{scratch}/extract", single_file=True, order=["Employee"])
    records = interchange_from_files(spark, [f"{scratch}/sis/a_1.xml", f"{scratch}/sis/a_2.xml"],
                                     f"{scratch}/extract", f"{scratch}/out", RUN)
    got = records.orderBy("seq").collect()
    assert [r.LastSurname for r in got] == ["New", "Stone", "Peña & <R>"]
    assert [r.YearsOfPriorTeachingExperience for r in got] == ["200", "3", "0"]
    assert os.path.exists(f"{scratch}/out/{NAME}")


def test_interchange_from_files_rejects_malformed_records(spark, extract, scratch):
    from rosterflow.plans.interchange import MalformedInputError, interchange_from_files
    from rosterflow.sources.tsv import write_tsv

    os.makedirs(f"{scratch}/sis")
    # a deliberately broken record, made up for the test
    broken = "<TeacherSectionAssociation><TeacherReference></TeacherSectionAssociation>"
    with open(f"{scratch}/sis/a.xml", "w", encoding="utf-8") as handle:
        handle.write(f'<InterchangeStaffAssociation xmlns="{NAMESPACE}">'
                     + fixtures.association_xml("0000000001") + broken
                     + "</InterchangeStaffAssociation>")
    write_tsv(extract, f"{scratch}/extract", single_file=True)
    with pytest.raises(MalformedInputError):
        interchange_from_files(spark, f"{scratch}/sis/a.xml", f"{scratch}/extract", f"{scratch}/out", RUN)
    records = interchange_from_files(spark, f"{scratch}/sis/a.xml", f"{scratch}/extract",
                                     f"{scratch}/out2", RUN, skip_malformed=True)
    assert [r.StaffUniqueStateId for r in records.collect()] == ["0000000001"]


def test_teachers_are_compared_in_all_partitions(spark):
    ids = spark.createDataFrame([("a", "f2", 1), ("a", "f1", 9), ("b", "f1", 2)], "teacher_id string, file_name string, rec_no long")
    people = roster(ids)
    assert people.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(map(tuple, people.collect())) == [("a", "f1", 9, 2), ("b", "f1", 2, 1)]
