"""Submission checks and the hand-off through files, on small made-up records."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from rosterflow.plans import association_reports, interchange, submission_checks
from rosterflow.plans.live_extract import build_live_extract
from rosterflow.schemas import EXTRACT_COLUMNS
from rosterflow.sources.tsv import read_tsv, write_tsv
from rosterflow.sources.xml_documents import SCHEMA_FILE
from tests import fixtures
from tests.test_worked_reports import save

OLD = ('<Staff><StaffUniqueStateId>{0}</StaffUniqueStateId><StaffIdentificationCode IdentificationSystem="State">'
       "<ID>{1}</ID></StaffIdentificationCode><Name>{2}</Name><Sex>{3}</Sex><BirthDate>{4}</BirthDate>"
       "<HispanicLatinoEthnicity>true</HispanicLatinoEthnicity><Race>{5}</Race>{6}"
       "<YearsOfPriorTeachingExperience>{7}</YearsOfPriorTeachingExperience><TX-LEAReference><EducationalOrgIdentity>"
       "<StateOrganizationId>099901</StateOrganizationId></EducationalOrgIdentity></TX-LEAReference>"
       "<TX-StaffTypeCode>1</TX-StaffTypeCode></Staff>")
DEGREE = "<HighestLevelOfEducationCompleted>{0}</HighestLevelOfEducationCompleted>"
RACE = "<RacialCategory>{0}</RacialCategory>"


def submission_tables(spark, teachers):
    return {**fixtures.live_tables(spark), "assoc_xml": fixtures.associations(spark, teachers)}


def test_record_changes(spark, scratch):
    same = OLD.format("0000000001", "000000001", "<FirstName>Ada</FirstName><MiddleName>B</MiddleName>"
                      "<LastSurname>Stone</LastSurname><GenerationCodeSuffix>Jr</GenerationCodeSuffix>", "Female",
                      "1980-07-04", RACE.format("White") + RACE.format("Asian") + RACE.format("White"),
                      DEGREE.format("Master's"), 3)
    other = OLD.format("0000000003", "000000004", "<FirstName>Leo</FirstName><MiddleName>Q</MiddleName>"
                       "<LastSurname>New</LastSurname><GenerationCodeSuffix>III</GenerationCodeSuffix>", "",
                       "1990-12-01", RACE.format("White"), DEGREE.format("No Degree"), 200)
    left = OLD.format("000000000x", "", "<FirstName>Eve</FirstName><LastSurname></LastSurname>", "", "", "", "", "")
    tables = submission_tables(spark, ["0000000001", "0000000003", "0000000007"])
    tables["prior_staff_xml"] = fixtures.frame(spark, "prior_staff_xml", [
        ("old.xml", n, text) for n, text in enumerate([same, same, other, left], 1)])
    got = {row.teacher_id: tuple(row)[1:]
           for row in submission_checks.staff_record_changes(spark, save(tables, scratch)).collect()}
    assert got == {
        "0000000003": ("changed", ["Sex"], ["MiddleName"], ["FirstName"]),
        "0000000007": ("added", ["ID", "FirstName", "LastSurname", "Sex", "HispanicLatinoEthnicity", "RacialCategory",
                                 "YearsOfPriorTeachingExperience", "StateOrganizationId", "StaffTypeCode"], [], []),
        "000000000X": ("removed", [], ["FirstName", "HispanicLatinoEthnicity", "StateOrganizationId",
                                       "StaffTypeCode"], [])}


def test_schema_check(spark, tiny_dir, scratch):
    tables = submission_tables(spark, ["0000000001", "0000000003", "0000000002", "0000000007"])
    schema = spark.read.parquet(f"{tiny_dir}/interchange_schema.parquet").select("schema_name", "xsd")
    folder = save({**tables, "interchange_schema": schema}, f"{scratch}/good")
    rejected = submission_checks.staff_interchange_schema_check(spark, folder).orderBy("seq").collect()
    # 200 years of experience, an empty sex, an empty birth date
    assert [(r.seq, r.StaffUniqueStateId) for r in rejected] == [(2, "0000000003"), (3, "0000000002"), (4, "0000000007")]
    assert rejected[1].staff_xml.startswith("<Staff><StaffUniqueStateId>0000000002<")
    assert "Peña &amp; &lt;R" in rejected[1].staff_xml

    def with_schemas(name, rows):
        return save({**tables, "interchange_schema": fixtures.frame(spark, "interchange_schema", rows)}, f"{scratch}/{name}")
    with pytest.raises(submission_checks.SchemaMissingError):
        submission_checks.staff_interchange_schema_check(spark, with_schemas("missing", [("other.xsd", "<x/>")]))
    with pytest.raises(Exception, match="(?i)sax|schema"):
        submission_checks.staff_interchange_schema_check(spark, with_schemas("broken", [(SCHEMA_FILE, "<schema>")]))


def test_overlapping_assignments(spark):
    def day(n):
        return dt.date(2020, 1, n)
    rows = [("a", "c", "s1", day(1), day(10), 0.6), ("a", "c", "s1", day(1), day(10), 0.6),
            ("a", "c", "s2", day(5), day(7), 0.4), ("a", "c", "s3", day(7), None, 0.5),
            ("a", None, None, day(9), day(8), 1.0), ("b", "c", "s1", day(1), None, 1.0),
            ("b", "c", "s2", day(3), None, 0.01), (None, "c", "s1", day(1), day(2), 9.0)]
    table = spark.createDataFrame(rows, "teacher_id string, campus_id string, section_code string, begin_date date, "
                                  "end_date date, share double").selectExpr(
        "*", "cast(share as decimal(5,2)) as instructional_share")
    got = {(r.teacher_id, r.from_date, r.to_date, r.assignments, str(r.total_share))
           for r in association_reports.overlapping_shares(table).collect()}
    assert got == {("a", day(7), day(7), 3, "1.50"), ("a", day(8), day(10), 2, "1.10"),
                   ("b", day(3), None, 2, "1.01")}


@pytest.mark.parametrize("left,right,distance", [
    ("12345", "12345", 0), ("12345", "1234", 1), ("12345", "123456", 1), ("12345", "12945", 1), ("12345", "21345", 1),
    ("12345", "12354", 1), ("12345", "32145", None), ("12345", "123", None), ("1", "2", 1), ("12345", "23451", None)])
def test_one_slip_pairs(spark, left, right, distance):
    pairs = submission_checks.one_slip_pairs(spark.createDataFrame([(left,)], "a string"),
                                             spark.createDataFrame([(right,)], "b string"), "a", "b").collect()
    assert [tuple(p) for p in pairs] == ([] if distance is None else [(left, right, distance)])


def test_extract_file_keeps_line_breaks(spark, scratch):
    names = ["a\nb", "a\rb", "a\r\nb", 'q"\tq', " x ", "é"]
    write_tsv(spark.createDataFrame([(n, t) for n, t in enumerate(names)], "id int, name string"), f"{scratch}/x",
              single_file=True, order=["id"])
    rows = read_tsv(spark, f"{scratch}/x", ["id", "name"], with_position=True)
    assert [r.name for r in rows.orderBy("_pos").collect()] == names


def association_file(folder, text):
    os.makedirs(folder)
    with open(f"{folder}/{fixtures.ASSOC_FILE}", "w", encoding="utf-8") as file:
        file.write(text)
    return folder


def test_association_files_must_be_complete(spark, scratch):
    write_tsv(build_live_extract(**fixtures.live_tables(spark)), f"{scratch}/extract", single_file=True,
              order=EXTRACT_COLUMNS)
    records = "".join(fixtures.association_xml(t) for t in ("0000000003", "0000000001"))

    def run(name, text, **options):
        folder = association_file(f"{scratch}/{name}", text)
        found = interchange.interchange_from_files(spark, folder, f"{scratch}/extract", f"{scratch}/{name}-out", **options)
        return [r.StaffUniqueStateId for r in found.orderBy("seq").collect()]

    assert run("whole", f'<?xml version="1.0"?>\n<R xmlns="urn:x"><!-- note -->{records}<Other a="1"/></R>\n') \
        == ["0000000003", "0000000001"]
    with pytest.raises(interchange.MalformedInputError, match="no element found"):
        run("cut", f"<R>{records}")
    with pytest.raises(interchange.MalformedInputError, match="not well-formed"):
        run("short", f"<R>{records}</R")
    with pytest.raises(interchange.MalformedInputError, match="do not parse"):
        run("faulty", f"<R>{records}<Other></R></R>")
    # tags that only comments, CDATA sections and quoted text hold are none
    inside = "<Note a='1>2'/><!-- <TeacherSectionAssociation> --><Note><![CDATA[<TeacherSectionAssociation> </R>]]></Note>"
    assert run("quoted", f"<R>{inside}{records}{inside}</R><!-- <R> -->") == ["0000000003", "0000000001"]
    # the good records count, the faulty rest is kept for inspection
    assert run("skipped", f"<R>{records}<Other></R></R>", skip_malformed=True) == ["0000000003", "0000000001"]
    assert spark.read.parquet(f"{scratch}/skipped-out-skipped").count() == 1
