"""Small hand-built tables with worked-out expected results.

All names, identifiers and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from rosterflow.schemas import TABLE_SCHEMAS

TS = dt.datetime


def frame(spark, name, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def live_tables(spark):
    employee = frame(spark, "employee", [
        (1, "000-00-0001", "Ada  ", "B ", "Stone  ", "JR ", TS(1980, 7, 4, 8, 30)),
        (2, "000-00-0002", "Kim", None, "Peña & <R>", "IX", TS(1975, 1, 31)),
        (3, "000-00-0003", "Lee", "  ", "Old", None, TS(1990, 12, 1)),
        (4, "000-00-0004", "Lee", None, "New", "iii", TS(1990, 12, 1)),
        (5, "000-00-0005", "Max", None, "NoId", None, None),
        (6, "000-00-0006", "Noa", None, "NoPerson", None, None),
        (7, "000-00-0007", "Sam", None, "NoSection", None, None),
    ])
    empuser = frame(spark, "empuser", [
        (1, 32001, "0000000001  ", "2.5"), (1, 32000, "DECOY", "9"),
        (2, 32001, "0000000002", None), (3, 32001, "0000000003", "7.4"),
        (4, 32001, "0000000003", "200"), (5, 32001, None, "1"),
        (6, 32001, "0000000006", "1"), (7, 32001, "0000000007", "0"),
    ])
    person = frame(spark, "person", [
        (1, "F", "H"), (2, "U", None), (3, "M", "N"), (4, "m", "h"), (5, "F", "N"), (7, "F", "N"),
    ])
    empl_races = frame(spark, "empl_races", [
        (1, "W"), (1, "A"), (2, "Z"), (4, "W"), (4, "W"), (7, "A"),
    ])
    emp_degree = frame(spark, "emp_degree", [
        (1, "2", "*"), (1, "1", " "), (2, "1", "*"), (2, "2", "*"), (4, "0", "*"), (7, "4", "*"),
    ])
    pem_prof = frame(spark, "pem_prof", [("099901", "Test District", 2020)])
    return dict(employee=employee, empuser=empuser, person=person, empl_races=empl_races,
                emp_degree=emp_degree, pem_prof=pem_prof)


LIVE_EXPECTED = [
    (1, "0000000001", "000000001", "Ada", "B", "Stone", "Jr", "Female", dt.date(1980, 7, 4), "true",
     "Asian,White", "Master's", 3, "099901", "1"),
    (2, "0000000002", "000000002", "Kim", "", "Peña & <R>", "", None, dt.date(1975, 1, 31), "false",
     "", "", 0, "099901", "1"),
    (3, "0000000003", "000000003", "Lee", "", "Old", "", "Male", dt.date(1990, 12, 1), "false",
     "", "", 7, "099901", "1"),
    (4, "0000000003", "000000004", "Lee", "", "New", "III", "Male", dt.date(1990, 12, 1), "true",
     "White,White", "No Degree", 200, "099901", "1"),
    (7, "0000000007", "000000007", "Sam", "", "NoSection", "", "Female", None, "false",
     "Asian", "", 0, "099901", "1"),
]


def staged_tables(spark):
    pem_040 = frame(spark, "pem_040", [
        (1, "000-00-0001", "Ada ", "B", "Stone", "1", "F", "2", "12"),
        (2, "000-00-0002", "Kim", None, "Ray", "V", "M", None, None),
        (3, "000-00-0003", "Lee", None, "Lost", None, "M", "1", "4"),
    ])
    pem_043 = frame(spark, "pem_043", [
        ("000-00-0001", "0000000001  ", "07041980", "1", "0", "1", "0", "0", "1"),
        ("000-00-0002", None, None, "0", "0", None, "0", "0", "0"),
        ("000000003", "0000000003", "12011990", "0", "0", "0", "0", "0", "1"),
    ])
    pem_prof = frame(spark, "pem_prof", [("099901", "Test District", 2020)])
    return dict(pem_040=pem_040, pem_043=pem_043, pem_prof=pem_prof)


STAGED_EXPECTED = [
    (1, "0000000001", "000000001", "Ada", "B", "Stone", "", "Female", dt.date(1980, 7, 4), "true",
     "Asian,White", "Master's", 12, "099901", "1"),
    (2, None, "000000002", "Kim", "", "Ray", "V", "Male", None, "false", "", "", 0, "099901", "1"),
]

ASSOC_FILE = "099901_001_2020TSDS_202003061200_0000001_InterchangeStaffAssociationExtension.xml"


def association_xml(teacher_id: str | None, campus: str = "099901001", section: str = "S-1") -> str:
    teacher = ("" if teacher_id is None else
               "<TeacherReference><StaffIdentity><StaffUniqueStateId>"
               f"{teacher_id}</StaffUniqueStateId></StaffIdentity></TeacherReference>")
    return (f"<TeacherSectionAssociation>{teacher}<SectionReference><SectionIdentity>"
            f"<StateOrganizationId>{campus}</StateOrganizationId>"
            f"<UniqueSectionCode>{section}</UniqueSectionCode><LocalCourseCode>ENG</LocalCourseCode>"
            "<SchoolYear>2020</SchoolYear></SectionIdentity></SectionReference>"
            "<ClassroomPosition>01</ClassroomPosition><BeginDate>2020-01-06</BeginDate>"
            "<EndDate>2020-05-29</EndDate>"
            "<TX-PercentageOfStudentInstructionalTime>1.00</TX-PercentageOfStudentInstructionalTime>"
            "</TeacherSectionAssociation>")


def associations(spark, teacher_ids, file_name: str = ASSOC_FILE, received=TS(2020, 3, 6, 13, 0)):
    rows = [(file_name, i + 1, association_xml(t), received) for i, t in enumerate(teacher_ids)]
    return frame(spark, "assoc_xml", rows)
