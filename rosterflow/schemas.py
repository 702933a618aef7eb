"""Explicit schemas of the source tables and of the staff extract.

Tables are always read with these schemas, never with inference, so that
identifiers keep their leading zeros and a changed source type fails loudly.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "smallint": T.ShortType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _struct(spec: str) -> T.StructType:
    """A nullable struct from ``"name type, name type, ..."`` with simple types."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "employee": _struct(
        "empl_no bigint, ssn string, f_name string, m_name string, l_name string, "
        "name_suffix string, birthdate timestamp_ntz"),
    "empuser": _struct("empl_no bigint, page_no int, ftext9 string, tcode3 string"),
    "person": _struct("empl_no bigint, sex string, ethnic_code string"),
    "empl_races": _struct("empl_no bigint, race_code string"),
    "emp_degree": _struct("empl_no bigint, dtype string, highest string"),
    "pem_prof": _struct("dist_id string, dist_name string, school_year int"),
    "pem_040": _struct(
        "empl_no bigint, staff_id string, f_name string, m_name string, l_name string, "
        "gen_code string, sex string, high_degree string, t_years string"),
    "pem_043": _struct(
        "staff_id string, tx_uniq_staff_id string, dob string, hispanic string, "
        "indian string, asian string, black string, hawaiian string, white string"),
    "assoc_xml": _struct(
        "file_name string, rec_no bigint, record_xml string, received_at timestamp_ntz"),
    "prior_staff_xml": _struct("file_name string, rec_no bigint, staff_xml string"),
    "interchange_schema": _struct("schema_name string, xsd string"),
}

# The 15 columns of the staff extract, in file order.
EXTRACT_COLUMNS = (
    "Employee", "UniqueStateId", "StateId", "FirstName", "MiddleName", "LastName",
    "GenerationCodeSuffix", "Sex", "DateOfBirth", "HispanicLatinoEthnicity", "Race",
    "HighestLevelOfEducationCompleted", "YearsOfPriorTeachingExperience", "DistrictId",
    "StaffTypeCode",
)

EXTRACT_SCHEMA = _struct(
    "Employee bigint, UniqueStateId string, StateId string, FirstName string, "
    "MiddleName string, LastName string, GenerationCodeSuffix string, Sex string, "
    "DateOfBirth date, HispanicLatinoEthnicity string, Race string, "
    "HighestLevelOfEducationCompleted string, YearsOfPriorTeachingExperience smallint, "
    "DistrictId string, StaffTypeCode string")

# Columns of a Staff record in its flat form, one per leaf of the XML element.
STAFF_RECORD_COLUMNS = (
    "seq", "StaffUniqueStateId", "ID", "FirstName", "MiddleName", "LastSurname",
    "GenerationCodeSuffix", "Sex", "BirthDate", "HispanicLatinoEthnicity", "RacialCategory",
    "HighestLevelOfEducationCompleted", "YearsOfPriorTeachingExperience",
    "StateOrganizationId", "StaffTypeCode",
)
