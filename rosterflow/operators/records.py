"""Staff records: from an extract row to the flat record and its XML element.

The flat record has one column per leaf of the ``Staff`` element.  Required
leaves are never NULL ('' stands for empty); optional leaves are NULL when
empty, so rendering leaves them out.  Rendering uses ``to_xml`` on a nested
struct (attributes carry a leading ``_``), which escapes the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterflow.functions.text import empty_to_null, null_to_empty, split_list

REQUIRED_LEAVES = ("StaffUniqueStateId", "ID", "FirstName", "LastSurname", "Sex", "BirthDate",
                   "HispanicLatinoEthnicity", "RacialCategory", "StateOrganizationId",
                   "StaffTypeCode")


def _as_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.DateType):
        return F.date_format(F.col(name), "yyyy-MM-dd")
    if isinstance(dtype, T.StringType):
        return F.col(name)
    return F.col(name).cast("string")


def staff_record_columns(extract: DataFrame) -> list[Column]:
    """Flat Staff record leaves from extract columns, typed or read back as text."""
    def text(name: str) -> Column:
        return _as_text(extract, name)
    return [
        null_to_empty(text("UniqueStateId")).alias("StaffUniqueStateId"),
        null_to_empty(text("StateId")).alias("ID"),
        null_to_empty(text("FirstName")).alias("FirstName"),
        empty_to_null(text("MiddleName")).alias("MiddleName"),
        null_to_empty(text("LastName")).alias("LastSurname"),
        empty_to_null(text("GenerationCodeSuffix")).alias("GenerationCodeSuffix"),
        null_to_empty(text("Sex")).alias("Sex"),
        null_to_empty(text("DateOfBirth")).alias("BirthDate"),
        null_to_empty(text("HispanicLatinoEthnicity")).alias("HispanicLatinoEthnicity"),
        split_list(null_to_empty(text("Race"))).alias("RacialCategory"),
        empty_to_null(text("HighestLevelOfEducationCompleted")).alias("HighestLevelOfEducationCompleted"),
        empty_to_null(text("YearsOfPriorTeachingExperience")).alias("YearsOfPriorTeachingExperience"),
        null_to_empty(text("DistrictId")).alias("StateOrganizationId"),
        null_to_empty(text("StaffTypeCode")).alias("StaffTypeCode"),
    ]


def staff_element(prefix: str = "") -> Column:
    """The nested struct of one ``Staff`` element, children in schema order."""
    def c(name: str) -> Column:
        return F.col(f"{prefix}{name}")
    return F.struct(
        c("StaffUniqueStateId").alias("StaffUniqueStateId"),
        F.struct(F.lit("State").alias("_IdentificationSystem"), c("ID").alias("ID"))
        .alias("StaffIdentificationCode"),
        F.struct(c("FirstName").alias("FirstName"), c("MiddleName").alias("MiddleName"),
                 c("LastSurname").alias("LastSurname"),
                 c("GenerationCodeSuffix").alias("GenerationCodeSuffix")).alias("Name"),
        c("Sex").alias("Sex"),
        c("BirthDate").alias("BirthDate"),
        c("HispanicLatinoEthnicity").alias("HispanicLatinoEthnicity"),
        F.struct(c("RacialCategory").alias("RacialCategory")).alias("Race"),
        c("HighestLevelOfEducationCompleted").alias("HighestLevelOfEducationCompleted"),
        c("YearsOfPriorTeachingExperience").alias("YearsOfPriorTeachingExperience"),
        F.struct(F.struct(c("StateOrganizationId").alias("StateOrganizationId"))
                 .alias("EducationalOrgIdentity")).alias("TX-LEAReference"),
        c("StaffTypeCode").alias("TX-StaffTypeCode"),
    )


def render_staff_xml(prefix: str = "") -> Column:
    """One ``<Staff>`` element as text, with no indentation."""
    xml = F.to_xml(staff_element(prefix), {"rowTag": "Staff", "indent": ""})
    return F.regexp_replace(xml, r"\s+$", "")


def required_gaps() -> Column:
    """Names of the always-written leaves that would be empty, in schema order."""
    checks = []
    for leaf in REQUIRED_LEAVES:
        if leaf == "RacialCategory":
            empty = F.exists(F.col(leaf), lambda item: item == F.lit(""))
        else:
            empty = F.col(leaf) == F.lit("")
        checks.append(F.when(empty, F.lit(leaf)))
    return F.filter(F.array(*checks), lambda name: name.isNotNull())
