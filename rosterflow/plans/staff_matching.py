"""Which live employee a staged staff member is, from personal facts alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.linkage import link_people, one_row_per_person
from rosterflow.plans.live_extract import live_extract_from
from rosterflow.plans.staged_extract import staged_extract_from
from rosterflow.sources.tables import Tables

FACTS = ("FirstName", "MiddleName", "LastName", "GenerationCodeSuffix", "Sex", "DateOfBirth", "HispanicLatinoEthnicity",
         "Race", "HighestLevelOfEducationCompleted", "YearsOfPriorTeachingExperience")
#: People are compared if they agree in all facts of one of these.
BLOCKS = (("LastName", "DateOfBirth"), ("FirstName", "DateOfBirth"), ("FirstName", "LastName"))
LEAST_PROBABILITY = 0.9


def match_staff(live: DataFrame, staged: DataFrame, least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """Pairs of a live and a staged ``Employee`` that are probably one person.

    Both inputs are staff extracts.  Their identifiers are not compared, so lists
    that arrive without usable ones can be matched, too.
    """
    sides = [one_row_per_person(extract, "Employee", FACTS) for extract in (live, staged)]
    return link_people(*sides, FACTS, BLOCKS, least_probability).select(
        F.col("left").alias("live_employee"), F.col("right").alias("staged_employee"),
        F.col("probability").alias("match_probability"))


def staff_match_without_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    """The live employee that each staged staff member most probably is."""
    tables = Tables(spark, table_dir)
    return match_staff(live_extract_from(tables), staged_extract_from(tables))
