"""Who teaches at each campus: counts and shares by sex, ethnicity, race, education and experience."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.text import null_to_empty, split_list
from rosterflow.plans.association_reports import ASSOCIATION_INGEST_SQL
from rosterflow.plans.interchange import ROSTER_LOOKUP_MATCHES_SQL, extract_lookup
from rosterflow.plans.live_extract import LIVE_STAFF_EXTRACT_SQL, live_extract_from
from rosterflow.sources.associations import with_teachers
from rosterflow.sources.tables import Tables

ATTRIBUTES = ("Sex", "HispanicLatinoEthnicity", "RacialCategory", "HighestLevelOfEducationCompleted",
              "YearsOfPriorTeachingExperience")


def staff_attributes(extract: DataFrame) -> DataFrame:
    """Distinct ``employee, attribute, value``; each race of the list is a value of its own."""
    text = lambda name: null_to_empty(F.col(name).cast("string"))
    values = [split_list(text("Race")) if name == "RacialCategory" else F.array(text(name)) for name in ATTRIBUTES]
    pairs = F.array(*[F.struct(F.lit(name).alias("attribute"), v.alias("found")) for name, v in zip(ATTRIBUTES, values)])
    return (extract.select(F.col("Employee").alias("employee"), F.inline(pairs))
            .select("employee", "attribute", F.explode("found").alias("value")).distinct())


def profile_campuses(assoc: DataFrame, extract: DataFrame) -> DataFrame:
    """Teachers per campus, attribute and value, and the same for the whole district.

    Records are reduced to distinct ids per campus before anything is joined, and
    ids that differ in case only are one teacher.
    """
    named = (with_teachers(assoc).where(F.col("teacher_id").isNotNull())
             .select("campus_id", F.upper("teacher_id").alias("lookup_key")).distinct())
    employees = extract_lookup(extract).select("lookup_key", F.col("Employee").alias("employee"))
    at_campus = named.join(employees, "lookup_key").select(F.lit(False).alias("district_total"), "campus_id", "employee")
    in_district = at_campus.select(F.lit(True).alias("district_total"), F.lit(None).cast("string").alias("campus_id"), "employee")
    teachers = at_campus.unionByName(in_district).distinct()
    group = ["district_total", "campus_id"]
    sizes = teachers.groupBy(*group).agg(F.count(F.lit(1)).alias("everybody")).alias("s")
    counts = (teachers.join(staff_attributes(extract), "employee").groupBy(*group, "attribute", "value")
              .agg(F.count(F.lit(1)).alias("teachers")).alias("c"))
    same = (F.col("c.district_total") == F.col("s.district_total")) & F.col("c.campus_id").eqNullSafe(F.col("s.campus_id"))
    return counts.join(sizes, same).select("c.*", (F.col("teachers") / F.col("everybody")).alias("share"))


def campus_staff_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """The teachers named by the association records, profiled per campus and for the district."""
    tables = Tables(spark, table_dir)
    return profile_campuses(tables.assoc_xml, live_extract_from(tables))


CAMPUS_STAFF_PROFILE_SQL = f"""
WITH x AS MATERIALIZED ({LIVE_STAFF_EXTRACT_SQL}),
t AS MATERIALIZED (SELECT DISTINCT i.campus_id, m.employee FROM ({ASSOCIATION_INGEST_SQL}) i
                   JOIN ({ROSTER_LOOKUP_MATCHES_SQL}) m ON m.teacher_id = i.teacher_id),
g AS (SELECT false AS district_total, campus_id, employee FROM t UNION SELECT true, NULL, employee FROM t),
f AS (SELECT Employee, 'Sex' AS attribute, coalesce(Sex, '') AS value FROM x
      UNION SELECT Employee, 'HispanicLatinoEthnicity', coalesce(HispanicLatinoEthnicity, '') FROM x
      UNION SELECT Employee, 'RacialCategory', unnest(string_split(coalesce(Race, ''), ',')) FROM x
      UNION SELECT Employee, 'HighestLevelOfEducationCompleted', coalesce(HighestLevelOfEducationCompleted, '') FROM x
      UNION SELECT Employee, 'YearsOfPriorTeachingExperience', CAST(YearsOfPriorTeachingExperience AS VARCHAR) FROM x)
SELECT g.district_total, g.campus_id, f.attribute, f.value, count(DISTINCT g.employee) AS teachers,
       count(DISTINCT g.employee) / any_value(n.everybody) AS share
FROM g JOIN f ON f.Employee = g.employee
JOIN (SELECT district_total, campus_id, count(DISTINCT employee) AS everybody FROM g GROUP BY ALL) n
  ON n.district_total = g.district_total AND n.campus_id IS NOT DISTINCT FROM g.campus_id
GROUP BY g.district_total, g.campus_id, f.attribute, f.value
"""
