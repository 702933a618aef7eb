"""Checks around a Staff submission: what changed since the last one, what the
schema rejects, and which teacher ids and class sections end up without a record.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.functions.text import compared_id
from rosterflow.operators.records import render_staff_xml, staff_record_columns
from rosterflow.operators.relational import spread_lookup
from rosterflow.plans.interchange import (STAFF_INTERCHANGE_LIVE_SQL, UNMATCHED_TEACHERS_SQL, checked_records,
                                          extract_lookup, lookup_key, match_teachers, roster, unmatched_teachers,
                                          write_interchange)
from rosterflow.plans.live_extract import LIVE_STAFF_EXTRACT_SQL, live_extract_from
from rosterflow.schemas import STAFF_RECORD_COLUMNS
from rosterflow.session import run_dir
from rosterflow.sources.associations import teacher_ids, with_teachers
from rosterflow.sources.tables import Tables
from rosterflow.sources.xml_documents import NAMESPACE, SCHEMA_FILE, write_text_file

# The compared fields: every column of a Staff record after its teacher id.
FIELDS = STAFF_RECORD_COLUMNS[2:]

# A Staff element as it is read back; the names are those of the document.
STAFF_ELEMENT_DDL = (
    "StaffUniqueStateId string, StaffIdentificationCode struct<ID: string>, "
    "Name struct<FirstName: string, MiddleName: string, LastSurname: string, GenerationCodeSuffix: string>, "
    "Sex string, BirthDate string, HispanicLatinoEthnicity string, Race struct<RacialCategory: array<string>>, "
    "HighestLevelOfEducationCompleted string, YearsOfPriorTeachingExperience string, "
    "`TX-LEAReference` struct<EducationalOrgIdentity: struct<StateOrganizationId: string>>, "
    "`TX-StaffTypeCode` string")


class SchemaMissingError(ValueError):
    """The table of schemas does not hold the one that the documents name."""


# ---------------------------------------------------------------------------
# Changes since the previous submission
# ---------------------------------------------------------------------------

def parse_staff_elements(staff: DataFrame) -> DataFrame:
    """Flat Staff records from ``staff_xml`` text; an element that does not parse fails the job."""
    parsed = F.from_xml("staff_xml", STAFF_ELEMENT_DDL,
                        {"rowTag": "Staff", "mode": "FAILFAST", "ignoreSurroundingSpaces": "false"})
    once = staff.select(F.inline(F.array(parsed)))
    return once.select(
        "StaffUniqueStateId", "StaffIdentificationCode.ID", "Name.*", "Sex", "BirthDate",
        "HispanicLatinoEthnicity", "Race.RacialCategory", "HighestLevelOfEducationCompleted",
        "YearsOfPriorTeachingExperience", "TX-LEAReference.EducationalOrgIdentity.StateOrganizationId",
        F.col("TX-StaffTypeCode").alias("StaffTypeCode"))


def _field_values(records: DataFrame, is_current: bool) -> DataFrame:
    """One row per id, field number and text; field 0 only says that the id is there."""
    texts = [F.col(f) if f == "RacialCategory" else F.array(F.col(f)) for f in FIELDS]
    fields = F.array(F.struct(F.lit(0).alias("field"), F.array(F.lit("present")).alias("texts")),
                     *[F.struct(F.lit(n).alias("field"), t.alias("texts")) for n, t in enumerate(texts, 1)])
    return (records.select(lookup_key(F.col("StaffUniqueStateId")).alias("teacher_id"), F.inline(fields))
            .select("teacher_id", "field", F.explode("texts").alias("text"))
            .where(F.col("text") != "")
            .withColumn("now", F.lit(is_current)).withColumn("before", F.lit(not is_current)))


def compare_staff_records(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Teacher ids on one side only, or with a field whose set of texts differs.

    Every step is a keyed aggregate of flags, so the records of an id that is
    used many times are reduced before they meet.
    """
    texts = (_field_values(current, True).unionByName(_field_values(previous, False))
             .groupBy("teacher_id", "field", "text").agg(F.max("now").alias("now"), F.max("before").alias("before")))
    fields = texts.groupBy("teacher_id", "field").agg(
        F.max("now").alias("now"), F.max("before").alias("before"),
        F.max(F.col("now") != F.col("before")).alias("differs"))

    def numbers(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when((F.col("field") > 0) & condition, F.col("field"))))

    ids = fields.groupBy("teacher_id").agg(
        F.max("now").alias("now"), F.max("before").alias("before"),
        numbers(~F.col("before")).alias("added"), numbers(~F.col("now")).alias("removed"),
        numbers(F.col("now") & F.col("before") & F.col("differs")).alias("changed"))
    names = F.array(*[F.lit(f) for f in FIELDS])

    def named(column: str) -> Column:
        return F.transform(column, lambda n: F.element_at(names, n)).alias(f"{column}_fields")

    status = F.when(~F.col("before"), "added").when(~F.col("now"), "removed").otherwise("changed")
    any_field = F.size("added") + F.size("removed") + F.size("changed") > 0
    return (ids.where(~F.col("now") | ~F.col("before") | any_field)
            .select("teacher_id", status.alias("status"), named("added"), named("removed"), named("changed")))


def staff_record_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """What differs, teacher by teacher, from the Staff records submitted last time."""
    t = Tables(spark, table_dir)
    matches = match_teachers(roster(teacher_ids(t.assoc_xml)), extract_lookup(live_extract_from(t, spread=True)))
    return compare_staff_records(matches.select(*staff_record_columns(matches)),
                                 parse_staff_elements(t.prior_staff_xml))


# ---------------------------------------------------------------------------
# Validation of the written documents
# ---------------------------------------------------------------------------

def rejected_elements(spark: SparkSession, documents: list[str], schema_path: str) -> DataFrame:
    """Distinct ``staff_xml`` texts of the documents that the XML schema does not accept."""
    options = {"rowTag": "Staff", "mode": "PERMISSIVE", "rowValidationXSDPath": schema_path}

    def verdict(element: Column) -> Column:
        in_namespace = F.concat(F.lit(f'<Staff xmlns="{NAMESPACE}">'), F.substring(element, len("<Staff>") + 1, 2**31 - 1))
        return F.from_xml(in_namespace, "_corrupt_record string, Sex string", options)

    # a schema that does not compile fails here, also when there is no record to check
    spark.range(1).select(verdict(F.concat(F.lit("<Staff></Staff>"), F.left(F.col("id").cast("string"), F.lit(0))))).collect()
    # split after each element, so that line breaks inside values do no harm
    pieces = spark.read.option("lineSep", "</Staff>").text(documents).where(F.col("value").contains("<Staff>"))
    elements = pieces.select(F.concat(F.expr("substring(value, locate('<Staff>', value))"), F.lit("</Staff>"))
                             .alias("staff_xml")).distinct()
    return elements.where(verdict(F.col("staff_xml"))["_corrupt_record"].isNotNull())


def staff_interchange_schema_check(spark: SparkSession, table_dir: str,
                                   run_ts: datetime.datetime | None = None) -> DataFrame:
    """Staff records that the interchange's own XML schema rejects, as they stand in the written documents."""
    t = Tables(spark, table_dir)
    schema = t.interchange_schema.where(F.col("schema_name") == SCHEMA_FILE).select("xsd").first()
    if schema is None:
        raise SchemaMissingError(f"no schema named {SCHEMA_FILE}")
    base = run_dir(spark, "staff_interchange_schema_check")
    schema_path = write_text_file(spark, f"{base}/{SCHEMA_FILE}", schema.xsd)
    records, empty = checked_records(t.assoc_xml, live_extract_from(t, spread=True))
    documents = write_interchange(records, f"{base}/interchange", run_ts, empty=empty)
    rendered = records.select("seq", "StaffUniqueStateId", render_staff_xml().alias("staff_xml"))
    return (rendered.join(rejected_elements(spark, documents, schema_path), "staff_xml", "left_semi")
            .select("seq", "StaffUniqueStateId", "staff_xml"))


# ---------------------------------------------------------------------------
# Sections and teacher ids without a record
# ---------------------------------------------------------------------------

def section_staff_gaps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Class sections where some teacher, or every one, gets no Staff record."""
    t = Tables(spark, table_dir)
    staffed = (with_teachers(t.assoc_xml).where(F.col("section_code").isNotNull())
               .select("campus_id", "section_code", "teacher_id").distinct()
               .withColumn("lookup_key", F.upper("teacher_id")))
    lookup = extract_lookup(live_extract_from(t, spread=True)).select("lookup_key", F.col("Employee").alias("employee"))
    found = spread_lookup(staffed, lookup, "lookup_key", ["campus_id", "section_code"])
    missing = F.when(F.col("employee").isNull(), F.col("teacher_id"))
    return (found.groupBy("campus_id", "section_code")
            .agg(F.sort_array(F.collect_set(missing)).alias("missing_teachers"),
                 F.count_distinct("employee").alias("covered_employees"))
            .where((F.size("missing_teachers") > 0) | (F.col("covered_employees") == 0)))


def _with_shortened(ids: DataFrame, column: str) -> DataFrame:
    """Each id with itself and every text that leaves one of its characters out."""
    text = F.col(column)
    places = F.sequence(F.lit(1), F.length(text))
    shorter = F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1),
                                                     F.substring(text, i + 1, F.length(text))))
    return ids.select(column, F.explode(F.array_distinct(F.array_append(shorter, text))).alias("_shared"))


def _neighbours_swapped(a: Column, b: Column) -> Column:
    """Swapping two neighbouring characters of ``a`` gives ``b``."""
    places = F.when(F.length(a) > 1, F.sequence(F.lit(1), F.length(a) - 1))
    return F.coalesce(F.exists(places, lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
        F.substring(a, i + 2, F.length(a))) == b), F.lit(False))


def one_slip_pairs(left: DataFrame, right: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Pairs of distinct texts that are equal or one typing slip apart, with their ``distance``.

    Two such texts always share a text that leaves out at most one character of
    each, so an equality join on those finds every pair without comparing all.
    """
    shared = (_with_shortened(left.select(left_col).distinct(), left_col)
              .join(_with_shortened(right.select(right_col).distinct(), right_col), "_shared")
              .select(left_col, right_col).distinct())
    a, b = F.col(left_col), F.col(right_col)
    distance = F.when(a == b, 0).when((F.levenshtein(a, b) == 1) | _neighbours_swapped(a, b), 1)
    return shared.withColumn("distance", distance).where(F.col("distance").isNotNull())


def unmatched_teacher_suggestions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Known ids that a teacher id without a Staff record was probably meant to be."""
    known = (live_extract_from(Tables(spark, table_dir))
             .groupBy(compared_id(F.col("UniqueStateId")).alias("suggested_id"))
             .agg(F.max("Employee").alias("employee")).where(F.col("suggested_id") != ""))
    teachers = (unmatched_teachers(spark, table_dir)
                .select("teacher_id", compared_id(F.col("teacher_id")).alias("_form")).where(F.col("_form") != ""))
    pairs = one_slip_pairs(teachers, known, "_form", "suggested_id")
    nearest = F.min("distance").over(Window.partitionBy("_form"))
    return (pairs.withColumn("_nearest", nearest).where(F.col("distance") == F.col("_nearest"))
            .join(teachers, "_form").join(known, "suggested_id")
            .select("teacher_id", "suggested_id", "distance", "employee"))


# ---------------------------------------------------------------------------
# Reference SQL over tables registered under their own names
# ---------------------------------------------------------------------------

def _old_text_sql(field: str) -> str:
    tag = "TX-StaffTypeCode" if field == "StaffTypeCode" else field
    pattern = f"<{tag}>([^<]*)</{tag}>"
    text = f"regexp_extract_all(staff_xml, '{pattern}', 1)"
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "''"), ("&amp;", "&")):
        text = f"list_transform({text}, lambda x: replace(x, '{entity}', '{char}'))"
    return text


_SIDES_SQL = " UNION ALL ".join(
    f"SELECT upper(StaffUniqueStateId) AS id, {n} AS field, "
    f"unnest({f if f == 'RacialCategory' else f'[{f}]'}) AS text, true AS now FROM cur "
    f"UNION ALL SELECT upper({_old_text_sql('StaffUniqueStateId')}[1]), {n}, unnest({_old_text_sql(f)}), false FROM prior_staff_xml"
    for n, f in enumerate(FIELDS, 1))

STAFF_RECORD_CHANGES_SQL = f"""
WITH cur AS ({STAFF_INTERCHANGE_LIVE_SQL}),
texts AS (SELECT DISTINCT * FROM ({_SIDES_SQL}) WHERE text <> ''),
ids AS (SELECT id, bool_or(now) AS now, bool_or(NOT now) AS before FROM (
          SELECT upper(StaffUniqueStateId) AS id, true AS now FROM cur
          UNION ALL SELECT upper({_old_text_sql('StaffUniqueStateId')}[1]), false FROM prior_staff_xml) GROUP BY id),
sets AS (SELECT id, field, coalesce(list_sort(list(text) FILTER (now)), []) AS new,
                coalesce(list_sort(list(text) FILTER (NOT now)), []) AS old FROM texts GROUP BY id, field),
diff AS (SELECT id,
           list(field ORDER BY field) FILTER (len(old) = 0) AS a, list(field ORDER BY field) FILTER (len(new) = 0) AS r,
           list(field ORDER BY field) FILTER (len(old) > 0 AND len(new) > 0 AND old <> new) AS c
         FROM sets GROUP BY id)
SELECT id, CASE WHEN NOT before THEN 'added' WHEN NOT now THEN 'removed' ELSE 'changed' END,
       {", ".join(f"list_transform(coalesce({x}, []), lambda n: {list(FIELDS)}[n])" for x in "arc")}
FROM ids LEFT JOIN diff USING (id)
WHERE NOT now OR NOT before OR a IS NOT NULL OR r IS NOT NULL OR c IS NOT NULL
"""

_TAG_SQL = ("(CASE WHEN strpos(record_xml, '<{0}>') > 0 "
            "THEN regexp_extract(record_xml, '<{0}>([^<]*)</{0}>', 1) END)")

SECTION_STAFF_GAPS_SQL = f"""
WITH x AS (SELECT upper(coalesce(UniqueStateId, '')) AS k, max(Employee) AS employee
           FROM ({LIVE_STAFF_EXTRACT_SQL}) GROUP BY 1),
s AS (SELECT DISTINCT {_TAG_SQL.format('StateOrganizationId')} AS campus_id,
             {_TAG_SQL.format('UniqueSectionCode')} AS section_code,
             CASE WHEN regexp_matches(record_xml, '<StaffUniqueStateId\\s*/>') THEN ''
                  ELSE {_TAG_SQL.format('StaffUniqueStateId')} END AS teacher_id FROM assoc_xml)
SELECT campus_id, section_code,
       coalesce(list_sort(list(teacher_id) FILTER (teacher_id IS NOT NULL AND employee IS NULL)), []) AS missing,
       count(DISTINCT employee) AS covered
FROM s LEFT JOIN x ON x.k = upper(teacher_id) WHERE section_code IS NOT NULL
GROUP BY campus_id, section_code HAVING len(missing) > 0 OR covered = 0
"""

UNMATCHED_TEACHER_SUGGESTIONS_SQL = f"""
WITH k AS (SELECT trim(upper(UniqueStateId), ' \t\r\n') AS id, max(Employee) AS employee
           FROM ({LIVE_STAFF_EXTRACT_SQL}) GROUP BY 1 HAVING id <> ''),
u AS (SELECT teacher_id, trim(upper(teacher_id), ' \t\r\n') AS form FROM ({UNMATCHED_TEACHERS_SQL}) WHERE form <> ''),
p AS (SELECT teacher_id, id, damerau_levenshtein(form, id) AS distance, employee FROM u, k
      WHERE abs(length(form) - length(id)) <= 1 AND damerau_levenshtein(form, id) <= 1)
SELECT * FROM p QUALIFY distance = min(distance) OVER (PARTITION BY teacher_id)
"""
