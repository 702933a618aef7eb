"""Jobs over the received association records: ingest, deduplication, counts.

Association records are the largest input.  Every job here parses them per
row and then aggregates with functions that combine partially before the
shuffle (count, min, max, distinct-count, HyperLogLog sketches, quantile
sketches), so one hot file, campus or placeholder teacher never lands whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.functions.dates import file_stamp
from rosterflow.operators.relational import spread_lookup
from rosterflow.plans.interchange import TEACHER_ID_SQL, lookup_key
from rosterflow.plans.live_extract import LIVE_STAFF_EXTRACT_SQL, live_extract_from
from rosterflow.session import run_dir
from rosterflow.sources.associations import (file_campus, file_district, teacher_ids, typed_records,
                                             with_teachers)
from rosterflow.sources.tables import Tables

INGEST_COLUMNS = ("file_name", "rec_no", "received_at", "teacher_id", "campus_id", "section_code",
                  "course_code", "school_year", "classroom_position", "begin_date", "end_date",
                  "instructional_share", "file_stamp")

# What makes an assignment; records equal in these say the same thing again.
ASSIGNMENT_COLUMNS = ("teacher_id", "campus_id", "section_code", "begin_date", "end_date", "instructional_share")

# Relative standard deviation of the distinct-count sketches: the estimates stay
# well inside 5% of the exact count.
SKETCH_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/QUANTILE_ACCURACY of n.
QUANTILE_ACCURACY = 10000


def _ingest_rows(assoc: DataFrame) -> DataFrame:
    """Typed columns of well-formed records, raw text of the others, and which they are."""
    parsed = typed_records(assoc)
    ok = F.col("_ok")
    return parsed.select(
        *[F.when(ok, F.col(c)).alias(c) if c not in ("file_name", "rec_no") else F.col(c)
          for c in INGEST_COLUMNS],
        F.when(~ok, F.col("record_xml")).alias("raw_text"),
        ok.alias("well_formed"))


def ingest_associations(assoc: DataFrame, out_dir: str) -> tuple[str, str]:
    """Parse records once; write the typed table and the quarantine of malformed ones.

    One pass: every row is parsed once and written once, into the folder
    ``well_formed=true`` (typed columns) or ``well_formed=false`` (file name,
    record number and the raw text).  Returns the paths of both folders.
    """
    _ingest_rows(assoc).write.partitionBy("well_formed").parquet(out_dir)
    return f"{out_dir}/well_formed=true", f"{out_dir}/well_formed=false"


def association_ingest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Parse received association records into typed rows and save them.

    Records that do not parse are written to a quarantine folder with their
    file name, record number and raw text; the parsed table is returned.
    """
    out = run_dir(spark, "association_ingest")
    assoc = Tables(spark, table_dir).assoc_xml
    ingest_associations(assoc, out)
    # an empty table leaves no files to take a schema from
    saved = spark.read.schema(_ingest_rows(assoc).schema).parquet(out)
    return saved.where("well_formed").select(*INGEST_COLUMNS)


def association_record_dedup(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per record position, with its redeliveries and replayed copies.

    Copies are first collapsed per (position, delivery time), then per
    position, so no distinct-count has to replicate the record text.  Both steps
    share one shuffle of the text, by position.  Its number of partitions is given, as
    Spark would merge them by their compressed size, which is a small part of the
    text that a task sorts.
    """
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assoc = Tables(spark, table_dir).assoc_xml.repartition(partitions, "file_name", "rec_no")
    per_delivery = assoc.groupBy("file_name", "rec_no", "received_at").agg(
        F.min("record_xml").alias("record_xml"), F.count(F.lit(1)).alias("_copies"))
    return per_delivery.groupBy("file_name", "rec_no").agg(
        F.min("record_xml").alias("record_xml"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("_copies").alias("copies"))


def association_file_inventory(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per received interchange file: origin, stamp, size, deliveries, delay."""
    assoc = Tables(spark, table_dir).assoc_xml
    files = assoc.groupBy("file_name").agg(
        F.count_distinct("rec_no").alias("records"),
        F.max("rec_no").alias("max_rec_no"),
        F.count_distinct("received_at").alias("deliveries"),
        F.min("received_at").alias("first_received_at"))
    stamp = file_stamp(F.col("file_name"))
    delay = F.timestamp_diff("MICROSECOND", stamp, F.col("first_received_at")) / F.lit(3600e6)
    return files.select(
        "file_name", file_district(F.col("file_name")).alias("district_id"),
        file_campus(F.col("file_name")).alias("campus"), stamp.alias("file_stamp"),
        "records", "max_rec_no", "deliveries", "first_received_at",
        delay.cast("double").alias("delay_hours"))


def teacher_section_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records and distinct (campus, section) pairs per teacher id."""
    rows = with_teachers(Tables(spark, table_dir).assoc_xml).where(F.col("teacher_id").isNotNull())
    return rows.groupBy("teacher_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.struct("campus_id", "section_code")).alias("sections"))


def teachers_per_campus(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records and distinct teachers per campus of the section references."""
    rows = with_teachers(Tables(spark, table_dir).assoc_xml)
    return rows.groupBy("campus_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("teacher_id").alias("teachers"))


def approx_distinct_teachers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct teacher ids estimated with a HyperLogLog++ sketch."""
    ids = teacher_ids(Tables(spark, table_dir).assoc_xml)
    return ids.agg(F.approx_count_distinct("teacher_id", SKETCH_RSD).cast("bigint").alias("teachers"))


def approx_distinct_teachers_per_campus(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact records and estimated distinct teachers per campus."""
    rows = with_teachers(Tables(spark, table_dir).assoc_xml)
    return rows.groupBy("campus_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("teacher_id", SKETCH_RSD).cast("bigint").alias("teachers"))


def approx_records_per_teacher_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of records per teacher, from a quantile sketch."""
    ids = teacher_ids(Tables(spark, table_dir).assoc_xml)
    per_teacher = ids.groupBy("teacher_id").agg(F.count(F.lit(1)).alias("records"))
    q = F.percentile_approx("records", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return per_teacher.agg(q.alias("_q")).select(
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"))


def overlapping_shares(assignments: DataFrame) -> DataFrame:
    """Periods in which a teacher's assignments add up to more than the whole time.

    Distinct assignments are reduced to one change of number and share per
    teacher and day, so a teacher named by very many records has at most one
    row per calendar day when the running totals are taken.
    """
    ever_active = F.col("end_date").isNull() | (F.col("end_date") >= F.col("begin_date"))
    distinct = (assignments.select(*ASSIGNMENT_COLUMNS)
                .where(F.col("teacher_id").isNotNull() & F.col("begin_date").isNotNull()
                       & F.col("instructional_share").isNotNull() & ever_active)
                .distinct())
    share = F.col("instructional_share")
    begins = F.struct(F.col("begin_date").alias("day"), F.lit(1).alias("number"), share.alias("share"))
    ends = F.struct(F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("number"),
                    (-share).cast("decimal(5,2)").alias("share"))
    changes = (distinct.select("teacher_id", F.inline(F.array(begins, ends))).where(F.col("day").isNotNull())
               .groupBy("teacher_id", "day").agg(F.sum("number").alias("number"), F.sum("share").alias("share")))
    by_day = Window.partitionBy("teacher_id").orderBy("day")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (changes.select(
        "teacher_id", F.col("day").alias("from_date"), F.date_sub(F.lead("day").over(by_day), 1).alias("to_date"),
        F.sum("number").over(running).alias("assignments"),
        F.sum("share").over(running).cast("decimal(15,2)").alias("total_share"))
        .where(F.col("total_share") > 1))


def teacher_assignment_overlap(spark: SparkSession, table_dir: str) -> DataFrame:
    """When each teacher is assigned more than 100% of their time, from the association records."""
    return overlapping_shares(typed_records(Tables(spark, table_dir).assoc_xml).where("_ok"))


def association_record_issues(spark: SparkSession, table_dir: str) -> DataFrame:
    """Association rows whose teacher id is missing, empty, padded or unknown.

    Records are parsed once and joined to the distinct upper-cased ids of the
    live extract (one row per id, so the join cannot fan out); a teacher id
    with no partner there is unknown.  The records of one id, such as a
    placeholder teacher, are spread over several tasks.
    """
    t = Tables(spark, table_dir)
    rows = with_teachers(t.assoc_xml.select("file_name", "rec_no", "received_at", "record_xml"))
    known = (live_extract_from(t).select(lookup_key(F.col("UniqueStateId")).alias("_key")).distinct()
             .withColumn("_known", F.lit(True)))
    flagged = spread_lookup(rows.withColumn("_key", F.upper("teacher_id")), known, "_key", ["file_name", "rec_no"])
    issue = (F.when(F.col("teacher_id").isNull(), "no_teacher_reference")
             .when(F.col("teacher_id") == "", "empty_teacher_id")
             .when(F.col("teacher_id").rlike(r"^\s|\s$"), "untrimmed_teacher_id")
             .when(F.col("_known").isNull(), "unknown_teacher"))
    return (flagged.select("file_name", "rec_no", "received_at", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


# ---------------------------------------------------------------------------
# Reference SQL over tables registered under their own names
# ---------------------------------------------------------------------------

def _leaf_sql(tag: str) -> str:
    return f"(CASE WHEN strpos(record_xml, '<{tag}>') > 0 THEN regexp_extract(record_xml, '<{tag}>([^<]*)</{tag}>', 1) END)"


_CAMPUS_SQL = _leaf_sql("StateOrganizationId")
_SECTION_SQL = _leaf_sql("UniqueSectionCode")
_STAMP_SQL = "try_strptime(split_part(file_name, '_', 4), '%Y%m%d%H%M')"

ASSOCIATION_INGEST_SQL = f"""
SELECT file_name, rec_no, received_at, {TEACHER_ID_SQL} AS teacher_id,
       {_CAMPUS_SQL} AS campus_id, {_SECTION_SQL} AS section_code,
       {_leaf_sql('LocalCourseCode')} AS course_code,
       TRY_CAST({_leaf_sql('SchoolYear')} AS INTEGER) AS school_year,
       {_leaf_sql('ClassroomPosition')} AS classroom_position,
       TRY_CAST({_leaf_sql('BeginDate')} AS DATE) AS begin_date,
       TRY_CAST({_leaf_sql('EndDate')} AS DATE) AS end_date,
       TRY_CAST({_leaf_sql('TX-PercentageOfStudentInstructionalTime')} AS DECIMAL(5, 2)) AS instructional_share,
       {_STAMP_SQL} AS file_stamp
FROM assoc_xml
"""

TEACHER_ASSIGNMENT_OVERLAP_SQL = f"""
WITH a AS (SELECT DISTINCT {", ".join(ASSIGNMENT_COLUMNS)} FROM ({ASSOCIATION_INGEST_SQL})
           WHERE teacher_id IS NOT NULL AND begin_date IS NOT NULL AND instructional_share IS NOT NULL
             AND (end_date IS NULL OR end_date >= begin_date)),
days AS (SELECT teacher_id, begin_date AS day FROM a
         UNION SELECT teacher_id, end_date + 1 FROM a WHERE end_date IS NOT NULL),
runs AS (SELECT teacher_id, day, lead(day) OVER (PARTITION BY teacher_id ORDER BY day) - 1 AS last FROM days)
SELECT r.teacher_id, r.day, r.last, count(*), CAST(sum(instructional_share) AS DECIMAL(15, 2)) AS total
FROM runs r JOIN a ON a.teacher_id = r.teacher_id AND a.begin_date <= r.day
                  AND (a.end_date IS NULL OR a.end_date >= r.day)
GROUP BY r.teacher_id, r.day, r.last HAVING total > 1
"""

ASSOCIATION_RECORD_DEDUP_SQL = """
SELECT file_name, rec_no, min(record_xml) AS record_xml, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at, count(DISTINCT received_at) AS deliveries, count(*) AS copies
FROM assoc_xml GROUP BY file_name, rec_no
"""

ASSOCIATION_FILE_INVENTORY_SQL = f"""
SELECT file_name, split_part(file_name, '_', 1) AS district_id, split_part(file_name, '_', 2) AS campus,
       {_STAMP_SQL} AS file_stamp, count(DISTINCT rec_no) AS records, max(rec_no) AS max_rec_no,
       count(DISTINCT received_at) AS deliveries, min(received_at) AS first_received_at,
       epoch_us(min(received_at) - {_STAMP_SQL}) / 3600e6 AS delay_hours
FROM assoc_xml GROUP BY file_name
"""

_ROWS_SQL = f"""
SELECT file_name, rec_no, received_at, {TEACHER_ID_SQL} AS teacher_id, {_CAMPUS_SQL} AS campus_id,
       {_SECTION_SQL} AS section_code
FROM assoc_xml
"""

TEACHER_SECTION_COUNTS_SQL = f"""
SELECT teacher_id, count(*) AS records, count(DISTINCT (campus_id, section_code)) AS sections
FROM ({_ROWS_SQL}) WHERE teacher_id IS NOT NULL GROUP BY teacher_id
"""

TEACHERS_PER_CAMPUS_SQL = f"""
SELECT campus_id, count(*) AS records, count(DISTINCT teacher_id) AS teachers
FROM ({_ROWS_SQL}) GROUP BY campus_id
"""

ASSOCIATION_RECORD_ISSUES_SQL = f"""
WITH x AS ({LIVE_STAFF_EXTRACT_SQL})
SELECT file_name, rec_no, received_at, issue FROM (
  SELECT file_name, rec_no, received_at,
         CASE WHEN teacher_id IS NULL THEN 'no_teacher_reference'
              WHEN teacher_id = '' THEN 'empty_teacher_id'
              WHEN regexp_matches(teacher_id, '^\\s|\\s$') THEN 'untrimmed_teacher_id'
              WHEN NOT EXISTS (SELECT 1 FROM x WHERE upper(coalesce(x.UniqueStateId, '')) = upper(teacher_id))
                THEN 'unknown_teacher' END AS issue
  FROM ({_ROWS_SQL}))
WHERE issue IS NOT NULL
"""
