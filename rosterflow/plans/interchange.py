"""Staff interchange: the association records decide who gets a Staff record.

Plan, each step a keyed aggregate that combines partially before its shuffle:

1. teacher ids: parse each association record (per row, no shuffle);
2. roster: distinct exact ids with their first position (file name, record
   number) and record counts - a hot id such as a placeholder teacher is
   reduced inside every input partition first;
3. lookup: one extract row per upper-cased unique state id, the highest
   Employee winning (the remaining columns break ties deterministically);
4. match: roster joined to lookup on the upper-cased id (both sides have one
   row per key, so the join cannot fan out beyond case variants);
5. seq: dense numbering by first position without a single-task window;
6. render each record with ``to_xml`` and write one document per district.
"""

from __future__ import annotations

import datetime
import logging

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.records import render_staff_xml, required_gaps, staff_record_columns
from rosterflow.operators.relational import first_seen, last_wins
from rosterflow.operators.sequence import dense_sequence, dense_sequence_with_total
from rosterflow.plans.live_extract import LIVE_STAFF_EXTRACT_SQL, live_extract_from
from rosterflow.plans.staged_extract import STAGED_STAFF_EXTRACT_SQL, staged_extract_from
from rosterflow.schemas import EXTRACT_COLUMNS, STAFF_RECORD_COLUMNS
from rosterflow.session import run_dir
from rosterflow.sources.associations import (CORRUPT, file_district, file_teacher_ids, malformed_files, read_association_files,
                                             teacher_ids)
from rosterflow.sources.tables import CatalogTables, Tables
from rosterflow.sources.tsv import read_tsv, write_tsv
from rosterflow.sources.xml_documents import document_name, stamp_col, write_documents

LOG = logging.getLogger(__name__)

#: Faulty association files that a message names.
NAMED_FILES = 20
RECORD_LEAVES = STAFF_RECORD_COLUMNS[1:]


class EmptyInputError(ValueError):
    """An input the interchange needs has no rows."""


def require_rows(df: DataFrame, label: str) -> None:
    """Stop before writing anything when ``df`` has no rows."""
    if df.isEmpty():
        raise EmptyInputError(f"{label} has no rows")


def lookup_key(col: Column) -> Column:
    """How a teacher id meets an extract id: upper case, not trimmed, NULL as ''."""
    return F.upper(F.coalesce(col, F.lit("")))


# ---------------------------------------------------------------------------
# Builders over DataFrames
# ---------------------------------------------------------------------------

def roster(ids: DataFrame, keys: tuple[str, ...] = ("teacher_id",)) -> DataFrame:
    """Distinct teachers with first_file, first_rec_no and records."""
    first = first_seen(ids, list(keys), ["file_name", "rec_no"], count_name="records")
    return first.withColumnRenamed("first_file_name", "first_file")


def extract_lookup(extract: DataFrame, order: tuple[str, ...] = ("Employee",),
                   district: str | None = None, with_counts: bool = False) -> DataFrame:
    """One extract row per lookup key (and district), greatest ``order`` winning.

    ``with_counts`` adds ``extract_rows`` and ``employees`` (distinct Employee
    values) per key; it costs a second shuffle for the distinct count, so the
    interchange itself does not ask for it.
    """
    keys = {"lookup_key": lookup_key(F.col("UniqueStateId"))}
    if district:
        keys = {"district": F.col(district), **keys}
    tie_break = list(order) + [c for c in EXTRACT_COLUMNS if c not in order and c in extract.columns]
    counts = [F.count(F.lit(1)).alias("extract_rows"),
              F.count_distinct("Employee").alias("employees")] if with_counts else []
    return last_wins(extract, keys, tie_break, extra_aggs=counts)


def match_teachers(teachers: DataFrame, lookup: DataFrame, district: bool = False) -> DataFrame:
    """Teachers whose id meets an extract id, ignoring case only."""
    keyed = teachers.withColumn("lookup_key", F.upper(F.col("teacher_id")))
    on = ["district", "lookup_key"] if district else ["lookup_key"]
    return keyed.join(lookup, on)


def number_records(matches: DataFrame, within_district: bool = False) -> DataFrame:
    """Add ``seq`` by first position (within each district if asked)."""
    return number_and_count(matches, within_district)[0]


def number_and_count(matches: DataFrame, within_district: bool = False) -> tuple[DataFrame, int]:
    """``number_records`` plus the number of records."""
    if not within_district:
        return dense_sequence_with_total(matches, ["first_file", "first_rec_no"])
    numbered, total = dense_sequence_with_total(matches, ["district", "first_file", "first_rec_no"],
                                                "_global")
    starts = numbered.groupBy("district").agg(F.min("_global").alias("_start"))
    return (numbered.join(starts, "district")
            .withColumn("seq", F.col("_global") - F.col("_start") + 1)
            .drop("_global", "_start")), total


def staff_records(numbered: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The flat Staff records (seq first), plus any ``keep`` columns."""
    return numbered.select("seq", *staff_record_columns(numbered), *keep)


def interchange_records(assoc: DataFrame, extract: DataFrame, order: tuple[str, ...] = ("Employee",),
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Staff records of every matched teacher, numbered by first appearance."""
    return records_for_ids(teacher_ids(assoc), extract, order, keep)


def records_for_ids(ids: DataFrame, extract: DataFrame, order: tuple[str, ...] = ("Employee",),
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Staff records from teacher ids (file_name, rec_no, teacher_id) and an extract."""
    return counted_records_for_ids(ids, extract, order, keep)[0]


def counted_records_for_ids(ids: DataFrame, extract: DataFrame, order: tuple[str, ...] = ("Employee",),
                            keep: tuple[str, ...] = ()) -> tuple[DataFrame, int]:
    """``records_for_ids`` plus the number of records."""
    matches = match_teachers(roster(ids), extract_lookup(extract, order))
    numbered, total = number_and_count(matches)
    return staff_records(numbered, keep), total


def write_interchange(records: DataFrame, out_dir: str, run_ts: datetime.datetime | None = None,
                      folder: Column | None = None, empty: bool | None = None) -> list[str]:
    """Write one document per StateOrganizationId (and folder); a root-only one if none."""
    spark = records.sparkSession
    cols = [document_name(F.col("StateOrganizationId"), run_ts).alias("file_name"), "seq",
            render_staff_xml().alias("staff_xml")]
    if folder is not None:
        cols.append(folder.alias("_folder"))
    rendered = records.select(*cols)
    if records.isEmpty() if empty is None else empty:
        rendered = spark.range(1).select(
            document_name(F.lit(""), run_ts).alias("file_name"),
            F.lit(None).cast("long").alias("seq"), F.lit(None).cast("string").alias("staff_xml"),
            *([F.lit("shard-0").alias("_folder")] if folder is not None else []))
    return write_documents(rendered, out_dir, "_folder" if folder is not None else None)


def checked_records(assoc: DataFrame, extract: DataFrame, order: tuple[str, ...] = ("Employee",),
                    keep: tuple[str, ...] = ()) -> tuple[DataFrame, bool]:
    """Numbered Staff records, failing when either input has no rows.

    Records exist only when both inputs have rows, so the inputs are checked
    only when no record was found.  Returns the records and whether they are empty.
    """
    records, total = counted_records_for_ids(teacher_ids(assoc), extract, order, keep)
    empty = total == 0
    if empty:
        require_rows(assoc, "association records")
        require_rows(extract, "staff extract")
    return records, empty


def _build_and_write(spark: SparkSession, assoc: DataFrame, extract: DataFrame, job: str,
                     run_ts: datetime.datetime | None, order: tuple[str, ...] = ("Employee",),
                     out_dir: str | None = None) -> DataFrame:
    records, empty = checked_records(assoc, extract, order)
    write_interchange(records, out_dir or run_dir(spark, job), run_ts, empty=empty)
    return records


# ---------------------------------------------------------------------------
# Jobs of (spark, table_dir)
# ---------------------------------------------------------------------------

def staff_interchange_live(spark: SparkSession, table_dir: str,
                           run_ts: datetime.datetime | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Staff records from the live extract; writes the interchange document(s)."""
    t = Tables(spark, table_dir)
    return _build_and_write(spark, t.assoc_xml, live_extract_from(t, spread=True), "staff_interchange_live",
                            run_ts, out_dir=out_dir)


def staff_interchange_staged(spark: SparkSession, table_dir: str,
                             run_ts: datetime.datetime | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """Staff records from the staged extract; writes the interchange document(s)."""
    t = Tables(spark, table_dir)
    return _build_and_write(spark, t.assoc_xml, staged_extract_from(t, spread=True), "staff_interchange_staged",
                            run_ts, out_dir=out_dir)


def staff_interchange_from_extract_file(spark: SparkSession, table_dir: str,
                                        run_ts: datetime.datetime | None = None) -> DataFrame:
    """The interchange built the hand-off way: through a saved tab-delimited extract.

    The live extract is written ordered by Employee as one file, read back by
    header name as text, and for each id the line that comes last in the file
    wins.  Lines of one Employee are ordered by their other columns, so the
    line that wins is the one ``staff_interchange_live`` picks.
    """
    t = Tables(spark, table_dir)
    base = run_dir(spark, "staff_interchange_from_extract_file")
    write_tsv(live_extract_from(t), f"{base}/extract", single_file=True, order=EXTRACT_COLUMNS)
    text = read_tsv(spark, f"{base}/extract", EXTRACT_COLUMNS, with_position=True)
    return _build_and_write(spark, t.assoc_xml, text, "staff_interchange_from_extract_file",
                            run_ts, order=("_pos",), out_dir=f"{base}/interchange")


def staff_interchange_sharded(spark: SparkSession, table_dir: str, shards: int = 1,
                              run_ts: datetime.datetime | None = None,
                              max_records: int | None = None) -> DataFrame:
    """The live interchange split into ``shards`` complete documents of similar size.

    Shard k holds a contiguous range of seq; each shard's documents go to their
    own folder, so no single writer handles the whole roster.  With
    ``max_records`` the number of shards is chosen so that no document holds
    more records than that.
    """
    if shards < 1 or (max_records is not None and max_records < 1):
        raise ValueError("shards and max_records must be positive integers")
    t = Tables(spark, table_dir)
    records, total = counted_records_for_ids(teacher_ids(t.assoc_xml), live_extract_from(t, spread=True))
    if total == 0:
        require_rows(t.assoc_xml, "association records")
        require_rows(live_extract_from(t), "staff extract")
    if max_records is not None:
        shards = max(1, -(-total // max_records))
    sharded = records.withColumn(
        "shard", F.floor((F.col("seq") - 1) * F.lit(shards) / F.lit(max(total, 1))).cast("int"))
    write_interchange(sharded, run_dir(spark, "staff_interchange_sharded"), run_ts,
                      folder=F.concat(F.lit("shard-"), F.col("shard").cast("string")), empty=total == 0)
    return sharded


def multi_district_staff_interchange(spark: SparkSession, table_dir: str,
                                     run_ts: datetime.datetime | None = None) -> DataFrame:
    """Staff documents for every district in one run.

    An association belongs to the district named first in its file name and is
    matched only against that district's extract rows; numbering restarts per
    district.  District is part of every key, so a teacher working in two
    districts gets a record in each.
    """
    t = Tables(spark, table_dir)
    assoc, extract = t.assoc_xml, live_extract_from(t, spread=True)
    require_rows(assoc, "association records")
    require_rows(extract, "staff extract")
    ids = teacher_ids(assoc).withColumn("district", file_district(F.col("file_name")))
    lookup = extract_lookup(extract.withColumn("_district", F.col("DistrictId")), district="_district")
    matches = match_teachers(roster(ids, ("district", "teacher_id")), lookup, district=True)
    records = staff_records(number_records(matches, within_district=True))
    write_interchange(records, run_dir(spark, "multi_district_staff_interchange"), run_ts)
    return records


class MalformedInputError(ValueError):
    """An association file holds records the XML parser rejects."""


def interchange_from_files(spark: SparkSession, association_paths, extract_paths, out_dir: str,
                           run_ts: datetime.datetime | None = None, encoding: str = "UTF-8",
                           row_tag: str = "TeacherSectionAssociation",
                           skip_malformed: bool = False) -> DataFrame:
    """The whole hand-off run from files: association XML files plus a saved extract.

    Reads the teacher-section associations from interchange XML files, the
    staff extract from tab-delimited text by header name (the last line for an
    id wins), and writes the Staff interchange document(s) to ``out_dir``.
    Fails before writing when either input has no records, when a record does
    not parse, or when a file is not well-formed.  With ``skip_malformed`` records that do
    not parse are saved in ``<out_dir>-skipped`` and counted in the log instead,
    and the first few files that are not well-formed are named there.
    """
    records = read_association_files(spark, association_paths, row_tag).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        counts = records.agg(F.count("_rec").alias("rows"),
                             F.count(F.when(~F.col("_ok"), 1)).alias("bad")).first()
        if counts.rows == 0:
            raise EmptyInputError("association files hold no association records")
        if counts.bad and not skip_malformed:
            raise MalformedInputError(f"{counts.bad} association records do not parse")
        broken = malformed_files(spark, association_paths).orderBy("file_name").limit(NAMED_FILES).collect()
        if broken:
            faults = "; ".join(f"{row.file_name}: {row.problem}" for row in broken)
            if not skip_malformed:
                raise MalformedInputError(f"association files are not well-formed: {faults}")
            LOG.warning("association files are not well-formed: %s", faults)
        if counts.bad:
            skipped = out_dir.rstrip("/") + "-skipped"
            (records.where(~F.col("_ok"))
             .select("file_name", "rec_no", F.col(f"_rec.{CORRUPT}").alias("raw_text")).write.parquet(skipped))
            LOG.warning("%d association records do not parse; saved in %s", counts.bad, skipped)
        text = read_tsv(spark, extract_paths, EXTRACT_COLUMNS, with_position=True, encoding=encoding)
        staff, total = counted_records_for_ids(file_teacher_ids(records), text, order=("_pos",))
        write_interchange(staff, out_dir, run_ts, empty=total == 0)
    finally:
        records.unpersist()
    return staff


def interchange_from_catalog(spark: SparkSession, database: str, association_paths, out_dir: str,
                             run_ts: datetime.datetime | None = None) -> DataFrame:
    """A district's whole submission: HR tables by catalog name and received association files.

    The live extract is saved as one text file in ``<out_dir>/extract``, ordered by
    Employee, and the Staff document is built from that file and the association
    files alone, in ``<out_dir>/interchange``.
    """
    extract = live_extract_from(CatalogTables(spark, database))
    write_tsv(extract, f"{out_dir}/extract", single_file=True, order=EXTRACT_COLUMNS)
    return interchange_from_files(spark, association_paths, f"{out_dir}/extract", f"{out_dir}/interchange", run_ts)


# ---------------------------------------------------------------------------
# Roster and lookup reports
# ---------------------------------------------------------------------------

def teacher_roster(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct teacher ids in order of first appearance, with their record counts."""
    people = roster(teacher_ids(Tables(spark, table_dir).assoc_xml))
    numbered = dense_sequence(people, ["first_file", "first_rec_no"])
    return numbered.select("seq", "teacher_id", "first_file", "first_rec_no", "records")


def association_teacher_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every association record that names a teacher, with the id exactly as written."""
    return teacher_ids(Tables(spark, table_dir).assoc_xml)


def staff_lookup_by_unique_id(spark: SparkSession, table_dir: str) -> DataFrame:
    """The live extract indexed by upper-cased unique state id, one employee per id."""
    lookup = extract_lookup(live_extract_from(Tables(spark, table_dir)), with_counts=True)
    return lookup.select("lookup_key", F.col("Employee").alias("employee"),
                         F.col("UniqueStateId").alias("unique_state_id"), "extract_rows", "employees")


def roster_lookup_matches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each matched teacher with the extract row that supplies its Staff record."""
    t = Tables(spark, table_dir)
    matches = match_teachers(roster(teacher_ids(t.assoc_xml)), extract_lookup(live_extract_from(t, spread=True)))
    numbered = number_records(matches)
    return numbered.select("seq", "teacher_id", "first_file", "first_rec_no",
                           F.col("Employee").alias("employee"),
                           F.col("UniqueStateId").alias("unique_state_id"))


def unmatched_teachers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Teachers no live extract row carries; ``trimmed_match`` flags padding-only misses."""
    t = Tables(spark, table_dir)
    extract = live_extract_from(t)
    exact = extract.select(lookup_key(F.col("UniqueStateId")).alias("_key")).distinct()
    loose = extract.select(F.upper(F.btrim(F.coalesce("UniqueStateId", F.lit("")), F.lit(" \t\r\n")))
                           .alias("_loose")).distinct().withColumn("trimmed_match", F.lit(True))
    people = roster(teacher_ids(t.assoc_xml))
    missing = people.join(exact, F.upper(people.teacher_id) == exact._key, "left_anti")
    with_loose = missing.join(
        loose, F.upper(F.btrim(missing.teacher_id, F.lit(" \t\r\n"))) == loose._loose, "left")
    return with_loose.select("teacher_id", "first_file", "first_rec_no", "records",
                             F.coalesce("trimmed_match", F.lit(False)).alias("trimmed_match"))


def run_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row: association records read, distinct teacher ids, extract rows."""
    t = Tables(spark, table_dir)
    assoc = t.assoc_xml
    associations = assoc.agg(F.count(F.lit(1))).scalar()
    teachers = teacher_ids(assoc).agg(F.count_distinct("teacher_id")).scalar()
    employee_rows = live_extract_from(t).agg(F.count(F.lit(1))).scalar()
    return spark.range(1).select(associations.alias("associations"), teachers.alias("teachers"),
                                 employee_rows.alias("employee_rows"))


def _live_records(spark: SparkSession, table_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    t = Tables(spark, table_dir)
    return interchange_records(t.assoc_xml, live_extract_from(t, spread=True), keep=keep)


def staff_record_xml_fragments(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each matched teacher's Staff element as escaped XML text."""
    return _live_records(spark, table_dir).select("seq", render_staff_xml().alias("staff_xml"))


def racial_category_elements(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per RacialCategory element of every Staff record."""
    records = _live_records(spark, table_dir)
    return records.select("seq", F.posexplode("RacialCategory").alias("_pos", "racial_category")) \
        .select("seq", (F.col("_pos") + 1).cast("int").alias("pos"), "racial_category")


def staff_record_required_gaps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Staff records whose always-written elements would be empty."""
    records = _live_records(spark, table_dir)
    return (records.select("seq", "StaffUniqueStateId", required_gaps().alias("gaps"))
            .where(F.size("gaps") > 0))


def interchange_file_name(spark: SparkSession, table_dir: str,
                          run_ts: datetime.datetime | None = None) -> DataFrame:
    """Name and record count of every document the live interchange writes."""
    t = Tables(spark, table_dir)
    matches = match_teachers(roster(teacher_ids(t.assoc_xml)), extract_lookup(live_extract_from(t, spread=True)))
    records = matches.select(*staff_record_columns(matches))
    per_district = records.groupBy(F.col("StateOrganizationId").alias("district_id")) \
        .agg(F.count(F.lit(1)).alias("records"))
    empty = spark.range(1).select(F.lit("").alias("district_id"), F.lit(0).cast("bigint").alias("records")) \
        .join(records.select(F.lit(1).alias("_any")).limit(1), how="left_anti")
    docs = per_district.unionByName(empty)
    return docs.select("district_id", stamp_col(run_ts).alias("stamp"),
                       document_name(F.col("district_id"), run_ts).alias("file_name"), "records")


def interchange_source_comparison(spark: SparkSession, table_dir: str) -> DataFrame:
    """For each teacher, the Employee each extract would supply, to choose a source."""
    t = Tables(spark, table_dir)
    people = roster(teacher_ids(t.assoc_xml)).select("teacher_id")
    live = extract_lookup(live_extract_from(t, spread=True)).select("lookup_key", F.col("Employee").alias("live_employee"))
    staged = extract_lookup(staged_extract_from(t, spread=True)).select("lookup_key",
                                                           F.col("Employee").alias("staged_employee"))
    keyed = people.withColumn("lookup_key", F.upper("teacher_id"))
    both = keyed.join(live, "lookup_key", "left").join(staged, "lookup_key", "left")
    same = F.coalesce(F.col("live_employee") == F.col("staged_employee"), F.lit(False))
    return both.select("teacher_id", "live_employee", "staged_employee", same.alias("same_employee"))


def duplicate_unique_state_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    """Unique state ids held by several employees; the interchange keeps only one."""
    extract = live_extract_from(Tables(spark, table_dir))
    pairs = extract.select(lookup_key(F.col("UniqueStateId")).alias("lookup_key"), "Employee").distinct()
    grouped = pairs.groupBy("lookup_key").agg(
        F.count(F.lit(1)).alias("employees"),
        F.sort_array(F.collect_list("Employee")).alias("employee_list"),
        F.max("Employee").alias("kept_employee"))
    return grouped.where(F.col("employees") >= 2)


def case_variant_teacher_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    """Teacher ids written in several spellings that differ only in case."""
    ids = teacher_ids(Tables(spark, table_dir).assoc_xml)
    per_text = ids.groupBy("teacher_id").agg(F.count(F.lit(1)).alias("_records"))
    grouped = per_text.groupBy(F.upper("teacher_id").alias("lookup_key")).agg(
        F.count(F.lit(1)).alias("_texts"),
        F.sort_array(F.collect_list("teacher_id")).alias("variants"),
        F.sum("_records").alias("records"))
    return grouped.where(F.col("_texts") >= 2).select("lookup_key", "variants", "records")


# ---------------------------------------------------------------------------
# Reference SQL over tables registered under their own names
# ---------------------------------------------------------------------------

# Teacher id of a record: NULL without the element, '' when it is empty.
TEACHER_ID_SQL = (
    "(CASE WHEN regexp_matches(record_xml, '<StaffUniqueStateId\\s*/>') THEN '' "
    "WHEN strpos(record_xml, '<StaffUniqueStateId>') > 0 "
    "THEN regexp_extract(record_xml, '<StaffUniqueStateId>([^<]*)</StaffUniqueStateId>', 1) END)")

ASSOCIATION_TEACHER_IDS_SQL = f"""
SELECT file_name, rec_no, received_at, teacher_id
FROM (SELECT file_name, rec_no, received_at, {TEACHER_ID_SQL} AS teacher_id FROM assoc_xml)
WHERE teacher_id IS NOT NULL
"""

_ROSTER_SQL = f"""
SELECT teacher_id, first_file, first_rec_no, records,
       row_number() OVER (ORDER BY first_file, first_rec_no) AS seq
FROM (SELECT teacher_id, arg_min(file_name, (file_name, rec_no)) AS first_file,
             arg_min(rec_no, (file_name, rec_no)) AS first_rec_no, count(*) AS records
      FROM ({ASSOCIATION_TEACHER_IDS_SQL}) GROUP BY teacher_id)
"""

TEACHER_ROSTER_SQL = f"SELECT seq, teacher_id, first_file, first_rec_no, records FROM ({_ROSTER_SQL})"


def lookup_sql(extract_sql: str, order: str = "Employee DESC") -> str:
    """One extract row per upper-cased id: highest Employee, then the other columns."""
    others = ", ".join(f"{c} DESC NULLS LAST" for c in EXTRACT_COLUMNS if c != "Employee")
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT x.*, upper(coalesce(x.UniqueStateId, '')) AS lookup_key,
         count(*) OVER (PARTITION BY upper(coalesce(x.UniqueStateId, ''))) AS extract_rows,
         row_number() OVER (PARTITION BY upper(coalesce(x.UniqueStateId, ''))
                            ORDER BY {order}, {others}) AS rn
  FROM ({extract_sql}) x) WHERE rn = 1
"""


def matches_sql(extract_sql: str) -> str:
    """Matched teachers with their extract row and seq, as SQL."""
    return f"""
SELECT r.teacher_id, r.first_file, r.first_rec_no, r.records, l.*,
       row_number() OVER (ORDER BY r.first_file, r.first_rec_no) AS seq
FROM ({_ROSTER_SQL}) r JOIN ({lookup_sql(extract_sql)}) l ON upper(r.teacher_id) = l.lookup_key
"""


def records_sql(extract_sql: str) -> str:
    """Flat Staff records from matched extract rows."""
    return f"""
SELECT seq,
       coalesce(UniqueStateId, '') AS StaffUniqueStateId,
       coalesce(StateId, '') AS ID,
       coalesce(FirstName, '') AS FirstName,
       nullif(MiddleName, '') AS MiddleName,
       coalesce(LastName, '') AS LastSurname,
       nullif(GenerationCodeSuffix, '') AS GenerationCodeSuffix,
       coalesce(Sex, '') AS Sex,
       coalesce(strftime(DateOfBirth, '%Y-%m-%d'), '') AS BirthDate,
       coalesce(HispanicLatinoEthnicity, '') AS HispanicLatinoEthnicity,
       string_split(coalesce(Race, ''), ',') AS RacialCategory,
       nullif(HighestLevelOfEducationCompleted, '') AS HighestLevelOfEducationCompleted,
       nullif(CAST(YearsOfPriorTeachingExperience AS VARCHAR), '') AS YearsOfPriorTeachingExperience,
       coalesce(DistrictId, '') AS StateOrganizationId,
       coalesce(StaffTypeCode, '') AS StaffTypeCode
FROM ({matches_sql(extract_sql)})
"""


STAFF_INTERCHANGE_LIVE_SQL = records_sql(LIVE_STAFF_EXTRACT_SQL)

STAFF_INTERCHANGE_STAGED_SQL = records_sql(STAGED_STAFF_EXTRACT_SQL)

STAFF_INTERCHANGE_SHARDED_SQL = f"SELECT *, 0 AS shard FROM ({STAFF_INTERCHANGE_LIVE_SQL})"

STAFF_LOOKUP_BY_UNIQUE_ID_SQL = f"""
SELECT l.lookup_key, l.Employee AS employee, l.UniqueStateId AS unique_state_id, l.extract_rows,
       (SELECT count(DISTINCT x.Employee) FROM ({LIVE_STAFF_EXTRACT_SQL}) x
         WHERE upper(coalesce(x.UniqueStateId, '')) = l.lookup_key) AS employees
FROM ({lookup_sql(LIVE_STAFF_EXTRACT_SQL)}) l
"""

ROSTER_LOOKUP_MATCHES_SQL = f"""
SELECT seq, teacher_id, first_file, first_rec_no, Employee AS employee, UniqueStateId AS unique_state_id
FROM ({matches_sql(LIVE_STAFF_EXTRACT_SQL)})
"""

UNMATCHED_TEACHERS_SQL = f"""
WITH x AS ({LIVE_STAFF_EXTRACT_SQL})
SELECT r.teacher_id, r.first_file, r.first_rec_no, r.records,
       EXISTS (SELECT 1 FROM x WHERE upper(trim(coalesce(x.UniqueStateId, ''), ' \t\r\n'))
                                   = upper(trim(r.teacher_id, ' \t\r\n'))) AS trimmed_match
FROM ({_ROSTER_SQL}) r
WHERE NOT EXISTS (SELECT 1 FROM x WHERE upper(coalesce(x.UniqueStateId, '')) = upper(r.teacher_id))
"""

RUN_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM assoc_xml) AS associations,
       (SELECT count(DISTINCT teacher_id) FROM ({ASSOCIATION_TEACHER_IDS_SQL})) AS teachers,
       (SELECT count(*) FROM ({LIVE_STAFF_EXTRACT_SQL})) AS employee_rows
"""

RACIAL_CATEGORY_ELEMENTS_SQL = f"""
SELECT seq, CAST(generate_subscripts(RacialCategory, 1) AS INTEGER) AS pos, unnest(RacialCategory) AS racial_category
FROM ({STAFF_INTERCHANGE_LIVE_SQL})
"""

STAFF_RECORD_REQUIRED_GAPS_SQL = f"""
SELECT seq, StaffUniqueStateId, gaps FROM (
  SELECT seq, StaffUniqueStateId, list_filter([
    CASE WHEN StaffUniqueStateId = '' THEN 'StaffUniqueStateId' END,
    CASE WHEN ID = '' THEN 'ID' END,
    CASE WHEN FirstName = '' THEN 'FirstName' END,
    CASE WHEN LastSurname = '' THEN 'LastSurname' END,
    CASE WHEN Sex = '' THEN 'Sex' END,
    CASE WHEN BirthDate = '' THEN 'BirthDate' END,
    CASE WHEN HispanicLatinoEthnicity = '' THEN 'HispanicLatinoEthnicity' END,
    CASE WHEN list_contains(RacialCategory, '') THEN 'RacialCategory' END,
    CASE WHEN StateOrganizationId = '' THEN 'StateOrganizationId' END,
    CASE WHEN StaffTypeCode = '' THEN 'StaffTypeCode' END], lambda g: g IS NOT NULL) AS gaps
  FROM ({STAFF_INTERCHANGE_LIVE_SQL}))
WHERE len(gaps) > 0
"""

INTERCHANGE_SOURCE_COMPARISON_SQL = f"""
SELECT r.teacher_id, l.Employee AS live_employee, s.Employee AS staged_employee,
       coalesce(l.Employee = s.Employee, false) AS same_employee
FROM ({_ROSTER_SQL}) r
LEFT JOIN ({lookup_sql(LIVE_STAFF_EXTRACT_SQL)}) l ON upper(r.teacher_id) = l.lookup_key
LEFT JOIN ({lookup_sql(STAGED_STAFF_EXTRACT_SQL)}) s ON upper(r.teacher_id) = s.lookup_key
"""

DUPLICATE_UNIQUE_STATE_IDS_SQL = f"""
SELECT upper(coalesce(UniqueStateId, '')) AS lookup_key, count(DISTINCT Employee) AS employees,
       list_sort(list(DISTINCT Employee)) AS employee_list, max(Employee) AS kept_employee
FROM ({LIVE_STAFF_EXTRACT_SQL}) GROUP BY 1 HAVING count(DISTINCT Employee) >= 2
"""

CASE_VARIANT_TEACHER_IDS_SQL = f"""
SELECT upper(teacher_id) AS lookup_key, list_sort(list(DISTINCT teacher_id)) AS variants, count(*) AS records
FROM ({ASSOCIATION_TEACHER_IDS_SQL}) GROUP BY 1 HAVING count(DISTINCT teacher_id) >= 2
"""

MULTI_DISTRICT_STAFF_INTERCHANGE_SQL = f"""
WITH ids AS (
  SELECT split_part(file_name, '_', 1) AS district, file_name, rec_no, teacher_id
  FROM ({ASSOCIATION_TEACHER_IDS_SQL})
), r AS (
  SELECT district, teacher_id, arg_min(file_name, (file_name, rec_no)) AS first_file,
         arg_min(rec_no, (file_name, rec_no)) AS first_rec_no
  FROM ids GROUP BY district, teacher_id
), l AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT x.*, row_number() OVER (PARTITION BY x.DistrictId, upper(coalesce(x.UniqueStateId, ''))
      ORDER BY Employee DESC, {", ".join(f"{c} DESC NULLS LAST" for c in EXTRACT_COLUMNS if c != "Employee")}) AS rn
    FROM ({LIVE_STAFF_EXTRACT_SQL}) x) WHERE rn = 1
), m AS (
  SELECT l.*, row_number() OVER (PARTITION BY r.district ORDER BY r.first_file, r.first_rec_no) AS seq
  FROM r JOIN l ON r.district = l.DistrictId AND upper(r.teacher_id) = upper(coalesce(l.UniqueStateId, ''))
)
SELECT seq,
       coalesce(UniqueStateId, '') AS StaffUniqueStateId, coalesce(StateId, '') AS ID,
       coalesce(FirstName, '') AS FirstName, nullif(MiddleName, '') AS MiddleName,
       coalesce(LastName, '') AS LastSurname, nullif(GenerationCodeSuffix, '') AS GenerationCodeSuffix,
       coalesce(Sex, '') AS Sex, coalesce(strftime(DateOfBirth, '%Y-%m-%d'), '') AS BirthDate,
       coalesce(HispanicLatinoEthnicity, '') AS HispanicLatinoEthnicity,
       string_split(coalesce(Race, ''), ',') AS RacialCategory,
       nullif(HighestLevelOfEducationCompleted, '') AS HighestLevelOfEducationCompleted,
       nullif(CAST(YearsOfPriorTeachingExperience AS VARCHAR), '') AS YearsOfPriorTeachingExperience,
       coalesce(DistrictId, '') AS StateOrganizationId, coalesce(StaffTypeCode, '') AS StaffTypeCode
FROM m
"""

STAFF_INTERCHANGE_FROM_EXTRACT_FILE_SQL = STAFF_INTERCHANGE_LIVE_SQL
