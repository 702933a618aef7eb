"""Teacher-section association records: parse the XML text of each record.

Each received record is one ``TeacherSectionAssociation`` element stored as
text beside its file name, position and arrival time.  Records are parsed with
``from_xml`` and an explicit schema - no inference, so ids keep their leading
zeros - with surrounding spaces kept, because the teacher id is matched
exactly as written.  Parsing is per row; ``PARSE_PARTITIONS`` can spread a
table that is stored in few pieces.

A record is well formed when the XML parser accepts it and its root element is
``TeacherSectionAssociation``; other records go to quarantine.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from xml.parsers import expat

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterflow.functions.dates import file_stamp

ROW_TAG = "TeacherSectionAssociation"
CORRUPT = "_corrupt_record"

_S = T.StringType()
_TEACHER = T.StructField("TeacherReference", T.StructType([
    T.StructField("StaffIdentity", T.StructType([T.StructField("StaffUniqueStateId", _S)]))]))
_SECTION = T.StructField("SectionReference", T.StructType([
    T.StructField("SectionIdentity", T.StructType([
        T.StructField("StateOrganizationId", _S),
        T.StructField("UniqueSectionCode", _S),
        T.StructField("LocalCourseCode", _S),
        T.StructField("SchoolYear", _S),
    ]))]))

# Everything a record may carry that the jobs use; all leaves are read as text.
RECORD_SCHEMA = T.StructType([
    _TEACHER,
    _SECTION,
    T.StructField("ClassroomPosition", _S),
    T.StructField("BeginDate", _S),
    T.StructField("EndDate", _S),
    T.StructField("TX-PercentageOfStudentInstructionalTime", _S),
    T.StructField(CORRUPT, _S),
])

# The smallest schema for jobs that need the teacher and the campus only.
TEACHER_SCHEMA = T.StructType([_TEACHER, _SECTION, T.StructField(CORRUPT, _S)])

_OPTIONS = {
    "rowTag": ROW_TAG,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "ignoreSurroundingSpaces": "false",
}


def _is_one_association(text: Column) -> Column:
    """The text begins with an association element, and only comments follow its end."""
    begins = text.rlike(r"^\s*<" + ROW_TAG + r"[\s/>]")
    after = F.get(F.split(text, rf"</{ROW_TAG}\s*>", 2), F.lit(1))
    return begins & F.coalesce(after.rlike(r"(?s)^\s*(?:<!--.*?-->\s*)*$"), text.rlike(r"/>\s*$"))


#: Spark setting with the number of partitions to parse association records in.
PARSE_PARTITIONS = "spark.rosterflow.parsePartitions"


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Spread rows over as many partitions as ``PARSE_PARTITIONS`` says; unset, leave them.

    XML parsing is CPU-bound and per row.  A table stored as one or a few large
    row groups is parsed by a few tasks unless its text is shuffled first.
    """
    partitions = None if df.isStreaming else df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    # hash on the record's position: unlike a round-robin repartition, it needs no sort of the text
    return df.repartition(int(partitions), "file_name", "rec_no") if partitions else df


def parse_records(assoc: DataFrame, schema: T.StructType = RECORD_SCHEMA,
                  text_col: str = "record_xml") -> DataFrame:
    """Add ``_rec`` (the parsed record, all fields NULL when malformed) and ``_ok``.

    Only text that is one association element reaches the parser.  The parse is
    placed in a generator (``inline`` of a one-element array) so that it runs
    exactly once per row: otherwise the optimizer would inline the parse into
    every field, filter and flag that uses it.
    """
    text = F.col(text_col)
    parsed = F.from_xml(F.when(_is_one_association(text), text), schema, _OPTIONS)
    once = spread_for_parsing(assoc).select(
        "*", F.inline(F.array(F.struct(parsed.alias("_rec")))))
    ok = F.col("_rec").isNotNull() & F.col(f"_rec.{CORRUPT}").isNull()
    return once.withColumn("_ok", ok)


def teacher_id_col() -> Column:
    """The StaffUniqueStateId text of a parsed record: NULL if absent, '' if empty."""
    return F.col("_rec.TeacherReference.StaffIdentity.StaffUniqueStateId")


def campus_id_col() -> Column:
    """The campus (section StateOrganizationId) of a parsed record."""
    return F.col("_rec.SectionReference.SectionIdentity.StateOrganizationId")


def section_code_col() -> Column:
    """The UniqueSectionCode of a parsed record."""
    return F.col("_rec.SectionReference.SectionIdentity.UniqueSectionCode")


def with_teachers(assoc: DataFrame) -> DataFrame:
    """Every association row with ``teacher_id`` and ``campus_id`` (NULL when absent)."""
    parsed = parse_records(assoc, TEACHER_SCHEMA)
    return parsed.select(*assoc.columns, teacher_id_col().alias("teacher_id"),
                         campus_id_col().alias("campus_id"),
                         section_code_col().alias("section_code")).drop("record_xml")


def teacher_ids(assoc: DataFrame) -> DataFrame:
    """(file_name, rec_no, received_at, teacher_id) for records naming a teacher."""
    rows = with_teachers(assoc.select("file_name", "rec_no", "received_at", "record_xml"))
    return (rows.where(F.col("teacher_id").isNotNull())
            .select("file_name", "rec_no", "received_at", "teacher_id"))


def typed_records(assoc: DataFrame) -> DataFrame:
    """Parse every row into typed columns; ``_ok`` tells the well-formed ones."""
    parsed = parse_records(assoc)
    sect = "_rec.SectionReference.SectionIdentity"
    return parsed.select(
        "file_name", "rec_no", "received_at",
        teacher_id_col().alias("teacher_id"),
        F.col(f"{sect}.StateOrganizationId").alias("campus_id"),
        F.col(f"{sect}.UniqueSectionCode").alias("section_code"),
        F.col(f"{sect}.LocalCourseCode").alias("course_code"),
        F.trim(F.col(f"{sect}.SchoolYear")).try_cast("int").alias("school_year"),
        F.col("_rec.ClassroomPosition").alias("classroom_position"),
        F.try_to_date(F.trim(F.col("_rec.BeginDate")), "yyyy-MM-dd").alias("begin_date"),
        F.try_to_date(F.trim(F.col("_rec.EndDate")), "yyyy-MM-dd").alias("end_date"),
        F.trim(F.col("_rec.`TX-PercentageOfStudentInstructionalTime`"))
        .try_cast("decimal(5,2)").alias("instructional_share"),
        file_stamp(F.col("file_name")).alias("file_stamp"),
        "_ok", "record_xml",
    )


def file_district(file_name: Column) -> Column:
    """District id of an interchange file: the first '_' field of its name."""
    return F.split_part(file_name, F.lit("_"), F.lit(1))


def file_campus(file_name: Column) -> Column:
    """Campus of an interchange file: the second '_' field of its name."""
    return F.split_part(file_name, F.lit("_"), F.lit(2))


def read_association_files(spark: SparkSession, paths: str | Sequence[str],
                           row_tag: str = ROW_TAG) -> DataFrame:
    """Association records straight from interchange XML files.

    Returns the parsed rows in the shape of ``parse_records``: ``file_name``
    (the file's base name), ``rec_no`` (a number that grows from record to record
    of a file), ``received_at`` (the file's modification time), ``_rec`` and ``_ok``.
    The row tag matches at any depth and under any root; a default namespace is
    fine, prefixed element names are not matched.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    # multiLine: each file is read by one task from start to end, so its lines are numbered in order
    options = {**_OPTIONS, "rowTag": row_tag, "multiLine": "true"}
    raw = (spark.read.schema(RECORD_SCHEMA).options(**options).xml(paths)
           .select(F.struct(*[F.col(f"`{f.name}`") for f in RECORD_SCHEMA.fields]).alias("_rec"),
                   F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_modification_time").alias("_mtime"),
                   F.monotonically_increasing_id().alias("_line")))
    return raw.select(
        F.element_at(F.split(F.col("_path"), "/"), -1).alias("file_name"),
        F.col("_line").alias("rec_no"),
        F.col("_mtime").cast("timestamp_ntz").alias("received_at"),
        "_rec",
        F.col(f"_rec.{CORRUPT}").isNull().alias("_ok"))


def malformed_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``file_name, problem`` of the XML files that are not well-formed.

    The record reader sees the records only: it takes a file that was cut off
    behind a complete record for a finished one.  Here an XML parser reads every
    file from start to end, a stretch at a time, so that a file of any size takes
    little memory.
    """
    text = spark.read.option("lineSep", ">").text([paths] if isinstance(paths, str) else list(paths))
    pieces = text.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                         F.col("_metadata.file_size").alias("size"),
                         F.monotonically_increasing_id().alias("line"), "value")

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # few long rows: a file's name and place beside every tag would be many times its text
        for batch in batches:
            yield batch.groupby(["path", "block", "size"], as_index=False, sort=False).agg({"line": "first", "value": ">".join})

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = parser = problem = held = None
        size = read = 0

        def feed(text: str, last: bool = False) -> None:
            nonlocal problem, read
            data = text.encode()
            read += len(data)
            if problem is None:
                try:
                    parser.Parse(data, last)
                except expat.ExpatError as error:
                    problem = str(error)

        def finish() -> Iterator[pa.RecordBatch]:
            # the reader drops every '>'; the last stretch had one unless it fills the file
            feed(held)
            feed("" if read == size or held.rpartition(">")[2].isspace() else ">", True)
            if problem is not None:
                yield pa.RecordBatch.from_pylist([{"path": path, "problem": problem}])

        for batch in batches:
            for name, bytes_, piece in zip(*(batch.column(c).to_pylist() for c in ("path", "size", "value"))):
                if name != path:
                    if path is not None:
                        yield from finish()
                    path, size, read, parser, problem = name, bytes_, 0, expat.ParserCreate("utf-8"), None
                else:
                    feed(held + ">")
                held = piece
        if path is not None:
            yield from finish()

    joined = pieces.mapInPandas(join, "path string, block long, size long, line long, value string")
    checked = (joined.repartition("path").sortWithinPartitions("path", "block", "line")
               .mapInArrow(check, "path string, problem string"))
    return checked.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "problem")


def file_teacher_ids(records: DataFrame) -> DataFrame:
    """(file_name, rec_no, received_at, teacher_id) from ``read_association_files`` rows."""
    return (records.select("file_name", "rec_no", "received_at", teacher_id_col().alias("teacher_id"))
            .where(F.col("teacher_id").isNotNull()))
