"""Copies of a submission's inputs that can be handed on: the people in them can't be recognised.

Every identifier, name and birth date is replaced by one that a secret key derives
from it, so equal values stay equal and the copies build the same submission.
Only somebody with the key can derive the replacements again.

* Unique state ids keep which of them are equal, and which are equal but for case.
* Employee numbers keep their order, since the highest one supplies a record.
* Association records are written anew from the fields that the submission needs;
  notes and everything else are left behind.

The key is part of the query plans: let Spark redact it
(``spark.sql.redaction.string.regex``) where logs or plans are kept.
"""

from __future__ import annotations

import datetime
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.sequence import dense_sequence
from rosterflow.plans.interchange import checked_records, write_interchange
from rosterflow.plans.live_extract import live_extract_from
from rosterflow.schemas import EXTRACT_COLUMNS, EXTRACT_SCHEMA, TABLE_SCHEMAS
from rosterflow.session import run_dir
from rosterflow.sources.associations import CORRUPT, RECORD_SCHEMA, ROW_TAG, parse_records, teacher_id_col
from rosterflow.sources.tables import Tables
from rosterflow.sources.tsv import read_tsv, write_tsv

FIRST_BIRTHDAY = "1940-01-01"
BIRTHDAYS = 20000
#: Room between two replaced employee numbers.
NUMBER_GAP = 1000


class Replacements:
    """Columns that replace personal values as one key says; NULL and '' stay."""

    def __init__(self, key: str):
        self.key = key

    def _digits(self, kind: str, text: Column) -> Column:
        """32 hexadecimal digits for a value."""
        inner = F.sha2(F.concat(F.lit(f"{self.key}\0{kind}\0"), text), 256)
        return F.substring(F.sha2(F.concat(F.lit(f"{self.key}\0"), inner), 256), 1, 32)

    def _number(self, kind: str, value: Column, below: int) -> Column:
        return F.conv(F.substring(self._digits(kind, value.cast("string")), 1, 12), 16, 10).cast("long") % below

    def text(self, kind: str, text: Column) -> Column:
        return F.when(text.isNull() | (text == ""), text).otherwise(F.concat(F.lit("X"), self._digits(kind, text)))

    def teacher_id(self, text: Column) -> Column:
        """32 letters by the id in upper case; which of them are capitals depends on the exact id."""
        letters = F.translate(self._digits("teacher", F.upper(text)), "0123456789abcdef", "ghijklmnopqrstuv")
        cased = F.zip_with(F.split(letters, ""), F.split(self._digits("case", text), ""),
                           lambda letter, digit: F.when(digit < "8", F.upper(letter)).otherwise(letter))
        return F.when(text.isNull() | (text == ""), text).otherwise(F.array_join(cased, ""))

    def birth_date(self, date: Column) -> Column:
        new = F.date_add(F.lit(FIRST_BIRTHDAY).cast("date"), self._number("birth", date, BIRTHDAYS).cast("int"))
        return F.when(new == date, F.date_add(new, 1)).otherwise(new)

    def employee(self, rank: Column) -> Column:
        return rank * NUMBER_GAP + self._number("employee", rank, NUMBER_GAP)


def deidentified_extract(extract: DataFrame, new: Replacements) -> DataFrame:
    """The staff extract with other ids, names, birth dates and employee numbers."""
    ranks = dense_sequence(extract.select("Employee").distinct(), ["Employee"], "_rank")
    replaced = {"Employee": new.employee(F.col("_rank")), "UniqueStateId": new.teacher_id(F.col("UniqueStateId")),
                "DateOfBirth": new.birth_date(F.col("DateOfBirth")),
                **{c: new.text(c, F.col(c)) for c in ("StateId", "FirstName", "MiddleName", "LastName")}}
    return extract.join(ranks, "Employee").select(*[replaced.get(c, F.col(c)).alias(c) for c in EXTRACT_COLUMNS])


def deidentified_associations(assoc: DataFrame, new: Replacements) -> DataFrame:
    """Association records with other teacher ids and the known fields only; malformed ones are left out."""
    record = (F.col("_rec").withField("TeacherReference", F.when(
        teacher_id_col().isNotNull(), F.col("_rec.TeacherReference").withField(
            "StaffIdentity.StaffUniqueStateId", new.teacher_id(teacher_id_col())))).dropFields(CORRUPT))
    text = F.to_xml(record, {"rowTag": ROW_TAG, "indent": ""})
    columns = {"record_xml": F.regexp_replace(text, r"\s+$", "")}
    return parse_records(assoc, RECORD_SCHEMA).where("_ok").select(
        *[columns.get(c, F.col(c)).alias(c) for c in TABLE_SCHEMAS["assoc_xml"].names])


def deidentify_submission(assoc: DataFrame, extract: DataFrame, key: str, out_dir: str,
                          run_ts: datetime.datetime | None = None) -> DataFrame:
    """Write the copies and return the Staff records that are built from them alone.

    ``<out_dir>/extract`` holds the extract as tab-delimited text,
    ``<out_dir>/assoc_xml.parquet`` the association records and
    ``<out_dir>/interchange`` the Staff document.
    """
    spark, new = assoc.sparkSession, Replacements(key)
    write_tsv(deidentified_extract(extract, new), f"{out_dir}/extract")
    deidentified_associations(assoc, new).write.parquet(f"{out_dir}/assoc_xml.parquet")

    text = read_tsv(spark, f"{out_dir}/extract", EXTRACT_COLUMNS)
    numbers = ("Employee", "YearsOfPriorTeachingExperience")
    typed = text.select(*[F.col(c).cast(EXTRACT_SCHEMA[c].dataType) if c in numbers else c for c in EXTRACT_COLUMNS])
    records, empty = checked_records(Tables(spark, out_dir).assoc_xml, typed)
    write_interchange(records, f"{out_dir}/interchange", run_ts, empty=empty)
    return records


def staff_submission_deidentified(spark: SparkSession, table_dir: str, key: str | None = None,
                                  out_dir: str | None = None) -> DataFrame:
    """Staff records from de-identified copies; without a ``key``, by one that nobody will know."""
    tables = Tables(spark, table_dir)
    return deidentify_submission(tables.assoc_xml, live_extract_from(tables), key or secrets.token_hex(32),
                                 out_dir or run_dir(spark, "staff_submission_deidentified"))
