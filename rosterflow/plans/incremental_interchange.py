"""Keep the Staff submission up to date by rebuilding only the records whose sources changed.

The records are stored between runs, each with a digest of the extract rows that it
was built from.  A run takes over every stored record whose digest is still the
same, builds the others, leaves out teachers who no longer match, and writes the
whole document.  Each run saves a complete new version; one that was interrupted
does not count, and the next run starts from the last complete one.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.records import staff_record_columns
from rosterflow.plans.interchange import (RECORD_LEAVES, extract_lookup, lookup_key, match_teachers, number_and_count,
                                          require_rows, roster, write_interchange)
from rosterflow.schemas import EXTRACT_COLUMNS, STAFF_RECORD_COLUMNS
from rosterflow.sources.associations import teacher_ids
from rosterflow.streaming.keyed_tables import finished_folders

DIGEST = ("digest_a", "digest_b")
STORED_ROWS = ("seq bigint, " + ", ".join(
    f"{leaf} {'array<string>' if leaf == 'RacialCategory' else 'string'}" for leaf in RECORD_LEAVES)
    + ", teacher_id string, rebuilt boolean, " + ", ".join(f"{d} bigint" for d in DIGEST))


def source_digests(extract: DataFrame) -> DataFrame:
    """``lookup_key`` and a digest of its source rows: the different rows of the highest Employee.

    Neither the order of the rows nor their repetition matters.  Sums of hashes are
    combined partially, so an id with very many rows is no burden.
    """
    # with NULL fields written out, rows are equal only if their texts are
    text = F.to_json(F.struct(*EXTRACT_COLUMNS), {"ignoreNullFields": "false"})
    hashes = [F.xxhash64(F.lit(seed), text) for seed in range(len(DIGEST))]
    rows = extract.select(lookup_key(F.col("UniqueStateId")).alias("lookup_key"), "Employee",
                          *[h.alias(d) for h, d in zip(hashes, DIGEST)]).distinct()
    per_employee = rows.groupBy("lookup_key", "Employee").agg(*[F.bit_xor(d).alias(d) for d in DIGEST])
    return per_employee.groupBy("lookup_key").agg(F.max(F.struct("Employee", *DIGEST)).alias("top")).select(
        "lookup_key", *[F.col(f"top.{d}").alias(d) for d in DIGEST])


def stored_records(spark: SparkSession, store: str) -> DataFrame:
    """The records of the last complete run, without rows before the first one."""
    versions = finished_folders(spark, store)
    return (spark.read.schema(STORED_ROWS).parquet(versions[-1][2]) if versions
            else spark.createDataFrame([], STORED_ROWS))


def update_interchange(assoc: DataFrame, extract: DataFrame, store: str, out_dir: str,
                       run_ts: datetime.datetime | None = None) -> DataFrame:
    """Bring the stored Staff records up to date and write the whole document to ``out_dir``.

    Returns the records in the order of the document with ``teacher_id`` (the id as
    the association records write it) and ``rebuilt``: whether the record is new or
    its sources have changed since the last run.  An input without rows fails the
    run and leaves the store as it is.
    """
    spark = assoc.sparkSession
    teachers = match_teachers(roster(teacher_ids(assoc)), source_digests(extract))
    before = stored_records(spark, store)
    same = ["teacher_id", *DIGEST]
    place = ("first_file", "first_rec_no")

    kept = (teachers.select(*same, *place)
            .join(before.select(*same, *RECORD_LEAVES), same).withColumn("rebuilt", F.lit(False)))
    stale = teachers.join(before.select(*same), same, "left_anti")
    sources = stale.select("lookup_key").distinct()
    lookup = extract_lookup(extract.join(sources, lookup_key(extract["UniqueStateId"]) == sources["lookup_key"], "left_semi"))
    fresh = stale.join(lookup, "lookup_key")
    built = fresh.select(*same, *place, *staff_record_columns(fresh), F.lit(True).alias("rebuilt"))
    numbered, total = number_and_count(kept.select(*built.columns).unionByName(built))
    if total == 0:
        require_rows(assoc, "association records")
        require_rows(extract, "staff extract")

    versions = finished_folders(spark, store)
    number = versions[-1][0] + 1 if versions else 0
    path = f"{store}/batch-{number}-whole-{uuid.uuid4().hex}"
    numbered.select("seq", *RECORD_LEAVES, "teacher_id", "rebuilt", *DIGEST).write.parquet(path)
    records = spark.read.schema(STORED_ROWS).parquet(path)
    write_interchange(records, out_dir, run_ts, empty=total == 0)
    return records.select(*STAFF_RECORD_COLUMNS, "teacher_id", "rebuilt")
