"""Distinct teachers of any range of days, from one saved sketch a day.

Distinct counts of days can't be added up, since teachers return.  Sketches can
be merged, so a range of any length costs one small row a day and the association
records are read only once, on the day they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.session import run_dir
from rosterflow.sources.associations import with_teachers
from rosterflow.sources.tables import Tables

#: 2 ** 14 registers: a standard error below 1 %, in at most some 16 KB a day.
SKETCH_BITS = 14
TRAILING_DAYS = (7, 30)


def daily_teacher_sketches(records: DataFrame) -> DataFrame:
    """``day, records, teachers`` (a sketch) of records with ``received_at, teacher_id``.

    Records without a teacher id count as records only.  Days are combined
    partially before the shuffle, so a day with very many records is no burden.
    """
    return records.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.hll_sketch_agg("teacher_id", F.lit(SKETCH_BITS)).alias("teachers"))


def teachers_in_ranges(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """``first_day, last_day, records, teachers`` for each different range, both days included.

    ``sketches`` may hold several rows of one day, as when late records were added.
    Ranges without any record have 0 of both; so have those that end before they begin.
    """
    ranges = ranges.select("first_day", "last_day").distinct()
    days = ranges.where("first_day <= last_day").withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    found = days.join(sketches, "day").groupBy("first_day", "last_day").agg(
        F.sum("records").alias("records"), F.hll_sketch_estimate(F.hll_union_agg("teachers")).alias("teachers"))
    return ranges.join(found, ["first_day", "last_day"], "left").fillna(0, ["records", "teachers"])


def teachers_in_trailing_days(spark: SparkSession, table_dir: str) -> DataFrame:
    """Association records and estimated distinct teachers of the 7 and 30 days up to each day of delivery.

    The sketches are saved in a new folder of this run and read from there.
    """
    path = run_dir(spark, "daily_teacher_sketches")
    daily_teacher_sketches(with_teachers(Tables(spark, table_dir).assoc_xml)).write.parquet(path)
    sketches = spark.read.parquet(path)
    lengths = F.explode(F.array(*(F.lit(n) for n in TRAILING_DAYS)))
    ranges = (sketches.where("day IS NOT NULL").select(F.col("day").alias("last_day"), lengths.alias("days"))
              .withColumn("first_day", F.date_sub("last_day", F.col("days") - 1)))
    return teachers_in_ranges(sketches, ranges)
