"""Bursts of events: runs in which each event soon follows the one before."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bursts(events: DataFrame, key: str, time: str, gap: datetime.timedelta) -> DataFrame:
    """Add ``burst``, the time of the first event of each event's burst, to all rows.

    An event begins a new burst of its key unless it follows the one before in less
    than ``gap``.  Bursts are first found within stretches of time and then joined
    across them, so only the few bursts of each stretch, not all events of a key,
    meet in one task.
    """
    micros = gap // datetime.timedelta(microseconds=1)
    stretch = 4 * max(micros, 3_600_000_000)
    since_epoch = F.timestamp_diff("MICROSECOND", F.expr("timestamp_ntz'1970-01-01 00:00:00'"), F.col(time))

    def begins(previous, current):
        return F.coalesce(F.timestamp_diff("MICROSECOND", previous, current) >= micros, F.lit(True))

    within = Window.partitionBy(key, "_stretch").orderBy(time)
    running = within.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    parts = (events.withColumn("_stretch", F.floor(since_epoch / stretch))
             .withColumn("_new", begins(F.lag(time).over(within), F.col(time)))
             .withColumn("_part", F.max(F.when(F.col("_new"), F.col(time))).over(running)).drop("_new"))
    ends = parts.groupBy(key, "_part").agg(F.max(time).alias("_end"))
    order = Window.partitionBy(key).orderBy("_part")
    joined = ends.withColumn("_new", begins(F.lag("_end").over(order), F.col("_part"))).select(
        key, "_part", F.max(F.when(F.col("_new"), F.col("_part"))).over(
            order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("burst"))
    return parts.join(joined, [key, "_part"]).select(*events.columns, "burst")
