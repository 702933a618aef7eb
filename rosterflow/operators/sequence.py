"""Dense 1, 2, 3, ... numbering in a global order, without a single-task window.

``row_number()`` over a window with no partitioning moves every row into one
task.  Instead the rows are range-partitioned on the order, numbered inside
each partition, and shifted by the number of rows in the partitions before
them.  The per-partition counts have one entry per partition, a size bound
fixed by the partition count, so they may pass through the driver and be
broadcast.  The ranged rows are checkpointed into the shared folder first, so
both uses of them see exactly the same partitions even if an executor is lost
in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.session import shared_dir


def dense_sequence_with_total(df: DataFrame, order: Sequence[str | Column], name: str = "seq",
                              partitions: int | None = None) -> tuple[DataFrame, int]:
    """Add column ``name`` numbering the rows 1..n by ``order``; also return n.

    ``order`` must be a total order on the rows (unique keys) for the numbering
    to be reproducible.  The per-partition row counts (one number per
    partition) come back to the driver, as in ``zipWithIndex``; the offsets
    return as a literal table that is broadcast to the numbering step.
    """
    spark = df.sparkSession
    shared_dir(spark)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # without an explicit count, adaptive execution may merge small ranges
    by_range = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    ranged = (by_range
              .sortWithinPartitions(*cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_part").cast("long"), 33))
              .checkpoint(eager=True))
    sizes = sorted((r["_part"], r["_rows"]) for r in
                   ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows")).collect())
    offsets, total = [], 0
    for part, rows in sizes:
        offsets.append((part, total))
        total += rows
    table = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset long")
    numbered = ranged.join(F.broadcast(table), "_part")
    out = numbered.select((F.col("_offset") + F.col("_local") + 1).alias(name),
                          *[F.col(c) for c in df.columns])
    return out, total


def dense_sequence(df: DataFrame, order: Sequence[str | Column], name: str = "seq",
                   partitions: int | None = None) -> DataFrame:
    """Add column ``name`` numbering the rows 1..n by ``order`` (see ``dense_sequence_with_total``)."""
    return dense_sequence_with_total(df, order, name, partitions)[0]


def one_ordered_partition(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """The rows of ``df`` as a single partition in ``order``, for output that must be one file.

    Many tasks sort a range each and save it in the shared folder; the task that
    reads the single partition takes the saved ranges one after the other, so
    it holds a row at a time however many there are.
    """
    shared_dir(df.sparkSession)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return df.repartitionByRange(*cols).sortWithinPartitions(*cols).checkpoint(eager=True).coalesce(1)
