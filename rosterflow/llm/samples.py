"""Tables of a corpus folder and bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def id_remainder(column: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: splits rows into fixed folds."""
    return F.crc32(F.col(column).cast("string")) % modulus


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column,
                    limit: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``limit`` documents labelled 0 or 1.

    ``usable`` is a condition on the label rows.  The choice follows a hash of
    the id, so it is the same in every run and independent of row order.  Only
    the chosen ids and labels (``limit`` rows of 12 bytes) are broadcast.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & usable)
              .groupBy("doc_id").agg(F.max(F.col(label)).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
