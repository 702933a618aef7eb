"""Run functions over Arrow batches in Spark's Python workers."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PACKAGE = Path(__file__).resolve().parents[1]


def ship_library(spark: SparkSession) -> None:
    """Give this package to all Python workers of the session's context, once.

    Spark copies the archive to every executor, so workers can import the
    package wherever the application was started from.
    """
    context = spark.sparkContext
    name = f"{PACKAGE.name}-workers.zip"
    if name not in context._python_includes and PACKAGE.is_dir():
        base = Path(tempfile.mkdtemp(prefix=f"{PACKAGE.name}-")) / name
        context.addPyFile(shutil.make_archive(str(base.with_suffix("")), "zip", PACKAGE.parent, PACKAGE.name))


def map_batches(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str | StructType) -> DataFrame:
    """``rows.mapInArrow(function, schema)`` with this package at hand in the workers."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(function, schema)
