"""Read the HR, staged and association tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterflow.schemas import TABLE_SCHEMAS
from rosterflow.session import table_path


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one table stored as Parquet at ``<location>/<name>.parquet``.

    The schema is fixed, so Parquet prunes unused columns and pushes filters
    into the scan; a file whose types differ fails instead of being coerced.
    """
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(location, name))


class Tables:
    """Lazy access to the tables of one location: ``Tables(spark, path).employee``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.location, name)
        raise AttributeError(name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.location, name)


class CatalogTables:
    """The same tables by name from a catalog: ``CatalogTables(spark, "hr").employee`` is ``hr.employee``.

    Columns are matched by name in any order; a missing column or a type that
    would lose values fails.
    """

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return self.spark.table(f"{self.database}.{name}").to(TABLE_SCHEMAS[name])
        raise AttributeError(name)
