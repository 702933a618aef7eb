"""Write Staff interchange documents.

Records arrive already rendered as ``<Staff>`` element strings (rendering runs
in parallel upstream).  Each document gets one header row (XML declaration and
the namespaced root start tag) and one footer row; the rows are hash
partitioned by document, sorted by (document, part, order) and written as
text partitioned by the document's file name, so every document is one file
written by one task.  Documents of more than ``SORTED_AT_ONCE`` records are
written one after the other instead: many tasks sort a range of the document
each, and its writer only strings the ranges together.  The part files are then
renamed to their final names through the Hadoop file system; only file names
pass through the driver.

For rosters too large for one file, split them into shards first: each
shard becomes a complete document of its own.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.dates import backdated_stamp
from rosterflow.operators.sequence import one_ordered_partition

NAMESPACE = "http://www.tea.state.tx.us/tsds"
XSI_NAMESPACE = "http://www.w3.org/2001/XMLSchema-instance"
SCHEMA_FILE = "InterchangeStaffAssociationExtension.xsd"
ROOT = "InterchangeStaffAssociation"
# File names: <district>_000_2020TSDS_<stamp>_InterchangeStaffAssociationExtension.xml
NAME_MIDDLE = "_000_2020TSDS_"
NAME_SUFFIX = "_InterchangeStaffAssociationExtension.xml"
BACKDATE_YEARS = 100  # the Staff file must sort before the association file

HEADER = (
    '<?xml version="1.0" encoding="UTF-8"?>\n'
    f'<{ROOT} xmlns:xsi="{XSI_NAMESPACE}" '
    f'xsi:schemaLocation="{NAMESPACE} {SCHEMA_FILE}" xmlns="{NAMESPACE}">'
)
FOOTER = f"</{ROOT}>"
#: Records of a document that one task may sort.
SORTED_AT_ONCE = 100_000


def run_timestamp(run_ts: datetime.datetime | None = None) -> Column:
    """The run time as a local timestamp literal (default: now on the driver)."""
    ts = run_ts or datetime.datetime.now()
    return F.lit(ts.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def stamp_col(run_ts: datetime.datetime | None = None) -> Column:
    """The backdated stamp of the run time, yyyyMMddHHmm."""
    return backdated_stamp(run_timestamp(run_ts), BACKDATE_YEARS)


def document_name(district: Column, run_ts: datetime.datetime | None = None) -> Column:
    """The interchange file name of a district's Staff document."""
    return F.concat(F.coalesce(district, F.lit("")), F.lit(NAME_MIDDLE), stamp_col(run_ts),
                    F.lit(NAME_SUFFIX))


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, jpath


def write_text_file(spark: SparkSession, path: str, text: str) -> str:
    """Write one small file where every executor can read it; returns its path."""
    _, fs, jpath = _jvm_fs(spark, path)
    stream = fs.create(jpath, False)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()
    return path


def write_documents(records: DataFrame, out_dir: str, folder_col: str | None = None) -> list[str]:
    """Write one document per distinct ``file_name`` of ``records``.

    ``records`` has columns ``file_name``, ``seq`` and ``staff_xml`` (NULL
    ``staff_xml`` marks a document with no records) and, optionally,
    ``folder_col`` naming a sub-folder per document.  Returns the written paths.
    """
    keys = ["file_name"] + ([folder_col] if folder_col else [])
    sizes = records.groupBy(*keys).agg(F.count(F.lit(1)).alias("_records"))
    large = [row[:-1] for row in sizes.where(F.col("_records") > SORTED_AT_ONCE).collect()]
    written = []
    for number, document in enumerate(large):
        this = reduce(and_, (F.col(k).eqNullSafe(v) for k, v in zip(keys, document)))
        lines = one_ordered_partition(_lines(records.where(this), keys), ["_part", "_order"])
        written += _publish(records.sparkSession, _write_lines(lines, f"{out_dir.rstrip('/')}/_staging-{number}"),
                            out_dir, keys, dict(zip(keys, document)))
        records = records.where(~this)
    lines = _lines(records, keys).repartition(*keys).sortWithinPartitions(*keys, "_part", "_order")
    staging = _write_lines(lines, f"{out_dir.rstrip('/')}/_staging", keys)
    return sorted(written + _publish(records.sparkSession, staging, out_dir, keys))


def _lines(records: DataFrame, keys: list[str]) -> DataFrame:
    """Header, records and footer of every document, to be ordered by ``_part`` and ``_order``."""
    docs = records.select(*keys).distinct()
    body = (records.where(F.col("staff_xml").isNotNull())
            .select(*keys, F.lit(1).alias("_part"), F.col("seq").cast("long").alias("_order"),
                    F.col("staff_xml").alias("value")))
    head = docs.select(*keys, F.lit(0).alias("_part"), F.lit(0).cast("long").alias("_order"),
                       F.lit(HEADER).alias("value"))
    foot = docs.select(*keys, F.lit(2).alias("_part"), F.lit(0).cast("long").alias("_order"),
                       F.lit(FOOTER).alias("value"))
    return head.unionByName(body).unionByName(foot)


def _write_lines(lines: DataFrame, path: str, folders: Sequence[str] = ()) -> str:
    """Write ``value`` as text in a new folder, with a sub-folder for each value of ``folders``."""
    (lines.select(*folders, "value").write.mode("errorifexists")
     .option("encoding", "UTF-8").option("lineSep", "\n")
     .partitionBy(*folders).text(path))
    return path


def _publish(spark: SparkSession, staging: str, out_dir: str, keys: list[str],
             document: dict[str, str] | None = None) -> list[str]:
    """Move each part file to ``out_dir[/<folder>]/<file_name>``, by its sub-folders or as the ``document`` given."""
    jvm, fs, root = _jvm_fs(spark, staging)
    written = []

    def walk(path, values):
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if status.isDirectory() and "=" in name:
                key, value = name.split("=", 1)
                walk(status.getPath(), {**values, key: unquote(value)})
            elif status.isFile() and name.startswith("part-"):
                sub = out_dir.rstrip("/")
                if len(keys) > 1:
                    sub = f"{sub}/{values[keys[1]]}"
                fs.mkdirs(jvm.org.apache.hadoop.fs.Path(sub))
                target = jvm.org.apache.hadoop.fs.Path(f"{sub}/{values['file_name']}")
                if not fs.rename(status.getPath(), target):
                    raise OSError(f"could not publish {target.toString()}")
                written.append(target.toString())

    walk(root, document or {})
    fs.delete(root, True)
    return sorted(written)
