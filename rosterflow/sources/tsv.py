"""Tab-delimited text: the hand-off format of the staff extract.

Writing keeps every character of the values (no whitespace trimming), writes
NULL and '' alike as an empty field, and dates as yyyy-MM-dd.  Reading binds
columns by header name, reads every value as text and turns empty fields into
''.  A missing column or a file with a header and no data is an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.sequence import one_ordered_partition
from rosterflow.session import run_dir

_COMMON = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class ExtractFileError(ValueError):
    """The extract file lacks a column or holds no data rows."""


def save_extract(extract: DataFrame, path: str) -> DataFrame:
    """Compute an extract once; save it as text under ``path`` and return it with its types.

    The typed copy keeps NULL apart from '', which the text cannot.
    """
    spark = extract.sparkSession
    typed = run_dir(spark, "extract")
    extract.write.parquet(typed)
    saved = spark.read.schema(extract.schema).parquet(typed)
    write_tsv(saved, path)
    return saved


def write_tsv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists",
              order: Sequence[str] = ()) -> None:
    """Write ``df`` as tab-delimited text with one header line per file.

    ``single_file`` writes one file (one writer task), with its lines sorted by the
    columns of ``order``; otherwise every partition writes its own part in parallel.
    """
    if single_file:
        out = one_ordered_partition(df, order) if order else df.repartition(1)
    else:
        out = df.sortWithinPartitions(*order) if order else df
    (out.write.mode(mode)
     .options(**_COMMON)
     .option("nullValue", "")
     .option("emptyValue", "")
     .option("dateFormat", "yyyy-MM-dd")
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
     .csv(path))


def read_tsv(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str],
             with_position: bool = False, encoding: str = "UTF-8") -> DataFrame:
    """Read tab-delimited text by header names in any case, every value as text, '' for empty.

    Values may hold line breaks, so each file is read by one task, as it was written.
    With ``with_position`` a column ``_pos`` orders the lines as they appear in
    the files (file path, line).
    """
    paths = [path] if isinstance(path, str) else list(path)
    options = dict(_COMMON, encoding=encoding, multiLine="true")
    raw = (spark.read.options(**options)
           .option("inferSchema", "false")
           .option("mode", "FAILFAST")
           .csv(paths))
    names = {name.lower(): name for name in raw.columns}
    missing = [c for c in columns if c.lower() not in names]
    if missing:
        raise ExtractFileError(f"extract file lacks columns: {', '.join(missing)}")
    selected = [F.coalesce(F.col(f"`{names[c.lower()]}`"), F.lit("")).alias(c) for c in columns]
    if with_position:
        selected.append(F.struct(F.col("_metadata.file_path").alias("path"),
                                 F.monotonically_increasing_id().alias("line")).alias("_pos"))
    out = raw.select(*selected)
    if out.isEmpty():
        raise ExtractFileError("extract file holds no data rows")
    return out
