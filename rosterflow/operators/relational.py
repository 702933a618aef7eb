"""Keyed aggregations that the jobs share.

All of them aggregate with functions that combine partially on the map side
(count, min, max, max_by, conditional sums), so a key holding a large share of
the rows is reduced inside each input partition before the shuffle and never
lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def over_all_partitions(df: DataFrame, *keys: str) -> DataFrame:
    """The rows of ``df`` divided by ``keys`` over all shuffle partitions of the session.

    Adaptive execution merges partitions by their compressed size, a small part of the
    memory that sorts and joins need.  It merges none whose number is given.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def sole_row_per_key(df: DataFrame, key: str, value: str, count_name: str = "_rows") -> DataFrame:
    """One row per key that has exactly one row, with that row's ``value``.

    Keys with two or more rows are dropped even when the rows are equal.
    """
    return (df.groupBy(key)
            .agg(F.count(F.lit(1)).alias(count_name), F.max(value).alias(value))
            .where(F.col(count_name) == 1)
            .drop(count_name))


def ordered_label_list(df: DataFrame, key: str, code: Column,
                       codes: Sequence[tuple[str, str]], name: str = "labels",
                       count_name: str | None = None, sep: str = ",") -> DataFrame:
    """Join the labels of each key's rows in code-table order, repeats kept.

    ``codes`` is the ordered list of ``(code, label)``; rows whose code is not in
    it are ignored.  Each key is reduced to one counter per code (a partial
    aggregation), and the list is rebuilt from the counters, so the work per key
    is bounded by the size of the code table however many rows the key has.
    """
    counters = [F.sum(F.when(code == F.lit(c), 1).otherwise(0)).alias(f"_n{i}")
                for i, (c, _) in enumerate(codes)]
    agg = df.groupBy(key).agg(*counters)
    pieces = [F.array_repeat(F.lit(label), F.col(f"_n{i}").cast("int"))
              for i, (_, label) in enumerate(codes)]
    out = agg.select(key, F.concat_ws(sep, F.flatten(F.array(*pieces))).alias(name),
                     *([sum((F.col(f"_n{i}") for i in range(len(codes))), F.lit(0))
                        .cast("int").alias(count_name)] if count_name else []))
    return out


def first_seen(df: DataFrame, keys: str | Sequence[str], order: Sequence[str],
               count_name: str | None = None, prefix: str = "first_") -> DataFrame:
    """Distinct keys with the position of their first row and, optionally, their row count.

    The rows are first reduced per key and leading order columns, to a smallest
    last column and a count.  That step can hash; only its few results are
    compared as whole positions, which needs sorting, in all shuffle partitions.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    *leading, last = order
    per_place = df.groupBy(*keys, *leading).agg(F.min(last).alias(last), F.count(F.lit(1)).alias("_rows"))
    first = F.min(F.struct(*[F.col(c) for c in order])).alias("_first")
    aggs = [first] + ([F.sum("_rows").alias(count_name)] if count_name else [])
    out = over_all_partitions(per_place, *keys).groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col(f"_first.{c}").alias(f"{prefix}{c}") for c in order],
                      *([count_name] if count_name else []))


def last_wins(df: DataFrame, keys: dict[str, Column], order: Sequence[str],
              extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the row that is greatest in ``order``, then in its other columns.

    ``keys`` maps output names to key expressions.  Ordering ties are broken by
    the remaining columns, so the choice is deterministic.  The pick is a
    ``max`` over a struct, which Spark combines partially before the shuffle.
    """
    cols = list(df.columns)
    rest = [c for c in cols if c not in order]
    pick = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_row")
    out = df.groupBy(*[expr.alias(name) for name, expr in keys.items()]).agg(pick, *extra_aggs)
    extras = [c for c in out.columns if c not in keys and c != "_row"]
    return out.select(*keys.keys(), *[F.col(f"_row.{c}").alias(c) for c in cols], *extras)


# Tasks over which ``spread_lookup`` divides the rows of any one key.
LOOKUP_SPREAD = 16


def spread_lookup(rows: DataFrame, lookup: DataFrame, key: str, spread_by: Sequence[str]) -> DataFrame:
    """Left join of ``rows`` to a lookup with one row per ``key``, safe for keys that many rows share.

    The rows of a key are divided by a hash of ``spread_by``, and the lookup,
    which is the narrow side, is repeated once for each division.
    """
    division = F.pmod(F.xxhash64(*spread_by), F.lit(LOOKUP_SPREAD)).cast("int")
    repeated = lookup.withColumn("_division", F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_SPREAD - 1))))
    return rows.withColumn("_division", division).join(repeated, [key, "_division"], "left").drop("_division")


def scalar_min_text(df: DataFrame, col: str, default: str = "") -> Column:
    """The smallest non-NULL value of ``col`` as a scalar subquery, ``default`` if none.

    Used to stamp one value (the district id) on every row without a join.
    """
    return df.agg(F.coalesce(F.min(col), F.lit(default)).alias(col)).scalar()
