"""Dense numbering does not depend on partitioning and equals a sorted rank."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterflow.operators.sequence import dense_sequence, one_ordered_partition

keys = st.lists(st.tuples(st.sampled_from(["a", "b", "c", "dd"]), st.integers(0, 10_000)),
                min_size=0, max_size=60, unique=True)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=keys, parts=st.integers(1, 9))
def test_sequence_is_rank_of_order(spark, rows, parts):
    df = spark.createDataFrame(rows, "f string, r long").repartition(parts)
    got = [(r.seq, r.f, r.r) for r in dense_sequence(df, ["f", "r"], partitions=parts).collect()]
    want = [(i + 1, f, r) for i, (f, r) in enumerate(sorted(rows))]
    assert sorted(got) == want


def test_one_ordered_partition_keeps_the_order_of_its_ranges(spark):
    rows = one_ordered_partition(spark.range(5000).repartition(7), [F.col("id").desc()])
    assert rows.rdd.getNumPartitions() == 1
    assert [r.id for r in rows.collect()] == list(range(4999, -1, -1))
