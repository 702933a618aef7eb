"""Plan checks: no Python in the jobs, no single-task window, pruned scans."""

from __future__ import annotations

from rosterflow.plans import interchange, live_extract


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_live_extract_prunes_and_pushes_down(spark, tiny_dir):
    from rosterflow.sources.tables import Tables
    text = plan_text(live_extract.live_extract_from(Tables(spark, tiny_dir)))
    assert "PushedFilters: [IsNotNull(page_no), EqualTo(page_no,32001)" in text
    assert "dist_name" not in text


def test_interchange_has_no_unpartitioned_window(spark, tiny_dir):
    """Matching has no window at all; the only single-partition step is the
    district subquery over the (three-row) district profile."""
    from rosterflow.sources.associations import teacher_ids
    from rosterflow.sources.tables import Tables
    t = Tables(spark, tiny_dir)
    matches = interchange.match_teachers(interchange.roster(teacher_ids(t.assoc_xml)),
                                         interchange.extract_lookup(live_extract.live_extract_from(t)))
    lines = plan_text(matches).splitlines()
    assert not any("PythonUDF" in line or "ArrowEvalPython" in line for line in lines)
    assert not any(" Window " in line or line.strip().startswith("Window") for line in lines)
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert all("min(dist_id" in " ".join(lines[i - 1:i + 2]) for i in singles)


def test_numbering_passes_only_partition_counts(spark):
    from rosterflow.operators.sequence import dense_sequence_with_total
    df = spark.range(1000).selectExpr("id % 7 AS a", "id AS b")
    numbered, total = dense_sequence_with_total(df, ["a", "b"])
    assert total == 1000
    text = plan_text(numbered)
    assert "SinglePartition" not in text and "Window" not in text
