"""Association parsing, quarantine and the approximate counts."""

from __future__ import annotations

import math
import os

from rosterflow.plans import association_reports as reports
from rosterflow.sources.associations import malformed_files, teacher_ids, typed_records
from tests import fixtures


def test_teacher_ids_keep_exact_text(spark):
    assoc = fixtures.frame(spark, "assoc_xml", [
        (fixtures.ASSOC_FILE, 1, fixtures.association_xml(" 007 "), fixtures.TS(2020, 3, 6)),
        (fixtures.ASSOC_FILE, 2, fixtures.association_xml(""), fixtures.TS(2020, 3, 6)),
        (fixtures.ASSOC_FILE, 3, fixtures.association_xml(None), fixtures.TS(2020, 3, 6)),
        (fixtures.ASSOC_FILE, 4, fixtures.association_xml("a&amp;b"), fixtures.TS(2020, 3, 6)),
        (fixtures.ASSOC_FILE, 5, "<TeacherSectionAssociation><TeacherReference><StaffIdentity>"
         "<StaffUniqueStateId/></StaffIdentity></TeacherReference></TeacherSectionAssociation>",
         fixtures.TS(2020, 3, 6)),
    ])
    ids = {r.rec_no: r.teacher_id for r in teacher_ids(assoc).collect()}
    assert ids == {1: " 007 ", 2: "", 4: "a&b", 5: ""}


def test_ingest_quarantines_malformed_records(spark, scratch):
    # deliberately broken record text, made up for the test
    assoc = fixtures.frame(spark, "assoc_xml", [
        (fixtures.ASSOC_FILE, 1, fixtures.association_xml("0000000001"), fixtures.TS(2020, 3, 6)),
        (fixtures.ASSOC_FILE, 2, "<TeacherSectionAssociation><TeacherReference>", fixtures.TS(2020, 3, 6)),
        (fixtures.ASSOC_FILE, 3, "<Other><a>1</a></Other>", fixtures.TS(2020, 3, 6)),
    ])
    good, bad = reports.ingest_associations(assoc, f"{scratch}/ingest")
    parsed = spark.read.parquet(good).select(*reports.INGEST_COLUMNS).collect()
    assert [r.rec_no for r in parsed] == [1]
    row = parsed[0]
    assert row.teacher_id == "0000000001" and row.campus_id == "099901001"
    assert row.school_year == 2020 and str(row.instructional_share) == "1.00"
    assert row.file_stamp == fixtures.TS(2020, 3, 6, 12, 0)
    quarantined = spark.read.parquet(bad).select("file_name", "rec_no", "raw_text").orderBy("rec_no").collect()
    assert [r.rec_no for r in quarantined] == [2, 3]
    assert quarantined[1].raw_text == "<Other><a>1</a></Other>"


def test_parse_does_not_depend_on_partitioning(spark):
    rows = [(fixtures.ASSOC_FILE, i, fixtures.association_xml(f"T{i % 7}"), fixtures.TS(2020, 3, 6))
            for i in range(1, 200)]
    assoc = fixtures.frame(spark, "assoc_xml", rows)
    one = sorted(typed_records(assoc.coalesce(1)).select("rec_no", "teacher_id").collect())
    many = sorted(typed_records(assoc.repartition(7)).select("rec_no", "teacher_id").collect())
    assert one == many


def exact_teacher_counts(spark, table_dir):
    ids = teacher_ids(spark.read.parquet(os.path.join(table_dir, "assoc_xml.parquet")))
    return ids.groupBy("teacher_id").count()


def test_approx_distinct_within_five_percent(spark, small_dir):
    exact = exact_teacher_counts(spark, small_dir).count()
    estimate = reports.approx_distinct_teachers(spark, small_dir).first().teachers
    assert abs(estimate - exact) <= 0.05 * exact


def test_approx_per_campus_within_five_percent(spark, small_dir):
    exact = {r.campus_id: (r.records, r.teachers) for r in reports.teachers_per_campus(spark, small_dir).collect()}
    approx = {r.campus_id: (r.records, r.teachers)
              for r in reports.approx_distinct_teachers_per_campus(spark, small_dir).collect()}
    assert set(approx) == set(exact)
    for campus, (records, teachers) in exact.items():
        assert approx[campus][0] == records
        assert abs(approx[campus][1] - teachers) <= 0.05 * teachers


def test_quantiles_are_within_rank_error(spark, small_dir):
    values = sorted(r["count"] for r in exact_teacher_counts(spark, small_dir).collect())
    n = len(values)
    got = reports.approx_records_per_teacher_quantiles(spark, small_dir).first()
    for q, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks, f"{v} is not a records value"
        assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_dedup_counts_copies(spark):
    x = fixtures.association_xml("0000000001")
    assoc = fixtures.frame(spark, "assoc_xml", [
        (fixtures.ASSOC_FILE, 1, x, fixtures.TS(2020, 3, 6)),
        (fixtures.ASSOC_FILE, 1, x, fixtures.TS(2020, 3, 6)),
        (fixtures.ASSOC_FILE, 1, x, fixtures.TS(2020, 3, 9)),
    ])
    assoc.write.mode("overwrite").parquet(f"{spark.sparkContext.getCheckpointDir()}/dedup/assoc_xml.parquet")
    row = reports.association_record_dedup(spark, f"{spark.sparkContext.getCheckpointDir()}/dedup").first()
    assert (row.deliveries, row.copies) == (2, 3)
    assert row.first_received_at < row.last_received_at


def test_dedup_spreads_the_text_over_all_partitions(spark, tiny_dir):
    partitions = reports.association_record_dedup(spark, tiny_dir).rdd.getNumPartitions()
    assert partitions == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_files_are_checked_whole_though_read_in_pieces(spark, scratch):
    # made-up files of many short elements, longer than a piece
    for name, end in (("good.xml", "</R>\n"), ("cut.xml", ""), ("short.xml", "</R")):
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as file:
            file.write("<R>" + "<A>é</A>" * 30_000 + end)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        found = malformed_files(spark, scratch)
        assert sorted(r.file_name for r in found.collect()) == ["cut.xml", "short.xml"]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    # the elements are joined to long rows before they are shuffled
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInPandas" in plan.split("RepartitionByExpression")[1]
