"""Written documents parse with an independent XML parser and hold every record."""

from __future__ import annotations

import datetime as dt
import glob
import os
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from rosterflow.plans import interchange
from rosterflow.plans.interchange import records_for_ids, write_interchange
from rosterflow.plans.live_extract import build_live_extract
from rosterflow.session import local_path
from rosterflow.sources import xml_documents
from rosterflow.sources.associations import teacher_ids
from rosterflow.sources.xml_documents import NAMESPACE
from tests import fixtures

NS = {"t": NAMESPACE}
RUN = dt.datetime(2020, 3, 6, 14, 5)


def staff_ids(path):
    root = ET.parse(local_path(path)).getroot()
    return [s.find("t:StaffUniqueStateId", NS).text or "" for s in root.findall("t:Staff", NS)]


def test_documents_of_a_real_table_parse_and_keep_order(spark, tiny_dir, scratch):
    records = interchange.staff_interchange_live(spark, tiny_dir, run_ts=RUN, out_dir=f"{scratch}/docs")
    files = glob.glob(f"{scratch}/docs/*.xml")
    assert len(files) == 1
    ordered = [r.StaffUniqueStateId for r in records.orderBy("seq").collect()]
    assert staff_ids(files[0]) == ordered


def test_shards_are_complete_documents(spark, tiny_dir):
    sharded = interchange.staff_interchange_sharded(spark, tiny_dir, shards=3, run_ts=RUN)
    live = interchange.staff_interchange_live(spark, tiny_dir, run_ts=RUN)
    assert sorted(tuple(r)[:-1] for r in sharded.collect()) == sorted(tuple(r) for r in live.collect())
    shards = sorted(r.shard for r in sharded.select("shard").distinct().collect())
    assert shards == [0, 1, 2]
    sizes = [r["count"] for r in sharded.groupBy("shard").count().collect()]
    assert max(sizes) - min(sizes) <= 1


def test_each_district_matches_only_its_own_extract(spark, scratch):
    extract = build_live_extract(**fixtures.live_tables(spark))
    other = extract.withColumn("DistrictId", F.lit("077777")).withColumn("Employee", F.col("Employee") + 100)
    both = extract.unionByName(other)
    file_a = fixtures.ASSOC_FILE
    file_b = "077777" + fixtures.ASSOC_FILE[6:]
    assoc = fixtures.associations(spark, ["0000000001", "0000000003"], file_a).unionByName(
        fixtures.associations(spark, ["0000000003"], file_b))
    ids = teacher_ids(assoc).withColumn("district", F.split_part("file_name", F.lit("_"), F.lit(1)))
    lookup = interchange.extract_lookup(both.withColumn("_district", F.col("DistrictId")), district="_district")
    matches = interchange.match_teachers(interchange.roster(ids, ("district", "teacher_id")), lookup,
                                         district=True)
    records = interchange.staff_records(interchange.number_records(matches, within_district=True))
    got = sorted((r.StateOrganizationId, r.seq, r.StaffUniqueStateId, r.ID) for r in records.collect())
    assert got == [("077777", 1, "0000000003", "000000004"),
                   ("099901", 1, "0000000001", "000000001"),
                   ("099901", 2, "0000000003", "000000004")]
    written = write_interchange(records, f"{scratch}/multi", RUN)
    assert sorted(os.path.basename(local_path(p))[:6] for p in written) == ["077777", "099901"]


def test_records_for_ids_accepts_any_id_source(spark):
    extract = build_live_extract(**fixtures.live_tables(spark))
    ids = spark.createDataFrame([("f1", 2, "0000000007"), ("f1", 1, "0000000002")],
                                "file_name string, rec_no long, teacher_id string")
    got = [r.StaffUniqueStateId for r in records_for_ids(ids, extract).orderBy("seq").collect()]
    assert got == ["0000000002", "0000000007"]


def test_interchange_file_name_job(spark, tiny_dir):
    from rosterflow.plans.live_extract import district_id
    district = district_id(spark, tiny_dir).first().district_id
    rows = interchange.interchange_file_name(spark, tiny_dir, run_ts=RUN).collect()
    records = interchange.staff_interchange_live(spark, tiny_dir, run_ts=RUN).count()
    assert [(r.district_id, r.stamp, r.records) for r in rows] == [(district, "192003061405", records)]
    assert rows[0].file_name == f"{district}_000_2020TSDS_192003061405_InterchangeStaffAssociationExtension.xml"


def test_shards_bounded_by_record_count(spark, tiny_dir):
    sharded = interchange.staff_interchange_sharded(spark, tiny_dir, run_ts=RUN, max_records=40)
    sizes = {r.shard: r["count"] for r in sharded.groupBy("shard").count().collect()}
    assert max(sizes.values()) <= 40
    assert sum(sizes.values()) == interchange.staff_interchange_live(spark, tiny_dir, run_ts=RUN).count()


def test_a_large_document_is_whole_and_in_order_beside_small_ones(spark, scratch, monkeypatch):
    monkeypatch.setattr(xml_documents, "SORTED_AT_ONCE", 50)
    records = spark.range(1003).select(
        F.when(F.col("id") < 3, "small.xml").otherwise("large.xml").alias("file_name"), (1003 - F.col("id")).alias("seq"),
        F.format_string("<Staff><StaffUniqueStateId>%d</StaffUniqueStateId></Staff>", 1003 - F.col("id")).alias("staff_xml"))
    sorts = []
    ordered = xml_documents.one_ordered_partition
    monkeypatch.setattr(xml_documents, "one_ordered_partition", lambda df, by: sorts.append(df) or ordered(df, by))
    files = xml_documents.write_documents(records, f"{scratch}/docs")
    assert [os.path.basename(f) for f in files] == ["large.xml", "small.xml"]
    assert staff_ids(files[0]) == [str(n) for n in range(1, 1001)]
    assert staff_ids(files[1]) == ["1001", "1002", "1003"]
    assert len(sorts) == 1 and sorts[0].select("file_name").distinct().count() == 1
