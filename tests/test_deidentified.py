"""De-identified copies: nobody's values are left, and the submission is the same."""

from __future__ import annotations

import datetime as dt
import os

from rosterflow.plans.deidentified import deidentify_submission, staff_submission_deidentified
from rosterflow.plans.interchange import staff_interchange_live
from rosterflow.plans.live_extract import build_live_extract
from rosterflow.schemas import STAFF_RECORD_COLUMNS
from tests import fixtures

REPLACED = ("StaffUniqueStateId", "ID", "FirstName", "MiddleName", "LastSurname", "BirthDate")


def test_submission_stays_the_same_but_for_people(spark, tiny_dir, scratch):
    original = staff_interchange_live(spark, tiny_dir).orderBy("seq").collect()
    copies = [staff_submission_deidentified(spark, tiny_dir, key, f"{scratch}/{n}").orderBy("seq").collect()
              for n, key in enumerate(["k", "k", "other"])]
    assert copies[0] == copies[1]
    taken = {r[c] for r in original for c in ("StaffUniqueStateId", "ID")}
    for copy in (copies[0], copies[2]):
        assert len(copy) == len(original)
        for new, old in zip(copy, original):
            for c in STAFF_RECORD_COLUMNS:
                if c not in REPLACED or not old[c]:
                    assert new[c] == old[c]
                else:
                    assert new[c] and new[c] != old[c] and new[c] not in taken
            assert not new.BirthDate or dt.date.fromisoformat(new.BirthDate)
        for c, fold in (("StaffUniqueStateId", str.upper), ("ID", str)):
            pairs = {(fold(new[c]), fold(old[c])) for new, old in zip(copy, original)}
            assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
    assert all(a[c] != b[c] for a, b in zip(copies[0], copies[2]) for c in REPLACED[:2] if a[c])


def test_copies_hold_no_trace_of_anybody(spark, scratch):
    assoc = fixtures.associations(spark, ["0000000001", "tba0000003", "TBA0000003", "", None, "0000000003"])
    noted = assoc.selectExpr("file_name", "rec_no", "replace(record_xml, '</TeacherSection', "
                             "'<Note>call Ada Stone</Note></TeacherSection') as record_xml", "received_at")
    records = deidentify_submission(noted, build_live_extract(**fixtures.live_tables(spark)), "my secret", scratch)
    assert [r.YearsOfPriorTeachingExperience for r in records.orderBy("seq").collect()] == ["3", "200"]
    copied = [r.record_xml for r in spark.read.parquet(f"{scratch}/assoc_xml.parquet").orderBy("rec_no").collect()]
    assert len(copied) == len(set(copied)) == 6  # ids that differ in case still do
    assert copied[1] != copied[2] and copied[1].upper() == copied[2].upper()
    text = "".join(copied)
    for folder, _, names in os.walk(f"{scratch}/extract"):
        text += "".join(open(f"{folder}/{n}", encoding="utf-8").read() for n in names if n.endswith(".csv"))
    for trace in ("Ada", "Stone", "Note", "000000000", "1980-07-04", "my secret", "TBA"):
        assert trace not in text
    assert "\n1\t" not in text and text.count("099901001") == 6
