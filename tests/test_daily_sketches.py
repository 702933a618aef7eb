"""Distinct teachers of ranges of days; all records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from rosterflow.plans.daily_sketches import daily_teacher_sketches, teachers_in_ranges, teachers_in_trailing_days

START = dt.date(2020, 3, 1)


def test_ranges_equal_exact_counts_within_five_percent(spark):
    rng = random.Random(3)
    records = [(dt.datetime.combine(START, dt.time(rng.randrange(24))) + dt.timedelta(days=rng.choice([0, 1, 2, 5, 9])),
                rng.choice([None, f"T{rng.randrange(4000)}"])) for _ in range(20_000)]
    rows = spark.createDataFrame(records, "received_at timestamp_ntz, teacher_id string")
    # the same day in two rows, as after a late delivery
    sketches = daily_teacher_sketches(rows).unionByName(daily_teacher_sketches(rows.limit(0).union(
        spark.createDataFrame([(dt.datetime(2020, 3, 1), "late")], rows.schema))))
    records.append((dt.datetime(2020, 3, 1), "late"))
    ranges = [(START + dt.timedelta(days=a), START + dt.timedelta(days=b)) for a in range(0, 11, 2) for b in range(0, 12, 3)]
    found = teachers_in_ranges(sketches, spark.createDataFrame(ranges * 2, "first_day date, last_day date")).collect()
    assert len(found) == len(ranges)
    for r in found:
        own = [t for at, t in records if r.first_day <= at.date() <= r.last_day]
        exact = len({t for t in own if t is not None})
        assert r.records == len(own) and abs(r.teachers - exact) <= 0.05 * exact


def test_every_day_of_delivery_has_both_ranges(spark, small_dir):
    found = teachers_in_trailing_days(spark, small_dir).collect()
    days = {r.last_day for r in found}
    assert len(found) == 2 * len(days) > 0
    assert all(0 < r.teachers <= r.records * 1.05 for r in found)
