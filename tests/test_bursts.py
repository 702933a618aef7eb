"""Bursts of deliveries and vacancy alerts; all events and records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from rosterflow.operators.bursts import bursts
from tests import fixtures

START = dt.datetime(2020, 3, 1)


def test_bursts_equal_a_walk_through_all_events(spark):
    rng = random.Random(4)
    events = [(rng.choice("ab"), START + dt.timedelta(minutes=rng.choice([n, 10 * n, 30 * n]))) for n in range(150)]
    # a burst that goes on for days, and one event exactly a gap behind it
    events += [("c", START + dt.timedelta(minutes=45 * n)) for n in range(100)]
    events += [("c", START + dt.timedelta(minutes=45 * 99 + 60))] * 2
    want, last = {}, {}
    for key, time in sorted(events):
        begins = key not in last or time - last[key][0] >= dt.timedelta(hours=1)
        last[key] = (time, time if begins else last[key][1])
        want[key, time] = last[key][1]
    got = bursts(spark.createDataFrame(events, "key string, time timestamp_ntz"), "key", "time", dt.timedelta(hours=1)).collect()
    assert len(got) == len(events)
    assert all(want[r.key, r.time] == r.burst for r in got)


def arrivals(spark, scratch, batches):
    """Land each batch of (hours after the start, section, teacher) and yield the folder pattern."""
    for number, batch in enumerate(batches):
        rows = [(fixtures.ASSOC_FILE, n, fixtures.association_xml(teacher, section=section), START + dt.timedelta(hours=hours))
                for n, (hours, section, teacher) in enumerate(batch)]
        fixtures.frame(spark, "assoc_xml", rows).write.parquet(f"{scratch}/landing/arrival-{number}")
        yield f"{scratch}/landing/*"
