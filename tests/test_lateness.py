"""Lateness reports against a plain-Python walk over the log and the ticks."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from tests import brute
from tidepool.plans import lateness


def test_record_lateness_by_walking_partitions(spark, odd):
    recs = brute.distinct_by(brute.rows(odd, "log_records"), lambda r: (r["topic"], r["partition"], r["offset"]))
    by_partition = defaultdict(list)
    for r in recs:
        by_partition[(r["topic"], r["partition"])].append(r)
    want = {}
    for key, items in by_partition.items():
        running = None
        for r in sorted(items, key=lambda r: r["offset"]):
            late = 0 if running is None else max((running - r["timestamp"]) // dt.timedelta(milliseconds=1), 0)
            want[(key[0], key[1], r["offset"])] = late
            running = r["timestamp"] if running is None else max(running, r["timestamp"])
    got = {(r.topic, r.partition, r.offset): r.lateness_ms for r in lateness.record_lateness(spark, odd).collect()}
    assert got == want
    report = {r.topic: r for r in lateness.log_lateness_by_topic(spark, odd).collect()}
    for topic, row in report.items():
        values = [v for (t, _, _), v in want.items() if t == topic]
        assert row.records == len(values) and row.late_records == sum(v > 0 for v in values)
        assert row.max_lateness_ms == max(values)


def test_tick_delay_report_counts(spark, odd):
    events = brute.distinct_by([r for r in brute.rows(odd, "tick_events") if r["event_time"] is not None],
                               lambda r: r["event_id"])
    got = lateness.tick_arrival_delay_by_hour(spark, odd).collect()
    assert sum(r.events for r in got) == len(events)
    over = sum((r["arrival_time"] - r["event_time"]) > dt.timedelta(minutes=1) for r in events)
    assert sum(r.over_minute for r in got) == over
