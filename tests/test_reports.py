"""The daily trace report follows the change feed; JSON documents keep their columns apart and stable."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tidepool.plans import changes, messages, reports
from tidepool.plans.common import table
from tidepool.session import STATE_SETTING
from tidepool.streaming import hourly_reports, jobs
from tests.compare import assert_same_rows, rows_of_spark


def test_report_in_steps_equals_a_full_computation(spark, sf001):
    root = tempfile.mkdtemp(prefix="daily-report-")
    feed = table(spark, sf001, "doc_patches")
    cuts = [0, *feed.approxQuantile("seq", [0.3, 0.7], 0), 1e18]
    table(spark, sf001, "trace_docs").write.parquet(f"{root}/tables/trace_docs.parquet")
    spark.conf.set(STATE_SETTING, f"{root}/state")
    try:
        for low, high in zip(cuts, cuts[1:]):
            feed.where((F.col("seq") > low) & (F.col("seq") <= high)).write.mode("append").parquet(f"{root}/tables/doc_patches.parquet")
            report = reports.trace_daily_report(spark, f"{root}/tables")
        again = reports.trace_daily_report(spark, f"{root}/tables")
    finally:
        spark.conf.unset(STATE_SETTING)
    assert_same_rows(rows_of_spark(again), rows_of_spark(report))
    assert_same_rows(rows_of_spark(report), rows_of_spark(reports.trace_daily_report(spark, sf001)))
    # By plain Python, from the collection that the whole feed results in.
    status = {r._id: r.contrast_status for r in changes.apply_change_feed(spark, sf001).collect()}
    assert report.agg(F.sum("docs")).first()[0] <= len(status)
    times = {r._id: r.agent_start_time for r in table(spark, sf001, "trace_docs").collect()}
    reset = {r.doc_id for r in changes.feed(spark, sf001).where("op in ('index', 'delete')").collect()}
    kept = [i for i in status if times.get(i) and i not in reset]
    assert report.agg(F.sum("docs"), F.sum("status_sum")).first() == (len(kept), sum(status[i] or 0 for i in kept))


def test_members_with_clashing_names(spark):
    root = tempfile.mkdtemp(prefix="json-members-")
    decode = lambda texts: spark.createDataFrame([(0, i, t, True) for i, t in enumerate(texts)], "partition int, offset long, raw string, ok boolean")
    # Made-up messages: members named like other columns, and prio in other forms than a whole number.
    first = messages.json_documents(decode(['{"offset":7,"Title":"T","title":"t","prio":3}', '{"prio":"5"}', '{"prio":3.7}', '{"prio":true}']), f"{root}/register")
    first.write.parquet(f"{root}/out")
    rows = spark.read.parquet(f"{root}/out").orderBy("offset").collect()
    assert rows[0].asDict() == {"partition": 0, "offset": 0, "title": "t", "body": None, "prio": 3, "Title_2": "T", "offset_2": 7}
    assert [r.prio for r in rows] == [3, None, None, None]
    # A later run finds a new member first by name, and no `offset`: columns stay as they were.
    later = messages.json_documents(decode(['{"TITLE":"x","a":1.5}']), f"{root}/register")
    assert later.columns == [*first.columns, "TITLE_3", "a"]


def test_word_counts_before_any_file_has_landed(spark):
    root = tempfile.mkdtemp(prefix="no-files-")
    assert jobs.landed_word_counts(spark, root, f"{tempfile.mkdtemp()}/job").collect() == []


def test_hours_of_day_are_local(spark):
    late = dt.datetime(2026, 3, 2, 17, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([("a", late, None, None)], "_id string, agent_start_time timestamp, application_name string, contrast_status int")
    assert tuple(reports.daily_status(reports.with_day(rows)).first()) == (dt.date(2026, 3, 3), None, 1, 0, None, None, None, 0)


def apply_in_order(stored: dict, changes: list) -> dict:
    """The feed's rules, one change after the other."""
    fields = ["application_name", "name", "contrast_status", "content_body", "order_id", "remark"]
    for c in sorted(changes, key=lambda c: c.seq):
        if c.op == "index":
            stored[c.doc_id] = {f: c[f] for f in fields}
        elif c.op == "delete":
            stored.pop(c.doc_id, None)
        elif c.op == "upsert" or c.doc_id in stored:
            stored.setdefault(c.doc_id, {}).update({f: c[f] for f in fields if c[f] is not None})
    return stored


def test_migration_applies_changes_of_both_names(spark, sf001):
    stored = {r._id: r.asDict() for r in table(spark, sf001, "trace_docs").collect()}
    feed = [r for r in table(spark, sf001, "doc_patches").distinct().collect() if r.target_index in ("trace_docs", "trace_docs_v2") and r.doc_id is not None and r.op]
    want = apply_in_order(stored, feed)
    times = {r.t: r.read for r in spark.createDataFrame([(t,) for t in {d.get("agent_start_time_zh") for d in want.values()} if t is not None], "t string")
             .select("t", reports.parse_local_timestamp("t", reports.START_TIME_PATTERNS, reports.ZONE).alias("read")).collect()}
    readable = {i: d for i, d in want.items() if d.get("agent_start_time_zh") is None or times[d["agent_start_time_zh"]]}
    columns = ["demo_id", "content_body", "agent_start_time", "application_name", "name", "contrast_status", "order_id", "remark"]
    rows = {r._id: r for r in reports.migrate_trace_collection(spark, sf001).collect()}
    assert 0 < len(readable) < len(want) and rows.keys() == readable.keys()
    for i, d in readable.items():
        assert [rows[i][c] for c in columns] == [d.get(c) for c in columns]
        assert rows[i].agent_start_time_zh == times.get(d.get("agent_start_time_zh"))


def test_late_events_correct_an_hour(spark):
    root = tempfile.mkdtemp(prefix="hourly-")
    at = lambda minutes: dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)
    # Made-up ticks: in time, hours late, repeated, ahead of its arrival, and without a quantity; the late one is read first.
    files = [[(2, "k", 5, at(20), at(190))], [(1, "k", 3, at(10), at(11)), (3, "k", None, at(30), at(31))], [(2, "k", 5, at(20), at(190)), (4, "k", 7, at(70), at(59))]]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, jobs.TICK_SCHEMA).coalesce(1).write.parquet(f"{root}/ticks/f{i}")
        found = hourly_reports.corrected_hours(spark, f"{root}/ticks/*", f"{root}/job")
    hours = [F.hour("hour_start"), F.hour("reported_at"), "events", "quantity", "change"]
    assert sorted(tuple(r) for r in found.select(*hours).collect()) == [(0, 1, 2, 3, 3), (0, 4, 3, 8, 5), (1, 2, 1, 7, 7)]
