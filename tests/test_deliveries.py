"""Deliveries to outside tables and topics: stops between a write and its commit, restarts, and stored offsets."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tidepool.plans import access, landing
from tidepool.session import STATE_SETTING
from tidepool.sources.logs import LOG_SCHEMA
from tidepool.streaming import deliveries, jobs
from tidepool.streaming.outside import FolderTable, KafkaTopic
from tidepool.streaming.sinks import current_snapshot

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


class StoppingTable(FolderTable):
    """Stands in for a database that keeps part of what a stopped attempt appended, and notes what is asked of it."""

    def __init__(self, path, schema, keys, stops=()):
        super().__init__(path, schema, keys)
        self.stops, self.appends, self.asked = list(stops), 0, []

    def append(self, rows):
        self.appends += 1
        if self.appends in self.stops:
            super().append(rows.limit(1))
            raise RuntimeError("made-up stop after half of the rows")
        super().append(rows)

    def written(self, spark, batch, since_ms):
        self.asked.append(batch)
        return super().written(spark, batch, since_ms)


def test_published_lines_survive_stops(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    # Made-up lines: equal ones, an empty one, and a second file that lands later.
    files = [[("a", 1, "x"), ("a", 2, "x"), ("a", 3, "")], [("b", 1, "x"), ("b", 2, "é,\t")]]
    table = StoppingTable(f"{root}/topic", "path STRING, line_no BIGINT, topic STRING, key BINARY, value BINARY", ["path", "line_no"], stops=[2])
    run = lambda: deliveries.publish_lines(spark, f"{root}/lines/*", f"{root}/job", "lines", table)
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, deliveries.LINE_SCHEMA).coalesce(1).write.parquet(f"{root}/lines/f{i}")
        if i:
            with pytest.raises(Exception, match="made-up stop"):
                run()
        found = run()
    got = sorted((r.path, r.line_no, r.topic, bytes(r.key), bytes(r.value)) for r in found.collect())
    assert got == [(p, n, "lines", b"lines", line.encode()) for rows in files for p, n, line in rows]
    # Two batches and one repeated attempt; only that one looked at the table, at its own batch.
    assert table.appends == 3 and len(table.asked) == 1
    assert run().count() == 5 and table.appends == 3


def test_a_stopped_batch_of_counts_reads_its_own_rows_alone(spark):
    root = tempfile.mkdtemp(prefix="outside-")
    for path, line in (("a", "x,y"), ("b", "x"), ("c", "z")):
        spark.createDataFrame([(line,)], "value string").coalesce(1).write.text(f"{root}/text/path={path}")
    table = StoppingTable(f"{root}/table", "path string, word string, count long", ["path", "word"], stops=[1])
    with pytest.raises(Exception, match="made-up stop"):
        jobs.per_file_word_counts(spark, f"{root}/text", f"{root}/job", table, max_files_per_trigger=2)
    rows = jobs.per_file_word_counts(spark, f"{root}/text", f"{root}/job", table, max_files_per_trigger=2)
    assert sorted(tuple(r) for r in rows.collect()) == [("a", "x", 1), ("a", "y", 1), ("b", "x", 1), ("c", "z", 1)]
    plan = table.written(spark, table.asked[0], 0)._jdf.queryExecution().toString()
    assert len(table.asked) == 2 and f"batch={table.asked[0]}" in plan


def test_messages_carry_their_columns_as_headers(spark):
    topic = KafkaTopic("unused:0", "lines", ["path", "line_no"], {"path": "string", "line_no": "long"})
    rows = spark.createDataFrame([("p", 7, "lines", b"k", b"\xff", "b1"), (None, 8, "lines", None, b"", "b1")],
                                 "path string, line_no long, topic string, key binary, value binary, batch string")
    back = topic.from_messages(topic.messages(rows)).select(rows.columns)
    assert sorted(back.collect(), key=lambda r: r.line_no) == rows.collect()


def access_record(partition, offset, line):
    return ("access-lines", partition, offset, T0, None, None if line is None else line.encode())


def test_visits_go_on_from_stored_offsets(spark):
    root = tempfile.mkdtemp(prefix="visits-")
    tables = f"{root}/tables"
    spark.createDataFrame([("main", "access-lines", 0, 1, T0), ("ingest-main", "access-lines", 0, 5, T0 - dt.timedelta(days=1)), ("ingest-main", "access-lines", 0, 1, T0)],
                          "group_id string, topic string, partition int, last_offset long, committed_at timestamp").write.parquet(f"{tables}/offset_store.parquet")
    spark.createDataFrame([("bad", True, T0), ("was bad", False, T0)], "name string, listed boolean, added_at timestamp").write.parquet(f"{tables}/blocked_names.parquet")
    # Made-up access lines: 0 and 1 of partition 0 were processed before; a tombstone, a redelivery and lines to quarantine follow.
    first = [access_record(0, 0, "20260302,ann"), access_record(0, 1, "20260302,ann"), access_record(0, 2, "20260302,ann"), access_record(0, 3, None),
             access_record(1, 0, "20260302,ann"), access_record(1, 1, "20260302,"), access_record(1, 3, "20260231,ann")]
    second = [access_record(0, 2, "20260302,ann"), access_record(0, 4, "20260303,was bad"), access_record(1, 2, "20260303,bad"), access_record(1, 4, "no field"), access_record(1, 6, "20260302,ann")]
    spark.conf.set(STATE_SETTING, f"{root}/state")
    try:
        for rows in (first, second, None):
            if rows:
                spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tables}/log_records.parquet")
            visits = sorted((str(r.day), r.name, r.visits) for r in access.access_visits_catch_up(spark, tables).collect())
            store = {(r.group_id, r.partition): r.last_offset for r in current_snapshot(spark, f"{root}/state/access-visits/offset-store").collect()}
            if rows is first:
                assert visits == [("2026-03-02", "", 1), ("2026-03-02", "ann", 2)]
                # Offset 2 of partition 1 is still missing.
                assert store == {("main", 0): 1, ("ingest-main", 0): 3, ("ingest-main", 1): 1}
    finally:
        spark.conf.unset(STATE_SETTING)
    assert visits == [("2026-03-02", "", 1), ("2026-03-02", "ann", 3), ("2026-03-03", "was bad", 1)]
    assert store == {("main", 0): 1, ("ingest-main", 0): 4, ("ingest-main", 1): 4}


def test_landed_lines_are_published_once_by_name(spark, sf001):
    assert landing.publish_landed_lines(spark, sf001).groupBy("path", "line_no").count().where("count > 1").isEmpty()
