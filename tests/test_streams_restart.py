"""Streaming jobs across stops and restarts: files land between runs and the result must equal the
batch computation over everything, with redelivered records counted once."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tests.compare import assert_same_rows, rows_of_spark
from tidepool.plans import streams
from tidepool.session import STATE_SETTING
from tidepool.sources.logs import LOG_SCHEMA
from tidepool.sources.tables import stream_table
from tidepool.streaming import jobs

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, tzinfo=UTC)


def _log_rows():
    t0 = dt.datetime(2026, 3, 2, tzinfo=UTC)
    rows = []
    # Made-up log records: separators doubled and trailing, an empty line, a tombstone.
    lines = ["a,b,,", "a", "", ",,", "B,a", None, "x,y"]
    for i, line in enumerate(lines):
        value = None if line is None else line.encode()
        rows.append(("text-lines", i % 2, i, t0 + dt.timedelta(seconds=3 * i), None, value))
    return rows


def _write(spark, rows, folder, name):
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_word_totals_survive_restart_and_redelivery(spark):
    root = tempfile.mkdtemp(prefix="stream-words-")
    landing = os.path.join(root, "log")
    rows = _log_rows()
    _write(spark, rows[:4], landing, "f1")
    first = jobs.stateful_word_totals(spark, landing + "/*", os.path.join(root, "job"))
    assert dict((r.word, r.total) for r in first.collect()) == {"a": 2, "b": 1, "": 1}
    # After the restart: new records plus a redelivery of record 0 (same topic, partition, offset).
    _write(spark, rows[4:] + rows[:1], landing, "f2")
    second = jobs.stateful_word_totals(spark, landing + "/*", os.path.join(root, "job"))
    assert dict((r.word, r.total) for r in second.collect()) == {"a": 3, "b": 1, "": 1, "B": 1, "x": 1, "y": 1}


def test_log_landing_is_exactly_once(spark):
    root = tempfile.mkdtemp(prefix="stream-land-")
    landing = os.path.join(root, "log")
    rows = _log_rows()
    _write(spark, rows[:5], landing, "f1")
    jobs.land_log_exactly_once(spark, landing + "/*", os.path.join(root, "job"))
    _write(spark, rows[3:], landing, "f2")
    landed = jobs.land_log_exactly_once(spark, landing + "/*", os.path.join(root, "job"))
    got = rows_of_spark(landed.select("topic", "partition", "offset"))
    assert_same_rows(got, [("text-lines", i % 2, i) for i in range(len(rows))])


def test_tick_totals_drop_repeats_in_later_batches(spark):
    root = tempfile.mkdtemp(prefix="stream-ticks-")
    landing = os.path.join(root, "ticks")
    t0 = dt.datetime(2026, 3, 2, tzinfo=UTC)
    schema = jobs.TICK_SCHEMA
    first = [(1, "k", 2, t0, t0), (2, "k", None, t0, t0 + dt.timedelta(seconds=1))]
    second = [(2, "k", None, t0, t0 + dt.timedelta(seconds=1)), (3, "j", 5, t0, t0 + dt.timedelta(seconds=2))]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(landing + "/f1")
    jobs.snapshot_totals(spark, landing + "/*", os.path.join(root, "job"))
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(landing + "/f2")
    out = jobs.snapshot_totals(spark, landing + "/*", os.path.join(root, "job"))
    assert sorted((r.key, r.events, r.total) for r in out.collect()) == [("j", 1, 5), ("k", 2, 2)]


def test_watermark_drops_events_of_closed_windows(spark):
    root = tempfile.mkdtemp(prefix="stream-wm-")
    landing = os.path.join(root, "ticks")
    t0 = dt.datetime(2026, 3, 2, tzinfo=UTC)

    def at(seconds, event_id):
        t = t0 + dt.timedelta(seconds=seconds)
        return (event_id, "k", 1, t, t)

    batches = [[at(1, 1), at(2, 2)], [at(25, 3)], [at(26, 4)], [at(3, 5), at(21, 6)], [at(100, 7)]]
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, jobs.TICK_SCHEMA).coalesce(1).write.parquet(f"{landing}/b{i}")
        os.utime(landing, None)
    out = None
    for _ in batches:
        out = jobs.watermarked_window_counts(spark, landing + "/*", os.path.join(root, "job"),
                                             size="10 seconds", delay="0 seconds", max_files_per_trigger=1)
    got = sorted((int(r.window_start.timestamp() - t0.timestamp()), r.events) for r in out.collect())
    assert got == [(0, 2), (20, 3)]


def test_many_small_files_make_few_watermarked_batches(spark):
    root = tempfile.mkdtemp(prefix="stream-small-files-")
    t0 = dt.datetime(2026, 3, 2, tzinfo=UTC)
    # Made-up ticks, one a minute, in a file each.
    rows = [(i, "k", 1, t0 + dt.timedelta(minutes=i), t0 + dt.timedelta(minutes=i)) for i in range(12)]
    spark.createDataFrame(rows, jobs.TICK_SCHEMA).repartitionByRange(12, "event_id").write.parquet(f"{root}/ticks")
    out = jobs.watermarked_window_counts(spark, f"{root}/ticks", f"{root}/job")
    assert out.count() == 11  # the last window is still open
    assert len([f for f in os.listdir(f"{root}/job/checkpoint/commits") if f.isdigit()]) <= 2


def test_sql_counts_per_batch_view(spark):
    root = tempfile.mkdtemp(prefix="stream-sql-")
    landing = os.path.join(root, "log")
    _write(spark, _log_rows(), landing, "f1")
    out = jobs.sql_counts_per_batch(spark, landing + "/*", os.path.join(root, "job"))
    got = {(int(r.batch_start.timestamp()) % 3600, r.word): r.total for r in out.collect()}
    assert got[(0, "a")] == 2 and got[(0, "b")] == 1 and got[(5, "")] == 1 and got[(10, "a")] == 1
    assert got[(15, "x")] == 1 and (5, "a") not in got


def test_message_collection_merges_by_log_order_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="stream-msgs-")
    landing = os.path.join(root, "log")

    def rec(offset, seconds, key, payload):
        return ("json-messages", 0, offset, T0 + dt.timedelta(seconds=seconds), key, payload)

    # Made-up messages: a later file holds an older message, a redelivery and a bad payload.
    first = [rec(0, 10, b"k1", b'{"title":"t1","body":"b1"}'), rec(1, 20, b"k1", b'{"title":null,"body":"b2"}')]
    second = [rec(2, 5, b"k1", b'{"title":"old","body":"older"}'), rec(1, 20, b"k1", b'{"title":null,"body":"b2"}'),
              rec(3, 30, b"k2", b'{"title":"x"'), rec(4, 40, None, b'{"title":"nokey"}'),
              rec(5, 50, b"k2", b'{"body":"only"}')]
    _write(spark, first, landing, "f1")
    jobs.upsert_messages_stream(spark, landing + "/*", os.path.join(root, "job"))
    _write(spark, second, landing, "f2")
    out = jobs.upsert_messages_stream(spark, landing + "/*", os.path.join(root, "job"))
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("k1", "t1", "b2", 0, 1), ("k2", None, "only", 0, 5)]



def test_offset_ranges_merge_and_filter(spark):
    from tidepool.streaming.offset_ranges import islands, merge_ranges, not_landed

    offsets = spark.createDataFrame([("t", 0, o) for o in (0, 1, 2, 5, 6, 9)] + [("u", 0, 3)],
                                    "topic string, partition int, offset long")
    got = sorted(tuple(r) for r in islands(offsets).collect())
    assert got == [("t", 0, 0, 2), ("t", 0, 5, 6), ("t", 0, 9, 9), ("u", 0, 3, 3)]
    ranges = spark.createDataFrame([("t", 0, 0, 2), ("t", 0, 3, 4), ("t", 0, 6, 8), ("t", 0, 7, 7), ("t", 1, 0, 0)],
                                   "topic string, partition int, lo long, hi long")
    assert sorted(tuple(r) for r in merge_ranges(ranges).collect()) == [("t", 0, 0, 4), ("t", 0, 6, 8), ("t", 1, 0, 0)]
    recs = spark.createDataFrame([("t", 0, o) for o in (4, 5, 9)] + [("t", 1, 0), ("t", 1, 1)],
                                 "topic string, partition int, offset long")
    kept = sorted(tuple(r) for r in not_landed(recs, merge_ranges(ranges)).collect())
    assert kept == [("t", 0, 5), ("t", 0, 9), ("t", 1, 1)]


def test_landing_keeps_out_of_order_records(spark):
    root = tempfile.mkdtemp(prefix="stream-ranges-")
    landing = os.path.join(root, "log")
    rows = _log_rows()
    # Later offsets land first; the gap is filled by a later file together with redeliveries.
    _write(spark, [rows[0], rows[4], rows[6]], landing, "f1")
    jobs.land_log_exactly_once(spark, landing + "/*", os.path.join(root, "job"))
    _write(spark, rows[1:4] + [rows[0], rows[6], rows[5]], landing, "f2")
    landed = jobs.land_log_exactly_once(spark, landing + "/*", os.path.join(root, "job"))
    got = rows_of_spark(landed.select("topic", "partition", "offset"))
    assert_same_rows(got, [("text-lines", i % 2, i) for i in range(len(rows))])


def test_ledger_reads_attempts_that_look_numeric(spark):
    from tidepool.streaming.ledger import BatchLedger, attempt_token

    ledger = BatchLedger(tempfile.mkdtemp(prefix="ledger-"))
    rows = spark.createDataFrame([(1,)], "x int")
    # Folder names are partition values: the token must survive type inference as text.
    for batch_id, token in enumerate(["a12345678901", "a1e5", "a12d", attempt_token()]):
        ledger.write(rows, batch_id, attempt=token)
    assert ledger.read(spark).count() == 4
    assert all(t.startswith("a") for t in (attempt_token() for _ in range(20)))


def test_islands_merge_across_offset_blocks(spark):
    from tidepool.streaming.offset_ranges import BLOCK, islands

    offsets = [BLOCK - 2, BLOCK - 1, BLOCK, BLOCK + 1, 3 * BLOCK + 5, 0]
    df = spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset long")
    got = sorted(tuple(r) for r in islands(df).collect())
    assert got == [("t", 0, 0, 0), ("t", 0, BLOCK - 2, BLOCK + 1), ("t", 0, 3 * BLOCK + 5, 3 * BLOCK + 5)]


def test_tick_jobs_take_late_events_and_drop_late_repeats(spark):
    root = tempfile.mkdtemp(prefix="stream-late-ticks-")

    def tick(event_id, hours):
        at = T0 + dt.timedelta(hours=hours)
        return (event_id, "k", event_id, at, at)

    # Made-up ticks: each file is hours before or after the one before it; 1 and 3 are repeated later.
    for i, part in enumerate([[tick(1, 0), tick(3, 30)], [tick(2, 5), tick(1, 0)], [tick(4, 31), tick(3, 30), tick(5, 1)]]):
        spark.createDataFrame(part, jobs.TICK_SCHEMA).coalesce(1).write.parquet(f"{root}/ticks/f{i}")
        totals = jobs.snapshot_totals(spark, f"{root}/ticks/*", f"{root}/totals")
        blocks = jobs.stream_count_window_sums(spark, f"{root}/ticks/*", f"{root}/blocks", size=2)
    assert [tuple(r) for r in totals.collect()] == [("k", 5, 15)]
    # Later files come after earlier ones: 1, 3 | 2, 5 | 4 waits.
    assert sorted(tuple(r) for r in blocks.collect()) == [("k", 1, 3, 4), ("k", 2, 5, 7)]


def test_jobs_go_on_from_their_state_folder(spark):
    root = tempfile.mkdtemp(prefix="stream-resume-")
    spark.conf.set(STATE_SETTING, f"{root}/state")
    try:
        for part in (_log_rows()[:4], _log_rows()[4:]):
            spark.createDataFrame(part, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/tables/log_records.parquet")
            landed = streams.exactly_once_log_ingest(spark, f"{root}/tables")
    finally:
        spark.conf.unset(STATE_SETTING)
    assert landed.count() == len(_log_rows())
    # One batch for each run: the second read the new file alone.
    assert sorted(os.listdir(f"{root}/state/log-landing/landed/records")) == ["_batch=0", "_batch=1"]


def test_batches_are_bounded_by_size(spark):
    root = tempfile.mkdtemp(prefix="stream-bytes-")
    for i in range(3):
        spark.createDataFrame([("a",)], "word string").coalesce(1).write.parquet(f"{root}/in/f{i}")
    stream = stream_table(spark, f"{root}/in/*", "word string", max_bytes_per_trigger=1)
    assert sorted(tuple(r) for r in jobs.count_each_batch(stream, "word", f"{root}/job").collect()) == [("a", 1, i) for i in range(3)]
