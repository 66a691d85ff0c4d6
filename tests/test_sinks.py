"""Sinks: log appends, previews, discarding evaluation and snapshot publishing."""

from __future__ import annotations

import tempfile

from tidepool.streaming.sinks import (append_log, current_snapshot, evaluate_and_discard, preview,
                                      publish_snapshot)


def test_append_log_writes_keyed_and_unkeyed_records(spark):
    path = tempfile.mkdtemp(prefix="log-sink-") + "/log"
    rows = spark.createDataFrame([("k1", '{"a":1}'), (None, "plain")], "k string, v string")
    append_log(rows, path, "clean", "k", "v")
    append_log(rows.limit(1), path, "clean", None, "v")
    got = sorted((r.topic, b"" if r.key is None else bytes(r.key), bytes(r.value))
                 for r in spark.read.parquet(path).collect())
    assert got == [("clean", b"", b"plain"), ("clean", b"", b'{"a":1}'), ("clean", b"k1", b'{"a":1}')]


def test_preview_and_discard(spark, capsys):
    df = spark.range(3)
    preview(df, 2, "numbers")
    out = capsys.readouterr().out
    assert "== numbers ==" in out and "only showing top 2 rows" in out
    evaluate_and_discard(df)


def test_snapshots_publish_the_newest(spark):
    root = tempfile.mkdtemp(prefix="snapshots-")
    publish_snapshot(spark.createDataFrame([(1,)], "x int"), root)
    publish_snapshot(spark.createDataFrame([(2,), (3,)], "x int"), root, batch_id=1)
    assert sorted(r.x for r in current_snapshot(spark, root).collect()) == [2, 3]
