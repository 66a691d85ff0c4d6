"""Chunked sessions and running totals equal a plain per-key computation, whatever the chunk width,
on random rows where one key holds a third of them."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidepool.operators.ordered import running_totals, time_chunk
from tidepool.operators.sessions import sessions

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, tzinfo=UTC)


def _rows(seed: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(600):
        key = "hot" if i % 3 == 0 else f"k{rnd.randrange(12)}"
        ms = rnd.choice([rnd.randrange(0, 60_000), rnd.randrange(0, 600_000)])
        n = None if rnd.random() < 0.05 else rnd.randrange(-3, 10)
        rows.append((i, key, n, T0 + dt.timedelta(milliseconds=ms)))
    return rows


def _plain_sessions(rows, gap_ms):
    by_key = defaultdict(list)
    for _, key, n, t in rows:
        by_key[key].append((t, n or 0))
    out = []
    for key, items in by_key.items():
        items.sort()
        start, last, count, total = items[0][0], items[0][0], 1, items[0][1]
        for t, n in items[1:]:
            if (t - last) > dt.timedelta(milliseconds=gap_ms):
                out.append((key, start, last + dt.timedelta(milliseconds=gap_ms), count, total))
                start, count, total = t, 0, 0
            last, count, total = t, count + 1, total + n
        out.append((key, start, last + dt.timedelta(milliseconds=gap_ms), count, total))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sessions_do_not_depend_on_chunks(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "event_id long, key string, n long, t timestamp")
    want = _plain_sessions(rows, 3000)
    for chunk in ("3 seconds", "7 seconds", "1 minute", "1 hour"):
        out = sessions(df, ["key"], "t", "3 seconds", {"total": F.col("n")}, chunk=chunk).collect()
        got = sorted((r.key, r.session_start.replace(tzinfo=UTC), r.session_end.replace(tzinfo=UTC),
                      r.events, r.total) for r in out)
        assert got == want, chunk


@pytest.mark.parametrize("seed", [4, 5])
def test_running_totals_do_not_depend_on_chunks(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "event_id long, key string, n long, t timestamp")
    want = {}
    running = defaultdict(int)
    seen = defaultdict(int)
    for event_id, key, n, t in sorted(rows, key=lambda r: (r[3], r[0])):
        running[key] += n or 0
        seen[key] += 1
        want[event_id] = (seen[key], running[key])
    for width in ("1 second", "13 seconds", "10 minutes"):
        out = running_totals(df, ["key"], [F.col("t"), F.col("event_id")], F.col("n"), time_chunk("t", width))
        assert {r.event_id: (r.ordinal, r.running) for r in out.collect()} == want, width
