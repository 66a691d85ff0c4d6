"""Stream forms equal their batch forms when input arrives in order over several batches."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from tidepool.operators import callbacks
from tidepool.operators.ordered import count_blocks, running_totals, time_chunk
from tidepool.operators.ranking import top_n
from tidepool.operators.windows import sliding_aggregate
from tidepool.functions.text import word_tokens
from tidepool.sources.logs import LOG_SCHEMA
from tidepool.streaming import jobs, window_rankings

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, tzinfo=UTC)


def test_stream_count_windows_match_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-blocks-")
    rows = [(i, "k" if i % 3 else "j", i % 4 if i % 5 else None, T0 + dt.timedelta(seconds=i),
             T0 + dt.timedelta(seconds=i)) for i in range(1, 41)]
    for b in range(4):
        spark.createDataFrame(rows[b * 10:(b + 1) * 10], jobs.TICK_SCHEMA).coalesce(1) \
            .write.parquet(f"{root}/ticks/f{b}")
        streamed = jobs.stream_count_window_sums(spark, f"{root}/ticks/*", f"{root}/job", max_files_per_trigger=1)
    batch = spark.createDataFrame(rows, jobs.TICK_SCHEMA)
    numbered = running_totals(batch, ["key"], [F.col("arrival_time"), F.col("event_id")], F.col("n"),
                              time_chunk("arrival_time", "5 seconds"))
    expected = count_blocks(numbered, ["key"], 3, "event_id", "n")
    assert_same_rows(rows_of_spark(streamed.select("key", "block_no", "last_event_id", "total")),
                     rows_of_spark(expected))


def test_callbacks_match_builtins(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("a", 5), ("c", None)], "k string, v long").repartition(3)
    doubled = callbacks.map_rows(df, "d", lambda s: s * 2, ["v"], "long")
    assert sorted((r.k, r.d) for r in doubled.collect()) == sorted(
        (r.k, r.d) for r in df.withColumn("d", F.col("v") * 2).collect())
    exploded = callbacks.flat_map_rows(df, lambda b: b.loc[b.index.repeat(2)], "k string, v long")
    assert exploded.count() == 8
    reduced = callbacks.reduce_by_key(df.filter("v is not null"), ["k"], "v", lambda s: s.max(), "k string, v long")
    assert sorted(tuple(r) for r in reduced.collect()) == [("a", 5), ("b", 2)]
    per_group = callbacks.process_windows(
        df, ["k"], lambda g: pd.DataFrame({"k": g["k"].iloc[:1], "n": [len(g)]}), "k string, n long")
    assert sorted(tuple(r) for r in per_group.collect()) == [("a", 2), ("b", 1), ("c", 1)]
    seen = []
    fn = callbacks.for_each_batch(lambda b: b.filter("v > 1"), lambda b, i: seen.append((i, b.count())))
    fn(df, 7)
    assert seen == [(7, 2)]


def test_counts_stay_within_each_micro_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-batches-")
    # Batches [a, a, b] and [a]: counts do not carry over.
    for i, words in enumerate([["a", "a", "b"], ["a"]]):
        spark.createDataFrame([(w,) for w in words], "word string").coalesce(1).write.parquet(f"{root}/in/f{i}")
    stream = spark.readStream.schema("word string").option("maxFilesPerTrigger", 1).parquet(f"{root}/in/*")
    out = jobs.count_each_batch(stream, "word", f"{root}/job")
    got = sorted((r.batch_id, r.word, r["count"]) for r in out.collect())
    assert got == [(0, "a", 2), (0, "b", 1), (1, "a", 1)]


def test_created_collection_reads_back_its_schema(spark):
    from tidepool.operators.documents import create_collection

    root = tempfile.mkdtemp(prefix="collection-")
    schema = "demo_id bigint, content_body string, agent_start_time timestamp, contrast_status int"
    made = create_collection(spark, root, schema)
    assert made.count() == 0
    assert made.schema.simpleString() == f"struct<{schema.replace(' ', ':').replace(',:', ',')}>"


def test_ranked_windows_equal_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-ranked-")
    # Made-up text records with ties, repeats and a redelivered record, over two files.
    words = ["ant ape", "bee ant", "ape ape bee", "cat", "ant", "ape cat cat", "bee"]
    rows = [("text-lines", i % 2, i, T0 + dt.timedelta(seconds=9 * i), None, w.encode()) for i, w in enumerate(words)]
    rows.append(rows[2])
    spark.createDataFrame(rows[:4], LOG_SCHEMA).coalesce(1).write.parquet(f"{root}/log/f0")
    spark.createDataFrame(rows[4:], LOG_SCHEMA).coalesce(1).write.parquet(f"{root}/log/f1")
    batch = spark.createDataFrame(rows, LOG_SCHEMA).dropDuplicates(["partition", "offset"])
    tokens = batch.select("timestamp", F.explode(word_tokens(F.col("value").cast("string"))).alias("word"))
    counts = sliding_aggregate(tokens, "timestamp", "60 seconds", "20 seconds", ["word"], {"count": F.lit(1)})
    for by_letter, n in ((False, 2), (True, 1)):
        streamed = window_rankings.ranked_word_windows(spark, f"{root}/log/*", f"{root}/job-{by_letter}",
                                                    size="60 seconds", slide="20 seconds", n=n, by_letter=by_letter,
                                                       max_files_per_trigger=1)
        c = counts.withColumn("letter", F.substring("word", 1, 1)) if by_letter else counts
        group = ["window_start", "letter"] if by_letter else ["window_start"]
        expected = top_n(c, group, [F.col("count").desc(), F.col("word")], n).withColumn("rank", F.col("rank").cast("int"))
        assert_same_rows(rows_of_spark(streamed), rows_of_spark(expected.select(*streamed.columns)))


def test_late_records_and_restarts_correct_window_rankings(spark):
    root = tempfile.mkdtemp(prefix="stream-late-")
    # Made-up records: a file in time, one far ahead, then a late one; a run of the job after each.
    on_time = [("text-lines", 0, i, T0 + dt.timedelta(seconds=10 * i), None, b"ant bee") for i in range(6)]
    ahead = [("text-lines", 0, 6, T0 + dt.timedelta(hours=30), None, b"cat")]
    late = [("text-lines", 1, 0, T0 + dt.timedelta(seconds=5), None, b"bee bee cat"), on_time[3]]
    for i, part in enumerate([on_time, ahead, late]):
        spark.createDataFrame(part, LOG_SCHEMA).coalesce(1).write.parquet(f"{root}/log/f{i}")
        streamed = window_rankings.ranked_word_windows(spark, f"{root}/log/*", f"{root}/job", size="60 seconds",
                                                       slide="20 seconds", n=2)
    every = spark.createDataFrame(on_time + ahead + late[:1], LOG_SCHEMA)
    tokens = every.select("timestamp", F.explode(word_tokens(F.col("value").cast("string"))).alias("word"))
    counts = sliding_aggregate(tokens, "timestamp", "60 seconds", "20 seconds", ["word"], {"count": F.lit(1)})
    expected = top_n(counts, ["window_start"], [F.col("count").desc(), F.col("word")], 2)
    expected = expected.select("window_start", "window_end", F.col("rank").cast("int"), "word", "count")
    assert_same_rows(rows_of_spark(streamed), rows_of_spark(expected))


def test_windows_are_ranked_once_they_have_ended(spark):
    root = tempfile.mkdtemp(prefix="stream-ended-")
    start = int(T0.timestamp()) * 1_000_000
    text = lambda offset, seconds, word: ("text-lines", 0, offset, T0 + dt.timedelta(seconds=seconds), None, word)
    seen = []
    # Made-up records; the clock is given in seconds after the first one. The last run has no new records.
    for clock, rows in ((25, [text(0, 0, b"ant"), text(1, 21, b"bee")]), (45, [text(2, 30, b"bee cat")]), (70, None)):
        if rows:
            spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(f"{root}/log/f{clock}")
        found = window_rankings.ranked_word_windows(spark, f"{root}/log/*", f"{root}/job", size="40 seconds", slide="20 seconds", n=1,
                                                    now_us=lambda: start + clock * 1_000_000)
        after = (F.unix_micros("window_start") - start) / 1_000_000
        seen.append(sorted(tuple(r) for r in found.select(after.cast("int"), "word", "count").collect()))
    assert seen == [[(-20, "ant", 1)], [(-20, "ant", 1), (0, "bee", 2)], [(-20, "ant", 1), (0, "bee", 2), (20, "bee", 2)]]


def ranked_by_rule(panes, windows, size, n, letter):
    found = []
    for ws in windows:
        totals = {}
        for pane, word, count in panes:
            if ws <= pane < ws + size:
                totals[word] = totals.get(word, 0) + count
        for first in sorted({w[0] for w in totals}) if letter else [""]:
            best = sorted((-c, w) for w, c in totals.items() if w.startswith(first))[:n]
            found += [(ws, w, -c, i) for i, (c, w) in enumerate(best, 1)]
    return sorted(found)


@pytest.mark.parametrize("letter", [["letter"], []])
@pytest.mark.parametrize("most", [10, 2_000_000])
def test_windows_of_a_span_are_ranked_together(spark, monkeypatch, letter, most):
    """Each pane count goes to one or two spans, not to each of its 30 windows; large spans are split by word."""
    monkeypatch.setattr(window_rankings, "MOST_COUNTS", most)
    draw = random.Random(4)
    # Made-up counts with ties and gaps, before and after 1970.
    panes = [(20 * draw.randint(-90, 200), draw.choice("ab") + draw.choice("xyz_0"), draw.randint(1, 3)) for _ in range(300)]
    windows = sorted({p - 20 * draw.randint(0, 29) for p, _, _ in panes})
    ranked = window_rankings.rank_windows(spark.createDataFrame(panes, "pane long, word string, n long"),
                                          spark.createDataFrame([(w,) for w in windows], "ws long"), 600, 2, letter)
    assert sorted((r.ws, r.word, r["count"], r["rank"]) for r in ranked.collect()) == ranked_by_rule(panes, windows, 600, 2, letter)


def test_a_batch_reads_the_days_of_its_windows(spark):
    root, day = tempfile.mkdtemp(prefix="panes-"), window_rankings.DAY
    spark.createDataFrame([(d * day + 5, "w", 1, d) for d in range(9)], "pane long, word string, n long, day long").write.partitionBy("day").parquet(f"{root}/panes")
    windows = spark.createDataFrame([(2 * day,), (4 * day - 3,)], "ws long")
    panes = window_rankings.panes_around(spark.read.parquet(f"{root}/panes"), windows, 10)
    assert sorted(r.day for r in panes.collect()) == [2, 3, 4]
    plan = panes._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "day" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_a_stop_while_the_commit_is_written_does_not_block_restarts(spark):
    root = tempfile.mkdtemp(prefix="stream-torn-")
    # What a stopped writer leaves behind, made up here: a marker folder without rows.
    os.makedirs(f"{root}/job/state/_commits/batch=0/_temporary/0")
    rows = [("text-lines", 0, i, T0, None, b"a,b") for i in range(3)]
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(f"{root}/log")
    totals = jobs.stateful_word_totals(spark, f"{root}/log", f"{root}/job")
    assert sorted(tuple(r) for r in totals.collect()) == [("a", 3), ("b", 3)]
