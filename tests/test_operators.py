"""Operators on small rows built here, including edge cases (nulls, separators, ties, boundaries)."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from tidepool.functions.messages import decode_messages, encode_message
from tidepool.functions.text import delimited_field, split_tokens, trim_control, utf8, word_tokens
from tidepool.functions.time import parse_local_timestamp
from tidepool.operators import documents as docs
from tidepool.operators.facets import date_histogram, field_stats, filter_buckets, numeric_histogram
from tidepool.operators.filters import any_field_equals, nested_matches, project_fields, younger_than
from tidepool.operators.joins import exclude_listed, flag_listed, listed_keys
from tidepool.operators.offsets import records_to_process
from tidepool.operators.ordered import count_blocks, every_nth, running_totals, sliding_count_sums, time_chunk
from tidepool.operators.ranking import global_top_n, top_n, two_level_top_n
from tidepool.operators.sessions import sessions
from tidepool.operators.sketches import heavy_hitters
from tidepool.operators.windows import sliding_aggregate, trailing_aggregate

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, tzinfo=UTC)


def ms(n):
    return T0 + dt.timedelta(milliseconds=n)


def aware(t):
    """Collected timestamps are naive in the session zone (UTC in tests)."""
    return None if t is None else (t if t.tzinfo else t.replace(tzinfo=UTC))


def test_split_tokens_follows_java_split(spark):
    df = spark.createDataFrame([("a,,b,,",), ("",), (",,",), (",a",), (None,)], "s string")
    got = [r.t for r in df.select(split_tokens("s", ",").alias("t")).collect()]
    assert got == [["a", "", "b"], [""], [], ["", "a"], None]


def test_split_on_any_of_three_separators(spark):
    df = spark.createDataFrame([("a b\tc,d",), (" \t,",), ("x\t",)], "s string")
    got = [r.t for r in df.select(split_tokens("s", ", \t").alias("t")).collect()]
    assert got == [["a", "b", "c", "d"], [], ["x"]]


def test_word_tokens_are_ascii_only(spark):
    df = spark.createDataFrame([("Café, A_b",), ("!!",), ("",)], "s string")
    assert [r.t for r in df.select(word_tokens("s").alias("t")).collect()] == [["caf", "a_b"], [], []]


def test_word_tokens_keep_letters_digits_and_underscores_only(spark):
    codes = [*range(1, 0x250), 0x2028, 0x212A, 0xFF21, 0x1F600]
    df = spark.createDataFrame([(c, f"x{chr(c)}y") for c in codes], "c int, s string")
    joined = {r.c for r in df.where(F.size(word_tokens("s")) == 1).collect()}
    # The Kelvin sign's lower case is an ordinary k.
    assert joined == {c for c in range(128) if chr(c).isalnum() or chr(c) == "_"} | {0x212A}


def test_word_tokens_take_about_as_long_as_a_split_on_white_space(spark):
    # Made-up lines of ten words.
    lines = spark.range(400_000).select(F.concat(F.lit("stroul, giondclil "), F.repeat(F.concat(F.hex("id"), F.lit(" wenbroux ")), 4)).alias("s")).persist()
    lines.count()

    def seconds(tokens):
        start = time.perf_counter()
        lines.select(tokens).write.format("noop").mode("overwrite").save()
        return time.perf_counter() - start

    words, spaces = (min(seconds(t) for _ in range(3)) for t in (word_tokens("s"), word_tokens("s", r"\s+")))
    lines.unpersist()
    assert words < 4 * spaces


def test_decode_and_trim_bodies(spark):
    # Made-up bodies: padding, an invalid UTF-8 byte and a trailing control byte.
    df = spark.createDataFrame([(b"\t a \n",), (b"\xff ok\x01",), (None,)], "b binary")
    got = [r.t for r in df.select(trim_control(utf8("b")).alias("t")).collect()]
    assert got == ["a", "� ok", None]


def test_delimited_field_is_untrimmed(spark):
    df = spark.createDataFrame([("1,black1",), ("3, black2",), ("nofield",), ("4,",)], "s string")
    assert [r.f for r in df.select(delimited_field("s", ",", 1).alias("f")).collect()] == [
        "black1", " black2", None, ""]


def test_blocklist_filter_and_flag(spark):
    lines = spark.createDataFrame([("1,black1", "black1"), ("2,ok", "ok"), ("3, black2", " black2"),
                                   ("2,ok", "ok"), ("5", None)], "line string, name string")
    # Made-up blocklist rows: a repeat, an inactive entry and a padded entry.
    blocked = spark.createDataFrame([("black1", True), ("black1", True), ("ok", False), ("black2", True)],
                                    "name string, listed boolean")
    keys = listed_keys(blocked, "name", F.col("listed"))
    kept = exclude_listed(lines.filter(F.col("name").isNotNull()), F.col("name"), keys)
    assert sorted(r.line for r in kept.collect()) == ["2,ok", "2,ok", "3, black2"]
    flags = flag_listed(lines, F.col("name"), keys).orderBy("line").collect()
    assert [(r.line, r.listed) for r in flags] == [("1,black1", True), ("2,ok", False), ("2,ok", False),
                                                  ("3, black2", False), ("5", False)]


def test_any_field_equals_within_type(spark):
    people = spark.createDataFrame([(1, "zhangsan", "addr"), (2, "1", "x")], "id long, name string, addr string")
    assert [r.id for r in people.filter(any_field_equals(people, "zhangsan")).collect()] == [1]
    assert [r.id for r in people.filter(any_field_equals(people, "1")).collect()] == [2]
    assert [r.id for r in people.filter(any_field_equals(people, 1)).collect()] == [1]


def test_ttl_is_strict_and_passes_future(spark):
    now = ms(100_000)
    df = spark.createDataFrame([(1, ms(100_000 - 9_999)), (2, ms(90_000)), (3, ms(100_001)), (4, None)],
                               "id int, ts timestamp")
    assert sorted(r.id for r in df.filter(younger_than("ts", 10_000, now)).collect()) == [1, 3]


def test_sessions_fixture(spark):
    # Keys with millisecond times; a gap of 3 s merges each key into one session, 3 ms splits them.
    rows = [("a", ms(1)), ("a", ms(10)), ("b", ms(1)), ("b", ms(3)), ("b", ms(5)), ("c", ms(6)), ("c", ms(11))]
    df = spark.createDataFrame(rows, "key string, ts timestamp").withColumn("n", F.lit(1))

    def run(gap, chunk):
        out = sessions(df, ["key"], "ts", gap, {"total": F.col("n")}, chunk=chunk).collect()
        return sorted((r.key, (aware(r.session_start) - T0) // dt.timedelta(milliseconds=1),
                       (aware(r.session_end) - T0) // dt.timedelta(milliseconds=1), r.events) for r in out)

    assert run("3 seconds", "3 seconds") == [("a", 1, 3010, 2), ("b", 1, 3005, 3), ("c", 6, 3011, 2)]
    for chunk in ("3 ms", "4 ms", "1 second"):
        assert run("3 ms", chunk) == [("a", 1, 4, 1), ("a", 10, 13, 1), ("b", 1, 8, 3), ("c", 6, 9, 1),
                                      ("c", 11, 14, 1)]


def test_sessions_merge_exactly_one_gap_apart_across_chunks(spark):
    df = spark.createDataFrame([("k", ms(0)), ("k", ms(3000)), ("k", ms(6001)), ("k", ms(9001)),
                                ("k", ms(12001)), ("k", None)], "key string, ts timestamp")
    for chunk in ("3 seconds", "5 seconds", "1 hour"):
        out = sorted((aware(r.session_start), r.events) for r in sessions(df, ["key"], "ts", "3 seconds", chunk=chunk).collect())
        assert out == [(ms(0), 2), (ms(6001), 3)], chunk


def test_count_windows(spark):
    rows = [("k", i, ms(i * 1000), 1) for i in range(1, 11)]
    df = spark.createDataFrame(rows, "key string, event_id long, t timestamp, n long")
    numbered = running_totals(df, ["key"], [F.col("t"), F.col("event_id")], F.col("n"), time_chunk("t", "2 seconds"))
    assert [r.total for r in count_blocks(numbered, ["key"], 3, "event_id", "n").orderBy("block_no").collect()] == [3, 3, 3]
    assert [r.total for r in sliding_count_sums(numbered, ["key"], 5, 2, "event_id").orderBy("seq_no").collect()] == [2, 4, 5, 5, 5]
    assert [r.total for r in sliding_count_sums(numbered, ["key"], 5, 3, "event_id").orderBy("seq_no").collect()] == [3, 5, 5]
    assert [r.running for r in every_nth(numbered, 3).orderBy("ordinal").collect()] == [3, 6, 9]


def test_running_totals_per_key_and_overall(spark):
    df = spark.createDataFrame([("A", 1, ms(0), 3), ("B", 2, ms(1), 5), ("A", 3, ms(2), 2), ("B", 4, ms(2), None)],
                               "key string, event_id long, t timestamp, n long")
    order = [F.col("t"), F.col("event_id")]
    per_key = running_totals(df, ["key"], order, F.col("n"), time_chunk("t", "1 ms"))
    assert sorted((r.event_id, r.running) for r in per_key.collect()) == [(1, 3), (2, 5), (3, 5), (4, 5)]
    overall = running_totals(df, [], order, F.col("n"), time_chunk("t", "1 ms"))
    assert sorted((r.event_id, r.running) for r in overall.collect()) == [(1, 3), (2, 8), (3, 10), (4, 10)]


def test_trailing_windows_end_on_the_slide(spark):
    df = spark.createDataFrame([(ms(s * 1000),) for s in (5, 15, 25, 35)], "t timestamp")
    out = trailing_aggregate(df, "t", "30 seconds", "20 seconds").collect()
    got = sorted(((aware(r.window_start) - T0).total_seconds(), r["count"]) for r in out)
    # Windows [-10, 20), [10, 40) and [30, 60) relative to the first instant.
    assert got == [(-10.0, 2), (10.0, 3), (30.0, 1)]


def test_sliding_windows_match_row_copies(spark):
    rows = [("k", ms(i * 737)) for i in range(60)] + [("j", ms(5))]
    df = spark.createDataFrame(rows, "key string, t timestamp")
    ours = sliding_aggregate(df, "t", "2500 ms", "500 ms", ["key"], {"rows": F.lit(1)})
    spark_windows = df.groupBy("key", F.window("t", "2500 milliseconds", "500 milliseconds").alias("w")).count()
    a = sorted((r.key, r.window_start, r["rows"]) for r in ours.collect())
    b = sorted((r.key, r.w.start.replace(tzinfo=UTC) if r.w.start.tzinfo is None else r.w.start, r["count"])
               for r in spark_windows.collect())
    assert [(k, s.timestamp(), n) for k, s, n in a] == [(k, s.timestamp(), n) for k, s, n in b]


def test_rankings_break_ties_by_key(spark):
    df = spark.createDataFrame([("w", "a", 3), ("w", "b", 2), ("w", "c", 2), ("v", "ant", 2), ("v", "ape", 3)],
                               "g string, word string, n long")
    got = top_n(df, ["g"], [F.col("n").desc(), F.col("word")], 2).orderBy("g", "rank").collect()
    assert [(r.g, r.word) for r in got] == [("v", "ape"), ("v", "ant"), ("w", "a"), ("w", "b")]
    nums = spark.createDataFrame([(int(x),) for x in "3 9 9 1 10 7 2".replace("10", "X").split()
                                  if x != "X"] + [(10,)], "v long")
    assert [r.v for r in global_top_n(nums, [F.col("v").desc()], 5).orderBy("rank").collect()] == [10, 9, 9, 7, 3]
    words = spark.createDataFrame([(f"w{i}", i % 7) for i in range(200)], "word string, count long")
    order = [F.col("count").desc(), F.col("word")]
    assert ([r.word for r in two_level_top_n(words, "word", order, 20, buckets=5).orderBy("rank").collect()]
            == [r.word for r in global_top_n(words, order, 20).orderBy("rank").collect()])


def test_field_stats_and_histograms(spark):
    users = spark.createDataFrame([(i, f"test{i}", "female", i) for i in range(10)],
                                  "cid long, name string, gender string, age int")
    s = field_stats(users, "age").first()
    assert (s["count"], s["min"], s["max"], s["avg"], s["sum"]) == (10, 0, 9, 4.5, 45)
    e = field_stats(users.filter("age > 100"), "age").first()
    assert (e["count"], e["min"], e["max"], e["avg"], e["sum"]) == (0, None, None, None, 0)
    vals = spark.createDataFrame([(-1.0,), (0.0,), (9.9,), (10.0,), (35.0,), (None,)], "v double")
    h = [(r.bucket, r.doc_count) for r in numeric_histogram(vals, "v", 10).collect()]
    assert h == [(30, 1), (20, 0), (10, 1), (0, 2), (-10, 1)]
    h5 = [(r.bucket, r.doc_count) for r in numeric_histogram(vals, "v", 10, 5).collect()]
    assert h5 == [(35, 1), (25, 0), (15, 0), (5, 2), (-5, 2)]
    assert [(r.bucket, r.doc_count) for r in numeric_histogram(vals, "v", -3).collect()] == h
    buckets = filter_buckets(users, {"gender": "female", "name": "test3", "age": 99}).collect()
    assert sorted((r.bucket, r.doc_count) for r in buckets) == [("age", 0), ("gender", 10), ("name", 1)]


def test_date_histogram_cuts_months_at_utc8(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 31, 15, 59, 59, tzinfo=UTC),),
                                (dt.datetime(2020, 1, 31, 16, 0, 0, tzinfo=UTC),),
                                (dt.datetime(2020, 4, 10, tzinfo=UTC),), (None,)], "t timestamp")
    got = [(r.label, r.doc_count) for r in date_histogram(df, "t", "month", "+08:00").collect()]
    assert got == [("2020-01-01", 1), ("2020-02-01", 1), ("2020-03-01", 0), ("2020-04-01", 1)]
    weeks = date_histogram(df, "t", "week", "+08:00").collect()
    assert weeks[0].label == "2020-01-27" and weeks[0].doc_count == 2
    assert aware(weeks[0].bucket_start) == dt.datetime(2020, 1, 26, 16, tzinfo=UTC)


def test_parse_local_timestamp_forms(spark):
    df = spark.createDataFrame([("2026-03-04 08:00:00.123",), ("2026-03-04T08:00:00.123",), ("2026-03-04 08:00:00",),
                                ("1772582400000",), ("2026-13-45 25:00:00",), ("",), (None,), ("2026-03-04 08:00",)],
                               "s string")
    patterns = ["yyyy-MM-dd HH:mm:ss.SSS", "yyyy-MM-dd'T'HH:mm:ss.SSS", "yyyy-MM-dd HH:mm:ss"]
    got = [aware(r.p) for r in df.select(parse_local_timestamp(F.col("s"), patterns, "+08:00").alias("p")).collect()]
    base = dt.datetime(2026, 3, 4, tzinfo=UTC)
    assert got[:4] == [base + dt.timedelta(milliseconds=123)] * 2 + [base, dt.datetime(2026, 3, 4, tzinfo=UTC)]
    assert got[3] == dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=1772582400000)
    assert got[4:] == [None, None, None, None]


def test_messages_decode_strictly_and_encode_nulls(spark):
    # Made-up payloads: a raw tab inside a string, a truncated object, a non-string member.
    payloads = [b'{"title":"t","body":null}', b'{"title":"a","body":"\t"}', b'{"title":"x"', b'[1]',
                b'{"title":5,"body":"b"}', b"\xff{}"]
    df = spark.createDataFrame([(p,) for p in payloads], "value binary")
    out = decode_messages(df).collect()
    assert [r.ok for r in out] == [True, False, False, False, True, False]
    assert (out[4].title, out[4].body) == (None, "b")
    enc = spark.createDataFrame([("t", None)], "title string, body string").select(encode_message(["title", "body"]).alias("j"))
    assert enc.first().j == '{"title":"t","body":null}'


def test_document_mutations(spark):
    target = spark.createDataFrame([("1", 1, 1), ("2", 2, 2)], "_id string, a long, b long")
    patches = spark.createDataFrame([("1", 1, 2, None), ("1", 2, None, 3), ("9", 3, 7, None)],
                                    "doc_id string, seq long, a long, b long")
    up = {r._id: (r.a, r.b) for r in docs.upsert(target, patches, "doc_id", ["a", "b"]).collect()}
    assert up == {"1": (2, 3), "2": (2, 2), "9": (7, None)}
    upd, rejects = docs.update_existing(target, patches, "doc_id", ["a", "b"])
    assert {r._id: (r.a, r.b) for r in upd.collect()} == {"1": (2, 3), "2": (2, 2)}
    assert [r.doc_id for r in rejects.collect()] == ["9"]
    put = {r._id: (r.a, r.b) for r in docs.put(target, patches.filter("seq = 1").drop("b").withColumn("b", F.lit(None).cast("long")),
                                                  "doc_id", ["a", "b"]).collect()}
    assert put == {"1": (2, None), "2": (2, 2)}
    ids = spark.createDataFrame([("2",), ("3",), ("2",)], "doc_id string")
    assert [r._id for r in docs.delete(target, ids, "doc_id").collect()] == ["1"]
    assert [r._id for r in docs.fetch(target, ids, "doc_id").collect()] == ["2"]


def test_versioned_write_rejects_stale_versions(spark):
    target = spark.createDataFrame([("a", 2, "x")], "_id string, _version long, f string")
    writes = spark.createDataFrame([("a", 1, 2, "y"), ("a", 2, 3, "z"), ("a", 3, None, "w"), ("b", 4, None, "n")],
                                   "doc_id string, seq long, version long, f string")
    for chunk_size in (1, 2, 1 << 20):
        out, conflicts = docs.versioned_write(target, writes, "doc_id", ["f"], chunk_size=chunk_size)
        assert sorted((r._id, r._version, r.f) for r in out.collect()) == [("a", 4, "w"), ("b", 1, "n")]
        assert [(r.seq, r.stored_version, r.offered_version) for r in conflicts.collect()] == [(1, 2, 2)]


def test_versioned_write_chunks_agree_on_long_histories(spark):
    target = spark.createDataFrame([("a", None, "x")], "_id string, _version long, f string")
    # Made-up write history: versions offered out of order, some missing, some stale.
    versions = [None, 5, 3, None, 9, 9, None, 2, 12, None, None, 14]
    writes = spark.createDataFrame([("a", i, v, f"v{i}") for i, v in enumerate(versions)],
                                   "doc_id string, seq long, version long, f string")
    results = set()
    for chunk_size in (1, 3, 5, 1 << 20):
        out, conflicts = docs.versioned_write(target, writes, "doc_id", ["f"], chunk_size=chunk_size)
        results.add((tuple(sorted(tuple(r) for r in out.collect())),
                     tuple(sorted(tuple(r) for r in conflicts.collect()))))
    assert len(results) == 1
    (final, rejected), = results
    assert final == (("a", 14, "v10"),)
    assert [r[1] for r in rejected] == [2, 5, 7, 11]


def test_resume_positions(spark):
    log = spark.createDataFrame([("t", p, o) for p in (2, 5, 8, 9) for o in (0, 1797, 1798, 1850, 1851)],
                                "topic string, partition int, offset long")
    store = spark.createDataFrame([("g", "t", 2, 1850, T0), ("g", "t", 5, 1850, T0), ("g", "t", 8, 1797, T0),
                                   ("g", "t", 8, 5, T0 - dt.timedelta(days=1))],
                                  "group_id string, topic string, partition int, last_offset long, committed_at timestamp")
    got = sorted((r.partition, r.offset) for r in records_to_process(log, store, "g").collect())
    assert got == [(2, 1851), (5, 1851), (8, 1798), (8, 1850), (8, 1851)] + [(9, o) for o in (0, 1797, 1798, 1850, 1851)]


def test_nested_predicate_needs_one_element(spark):
    df = spark.createDataFrame(
        [("a", [("db.query", 1, 150), ("http", 0, 10)]), ("b", [("db.query", 0, 150), ("db.query", 1, 5)]),
         ("c", None), ("d", []), ("e", [None, ("db.query", None, 500)])],
        "_id string, steps array<struct<op:string,status:int,elapsed_ms:bigint>>")
    pred = nested_matches("steps", lambda e: (e["op"] == "db.query") & (e["elapsed_ms"] >= 100) & (e["status"] != 0))
    assert {r._id: r.m for r in df.select("_id", pred.alias("m")).collect()} == {"a": 1, "b": 0, "c": 0, "d": 0, "e": 0}


def test_project_fields_exclusion_wins(spark):
    df = spark.createDataFrame([("1", "t", "z", "n", "o", "x")],
                               "_id string, agent_start_time string, agent_start_time_zh string, name string, order_id string, other string")
    assert project_fields(df, ["agent_*", "name", "order_id"], ["*_zh"]).columns == [
        "_id", "agent_start_time", "name", "order_id"]


def test_heavy_hitters_bounds(spark):
    words = [f"w{i}" for i in range(3000)] + ["hot"] * 500 + ["warm"] * 40 + ["cold"] * 2
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(7)
    got = {r.word: r.est_count for r in heavy_hitters(df, "word", support=0.01, error=0.005).collect()}
    n = len(words)
    assert "hot" in got and "warm" in got and "cold" not in got
    assert 500 - 0.005 * n <= got["hot"] <= 500 and 40 - 0.005 * n <= got["warm"] <= 40


def test_feed_rejects_updates_without_a_document(spark):
    target = spark.createDataFrame([("1", "a")], "_id string, f string")
    feed = spark.createDataFrame(
        [("1", 1, "delete", None), ("1", 2, "update", "x"), ("1", 3, "upsert", "y"), ("1", 4, "update", "z"),
         ("2", 5, "update", "q"), ("3", 6, "index", "i"), ("3", 7, "update", "j")],
        "doc_id string, seq long, op string, f string")
    assert sorted(r.seq for r in docs.feed_rejects(target, feed, "doc_id").collect()) == [2, 5]
    out = {r._id: r.f for r in docs.apply_feed(target, feed, "doc_id", ["f"]).collect()}
    assert out == {"1": "z", "3": "j"}


def test_time_forms_must_match_whole_shape(spark):
    patterns = ["yyyy-MM-dd HH:mm:ss.SSS", "yyyy-MM-dd HH:mm:ss"]
    df = spark.createDataFrame([("2026-03-04 08:00:00.5",), ("2026-03-04 08:00:00.1234",), ("2026-3-04 08:00:00",),
                                ("+2026-03-04 08:00:00",)], "s string")
    got = [r.p for r in df.select(parse_local_timestamp(F.col("s"), patterns, "+08:00").alias("p")).collect()]
    assert got == [None, None, None, None]


def test_payload_must_be_one_object(spark):
    # Made-up payloads: trailing text after an object, and a padded object.
    df = spark.createDataFrame([(b'{"title":"a"} xx',), (b' \n{"title":"b"}\t',)], "value binary")
    assert [(r.ok, r.title) for r in decode_messages(df).collect()] == [(False, None), (True, "b")]
