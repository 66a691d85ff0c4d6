"""Jobs checked against plain-Python statements of their rules, on sf0.01 and on the odd-rows copy."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from tests import brute
from tests.compare import assert_same_rows, norm, rows_of_spark
from tidepool.plans import changes, messages, text_topics, traces, users

FOLDERS = ["sf001", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def test_versioned_write(spark, folder):
    got = rows_of_spark(changes.versioned_write(spark, folder))
    assert_same_rows(got, [tuple(norm(x) for x in r) for r in brute.versioned_write(folder)])


def test_apply_change_feed(spark, folder):
    got = rows_of_spark(changes.apply_change_feed(spark, folder))
    assert_same_rows(got, [tuple(norm(x) for x in r) for r in brute.apply_feed(folder)])


def test_parse_agent_start_time(spark, folder):
    got = rows_of_spark(traces.parse_agent_start_time(spark, folder))
    want = []
    for r in brute.rows(folder, "trace_docs"):
        p = brute.parse_start_time(r["agent_start_time_zh"])
        want.append((r["_id"], norm(p), p is not None))
    assert_same_rows(got, want)


def test_decode_pushed_bodies(spark, folder):
    got = rows_of_spark(text_topics.decode_pushed_bodies(spark, folder))
    assert_same_rows(got, brute.pushed_bodies(folder))


def test_pushed_body_word_count(spark, folder):
    got = rows_of_spark(text_topics.pushed_body_word_count(spark, folder))
    assert_same_rows(got, brute.pushed_body_word_count(folder))


def test_decode_json_messages(spark, folder):
    got = rows_of_spark(messages.decode_json_messages(spark, folder))
    want = [(r["partition"], r["offset"], title, body) for r, (_, title, body) in brute.good_messages(folder)]
    assert_same_rows(got, want)


def test_append_json_documents(spark, folder):
    df = messages.append_json_documents(spark, folder)
    names = set(df.columns) - {"partition", "offset"}
    got = rows_of_spark(df.select("partition", "offset", *sorted(names)))
    want = []
    for r, (obj, title, body) in brute.good_messages(folder):
        values = {"title": title, "body": body}
        for n in names - {"title", "body"}:
            v = obj.get(n)
            values[n] = v if isinstance(v, int) and not isinstance(v, bool) else None
        want.append((r["partition"], r["offset"], *[values[n] for n in sorted(names)]))
    assert {"title", "body", "prio"} <= names
    assert_same_rows(got, want)


def test_log_messages_upsert_to_collection(spark, folder):
    good = [(r, t, b) for r, (_, t, b) in brute.good_messages(folder) if r["key"] is not None]
    good.sort(key=lambda x: (x[0]["timestamp"], x[0]["partition"], x[0]["offset"]))
    coll = {}
    for r, title, body in good:
        doc = coll.setdefault(brute.utf8_text(r["key"]), {"title": None, "body": None})
        if title is not None:
            doc["title"] = title
        if body is not None:
            doc["body"] = body
        doc["p"], doc["o"] = r["partition"], r["offset"]
    want = [(k, d["title"], d["body"], d["p"], d["o"]) for k, d in coll.items()]
    assert_same_rows(rows_of_spark(messages.log_messages_upsert_to_collection(spark, folder)), want)


def test_republished_messages_round_trip(spark, folder):
    out = messages.republish_clean_messages(spark, folder).collect()
    good = {(r["partition"], r["offset"]): (r["key"], t, b) for r, (_, t, b) in brute.good_messages(folder)}
    assert len(out) == len(good)
    for row in out:
        key, title, body = good[(row.src_partition, row.src_offset)]
        assert row.topic == "messages-clean"
        assert (None if row.key is None else bytes(row.key)) == (None if key is None else bytes(key))
        assert json.loads(bytes(row.value).decode("utf-8")) == {"title": title, "body": body}


def test_append_mixed_documents(spark, folder):
    out = users.append_mixed_documents(spark, folder).collect()
    n = len(brute.rows(folder, "trace_docs")) + len(brute.rows(folder, "user_docs"))
    assert len(out) == n
    assert len({r._id for r in out}) == n and all(r._id for r in out)
    assert Counter(r.origin for r in out) == {
        "trace_docs": len(brute.rows(folder, "trace_docs")), "user_docs": len(brute.rows(folder, "user_docs"))}
