"""The history of a collection against a replay of its changes, one after the other."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root
from tidepool.operators import documents as docs
from tidepool.plans import changes

NAMES = ["_id", "version", "from_seq", "valid_from", "valid_to", "demo_id", *changes.PATCH_FIELDS]


def replayed(stored, feed, fields, kept):
    """{(id, version): row}, and the numbers of rejected updates."""
    history = {r["_id"]: [{"from_seq": None, "valid_from": None, "valid_to": None, **{f: r.get(f) for f in [*kept, *fields]}}] for r in stored}
    live, rejected = set(history), set()
    for change in sorted(feed, key=lambda r: r["seq"]):
        key, op = change["doc_id"], change["op"]
        states = history.setdefault(key, [])
        if op == "update" and key not in live:
            rejected.add(change["seq"])
            continue
        if key in live:
            states[-1]["valid_to"] = change["patched_at"]
        if op == "delete":
            live.discard(key)
            continue
        before = states[-1] if key in live and op != "index" else {}
        values = {f: before.get(f) if change[f] is None else change[f] for f in fields}
        states.append({"from_seq": change["seq"], "valid_from": change["patched_at"], "valid_to": None, **{f: before.get(f) for f in kept}, **values})
        live.add(key)
    return {(key, n): row for key, states in history.items() for n, row in enumerate(states, 1)}, rejected


def plain(rows):
    return [r.asDict() for r in rows.collect()]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_history_equals_a_replay(spark, name):
    folder = os.path.join(data_root(), name)
    target = spark.read.parquet(f"{folder}/trace_docs.parquet").select("_id", "demo_id", *changes.FIELDS)
    expected, _ = replayed(plain(target), plain(changes.feed(spark, folder)), changes.PATCH_FIELDS, ["demo_id"])
    found = changes.trace_document_history(spark, folder)
    assert found.columns == NAMES
    rows = plain(found)
    assert len(rows) == len(expected)
    assert {(r.pop("_id"), r.pop("version")): r for r in rows} == expected
    now = found.where("valid_to is null").select("_id", "demo_id", *changes.PATCH_FIELDS)
    assert sorted(map(repr, now.collect())) == sorted(map(repr, changes.apply_change_feed(spark, folder).collect()))


def test_states_across_chunks(spark):
    target = spark.createDataFrame([("a", 7, "old"), ("b", 8, None)], "_id string, extra int, name string")
    ops = [("a", "update", None), ("a", "delete", "ignored"), ("a", "update", "lost"), ("a", "delete", None), ("a", "upsert", None),
           ("a", "update", "new"), ("c", "update", "lost"), ("c", "index", "one"), ("a", "index", None), ("a", "update", None), ("b", "delete", None)]
    feed = spark.createDataFrame([(i, key, op, i * 10, name) for i, (key, op, name) in enumerate(ops)], "seq long, doc_id string, op string, patched_at long, name string")
    expected, rejected = replayed(plain(target), plain(feed), ["name"], ["extra"])
    for chunk_size in [1, 3, 100]:
        events = docs.feed_events(target, feed, "doc_id", ["name"], "patched_at", chunk_size=chunk_size)
        assert {(r.pop("_id"), r.pop("version")): r for r in plain(docs.states(events, "patched_at"))} == expected
        assert {r.seq for r in events.where("op = 'update' and not _exists").collect()} == rejected
