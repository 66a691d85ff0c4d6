"""Plain-Python statements of job results, row by row, for jobs whose rules SQL states poorly."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

UTC = dt.timezone.utc
FIELDS = ["application_name", "name", "contrast_status", "content_body", "order_id"]


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def distinct_by(items, key):
    seen, out = set(), []
    for r in items:
        k = key(r)
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def feed(folder: str, ops=None):
    out = [r for r in rows(folder, "doc_patches")
           if r["target_index"] == "trace_docs" and r["doc_id"] is not None and r["op"] is not None
           and (ops is None or r["op"] in ops)]
    return sorted(distinct_by(out, lambda r: r["seq"]), key=lambda r: r["seq"])


def versioned_write(folder: str):
    docs = {r["_id"]: {"_version": r["_version"], **{f: r[f] for f in FIELDS}} for r in rows(folder, "trace_docs")}
    for w in feed(folder, {"index"}):
        cur = docs.get(w["doc_id"])
        stored = 0 if cur is None else (1 if cur["_version"] is None else cur["_version"])
        if w["version"] is None:
            new_v = stored + 1
        elif w["version"] > stored:
            new_v = w["version"]
        else:
            continue
        docs[w["doc_id"]] = {"_version": new_v, **{f: w[f] for f in FIELDS}}
    return [(k, v["_version"], *[v[f] for f in FIELDS]) for k, v in docs.items()]


def apply_feed(folder: str):
    patch_fields = FIELDS + ["remark"]
    docs = {r["_id"]: {"demo_id": r["demo_id"], **{f: r[f] for f in FIELDS}, "remark": None}
            for r in rows(folder, "trace_docs")}
    for c in feed(folder):
        op, i = c["op"], c["doc_id"]
        if op == "index":
            docs[i] = {"demo_id": None, **{f: c[f] for f in patch_fields}}
        elif op == "delete":
            docs.pop(i, None)
        elif op in ("update", "upsert"):
            if i not in docs:
                if op == "update":
                    continue
                docs[i] = {"demo_id": None, **{f: None for f in patch_fields}}
            for f in patch_fields:
                if c[f] is not None:
                    docs[i][f] = c[f]
    return [(k, v["demo_id"], *[v[f] for f in patch_fields]) for k, v in docs.items()]


def utf8_text(b):
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


def strip_control(s: str) -> str:
    return re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", s)


def java_split(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def topic_records(folder: str, topic: str):
    recs = [r for r in rows(folder, "log_records") if r["topic"] == topic]
    return distinct_by(recs, lambda r: (r["partition"], r["offset"]))


def pushed_bodies(folder: str):
    return [(r["partition"], r["offset"], None if r["value"] is None else strip_control(utf8_text(r["value"])))
            for r in topic_records(folder, "event-bodies")]


def pushed_body_word_count(folder: str):
    counts = {}
    for _, _, body in pushed_bodies(folder):
        if body is None:
            continue
        for w in java_split(body, " "):
            counts[w] = counts.get(w, 0) + 1
    return list(counts.items())


def _reject_constant(name):
    raise ValueError(f"{name} is not strict JSON")


def decode_message(value):
    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
        obj = json.loads(text, parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None

    def text_member(name):
        v = obj.get(name)
        return v if isinstance(v, str) else None

    return obj, text_member("title"), text_member("body")


def good_messages(folder: str):
    out = []
    for r in topic_records(folder, "json-messages"):
        d = decode_message(r["value"])
        if d is not None:
            out.append((r, d))
    return out


def parse_start_time(text):
    if text is None:
        return None
    zone = dt.timezone(dt.timedelta(hours=8))
    d2, d3, d4 = "([0-9]{2})", "([0-9]{3})", "([0-9]{4})"
    for pattern in (f"{d4}-{d2}-{d2} {d2}:{d2}:{d2}\\.{d3}", f"{d4}-{d2}-{d2}T{d2}:{d2}:{d2}\\.{d3}",
                    f"{d4}-{d2}-{d2} {d2}:{d2}:{d2}"):
        m = re.fullmatch(pattern, text)
        if m:
            parts = [int(x) for x in m.groups()]
            ms = parts[6] if len(parts) == 7 else 0
            try:
                return dt.datetime(*parts[:6], ms * 1000, tzinfo=zone)
            except ValueError:
                return None
    if re.fullmatch(r"[0-9]+", text):
        return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=int(text))
    return None
