"""Importance resampling against a plain statement of its rule."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from tests.llm.small import ODD, SCHEMA
from tidepool.llm import importance
from tidepool.llm.crc import crc32s, joined

#: Made up: words of many lengths, shared by both collections to different degrees.
DRAW = random.Random(5)
WORDS = ["".join(DRAW.choices("abcdefgéß0", k=DRAW.randint(1, 9))) for _ in range(300)] + ["x" * 47, "y" * 48, "é" * 40, "z" * 300]


def some_text(shift: int) -> str:
    return "".join(DRAW.choice(WORDS[shift : shift + 200]) + DRAW.choice([" ", ", ", "\n", "-"]) for _ in range(DRAW.choice([0, 5, 19, 20, 60, 400]))).title()


def features(text: str | None) -> list[str]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def expected(docs: list[tuple], target: list[str]) -> dict:
    count = lambda texts: Counter(zlib.crc32(f.encode()) % 10000 for t in texts for f in features(t))
    s, t = count(x[1] for x in docs), count(target)
    total, wanted = s.total(), t.total()
    gain = [math.floor(1000 * math.log((t[b] + 1) * (total + 10000) / ((s[b] + 1) * (wanted + 10000)))) for b in range(10000)]
    rows = {}
    for doc_id, text in docs:
        found = features(text)
        weight = sum(gain[zlib.crc32(f.encode()) % 10000] for f in found) // len(found) if found else 0
        h = int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    fits = sorted((i for i, text in docs if sum(" " not in f for f in features(text)) >= 20), key=lambda i: (-rows[i][2], i))
    rank = {i: n + 1 for n, i in enumerate(fits[: 25 * len(fits) // 100])}
    return {i: (*row, rank.get(i)) for i, row in rows.items()}


def test_crc_of_spans_and_pairs():
    data = np.frombuffer(random.Random(1).randbytes(3000), np.uint8)
    start = np.arange(0, 2900, 7)
    end = start + np.arange(len(start)) % 70
    found = crc32s(data, start, end)
    assert found.tolist() == [zlib.crc32(data[a:b]) for a, b in zip(start, end)]
    short = np.flatnonzero(end - start <= 48)[1:]
    pairs = joined(found[short - 1], found[short], (end - start)[short])
    assert pairs.tolist() == [zlib.crc32(data[start[i - 1] : end[i - 1]].tobytes() + data[start[i] : end[i]].tobytes()) for i in short]


def test_resampling_matches_its_rule(spark):
    docs = [(i, some_text(0)) for i in range(200)] + [(900, None), (901, ""), (902, "word " * 3000)]
    target = [some_text(100) for _ in range(40)]
    rows = importance.resample(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(t,) for t in target], "text string"))
    assert {r.doc_id: tuple(r)[1:] for r in rows.collect()} == expected(docs, target)


def test_resampling_takes_odd_rows(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    more = docs.withColumns({c: F.lit("x") for c in ("score", "Rank", "weight", "fits", "n", "above")})
    assert importance.resample(more, docs).count() == len(ODD)
    assert importance.resample(docs.unionAll(docs), docs.limit(0)).count() == 2 * len(ODD)
    assert importance.resample(docs.limit(0), docs).count() == 0
