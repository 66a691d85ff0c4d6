"""Spelling variants against all pairs of words, and slips against a plain statement of their rule."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from tests.llm.small import ODD, SCHEMA
from tidepool.llm import spelling


def differ_by_one(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def expected(counts: dict[str, int]) -> dict:
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    rows = {}
    for w, n in words.items():
        near = sorted((x for x in words if differ_by_one(w, x)), key=lambda x: (-words[x], x))
        form = near[0] if near and words[near[0]] >= 5 * n else None
        rows[w] = (form, n, len(near), words.get(form))
    def root(w):
        return root(rows[w][0]) if rows[w][0] else w
    return {w: (r[0], root(w), *r[1:]) for w, r in rows.items()}


@pytest.mark.parametrize("letters", ["ab", "aeé÷ÿ", "abcdefghijklmnop"])
def test_forms_match_all_pairs(spark, letters):
    # Made up: words with one or two slips, of few letters so that many halves are shared, and very long ones.
    draw = random.Random(len(letters))
    words = ["".join(draw.choices(letters, k=draw.randint(5, 9))) for _ in range(150)] + [letters[0] * 700, letters[0] * 699, letters[0] * 701 + letters[1]]
    for w in words[:]:
        for _ in range(3):
            i = draw.randrange(len(w))
            w = w[:i] + draw.choice(["", letters[0], w[i] + letters[1]]) + w[i + 1 :]
            words.append(w)
    counts = {w: draw.choice([4, 5, 5, 25, 26, 125, 700, 10**10]) for w in words}
    rows = spelling.group_spellings(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.word: tuple(r)[1:] for r in rows} == expected(counts)
    assert len(rows) == len({r.word for r in rows})


def test_slips(spark):
    draw = random.Random(3)
    docs = [(i, " ".join(draw.choice(["Étude", "étude", "naïve-été", "Straße's", "a", "B2B", "Ω", "hello_World"]) for _ in range(20))) for i in range(300)] + [(900, None), (901, "")]
    want = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            want[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 199 == 0 else run] += 1
    rows = spelling.with_slips(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.word: r.n for r in rows} == want


def test_odd_rows(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    assert {r.word for r in spelling.group_spellings(spelling.with_slips(docs)).collect()} >= {"evening"}
    assert spelling.group_spellings(spelling.with_slips(docs.limit(0))).count() == 0
