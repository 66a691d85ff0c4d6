"""Texts made to be slow or to be taken for each other. All of them are made up for these tests."""

from __future__ import annotations

import random
import time

import pyarrow as pa

from tidepool.llm import near_duplicates, private_data, word_repeats


def thue_morse(n: int, letters: str) -> str:
    return "".join(letters[i.bit_count() % 2] for i in range(n))


def test_steps_find_what_the_patterns_find():
    draw = random.Random(8)
    for _ in range(3000):
        text = "".join(draw.choices(["a", "7", "19", "@", ".", "-", "_", " ", "255", "0"], k=draw.randint(1, 30)))
        for kind in private_data.STEPS:
            want = [m.span() for m in private_data.PATTERNS[kind].finditer(text) if private_data.accepts(kind, m[0])]
            assert private_data.matches(kind, text) == want


def test_long_runs_take_time_in_proportion():
    start = time.time()
    assert private_data.matches("ip", "0" * 5000 + ".1.1.1") == [(0, 5006)]
    for text in ("1" * 1_000_000 + ".", "a@" + "b" * 1_000_000, "1." * 300_000 + "x", "x" * 1_000_000 + "@"):
        for kind in private_data.KINDS:
            private_data.matches(kind, text)
    assert time.time() - start < 20


def test_regular_words_stay_apart(spark):
    one, other = thue_morse(4096, "ab"), thue_morse(4096, "ba")
    rest = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, f"{one} {rest}"), (2, f"{other} {rest}")], "doc_id long, text string")
    rows = {r.doc_id: r.n_removed for r in word_repeats.remove_repeated_words(docs).collect()}
    assert rows == {1: 0, 2: 40}
    # Texts of one word, and texts of two words in a regular order.
    texts = [one, other, " ".join(one), " ".join(other)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    keys = pa.Table.from_batches(near_duplicates.sign([pa.RecordBatch.from_pydict({"doc_id": list(range(4)), "text": texts})]))["copy_key"].to_pylist()
    assert len(set(keys)) == 4
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert classes[0] != classes[1]
