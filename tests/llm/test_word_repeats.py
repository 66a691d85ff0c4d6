"""Word windows that begin earlier are removed: small cases and a brute-force statement of the rule."""

from __future__ import annotations

import os
import random
import re

from pyspark.sql import functions as F

from tidepool.llm.word_repeats import remove_repeated_words

SCHEMA = "doc_id long, text string"


def brute(rows):
    """(doc_id, words, removed, kept text) by comparing whole 20-word windows in one dictionary."""
    seen, out = set(), []
    for doc_id, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def run(spark, rows):
    return sorted(tuple(r) for r in remove_repeated_words(spark.createDataFrame(rows, SCHEMA)).collect())


def test_random_texts_with_shared_passages(spark):
    """Made-up words from a small vocabulary, so that passages recur at all offsets."""
    draw = random.Random(3)
    vocabulary = ["a", "b", "ß", "né", "x1", "--"]
    passages = [[draw.choice(vocabulary) for _ in range(draw.randint(15, 60))] for _ in range(8)]
    rows = []
    for i in range(150):
        words = []
        for _ in range(draw.randint(0, 5)):
            words += draw.choice(passages)[draw.randint(0, 5) :] if draw.random() < 0.6 else [draw.choice(vocabulary) for _ in range(draw.randint(1, 30))]
        rows.append((i, draw.choice([" ", "\n", " \t"]).join(words)))
    assert run(spark, rows) == brute(rows)


def test_empty_null_repeated_and_long_texts(spark):
    long = " ".join(f"w{i}" for i in range(200_000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "same " * 50), (6, long), (7, long), (8, long[100:])]
    assert run(spark, rows) == brute(rows)


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_words(empty).collect() == []
    more = spark.createDataFrame([(1, "a b")], SCHEMA).withColumns({c: F.lit(1) for c in ("block", "kept", "n_words")})
    assert [tuple(r) for r in remove_repeated_words(more).collect()] == [(1, 2, 0, "a b")]


def test_documents_of_the_small_tables(spark):
    for size in ("sf0.001", "odd"):
        docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], size, "documents.parquet"))
        rows = [(r.doc_id, r.text) for r in docs.collect()]
        if len({r[0] for r in rows}) == len(rows) and None not in {r[0] for r in rows}:
            assert sorted(tuple(r) for r in remove_repeated_words(docs).collect()) == brute(rows)
