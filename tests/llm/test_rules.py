"""Each operator against a plain statement of its rule, an exact round trip or held-out accuracy."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidepool.llm import fourier_classifier, interpolated_lm, line_crf, mixing, near_duplicates, order_minhash, packing, private_data
from tidepool.llm.prob_minhash import REGISTERS, signatures


FOLDER = os.path.join(os.environ.get("TEST_DATA_DIR", ""), "sf0.01")


@pytest.fixture(scope="module")
def texts(spark):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{FOLDER}/documents.parquet").collect()}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_line_verdicts(spark, texts):
    rows = {r.doc_id: r for r in line_crf.content_line_verdicts(spark, FOLDER).collect()}
    for doc_id, text in texts.items():
        found = words(text)
        triples = Counter(zip(found, found[1:], found[2:]))
        repeated = {j for i in range(len(found) - 2) if triples[tuple(found[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if words(x)]
        want = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(rows[doc_id])[1:6] == want
        assert rows[doc_id].base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    labels = [r for r in spark.read.parquet(f"{FOLDER}/labels.parquet").collect() if not rows[r.doc_id].base_failed]
    assert np.mean([rows[r.doc_id].kept == (r.quality == 1) for r in labels]) > 0.97


def test_junk_late_in_long_documents_is_learned(spark):
    # Made up: the poor documents begin with 50 lines of prose, and junk follows.
    draw = random.Random(6)
    prose = lambda n: [" ".join("".join(draw.choices("aeilnorst", k=draw.randint(2, 8))) for _ in range(12)) for _ in range(n)]
    junk = lambda n: [" ".join("".join(draw.choices("#|$%&*<>", k=3)) + str(draw.randrange(99)) for _ in range(12)) for _ in range(n)]
    docs = spark.createDataFrame([(i, "\n".join(prose(50) + (prose(50) if i % 2 else junk(50)))) for i in range(20)], "doc_id long, text string")
    field = line_crf.fit_line_field(docs, spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int"))
    found = field.labels(*line_crf.line_features(line_crf.Texts(pa.array(["\n".join(prose(50) + junk(50))]))))
    assert found.tolist() == [1] * 50 + [0] * 50


def test_viterbi_finds_the_best_labels():
    draw = np.random.default_rng(2)
    field = line_crf.LineField(draw.normal(size=(2, 3)), draw.normal(size=(2, 2)))
    sizes = [1, 5, 0, 7, 3]
    features, bounds = draw.normal(size=(16, 3)), np.concatenate([[0], np.cumsum(sizes)])
    labels = field.labels(features, bounds)
    for a, b in zip(bounds[:-1], bounds[1:]):
        ways = [[(n >> i) & 1 for i in range(b - a)] for n in range(2 ** (b - a))]
        total = lambda y: sum(field.line[k] @ features[a + i] for i, k in enumerate(y)) + sum(field.pair[j, k] for j, k in zip(y, y[1:]))
        assert labels[a:b].tolist() == max(ways, key=total)


def test_quality_scores_on_held_out_documents(spark):
    scores = fourier_classifier.quality_scores(spark, FOLDER).where("held_out").join(spark.read.parquet(f"{FOLDER}/labels.parquet"), "doc_id")
    assert scores.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_patterns_on_whole_texts(spark, texts):
    for r in private_data.private_data(spark, FOLDER).collect():
        want = sorted((a, k, b) for k, kind in enumerate(private_data.KINDS) for a, b in private_data.matches(kind, texts[r.doc_id]))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(x[1] == k for x in want) for k in range(4)]
        assert set(filter(None, private_data.as_text(want).split(","))) <= set(r.spans.split(","))


def test_card_numbers_with_nothing_beside_them():
    # Made up: a number of 14 digits with a right checksum.
    number = "30569309025904"
    texts = [number, f"one\n{number}\ntwo", f'"{number}"', f"({number})", f"card:{number},"]
    base, _ = private_data.find_spans(pa.array(texts), private_data.SpanField(np.zeros((4, private_data.FEATURES)) - 1))
    card = private_data.KINDS.index("card")
    assert base == [[(a, card, b) for a, b in private_data.matches("card", text)] for text in texts] and all(base)


def test_field_learns_rare_forms():
    # Made up: phone numbers grouped in hundreds of ways, each seen often, and an address seen once.
    draw = random.Random(3)
    phones = ["+" + " ".join("5" * draw.randint(1, 4) for _ in range(draw.randint(4, 7))) for _ in range(3000)]
    common = Counter({x: 5 for x in phones if 10 <= x.count("5") <= 15})
    ip = private_data.KINDS.index("ip")
    learned = [private_data.SpanField.fit(places).weights[ip] @ private_data.span_features("10.20.30.40") for places in (common, common + Counter(["10.20.30.40"]))]
    assert learned[1] > learned[0] + 0.1


def test_word_counts_of_the_language_model(spark, texts):
    lower = {i: [*words(re.sub("[A-Z]", lambda m: m[0].lower(), t)), None] for i, t in texts.items()}
    count = Counter(w for i, t in lower.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in t)
    total = sum(count.values())
    rows = interpolated_lm.language_scores(spark, FOLDER).collect()
    for r in rows:
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(lower[r.doc_id]), sum(count[w] > 0 for w in lower[r.doc_id]), total)
        assert r.base_score == pytest.approx(sum(np.log10((count[w] + 1) / (total + len(count) + 1)) for w in lower[r.doc_id]), rel=1e-6)
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_targets_and_taken_words(spark):
    sizes = {"a": 10_000, "b": 500, "c": 4_000, None: 9_000}
    rows = [(i, "w " * (size // 100), source) for source, size in sizes.items() for i in range(100)]
    rows = [(n, text, source) for n, (_, text, source) in enumerate(rows)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = {r.source: r for r in mixed.groupBy("document.source").agg(F.max("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect()}
    weights, targets, left = dict(zip(["a", "b", "c", None], [1, 2, 3, 1])), {}, 23_500
    while True:
        share = {s: left * w / sum(weights.values()) for s, w in weights.items()}
        over = [s for s in share if share[s] > 3 * sizes[s]]
        if not over:
            break
        for s in over:
            targets[s] = 3 * sizes[s]
            left -= targets[s]
            del weights[s]
    targets |= share
    for source, r in found.items():
        assert r.target == pytest.approx(targets[source])
        assert abs(r.taken - r.target) <= sizes[source] / 100 and r.most <= 3


def test_packed_tokens_round_trip(spark, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.packed_sequences(spark, FOLDER).orderBy("doc_id", "piece").collect()
    ids = {i: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 0], "<u4") for i, t in texts.items()}
    ends, used = Counter(), Counter()
    for r in rows:
        assert r.start == ends[r.doc_id] and zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32
        ends[r.doc_id] += r.length
        used[r.sequence_id] += r.length
    assert all(ends[i] == len(x) for i, x in ids.items())
    place = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == place[r.sequence_id]
        place[r.sequence_id] += r.length
    assert max(used.values()) <= 2048 and len(used) <= 1.01 * sum(used.values()) / 2048 + 1


def test_odd_white_space_has_the_same_tokens():
    from tidepool.llm.token_ids import TokenIds

    ids = TokenIds(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 0)
    draw = random.Random(4)
    texts = ["".join(draw.choices(["a", "é", " ", "  ", "\n", " ", " ", "　", "\u0085", "\x1c", "1", "'s", "!", "\t", "漢"], k=40)) for _ in range(500)]
    found, bounds = ids(pa.array(texts))
    for text, a, b in zip(texts, bounds[:-1], bounds[1:]):
        assert found[a:b].tolist() == [*ids.tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_edited_texts_and_order(spark):
    first = "alpha beta gamma delta epsilon zeta eta theta iota kappa " * 3
    swapped = " ".join(reversed(first.split()))
    same, other, moved = order_minhash.signatures(pa.array([first, first, swapped]))
    assert (same == other).all() and (same == moved).mean() < 0.2
    rows = {r.doc_id: r for r in order_minhash.fingerprint_edits(spark.createDataFrame([(1, "abc"), (2, "déf g"), (3, None)], "doc_id long, text string")).collect()}
    assert {i: r.n_chars for i, r in rows.items()} == {1: 3, 2: 5, 3: 0}
    assert [rows[2].edited_sha256, rows[1].edited_sha256] == [sha256(t.encode()).hexdigest() for t in ("déf a", "ab")]


def test_near_duplicate_classes_equal_all_pairs(spark, texts):
    shingles = {i: {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if (w := words(t)) else {t} for i, t in texts.items()}
    holders: dict = {}
    for i, s in shingles.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    least = {i: i for i in texts}
    pairs = {(a, b) for ids in holders.values() for a in ids[:200] for b in ids if a < b}
    alike = [(a, b) for a, b in pairs if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])]
    for _ in range(len(alike)):
        before = dict(least)
        for a, b in alike:
            least[a] = least[b] = min(least[a], least[b])
        if before == least:
            break
    assert {r.doc_id: r.class_id for r in near_duplicates.document_classes(spark, FOLDER).collect()} == least


def test_registers_agree_with_similarity():
    draw = np.random.default_rng(1)
    pool = draw.integers(0, 2**63, 900, dtype=np.uint64)
    one, two = np.sort(pool[:800]), np.sort(pool[100:])
    found = signatures(np.concatenate([one, two]), np.ones(1600, int), np.array([0, 800, 1600]))
    assert abs((found[0] == found[1]).mean() - 700 / 900) < 4 * (0.17 / REGISTERS) ** 0.5

def test_sketches_keep_every_pair_that_is_alike(spark):
    draw = random.Random(7)
    original = [f"w{draw.randrange(10**6)}" for _ in range(150)]
    texts = []
    for i in range(60):
        # Made up: edits in up to 20 places, some of which leave words out.
        edited = list(original)
        for j in draw.sample(range(150), i // 3):
            edited[j] = draw.choice(["", f"x{draw.randrange(10**6)}"])
        texts.append(" ".join(edited))
    texts += ["", "one", "one two three four five six"]
    shown = pa.Table.from_batches(near_duplicates.show([pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})]))
    sets = [set(np.frombuffer(s, np.uint32).tolist()) for s in shown["shingles"].to_pylist()]
    rows = spark.createDataFrame(shown.drop(["shingles"]))
    others = rows.select(*[F.col(c).alias(f"other_{c}") for c in rows.columns])
    passed = {(r.doc_id, r.other_doc_id) for r in rows.join(others, F.col("doc_id") < F.col("other_doc_id")).where(near_duplicates.may_be_alike()).collect()}
    similarity = {(a, b): len(sets[a] & sets[b]) / max(1, len(sets[a] | sets[b])) for a in range(len(texts)) for b in range(a + 1, len(texts))}
    alike = {pair for pair, s in similarity.items() if s >= 0.8}
    assert alike and alike <= passed
    assert not any(similarity[pair] < 0.6 for pair in passed)


def test_edited_copies_are_in_the_class_of_their_original(spark):
    draw = random.Random(5)
    # Made up: copies are 0.86 like the original, which has a middle id, but only 0.75 like each other.
    original = [f"w{draw.randrange(10**6)}" for _ in range(600)]
    rows = []
    for i in range(101):
        edited = list(original)
        if i != 50:
            for j in draw.sample(range(0, 600, 5), 9):
                edited[j] = f"x{draw.randrange(10**6)}"
        rows.append((i, " ".join(edited)))
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in found} == {0}
