"""Score texts with a bigram model by deleted interpolation.

The probability of a word mixes its share after the word before it, its share of all words, and a constant.
How much each counts depends on how often the word before occurs: these weights are learned by expectation
maximization. For that, the counts of a part of the training texts are taken away again, and the weights make
that part likeliest under the counts that remain.

Counts cover all training texts. Blocks of documents send each distinct word, then each distinct pair, once
to a bucket of hashes, which adds them up and answers (see `exchange`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import exchange
from tidepool.llm.arrays import Spans, Words, mix, text_bytes

END = np.uint64(0x5EED_0F_7E57)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: What a text is for: only scored, counted, or counted and also held back to learn the weights.
SCORED, COUNTED, HELD_BACK = 0, 1, 2
#: Context frequencies by powers of two.
LEVELS = 48
#: Weights of pair, word and constant before any text was seen, and how many words they count for.
PRIOR, PRIOR_WORDS = np.array([0.5, 0.4, 0.1]), 20
ROUNDS = 60
#: Probabilities are told apart by eighths of a power of two while learning weights.
STEP = 8
SCORES = "doc_id long, role int, n_tokens long, n_known long, train_tokens long, base_score double, score double"
CELLS = "level int, pair int, word int, n double"
#: Levels of cells that carry totals: counted words, held-back words, distinct words.
TOTALS = (-1, -2, -3)
ANSWER = "bucket int, block int, kind int, counts binary"
#: Kinds of answers: words in all counted texts, words without those held back, pairs, and the model.
WORDS, REST, PAIRS, MODEL = range(4)
PAIR_BITS = np.uint64(32)


class Block:
    """The tokens of a block's documents as hashes; each text ends with an end token."""

    def __init__(self, docs: pa.Table, buckets: int):
        self.docs, _ = exchange.in_id_order(docs)
        data, bounds = text_bytes(self.docs["text"])
        data = LOWER[data]
        words = Words(data, bounds)
        self.tokens = np.insert(Spans(data)(words.start, words.end), words.bounds[1:], END)
        self.bounds = words.bounds + np.arange(len(words.bounds))
        role = np.repeat(self.docs["role"].to_numpy(), np.diff(self.bounds))
        self.counted, self.held_back = role != SCORED, role == HELD_BACK
        hashes, self.word = np.unique(self.tokens, return_inverse=True)
        self.bucket = (hashes % np.uint64(buckets)).astype(np.int64)
        self.order = np.argsort(self.bucket, kind="stable")
        self.hashes = hashes

    def count(self, which: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """How often each of n things occurs in counted texts, and in those held back."""
        return np.bincount(which[self.counted], minlength=n), np.bincount(which[self.held_back], minlength=n)

    def pairs(self, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs, ascending by bucket; which one each token ends; and each pair's first and second word."""
        before = np.roll(self.tokens, 1)
        before[self.bounds[:-1]] = END  # a text starts as after another's end
        keys = exchange.short_keys(mix(before * np.uint64(3) + self.tokens), buckets)
        keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
        return keys, which, np.searchsorted(self.hashes, before[first]), self.word[first]


def answers_of(replies: pa.Table, kind: int, dtype) -> np.ndarray:
    """All answers of one kind, by bucket."""
    rows = replies.filter(pc.equal(replies["kind"], kind)).sort_by("bucket")
    return exchange.unpacked(rows["counts"], dtype)[0]


def ask_words(buckets: int):
    def ask(key, docs):
        block = Block(docs, buckets)
        counted, held_back = (c[block.order].astype(np.uint32) for c in block.count(block.word, len(block.hashes)))
        return exchange.send(key[0].as_py(), block.bucket[block.order], words=block.hashes[block.order], counted=counted, held_back=held_back)
    return ask


def add_up(messages, name: str, dtype):
    """Sum the counts of equal hashes over the messages of a bucket: the first of each, which is which, and sums."""
    hashes, bounds = exchange.unpacked(messages[name], dtype)
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    counts = [np.bincount(which, exchange.unpacked(messages[c], np.uint32)[0], len(first)) for c in ("counted", "held_back")]
    return first, which, bounds, counts


def answer(messages, kind: int, counts: np.ndarray, bounds: np.ndarray) -> pa.Table:
    return pa.table({"bucket": messages["bucket"], "block": messages["block"], "kind": pa.array([kind] * len(messages), pa.int32()),
                     "counts": exchange.packed(counts, bounds)})


def count_words(messages):
    """Answer with each word's count."""
    _, which, bounds, (counted, _) = add_up(messages, "words", np.uint64)
    return answer(messages, WORDS, counted.astype(np.float32)[which], bounds)


def count_rest(messages):
    """Answer with each word's count outside held-back texts, in steps of probability."""
    _, which, bounds, (counted, held_back) = add_up(messages, "words", np.uint64)
    return answer(messages, REST, in_steps(counted - held_back)[which], bounds)


def in_steps(counts: np.ndarray) -> np.ndarray:
    """0 for none, or 1 and the logarithm in eighths of a power of two; counts from 2**31 on are alike."""
    return np.where(counts > 0, np.minimum(1 + np.round(STEP * np.log2(np.maximum(counts, 1))), 255), 0).astype(np.uint8)


def total_words(messages):
    _, _, _, (counted, held_back) = add_up(messages, "words", np.uint64)
    return cells(np.array(TOTALS), np.zeros(3), np.zeros(3), np.array([counted.sum(), held_back.sum(), (counted > 0).sum()]))


def cells(level, pair, word, n) -> pa.Table:
    return pa.table({"level": pa.array(level.astype(np.int32)), "pair": pa.array(pair.astype(np.int32)), "word": pa.array(word.astype(np.int32)),
                     "n": pa.array(n.astype(float))})


def ask_pairs(buckets: int):
    def ask(key, docs, replies):
        """Send each pair with its counts, and for held-back ones how often its words occur in other texts."""
        block = Block(docs, buckets)
        rest = np.empty(len(block.hashes), np.uint8)
        rest[block.order] = answers_of(replies, REST, np.uint8)
        keys, which, first, second = block.pairs(buckets)
        counted, held_back = (c.astype(np.uint32) for c in block.count(which, len(keys)))
        bucket = (keys >> PAIR_BITS).astype(np.int64)
        cuts = np.append(exchange.runs(bucket), len(keys))
        back = np.flatnonzero(held_back)
        some = np.searchsorted(back, cuts)
        columns = {"pairs": keys.astype(np.uint32), "counted": counted, "held_back": held_back}
        return exchange.table(bucket[cuts[:-1]], np.full(len(cuts) - 1, key[0].as_py()), **{k: exchange.packed(v, cuts) for k, v in columns.items()},
                              first=exchange.packed(rest[first[back]], some), second=exchange.packed(rest[second[back]], some))
    return ask


def count_pairs(messages):
    _, which, bounds, (counted, _) = add_up(messages, "pairs", np.uint32)
    return answer(messages, PAIRS, counted.astype(np.float32)[which], bounds)


def weigh_cells(messages):
    """Held-back words by context frequency and by what the remaining counts say of them."""
    _, which, _, (counted, held_back) = add_up(messages, "pairs", np.uint32)
    own = exchange.unpacked(messages["held_back"], np.uint32)[0]
    back = np.flatnonzero(own)
    first, second = (exchange.unpacked(messages[c], np.uint8)[0].astype(float) - 1 for c in ("first", "second"))
    left = (counted - held_back)[which[back]]
    pair = np.where(left > 0, np.round(STEP * np.log2(np.maximum(left, 1)) - first), -9999)
    word = np.where(second >= 0, second, -9999)
    context = np.where(first >= 0, 2 ** (first / STEP), 0)
    found, which = np.unique(np.stack([levels(context), pair, word]), axis=1, return_inverse=True)
    return cells(*found, np.bincount(which.ravel(), own[back], found.shape[1]))


def levels(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(context + 1).astype(np.int64), LEVELS - 1)


def learn_weights(blocks: int):
    def learn(rows):
        """Weights of pair, word and constant for each context frequency; every block gets a copy."""
        level, pair, word, n = (rows[c].to_numpy() for c in ("level", "pair", "word", "n"))
        total, held_back, distinct = (n[level == x].sum() for x in TOTALS)
        level, pair, word, n = (x[level >= 0] for x in (level, pair, word, n))
        chance = np.stack([np.where(pair > -9999, 2.0 ** (pair / STEP), 0), np.where(word > -9999, 2.0 ** (word / STEP), 0) / max(total - held_back, 1),
                           np.full(len(n), 1 / (distinct + 1))])
        weights = np.tile(PRIOR, (LEVELS, 1))
        for _ in range(ROUNDS):
            part = weights[level].T * chance
            part *= n / part.sum(0)
            seen = np.stack([np.bincount(level, p, LEVELS) for p in part], axis=1) + PRIOR * PRIOR_WORDS
            weights = seen / seen.sum(1, keepdims=True)
        model = np.concatenate([[total, distinct], weights.ravel()]).tobytes()
        return pa.table({"bucket": pa.array([0] * blocks, pa.int32()), "block": pa.array(range(blocks), pa.int32()),
                         "kind": pa.array([MODEL] * blocks, pa.int32()), "counts": pa.array([model] * blocks, pa.binary())})
    return learn


def score(buckets: int):
    def score_block(key, docs, replies):
        if not len(docs):
            return pa.table({n: pa.array([], t) for n, t in zip(NAMES, KINDS)})
        block = Block(docs, buckets)
        words = np.empty(len(block.hashes))
        words[block.order] = answers_of(replies, WORDS, np.float32)
        _, which, first, _ = block.pairs(buckets)
        pairs = answers_of(replies, PAIRS, np.float32).astype(float)[which]
        model = answers_of(replies, MODEL, float)
        total, distinct, weights = model[0], model[1], model[2:].reshape(LEVELS, 3)
        context, word = words[first][which], words[block.word]
        weight = weights[levels(context)]
        chance = weight[:, 0] * pairs / np.maximum(context, 1) + weight[:, 1] * word / max(total, 1) + weight[:, 2] / (distinct + 1)
        start = block.bounds[:-1]
        n = np.diff(block.bounds)
        return pa.table({"doc_id": block.docs["doc_id"], "role": block.docs["role"], "n_tokens": n, "n_known": np.add.reduceat((word > 0).astype(np.int64), start),
                         "train_tokens": np.full(len(n), int(total)), "base_score": np.add.reduceat(np.log10((word + 1) / (total + distinct + 1)), start),
                         "score": np.add.reduceat(np.log10(chance), start)})
    return score_block


NAMES = ["doc_id", "role", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
KINDS = [pa.int64(), pa.int32(), *[pa.int64()] * 3, *[pa.float64()] * 2]


def score_texts(docs: DataFrame, role: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of each text under the model, and by add-one smoothed word counts alone.

    `role` says for each document whether it is only scored (0), counted (1), or counted and held back once to
    learn the weights (2). ASCII letters count as lower case. A null or empty text is the end token alone;
    repeated rows count each, and other columns are ignored. Pairs are told apart by 32 bits of a hash within
    a bucket, so that few in a thousand may share their counts with another.
    """
    blocks, buckets = exchange.sizes(docs.sparkSession)
    buckets = -(-buckets * 3 // 5)  # entries are small here, so that fewer and larger messages do
    texts = exchange.by_block(docs.withColumn("role of text", role), id_col, text_col, blocks, F.col("role of text").cast("int").alias("role"))
    words = texts.groupBy("block").applyInArrow(ask_words(buckets), exchange.fields("words", "counted", "held_back"))
    rest = words.groupBy("bucket").applyInArrow(count_rest, ANSWER)
    pairs = texts.groupBy("block").cogroup(rest.groupBy("block")).applyInArrow(
        ask_pairs(buckets), exchange.fields("pairs", "counted", "held_back", "first", "second"))
    found = pairs.groupBy("bucket").applyInArrow(weigh_cells, CELLS).unionAll(words.groupBy("bucket").applyInArrow(total_words, CELLS))
    # A few thousand rows at most are left for one task: levels by steps of probability.
    found = found.groupBy("level", "pair", "word").agg(F.sum("n").alias("n"))
    weights = found.groupBy().applyInArrow(learn_weights(blocks), ANSWER)
    answers = words.groupBy("bucket").applyInArrow(count_words, ANSWER).unionAll(pairs.groupBy("bucket").applyInArrow(count_pairs, ANSWER)).unionAll(weights)
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score(buckets), SCORES)


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its log10 probability, learned from six sevenths of the documents."""
    part = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7, F.lit(0))
    role = F.when(part == 2, SCORED).when(part == 3, HELD_BACK).otherwise(COUNTED)
    scored = score_texts(spark.read.parquet(f"{folder}/documents.parquet"), role)
    return scored.select("doc_id", (F.col("role") == SCORED).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
