"""Draw the documents whose words are most like those of a target collection.

Runs of one and two words are hashed into buckets. A bucket's gain is the log of how much more frequent it is in
the target; a document weighs as much as its features gain on average. Counts and gains are held bit by bit: plane
k of a document has a bit for each bucket whose count has bit k, so the sum over all buckets of count times gain
is made of bits that two planes share, counted 64 at a time. Random noise turns the weights into a sample.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.arrays import slices, stretches, text_bytes
from tidepool.llm.crc import LONG, crc32s, joined
from tidepool.llm.saving import saved, short_batches

BUCKETS = 10_000
LEAST_WORDS = 20
SHARE = 25
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of words, in lower case: digits, letters and all of characters beyond ASCII.
IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def feature_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of each run of one or two words, the text it is from, and each text's number of words."""
    data, bounds = text_bytes(column)
    data = LOWER[data]
    start, end = stretches(IN_WORD[data], bounds)
    words = np.diff(np.searchsorted(start, bounds))
    text = np.repeat(np.arange(len(words)), words)
    one = crc32s(data, start, end)
    first = np.flatnonzero(text[1:] == text[:-1])
    second, size = first + 1, (end - start)[first + 1]
    spaced = joined(one[first], crc32s(np.array([32], np.uint8), np.zeros(1, int), np.ones(1, int)), np.ones(len(first), int))
    two = joined(spaced, one[second], np.minimum(size, LONG))
    far = np.flatnonzero(size > LONG)
    if len(far):
        two[far] = [_crc_of_pair(data[start[i] : end[i]], data[start[i + 1] : end[i + 1]]) for i in first[far].tolist()]
    return np.concatenate([one, two]) % BUCKETS, np.concatenate([text, text[first]]), words


def _crc_of_pair(a: np.ndarray, b: np.ndarray) -> int:
    both = np.concatenate([a, [np.uint8(32)], b])
    return crc32s(both, np.zeros(1, int), np.array([len(both)]))[0]


def bucket_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each bucket occurs in all texts. Partitions count first; only their sums are shuffled."""
    short_batches(docs.sparkSession)

    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for first, end in slices(batch.column(0)):
                total += np.bincount(feature_buckets(batch.column(0).slice(first, end - first))[0], minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held])], names=["bucket", "n"])

    texts = docs.select(F.col(f"`{text_col}`").cast("string").alias("text"))
    total = np.zeros(BUCKETS, np.int64)
    for r in texts.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[r.bucket] = r.n
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of each bucket's share in the target over that in the source, rounded down."""
    whole, wanted = float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (whole + BUCKETS) / ((s + 1) * (wanted + BUCKETS))))
                     for s, t in zip(source.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def planes(rows: np.ndarray, buckets: np.ndarray, values: np.ndarray, n: int) -> list[np.ndarray]:
    """For each bit of the values, one bit string for each of n rows that tells which buckets have it."""
    made = []
    for k in range(int(values.max(initial=0)).bit_length()):
        flags = np.zeros((n, -(-BUCKETS // 64) * 64), bool)
        has = (values >> k) & 1 == 1
        flags[rows[has], buckets[has]] = True
        made.append(np.packbits(flags, axis=1).view(np.uint64))
    return made


class GainPlanes:
    """Gains of all buckets as signed bit planes."""

    def __init__(self, gain: np.ndarray):
        every, row = np.arange(BUCKETS), np.zeros(BUCKETS, int)
        self.signed = [(sign << k, plane[0]) for sign in (1, -1) for k, plane in enumerate(planes(row, every, np.maximum(sign * gain, 0), 1))]

    def sums(self, buckets: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
        """The exact sum of each text's gains, features counted as often as they occur."""
        places, counts = np.unique(text * BUCKETS + buckets, return_counts=True)
        total = np.zeros(texts, np.int64)
        for k, plane in enumerate(planes(places // BUCKETS, places % BUCKETS, counts, texts)):
            # Few texts have a feature very often: the upper planes are mostly empty.
            used = np.flatnonzero(plane.any(axis=1))
            for value, gain in self.signed:
                total[used] += (value << k) * np.bitwise_count(plane[used] & gain).sum(axis=1, dtype=np.int64)
        return total


def weigh(docs: DataFrame, gain: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, n_features, n_words, weight) of each row."""
    short_batches(docs.sparkSession)

    def run(batches):
        held = GainPlanes(gain)
        for batch in batches:
            for first, end in slices(batch.column(1)):
                buckets, text, words = feature_buckets(batch.column(1).slice(first, end - first))
                n = np.bincount(text, minlength=end - first)
                weight = held.sums(buckets, text, end - first) // np.maximum(n, 1)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(n), pa.array(words), pa.array(weight)],
                                                 names=["doc_id", "n_features", "n_words", "weight"])

    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_features long, n_words long, weight long")


def resample(docs: DataFrame, target: DataFrame, seed: int = 7, share: int = SHARE, least_words: int = LEAST_WORDS,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of each row of docs; rank is null for documents that aren't drawn.

    Of the documents with enough words, `share` percent with the highest scores are drawn: weight plus noise from the
    document's id and the seed, so reruns draw the same. Ties go to the smaller id. A null text has no words; a
    null id draws noise as an empty one and comes first among ties. Repeated rows are ranked each. Other columns are ignored.
    """
    gain = gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0))))
    scored = saved(weigh(docs, gain, id_col, text_col).withColumn("score", F.col("weight") + noise).withColumn("fits", F.col("n_words") >= least_words))
    # Scores are whole numbers of a narrow range: counting documents by score gives each score's first rank without a sort of all rows.
    by_score = scored.where("fits").groupBy("score").agg(F.count("*").alias("n"))
    above = by_score.select("score", F.lit(True).alias("fits"), (F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")).alias("above"),
                            F.floor(F.sum("n").over(Window.partitionBy()) * share / 100).alias("wanted"))
    place = F.col("above") + F.row_number().over(Window.partitionBy("score", "fits").orderBy("doc_id"))
    return scored.join(above, ["score", "fits"], "left").select("doc_id", "n_features", "weight", "score", F.when(place <= F.col("wanted"), place).alias("rank"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of all documents, drawn by how much their words are like the benchmark's."""
    return resample(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
