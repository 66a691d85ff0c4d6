"""Classes of documents that nearly repeat each other.

Texts are compared by their runs of five words. ProbMinHash signatures are cut into bands; texts that agree in a
band may be alike, which their shingles then confirm (Jaccard similarity of 0.8 or more). Copies count once. In
each band, all texts are compared with one of them, the center. While a band has texts of several classes, further
centers are compared with the texts of other classes, more in each round, until one class is left or no pair. So
copies that are alike to one original take about one comparison each. Other pairs are compared only if short sketches
of their shingles leave it open whether they are alike, which rules out most texts that edits have moved apart.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.arrays import Spans, Words, slices, text_bytes, word_hashes
from tidepool.llm.prob_minhash import bands, shingles, signatures
from tidepool.llm.saving import saved, short_batches, written

LEAST_SIMILARITY = 0.8
#: After its first center, a band has so many times more in each round.
GROWTH = 8
SKETCH_BITS = 512
SHOWN = "doc_id long, shingles binary, size int, sketch array<long>"
SIGNED = "doc_id long, copy_key binary, bands array<long>"


def sign(batches):
    """A key that only copies share, and the bands."""
    for batch in batches:
        for begin, end in slices(batch["text"], 2 << 20):
            data, bounds = text_bytes(batch["text"].slice(begin, end - begin))
            words, spans = Words(data, bounds), Spans(data)
            word_spans = Spans(word_hashes(data, words))
            hashes, counts, edges = shingles(words, word_spans)
            sums = np.array([zlib.crc32(data[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], np.uint64)
            keys = np.stack([spans(bounds[:-1], bounds[1:]), word_spans(words.bounds[:-1], words.bounds[1:]), sums], axis=1)
            made = bands(signatures(hashes, counts, edges))
            filled = np.diff(edges) > 0
            offsets = np.concatenate([[0], np.cumsum(filled * made.shape[1])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(begin, end - begin), pa.array([k.tobytes() for k in keys], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(made[filled].ravel()))], names=["doc_id", "copy_key", "bands"])


def show(batches):
    """The shingles of each text, as ascending numbers of 32 bits, and a sketch: a bit is set if an odd number of them fall on it."""
    for batch in batches:
        for begin, end in slices(batch["text"]):
            data, bounds = text_bytes(batch["text"].slice(begin, end - begin))
            words = Words(data, bounds)
            hashes, _, edges = shingles(words, Spans(word_hashes(data, words)))
            # Hashes ascend within a text, and so do their upper halves.
            upper = (hashes >> np.uint64(32)).astype(np.uint32)
            held = [np.unique(upper[a:b]) for a, b in zip(edges[:-1], edges[1:])]
            odd = [np.packbits(np.bincount(h % SKETCH_BITS, minlength=SKETCH_BITS) % 2 == 1).view(np.int64) for h in held]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(begin, end - begin), pa.array([h.tobytes() for h in held], pa.binary()),
                 pa.array([len(h) for h in held], pa.int32()), pa.array(odd, pa.list_(pa.int64()))], names=["doc_id", "shingles", "size", "sketch"])


def compare(batches):
    """The Jaccard similarity of each pair's shingles."""
    for batch in batches:
        found = []
        for a, b in zip(batch["shingles"].to_pylist(), batch["other_shingles"].to_pylist()):
            a, b = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
            both = len(np.intersect1d(a, b, assume_unique=True))
            found.append(both / (len(a) + len(b) - both))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["other"], pa.array(found, pa.float64())], names=["doc_id", "other", "similarity"])


def may_be_alike() -> Column:
    """False only for pairs that cannot be alike, by their sizes and sketches.

    A bit in which two sketches differ takes a shingle that one text has and the other lacks. Texts of a and b shingles
    are alike if such shingles number (1 - s) / (1 + s) * (a + b) or less, s being the least similarity.
    """
    differing = sum((F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("other_sketch")[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    return differing <= (F.col("size") + F.col("other_size")) * ((1 - LEAST_SIMILARITY) / (1 + LEAST_SIMILARITY)) + 1e-6


def compared(pairs: DataFrame, shown: DataFrame) -> DataFrame:
    """(doc_id, other, similarity) of the distinct pairs, other being less."""
    pairs = pairs.select(F.greatest("doc_id", "other").alias("doc_id"), F.least("doc_id", "other").alias("other")).distinct()
    pairs = pairs.join(shown.select("doc_id", "shingles"), "doc_id").join(shown.select(F.col("doc_id").alias("other"), F.col("shingles").alias("other_shingles")), "other")
    return saved(pairs.select("doc_id", "other", "shingles", "other_shingles").mapInArrow(compare, "doc_id long, other long, similarity double"))


def linked(signed: DataFrame, texts: DataFrame) -> DataFrame:
    """(doc_id, class_id) of the texts that are linked to a lesser one. `signed` has a row for each different text.

    Any two texts of a band are compared, unless they are in one class already or their distances from the band's
    first center differ by more than texts that are alike can (Jaccard distance keeps the triangle inequality).
    """
    held = signed.select("doc_id", F.explode("bands").alias("band"))
    met = saved(held.join(held.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band"))
    # An original meets more texts than its edited copies do, so it becomes a center early and links them.
    weights = saved(met.groupBy("doc_id").agg(F.sum("n").alias("weight")))
    shown = written(texts.join(weights, "doc_id", "left_semi").mapInArrow(show, SHOWN), "shingles")
    waiting = met.join(weights, "doc_id").select("band", "doc_id", "weight")
    first = waiting.groupBy("band").agg(F.max(F.struct("weight", "doc_id")).alias("center")).select("band", F.col("center.doc_id").alias("other"))
    met = saved(waiting.join(first, "band").where("doc_id != other"))
    found = compared(met, shown)
    either = found.unionAll(found.select("other", "doc_id", "similarity"))
    waiting = saved(met.join(either, ["doc_id", "other"]).select("band", "doc_id", "weight", "similarity"))
    known, centers = classes(alike(found)), 1
    sketches = shown.select("doc_id", "size", "sketch")
    while True:
        centers *= GROWTH
        now = saved(classed(waiting, known).join(sketches, "doc_id"))
        if now.isEmpty():
            return known
        center = F.max(F.struct("weight", "doc_id", "class_id", "similarity", "size", "sketch")).alias("center")
        chosen = now.where("class_id != largest").groupBy("band", F.pmod(F.xxhash64("doc_id"), F.lit(centers)).alias("part")).agg(center)
        chosen = saved(chosen.select("band", F.col("center.doc_id").alias("other"), *[F.col(f"center.{c}").alias(f"other_{c}") for c in ["class_id", "similarity", "size", "sketch"]]))
        pairs = now.join(chosen, "band").where("class_id != other_class_id").where(may_be_alike())
        pairs = pairs.where(F.abs(F.col("similarity") - F.col("other_similarity")) <= 1 - LEAST_SIMILARITY + 1e-9)
        found = alike(compared(pairs, shown))
        if not found.isEmpty():
            known = classes(known.withColumnRenamed("class_id", "other").unionAll(found))
        left = now.join(chosen.select("band", F.col("other").alias("doc_id")), ["band", "doc_id"], "left_anti")
        waiting = saved(left.select(*waiting.columns).distinct())


def classed(waiting: DataFrame, known: DataFrame) -> DataFrame:
    """The texts of bands that have more than one class, with their own class and the largest of their band.

    Texts of the largest class needn't be centers: all others are, in time, and meet them.
    """
    now = waiting.join(known, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    largest = now.groupBy("band", "class_id").agg(F.count("*").alias("n")).groupBy("band").agg(F.max(F.struct("n", "class_id")).alias("most"), F.count("*").alias("n")).where("n > 1")
    return now.join(largest.select("band", F.col("most.class_id").alias("largest")), "band")


def alike(found: DataFrame) -> DataFrame:
    return found.where(F.col("similarity") >= LEAST_SIMILARITY).select("doc_id", "other")


def classes(pairs: DataFrame) -> DataFrame:
    """(doc_id, class_id) of all documents that are linked, directly or not, to a lesser one: the least is the class.

    Each round points every document at the least one it is linked to, and links those that shared it there.
    """
    while True:
        least = pairs.groupBy("doc_id").agg(F.min("other").alias("least"))
        joined = pairs.join(least, "doc_id")
        hooked = joined.where("other = least").select("doc_id", "other").unionAll(joined.where("other > least").select(F.col("other").alias("doc_id"), F.col("least").alias("other")))
        above = least.select(F.col("doc_id").alias("other"), F.col("least").alias("further"))
        jumped = saved(hooked.join(above, "other", "left").select("doc_id", F.coalesce("further", "other").alias("other"), F.col("other").alias("through"), F.col("further").isNotNull().alias("moved")).distinct())
        pairs = jumped.select("doc_id", "other").unionAll(jumped.where("moved").select(F.col("through").alias("doc_id"), "other")).distinct()
        if not jumped.where("moved").limit(1).count() and pairs.count() == pairs.select("doc_id").distinct().count():
            return saved(pairs.select("doc_id", F.col("other").alias("class_id")))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, class_id) of each row: documents with one class are copies or near-duplicates, directly or by others.

    The class is the least id in it. A text of under five words is one shingle. Texts without words are alike only if
    they are equal; a null is an empty text. Rows with a null id are in classes of their own, without an id. Other
    columns are ignored. Texts of similarity 0.8 agree in some band in all but 1 of 1,000 cases.
    """
    short_batches(docs.sparkSession)
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    signed = written(texts.mapInArrow(sign, SIGNED), "signatures")
    copies = saved(signed.where("doc_id is not null").groupBy("copy_key").agg(F.min("doc_id").alias("first")))
    one = signed.join(copies.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    found = linked(one, texts)
    members = copies.join(found.withColumnRenamed("doc_id", "first"), "first", "left").select("copy_key", F.coalesce("class_id", "first").alias("class_id"))
    return signed.select("doc_id", "copy_key").join(members, "copy_key", "left").select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the least id among its near-duplicates."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"))
