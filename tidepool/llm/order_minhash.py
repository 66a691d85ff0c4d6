"""Fingerprints that tell apart texts with the same parts in another order (Order MinHash).

A text's k-mers are its 16-byte pieces that start at a word, or anywhere in a word past its 16th byte. Each is
numbered by its occurrence. For each of 32 hash functions, the two least k-mers are taken in the order they have
in the text and hashed as a pair. Texts at a small edit distance agree in many pairs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.arrays import Spans, Words, mix, slices, text_bytes
from tidepool.llm.columns import add_text_columns
from tidepool.llm.saving import saved, short_batches
from tidepool.llm.statistics import CONTINUES

SIZE = 16
PAIRS = 32
MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, PAIRS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def piece_starts(data: np.ndarray, words: Words) -> np.ndarray:
    long = np.flatnonzero(words.end - words.start > SIZE)
    rest = words.end[long] - words.start[long] - SIZE
    inside = np.repeat(words.start[long] + SIZE - np.cumsum(rest) + rest, rest) + np.arange(rest.sum())
    return np.sort(np.concatenate([words.start, inside[~CONTINUES[data[inside]]]]))


def signatures(column: pa.Array) -> np.ndarray:
    """32 numbers of 16 bits for each text; all are 0 for a text without words."""
    data, bounds = text_bytes(column)
    start = piece_starts(data, Words(data, bounds))
    edges = np.searchsorted(start, bounds)
    count = np.diff(edges)
    text = np.repeat(np.arange(len(count)), count)
    pieces = Spans(data)(start, np.minimum(start + SIZE, bounds[text + 1]))
    grouped = mix(pieces + text.astype(np.uint64))
    order = np.argsort(grouped, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = grouped[order][1:] != grouped[order][:-1]
    occurrence = np.empty(len(order), np.uint64)
    occurrence[order] = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    pieces = mix(pieces + occurrence * np.uint64(0x9E3779B97F4A7C15))
    out = np.zeros((len(count), PAIRS), np.uint16)
    filled = np.flatnonzero(count)
    if not len(filled):
        return out
    first, more = edges[filled], count[filled] > 1
    low = np.uint64((1 << len(pieces).bit_length()) - 1)
    place, top = np.arange(len(pieces), dtype=np.uint64), np.uint64(2**64 - 1)
    for i, multiplier in enumerate(MULTIPLIERS):
        ranked = (pieces * multiplier & ~low) | place
        one = (np.minimum.reduceat(ranked, first) & low).astype(np.int64)
        ranked[one] = top
        two = np.where(more, np.minimum.reduceat(ranked, first) & low, one.astype(np.uint64)).astype(np.int64)
        ahead, behind = pieces[np.minimum(one, two)], pieces[np.maximum(one, two)]
        out[filled, i] = (mix(ahead * np.uint64(3) + behind) >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
    return out


def as_text(rows: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in rows.astype(">u2")]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal numbers in two signatures of each row, from 0 to 1."""
    return (a == b).mean(axis=1)


def add_fingerprints(docs: DataFrame, text_col: str = "text", keep=None) -> DataFrame:
    """Append each document's fingerprint, 128 hexadecimal digits. Equal texts have equal ones; a null is empty."""
    return add_text_columns(docs, text_col, lambda text: {"fingerprint": as_text(signatures(text))}, {"fingerprint": "string"}, keep)


# --- how far do fingerprints tell an edited text from another document? ---------------------------------

EDITED = {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(), "edited_fingerprint": pa.string(),
          "near_edited": pa.float64(), "near_next": pa.float64()}
#: The texts at a partition's edges, which have their neighbours in other partitions.
EDGE = {"partition": pa.int32(), "first": pa.bool_(), "text": pa.string()}
SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, "
          "partition int, first boolean, text string")


def compare(ids: pa.Array, texts: list[str], following: list[str]) -> list[pa.Array]:
    """Columns with a row for each text: it, its edited form, and the next text."""
    edited = [t[: len(t) - len(t) // 3] + n[: len(t) // 3] for t, n in zip(texts, following)]
    own, changed, after = (signatures(pa.array(x, pa.large_string())) for x in (texts, edited, following))
    values = [ids, [len(t) for t in texts], [hashlib.sha256(t.encode()).hexdigest() for t in edited], as_text(own), as_text(changed),
              likeness(own, changed), likeness(own, after)]
    return [pa.array(v, kind) if isinstance(v, list) else v for v, kind in zip(values, EDITED.values())]


def compare_neighbours(batches):
    """Compare each document with the next one of its sorted partition; hand on the texts at the edges."""
    partition, held = TaskContext.get().partitionId(), None
    for batch in batches:
        for first, end in slices(batch["text"]):
            ids, texts = batch["doc_id"].slice(first, end - first), [t or "" for t in batch["text"].slice(first, end - first).to_pylist()]
            if held is None:
                yield edge(None, partition, True, texts[0])
            else:
                ids, texts = pa.concat_arrays([held[0], ids]), [held[1], *texts]
            held = ids.slice(len(ids) - 1), texts[-1]
            if len(texts) > 1:
                rows = compare(ids.slice(0, len(ids) - 1), texts[:-1], texts[1:])
                yield pa.RecordBatch.from_arrays([*rows, *(pa.nulls(len(texts) - 1, kind) for kind in EDGE.values())], names=[*EDITED, *EDGE])
    if held:
        yield edge(held[0][0].as_py(), partition, False, held[1])


def edge(doc_id: int | None, partition: int, first: bool, text: str) -> pa.RecordBatch:
    row = dict.fromkeys(EDITED) | {"doc_id": doc_id, "partition": partition, "first": first, "text": text}
    return pa.RecordBatch.from_pylist([row], schema=pa.schema([*EDITED.items(), *EDGE.items()]))


def compare_edges(batches):
    for batch in batches:
        rows = compare(batch["doc_id"], batch["text"].to_pylist(), batch["next_text"].to_pylist())
        yield pa.RecordBatch.from_arrays(rows, names=list(EDITED))


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text and of an edited form, and their likeness to each other and to the next text.

    The edited form has its last third replaced by as much of the start of the next document, by descending id;
    the first follows the last. A null text is empty, a null id comes last, and other columns are ignored. Two texts without words are alike.
    """
    short_batches(docs.sparkSession)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    ordered = ordered.repartitionByRange(partitions, F.desc("doc_id")).sortWithinPartitions(F.desc("doc_id"))
    compared = saved(ordered.mapInArrow(compare_neighbours, SCHEMA))
    # Two rows a partition at most: the last text of each meets the first of the next that has rows.
    begin = compared.where("first").select("partition", F.col("text").alias("next_text"))
    numbers = sorted(r.partition for r in begin.select("partition").collect())
    follows = docs.sparkSession.createDataFrame(list(zip(numbers, numbers[1:] + numbers[:1])), "partition int, next int")
    last = compared.where("not first").select("doc_id", "text", "partition").join(follows, "partition")
    met = last.join(begin.withColumnRenamed("partition", "next"), "next").select("doc_id", "text", "next_text")
    return compared.where("partition is null").select(*EDITED).unionAll(met.mapInArrow(compare_edges, SCHEMA.split(", partition")[0]))


def edit_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint, that of an edited form, and how like they are."""
    return fingerprint_edits(spark.read.parquet(f"{folder}/documents.parquet"))
