"""Remove word sequences that occurred before, found by hashing windows at difference-cover positions.

A window of 20 words is removed wherever the same 20 words already begin earlier in the corpus. Hashing
every window of every document would move eight bytes a word. Instead, 8-word anchors are hashed only where
the word's position modulo 13 is 0, 1, 3 or 9. These four differ pairwise by every residue, so two equal
20-word windows, whatever their positions, have an equal anchor that starts at such a position in both.
Only windows that hold an anchor found twice are then extended to their full 20 words and compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import exchange
from tidepool.llm.arrays import Spans, Words, covered, text_bytes, window_starts, word_hashes

WINDOW = 20
PERIOD = 13
#: Their differences are all residues modulo 13.
COVER = (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1
KEPT = "doc_id long, n_words long, n_removed long, kept string"
IS_COVER = np.isin(np.arange(PERIOD), COVER)


class Block:
    """The words of a block's documents, in the order of their ids."""

    def __init__(self, docs: pa.Table):
        self.docs, self.ids = exchange.in_id_order(docs)
        self.data, self.bounds = text_bytes(self.docs["text"])
        self.words = Words(self.data, self.bounds)
        self.spans = Spans(word_hashes(self.data, self.words))

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of the anchors at cover positions, counted within each document."""
        start = window_starts(self.words.bounds, ANCHOR)
        place = start - np.repeat(self.words.bounds[:-1], np.maximum(self.words.counts - ANCHOR + 1, 0))
        start = start[IS_COVER[place % PERIOD]]
        return start, self.spans(start, start + ANCHOR)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        start = window_starts(self.words.bounds, WINDOW)
        return start, self.spans(start, start + WINDOW)


def ask_anchors(buckets: int):
    def ask(key, docs):
        _, anchors = Block(docs).anchors()
        return exchange.ask_shared(key[0].as_py(), np.unique(exchange.short_keys(anchors, buckets)))
    return ask


def ask_windows(buckets: int):
    def ask(key, docs, replies):
        """Send each window that may occur elsewhere, with the least id of its documents in this block."""
        block = Block(docs)
        start, anchors = block.anchors()
        keys, which = np.unique(exchange.short_keys(anchors, buckets), return_inverse=True)
        found = start[exchange.shared_keys(keys, replies)[which]]
        # A window holds an anchor when it starts up to WINDOW - ANCHOR words before it.
        near = covered(np.maximum(found - (WINDOW - ANCHOR), 0), WINDOW - ANCHOR + 1, len(block.words) + 1)
        start, windows = block.windows()
        start, windows = start[near[start]], windows[near[start]]
        windows, first = np.unique(windows, return_index=True)
        doc = np.searchsorted(block.words.bounds, start[first], "right") - 1
        bucket = windows % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        order = order[np.lexsort((doc[order], bucket[order]))]
        return exchange.send(key[0].as_py(), bucket[order], windows=windows[order], ids=block.ids[doc[order]])
    return ask


def find_earlier(messages):
    """For each message, its windows that a document with a smaller id holds in another block."""
    windows, bounds = exchange.unpacked(messages["windows"], np.uint64)
    ids, _ = exchange.unpacked(messages["ids"], np.int64)
    order = np.argsort(windows, kind="stable")
    start = exchange.runs(windows[order])
    least = np.minimum.reduceat(ids[order], start) if len(start) else ids
    later = np.empty(len(ids), bool)
    later[order] = ids[order] > np.repeat(least, np.diff(np.append(start, len(ids))))
    cuts = np.concatenate([[0], np.cumsum(later)])[bounds]
    return exchange.table(messages["bucket"].to_numpy(), messages["block"].to_numpy(),
                          windows=exchange.packed(windows[later], cuts))


def cut(key, docs, replies):
    """Drop the words of windows that occur earlier, in this block or by the buckets' answers."""
    block = Block(docs)
    start, windows = block.windows()
    order = np.argsort(windows, kind="stable")
    run = exchange.runs(windows[order])
    again = np.ones(len(start), bool)
    again[order[run]] = np.isin(windows[order[run]], exchange.unpacked(replies["windows"], np.uint64)[0])
    removed = covered(start[again], WINDOW, len(block.words))
    words, counts = block.words, block.words.counts
    kept = np.flatnonzero(~removed)
    kept_texts, per_text = joined(block.data, words.start[kept], words.end[kept], np.searchsorted(kept, words.bounds))
    return pa.table({"doc_id": block.docs["doc_id"], "n_words": pa.array(counts, pa.int64()),
                     "n_removed": pa.array(counts - per_text, pa.int64()), "kept": kept_texts})


def joined(data: np.ndarray, start: np.ndarray, end: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The spans between each two bounds, joined by one space, and their number."""
    size = end - start + 1
    place = np.concatenate([[0], np.cumsum(size)])
    out = np.full(place[-1] + 1, 0x20, np.uint8)
    inside = np.ones(place[-1], bool)
    inside[place[1:] - 1] = False
    out[:-1][inside] = data[covered_by(start, end, len(data))]
    counts = np.diff(bounds)
    lengths = np.diff(place[bounds]) - (counts > 0)
    keep = np.ones(place[-1], bool)
    keep[place[bounds[1:]][counts > 0] - 1] = False
    text = out[:-1][keep]
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    whole = pa.Array.from_buffers(pa.large_string(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(text)])
    return whole.cast(pa.string()), counts


def covered_by(start: np.ndarray, end: np.ndarray, total: int) -> np.ndarray:
    """Which positions lie in one of the spans, which don't overlap."""
    change = np.zeros(total + 1, np.int8)
    np.add.at(change, start, 1)
    np.add.at(change, end, -1)
    return np.cumsum(change[:-1], dtype=np.int8).astype(bool)


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the words of 20-word windows that also begin earlier.

    Earlier means in a document with a smaller id, or in the same document at a smaller start. Windows are
    judged on the input, not on what is left. `kept` joins the other words by one space. A null or empty text
    has no words, a null id counts as the least, rows with equal ids are neighbours in one document order,
    and other columns are ignored. Windows are compared by 64-bit hashes.
    """
    blocks, buckets = exchange.sizes(docs.sparkSession)
    texts = exchange.by_block(docs, id_col, text_col, blocks)
    anchors = texts.groupBy("block").applyInArrow(ask_anchors(buckets), exchange.fields("hashes"))
    shared = anchors.groupBy("bucket").applyInArrow(exchange.find_shared, exchange.SHARED)
    windows = texts.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        ask_windows(buckets), exchange.fields("windows", "ids"))
    earlier = windows.groupBy("bucket").applyInArrow(find_earlier, exchange.fields("windows"))
    return texts.groupBy("block").cogroup(earlier.groupBy("block")).applyInArrow(cut, KEPT)


def repeated_word_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words removed as repeats, and the SHA-256 of the rest."""
    kept = remove_repeated_words(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
