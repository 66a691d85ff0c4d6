"""Ask, for each distinct hash of a block of documents, what all other blocks hold under it.

Documents are grouped into blocks by a hash of their id. A block sends each distinct hash once, packed
into one row for each bucket of hashes, and the bucket answers each block that sent something. So a passage
that very many documents share costs one entry a block, not one a document, and equal rows never gather in
one task. Blocks and buckets grow in number with the shuffle partitions that a cluster sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.arrays import text_bytes
from tidepool.llm.saving import short_batches

NO_ID = np.iinfo(np.int64).min


def sizes(spark: SparkSession) -> tuple[int, int]:
    """Numbers of blocks and of buckets."""
    short_batches(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return 4 * partitions, partitions


def by_block(docs: DataFrame, id_col: str, text_col: str, blocks: int, *more: Column) -> DataFrame:
    """(block, doc_id, text) of each document, and columns asked for; others stay behind."""
    doc_id = F.col(f"`{id_col}`").cast("long")
    return docs.select(F.pmod(F.xxhash64(doc_id), F.lit(blocks)).cast("int").alias("block"), doc_id.alias("doc_id"),
                       F.col(f"`{text_col}`").cast("string").alias("text"), *more)


def in_id_order(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """A block's documents by id, and the ids as numbers; a null id counts as the least."""
    ids = table["doc_id"].fill_null(NO_ID).to_numpy()
    order = np.argsort(ids, kind="stable")
    return table.take(pa.array(order)).combine_chunks(), ids[order]


def fields(*names: str) -> str:
    """The schema of messages that carry these arrays."""
    return ", ".join(["bucket int", "block int", *(f"{n} binary" for n in names)])


def packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The pieces of an array between consecutive cuts, each as one binary value."""
    values = np.ascontiguousarray(values)
    offsets = (np.asarray(cuts, np.int64) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def unpacked(column: pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """All packed pieces as one array, and their bounds in it."""
    data, bounds = text_bytes(column)
    return np.frombuffer(data.tobytes(), dtype), bounds // np.dtype(dtype).itemsize


def compressed(values: pa.Array) -> pa.Array:
    """Each binary value compressed by itself, more tightly than a shuffle does; for text that many blocks send."""
    codec = pa.Codec("zstd")
    return pa.array([codec.compress(v.as_buffer(), asbytes=True) for v in values], pa.binary())


def expanded(column: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of all compressed values as one array, given each one's size."""
    codec = pa.Codec("zstd")
    parts = (codec.decompress(v.as_buffer(), n, asbytes=True) for v, n in zip(column, sizes.tolist(), strict=True))
    return np.frombuffer(b"".join(parts), np.uint8)


def send(block: int, bucket_of: np.ndarray, **arrays: np.ndarray) -> pa.Table:
    """A row for each bucket that occurs. bucket_of is ascending; each array goes with it entry by entry."""
    buckets, first = np.unique(bucket_of, return_index=True)
    cuts = np.append(first, len(bucket_of))
    return table(buckets, np.full(len(buckets), block), **{k: packed(v, cuts) for k, v in arrays.items()})


def table(buckets, blocks, **columns: pa.Array) -> pa.Table:
    return pa.table({"bucket": pa.array(np.asarray(buckets, np.int32)), "block": pa.array(np.asarray(blocks, np.int32)),
                     **columns})


def runs(sorted_keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts."""
    if not len(sorted_keys):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]]))


# --- which hashes do several blocks hold? ---------------------------------------------------------------

SHARED = fields("bits")


def short_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """A hash's bucket and 32 more of its bits. Different hashes may, rarely, get equal keys."""
    return ((hashes % np.uint64(buckets)) << np.uint64(32)) | (hashes >> np.uint64(32))


def ask_shared(block: int, keys: np.ndarray) -> pa.Table:
    """Ask which of a block's distinct, ascending short keys other blocks hold too."""
    return send(block, keys >> np.uint64(32), hashes=keys.astype(np.uint32))


def find_shared(messages):
    """For each message of a bucket, a bit for each of its hashes: is it in another message too?"""
    hashes, bounds = unpacked(messages["hashes"], np.uint32)
    order = np.argsort(hashes, kind="stable")
    start = runs(hashes[order])
    many = np.repeat(np.diff(np.append(start, len(hashes))) > 1, np.diff(np.append(start, len(hashes))))
    shared = np.empty(len(hashes), bool)
    shared[order] = many
    bits = [np.packbits(shared[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
    return table(messages["bucket"].to_numpy(), messages["block"].to_numpy(), bits=pa.array(bits, pa.binary()))


def shared_keys(keys: np.ndarray, replies: pa.Table) -> np.ndarray:
    """The answers to a block's ascending keys, as one flag for each."""
    counts = np.diff(np.append(runs(keys >> np.uint64(32)), len(keys)))
    if not len(keys):
        return np.zeros(0, bool)
    bits = replies.sort_by("bucket")["bits"].to_pylist()
    return np.concatenate([np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(bits, counts, strict=True)]).astype(bool)
