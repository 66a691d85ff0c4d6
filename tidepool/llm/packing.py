"""Pack documents into token sequences of a fixed length by best fit, in ever fewer partitions.

Each partition packs its own documents and sets aside the bins that are nearly full. Bins with room left are
items of the next round, in which one partition gets those of many; the last round has one partition, as few
such bins are left by then.
"""

from __future__ import annotations

import os
import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.arrays import slices
from tidepool.llm.saving import saved, short_batches
from tidepool.llm.token_ids import TokenIds

ROOM = 2048
#: A bin with at most this share of free room is done.
SPARE = 0.005
#: So many partitions meet in one in the next round.
MERGED = 16
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECE}, sequence_id long, offset long, fill long"
NAMES = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "fill"]


def best_fit(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Largest item first, each into the fullest bin that has room for it: its bin, its offset there, bins' fills."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    with_left: list[list[int]] = [[] for _ in range(room + 1)]
    some, count = 0, 0  # bit n of some: there is a bin with n places left
    left_in = []
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = some >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            chosen = with_left[left].pop()
            if not with_left[left]:
                some ^= 1 << left
        else:
            left, chosen, count = room, count, count + 1
            left_in.append(room)
        bins[i], offsets[i] = chosen, room - left
        left_in[chosen] = left = left - size
        if left:
            with_left[left].append(chosen)
            some |= 1 << left
    return bins, offsets, room - np.array(left_in, np.int64)


def numbered(level: int, bins: np.ndarray) -> np.ndarray:
    """Sequence numbers that no other round or partition gives."""
    return ((level << 24 | TaskContext.get().partitionId()) << 32) + bins


def cut_and_pack(path: str, end_id: int, room: int):
    def run(batches):
        encode, found = TokenIds.of_worker(path, end_id), []
        for batch in batches:
            doc_ids = batch.column(0)
            for first, end in slices(batch.column(1), 2 << 20):
                ids, bounds = encode(batch.column(1).slice(first, end - first))
                size = np.diff(bounds)
                pieces = -(-size // room)
                doc = np.repeat(np.arange(len(size)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                # A long document's first piece takes what whole pieces leave over.
                short = (size - (pieces - 1) * room)[doc]
                start = np.where(piece == 0, 0, short + (piece - 1) * room)
                length = np.where(piece == 0, short, room)
                data = ids.astype("<u4").view(np.uint8)
                at = 4 * (bounds[doc] + start)
                crc = [zlib.crc32(data[a:b]) for a, b in zip(at.tolist(), (at + 4 * length).tolist())]
                found.append(pa.table({"doc_id": doc_ids.slice(first, end - first).take(pa.array(doc)), "piece": pa.array(piece, pa.int32()),
                                       "start": start, "length": length, "ids_crc32": pa.array(crc, pa.int64())}))
        # The worker lives on after this task; others need the memory then.
        pa.default_memory_pool().release_unused()
        if found:
            table = pa.concat_tables(found)
            bins, offsets, fills = best_fit(table["length"].to_numpy(), room)
            table = table.append_column("sequence_id", pa.array(numbered(0, bins))).append_column("offset", pa.array(offsets))
            yield from table.append_column("fill", pa.array(fills[bins])).to_batches()
    return run


def pack_again(level: int, room: int):
    def run(batches):
        rows = list(batches)
        if rows:
            table = pa.Table.from_batches(rows)
            _, first, which = np.unique(table["sequence_id"].to_numpy(), return_index=True, return_inverse=True)
            bins, offsets, fills = best_fit(table["fill"].to_numpy()[first], room)
            columns = {n: table[n] for n in NAMES[:5]} | {"sequence_id": numbered(level, bins[which]), "offset": table["offset"].to_numpy() + offsets[which],
                                                           "fill": fills[bins][which]}
            yield from pa.table(columns).to_batches()
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", room: int = ROOM, end_id: int = 0) -> DataFrame:
    """A row for each piece of a document: its place in the document's ids, its sequence and its offset there.

    A document is its token ids and an end id; only one longer than a sequence is cut. A null or empty text is
    the end id alone, repeated rows are packed each, and other columns are ignored. Each round is checkpointed,
    so that a lost executor can't change bins that were already built upon.
    """
    short_batches(docs.sparkSession)
    items = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    placed = items.mapInArrow(cut_and_pack(tokenizer_path, end_id, room), PLACED)
    partitions, level, done = placed.rdd.getNumPartitions(), 0, []
    while True:
        placed = saved(placed)
        if partitions <= 1:
            return reduce(DataFrame.unionAll, [*done, placed]).drop("fill")
        # A bin is done if it is nearly full, or has less room than the emptiest bin would take.
        least = placed.agg(F.min("fill")).first()[0] or 0
        most = min(room * (1 - SPARE), room - least + 1)
        done.append(placed.where(F.col("fill") >= most))
        partitions, level = -(-partitions // MERGED), level + 1
        placed = placed.where(F.col("fill") < most).repartition(partitions, "sequence_id").mapInArrow(pack_again(level, room), PLACED)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
