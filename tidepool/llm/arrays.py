"""Array views of text columns: bytes, words and 64-bit hashes of spans, without a Python loop per row."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
#: Bytes that separate words: space and U+0009 to U+000D.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: From this size on, some regular strings have equal span hashes.
REGULAR = 1024


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and each text's bounds in it (one more than texts). A null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if column.buffers()[2] is None:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(column.buffers()[2], np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(column: pa.Array, most_bytes: int = 1 << 20):
    """(first, end) row ranges of at most so many text bytes each; a longer text has a range of its own."""
    _, bounds = text_bytes(column)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most_bytes, "right")) - 1)
        yield first, end
        first = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all its 64 bits."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


_POWERS: list[np.ndarray] = []


def powers(n: int) -> list[np.ndarray]:
    """At least the first n powers of the hash base and of its inverse, modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) < n:
        up, down = np.full(max(n, 1 << 20), BASE, np.uint64), np.full(max(n, 1 << 20), INVERSE, np.uint64)
        up[0] = down[0] = 1
        _POWERS[:] = np.cumprod(up), np.cumprod(down)
    return _POWERS


class Spans:
    """Hashes of any spans of a sequence of 64-bit values, from one running sum."""

    def __init__(self, values: np.ndarray):
        up, self.down = powers(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of each span [start, end) that depends on its values and length alone."""
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all windows of a fixed size, by their start."""
        n = max(0, len(self.sums) - size)
        return mix((self.sums[size : size + n] - self.sums[:n]) * self.down[:n] + U64(size))


def stretches(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of set flags; no run crosses a bound."""
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


class Words:
    """The words of each text: maximal runs of bytes other than space and U+0009 to U+000D."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.start, self.end = stretches(~SPACE[data], bounds)
        #: Bounds of each text's words (one more than texts).
        self.bounds = np.searchsorted(self.start, bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.start)

    def text_index(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """A hash of each word. Very long ones, which could be made alike on purpose, are told apart by their CRC-32 too."""
    hashes = Spans(data)(words.start, words.end)
    for i in np.flatnonzero(words.end - words.start >= REGULAR).tolist():
        hashes[i : i + 1] = mix(hashes[i : i + 1] ^ U64(zlib.crc32(data[words.start[i] : words.end[i]])))
    return hashes


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Starts of all windows of a size that lie within one text, ascending."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    total = int(counts.sum())
    return np.arange(total) + np.repeat(bounds[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of the positions 0 to total lie in a window of a size that begins at one of the starts."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + size, total), -1)
    return np.cumsum(change[:-1]) > 0
