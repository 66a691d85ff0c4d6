"""CRC-32 of many spans of a byte array at once, and of spans joined together."""

from __future__ import annotations

import zlib

import numpy as np

#: Longer spans are few; each is summed on its own.
LONG = 48


def _one_byte_on(crc: np.ndarray) -> np.ndarray:
    return TABLE[crc & 0xFF] ^ (crc >> np.uint32(8))


TABLE = np.arange(256, dtype=np.uint32)
for _ in range(8):
    TABLE = np.where(TABLE & 1, (TABLE >> np.uint32(1)) ^ np.uint32(0xEDB88320), TABLE >> np.uint32(1))

#: What each byte of a CRC turns into when 0 to LONG zero bytes follow.
MOVED = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
for _ in range(LONG):
    MOVED.append(_one_byte_on(MOVED[-1]))
MOVED = np.stack(MOVED)


def crc32s(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span [start, end) of bytes."""
    size = end - start
    order = np.argsort(-size, kind="stable")
    long = int(np.searchsorted(-size[order], -LONG))
    out = np.empty(len(size), np.uint32)
    for i in order[:long].tolist():
        out[i] = zlib.crc32(data[start[i] : end[i]])
    order = order[long:]
    begin, steps = start[order], np.searchsorted(-size[order], -np.arange(LONG))
    crc = np.full(len(order), 0xFFFFFFFF, np.uint32)
    for i, n in enumerate(steps.tolist()):
        if not n:
            break
        crc[:n] = TABLE[(crc[:n] ^ data[begin[:n] + i]) & 0xFF] ^ (crc[:n] >> np.uint32(8))
    out[order] = ~crc
    return out


def joined(first: np.ndarray, second: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings in a row, from that of each and the size of the second, which is at most LONG."""
    moved = MOVED[size, 0, first & 0xFF]
    for k in (1, 2, 3):
        moved ^= MOVED[size, k, (first >> np.uint32(8 * k)) & 0xFF]
    return moved ^ second
