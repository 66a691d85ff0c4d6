"""ProbMinHash signatures of weighted shingles.

Each shingle of a text sends arrivals at random times, at a rate that rises with its count, to random registers; a register
keeps the first shingle to arrive. Two texts agree in a register with their probability Jaccard similarity. Times
depend on the shingle alone, so a shingle stops once its next arrival comes after every register's first.
"""

from __future__ import annotations

import numpy as np

from tidepool.llm.arrays import Spans, Words, mix, window_starts

SHINGLE = 5
ROWS, BANDS = 8, 40
REGISTERS = ROWS * BANDS
#: Arrivals that shingles still at work make at a time, after their first.
AT_ONCE = 16


def shingles(words: Words, spans: Spans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct runs of five words, their counts, and bounds by text; a shorter text is one run."""
    n = words.counts
    start = window_starts(words.bounds, SHINGLE)
    text = np.repeat(np.arange(len(n)), np.maximum(n - SHINGLE + 1, 0))
    short = np.flatnonzero((n > 0) & (n < SHINGLE))
    hashes = np.concatenate([spans(start, start + SHINGLE), spans(words.bounds[short], words.bounds[short + 1])])
    text = np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return hashes[first], np.diff(np.append(first, len(hashes))), np.searchsorted(text[first], np.arange(len(n) + 1))



def arrivals(hashes: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Waiting time at rate 1 before each shingle's arrival of this number, and the register it goes to."""
    draw = mix(hashes + (number * 2 + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    wait = -np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2.0**53)
    return wait, (mix(draw) % np.uint64(REGISTERS)).astype(np.int64)


def signatures(hashes: np.ndarray, counts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The shingle that came first in each register, by text; all 0 for a text without shingles."""
    texts = len(bounds) - 1
    rate = 1 + np.log(counts)  # one phrase repeated over and over doesn't make texts alike
    text = np.repeat(np.arange(texts), np.diff(bounds))
    first = np.full(texts * REGISTERS, np.inf)
    at, time, made, seen = np.arange(len(hashes)), np.zeros(len(hashes)), 0, []
    while len(at):
        step = np.arange(made, made + (AT_ONCE if made else 1))
        wait, register = arrivals(hashes[at][:, None], step)
        times = time[:, None] + np.cumsum(wait / rate[at][:, None], axis=1)
        place = text[at][:, None] * REGISTERS + register
        useful = times < first[place]
        np.minimum.at(first, place[useful], times[useful])
        seen.append((place[useful], times[useful], np.broadcast_to(at[:, None], place.shape)[useful]))
        last = first.reshape(texts, REGISTERS).max(axis=1)
        more = times[:, -1] < last[text[at]]
        at, time, made = at[more], times[more, -1], made + len(step)
    out = np.zeros(texts * REGISTERS, np.uint64)
    for place, times, which in seen:
        won = times == first[place]
        out[place[won]] = hashes[which[won]]
    return out.reshape(texts, REGISTERS)


def bands(signature: np.ndarray) -> np.ndarray:
    """A hash of each band of registers, by text."""
    rows = signature.reshape(len(signature), BANDS, ROWS)
    out = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2]).copy()
    for i in range(ROWS):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, i])
    return out.view(np.int64)
