"""Counts over texts and their lines that tell prose from boilerplate."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidepool.llm.arrays import SPACE, Spans, Words, covered, mix, text_bytes, window_starts


def among(chars: str) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[list(chars.encode())] = True
    return flags


SYMBOLS = among("#*$%&|<>")
UPPER = among("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTERS = UPPER | among("abcdefghijklmnopqrstuvwxyz")
DIGITS = among("0123456789")
MARKS = among("!?=_~^/\\{}[]")
STOPS = among(".,;:")
CONTINUES = (np.arange(256) & 0xC0) == 0x80


def sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each two bounds."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[bounds])


def found_again(hashes: np.ndarray) -> np.ndarray:
    """Which hashes occur twice or more."""
    ordered = np.sort(hashes)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(hashes), bool)
    return twice[np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)] == hashes


class Texts:
    """Words, lines and repeats of a few texts. Repeats are found by 64-bit hashes."""

    def __init__(self, column: pa.Array):
        self.data, self.bounds = text_bytes(column)
        self.words = Words(self.data, self.bounds)
        spans = Spans(self.data)
        self.word_spans = Spans(spans(self.words.start, self.words.end))
        newline = np.flatnonzero(self.data == 10)
        # A text's first line starts with it, the others after a line feed.
        lines_before = np.searchsorted(newline, self.bounds)
        #: Bounds of each text's lines.
        self.line_bounds = np.arange(len(self.bounds)) + lines_before
        text_of_line = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.line_bounds))
        first = np.zeros(len(text_of_line), bool)
        first[self.line_bounds[:-1]] = True
        self.line_start = np.empty(len(text_of_line), np.int64)
        self.line_start[first], self.line_start[~first] = self.bounds[:-1], newline + 1
        last = np.zeros(len(text_of_line), bool)
        last[self.line_bounds[1:] - 1] = True
        self.line_end = np.empty(len(text_of_line), np.int64)
        self.line_end[last], self.line_end[~last] = self.bounds[1:], newline
        self.word_line_bounds = np.append(np.searchsorted(self.words.start, self.line_start), len(self.words))
        self.line_words = np.diff(self.word_line_bounds)
        filled = np.flatnonzero(self.line_words)
        lines = mix(spans(self.line_start[filled], self.line_end[filled]) + text_of_line[filled].astype(np.uint64))
        again = np.ones(len(filled), bool)
        again[np.unique(lines, return_index=True)[1]] = False
        #: Lines with a word that equal an earlier line of their text.
        self.repeated_line = np.zeros(len(text_of_line), bool)
        self.repeated_line[filled] = again
        start = window_starts(self.words.bounds, 3)
        windows = mix(self.word_spans(start, start + 3) + np.repeat(np.arange(len(self.words.counts)), np.maximum(self.words.counts - 2, 0)).astype(np.uint64))
        #: Words in 3-word windows that their text holds twice or more.
        self.repeated_word = covered(start[found_again(windows)], 3, len(self.words))

    def counts(self) -> dict[str, np.ndarray]:
        return {"n_words": self.words.counts, "word_chars": sums(~(CONTINUES | SPACE)[self.data], self.bounds),
                "n_symbols": sums(SYMBOLS[self.data], self.bounds), "n_dup_lines": sums(self.repeated_line, self.line_bounds),
                "n_repeat_words": sums(self.repeated_word, self.words.bounds)}

    def shares(self, bounds: np.ndarray, word_bounds: np.ndarray) -> list[np.ndarray]:
        """Shares from 0 to 1 for the pieces between bounds; the same places are given in bytes and in words."""
        size, words = np.maximum(np.diff(bounds), 1), np.maximum(np.diff(word_bounds), 1)
        count = {name: sums(flags[self.data], bounds) for name, flags in
                 dict(symbols=SYMBOLS, upper=UPPER, letters=LETTERS, digits=DIGITS, marks=MARKS, stops=STOPS).items()}
        return [np.minimum(count["symbols"] / words, 1), count["upper"] / np.maximum(count["letters"], 1), count["digits"] / size,
                np.minimum(count["marks"] / words, 1), np.minimum(count["stops"] / words, 1),
                sums(self.repeated_word, word_bounds) / words]
