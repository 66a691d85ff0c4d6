"""An index of a set of words in which many patterns are searched at a time, from their first letter on.

The words are written backwards, one after the other with marks between them. All rotations of that text are sorted;
those that begin with a pattern's letters, read backwards, are an interval of ranks, which one step narrows by one
more letter. Words and patterns are bytes, one a letter, without zeros.
"""

from __future__ import annotations

import numpy as np

MARK = 0


def rotation_ranks(text: np.ndarray) -> np.ndarray:
    """The rank of the rotation that begins at each place, by sorting ever longer beginnings."""
    _, rank = np.unique(text, return_inverse=True)
    length, n = 1, len(text)
    while length < 2 * n:
        keys = rank * n + np.roll(rank, -length)
        distinct, rank = np.unique(keys, return_inverse=True)
        if len(distinct) == n:
            break
        length *= 2
    return rank


class WordIndex:
    """Intervals of ranks for words that begin with given letters. The words are distinct."""

    def __init__(self, letters: np.ndarray, bounds: np.ndarray):
        """All words' letters in a row, and each word's bounds in them (one more than words)."""
        self.size = len(letters) + len(bounds) - 1
        word = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        # A word's last letter comes first; its mark follows its first letter.
        place = bounds[word] + bounds[word + 1] - 1 - np.arange(len(letters)) + word
        text = np.full(self.size, MARK, np.uint8)
        text[place] = letters
        marks = bounds[1:] + np.arange(len(bounds) - 1)
        rank = rotation_ranks(text)
        #: The letter before each rotation, by rank.
        self.before = np.empty(self.size, np.uint8)
        self.before[rank] = np.roll(text, 1)
        #: Each letter with the ranks that it stands before: finding a pair counts all lesser letters and earlier ranks.
        self.steps = np.sort(self.before * np.int64(self.size + 1) + np.arange(self.size))
        self.alphabet = np.unique(letters)
        #: Once a word's end has been matched too, its rank is that of the mark before it in the text.
        self.word_ended = np.empty(len(marks), np.int64)
        self.word_ended[rank[np.roll(marks, 1)]] = np.arange(len(marks))

    def start(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The interval of all words' beginnings, n times."""
        return np.zeros(n, np.int64), np.full(n, len(self.word_ended), np.int64)

    def narrow(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each interval [low, high) after one more letter; it is empty if no word goes on so."""
        base = letter.astype(np.int64) * (self.size + 1)
        return np.searchsorted(self.steps, base + low), np.searchsorted(self.steps, base + high)

    def next_letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Letters that may follow each interval: (interval, letter) pairs, no more than the alphabet has for each."""
        width = np.minimum(high - low, len(self.alphabet))
        which = np.repeat(np.arange(len(low)), width)
        k = np.arange(len(which)) - np.repeat(np.cumsum(width) - width, width)
        wide = (high - low > len(self.alphabet))[which]
        letter = np.where(wide, self.alphabet[np.where(wide, k, 0)], self.before[np.where(wide, 0, low[which] + k)])
        pairs = np.unique(which * 256 + letter)
        pairs = pairs[pairs % 256 != MARK]
        return pairs // 256, (pairs % 256).astype(np.uint8)


def one_more_or_changed(index: WordIndex, letters: np.ndarray, bounds: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(pattern, word) where a word of the index has one letter changed or one more than the pattern.

    The first `exact` letters of a pattern must match; the difference lies behind them. A pair may come more than once.
    """
    size = np.diff(bounds)
    low, high = index.start(len(size))
    same = np.arange(len(size))
    # Patterns with their one difference behind them, and the words that still match.
    other, a, b = (np.zeros(0, np.int64) for _ in range(3))
    found = []
    for j in range(int(size.max(initial=0)) + 1):
        free = same[exact[same] <= j]
        which, letter = index.next_letters(low[free], high[free])
        new = free[which]
        new_a, new_b = index.narrow(low[new], high[new], letter)
        # One letter more: the pattern's own letter j, or its end, comes next.
        other, a, b = np.concatenate([other, new]), np.concatenate([a, new_a]), np.concatenate([b, new_b])
        ends = size[other] == j
        expected = np.full(len(other), MARK, np.uint8)
        expected[~ends] = letters[bounds[other[~ends]] + j]
        a, b = index.narrow(a, b, expected)
        found.append((other[ends & (b > a)], index.word_ended[a[ends & (b > a)]]))
        go = ~ends & (b > a)
        # Another letter in place of letter j.
        inside = np.flatnonzero(size[new] > j)
        inside = inside[letter[inside] != letters[bounds[new[inside]] + j]]
        other, a, b = (np.concatenate([x[go], y[inside]]) for x, y in ((other, new), (a, new_a), (b, new_b)))
        same = same[size[same] > j]
        low[same], high[same] = index.narrow(low[same], high[same], letters[bounds[same] + j])
        same = same[high[same] > low[same]]
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])
