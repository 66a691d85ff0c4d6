"""Token ids of texts, encoding each distinct word once a worker."""

from __future__ import annotations

import os
import sys
from itertools import chain
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from tidepool.llm.arrays import SPACE, Spans, text_bytes

#: So many words stay known in a worker, at about 50 bytes each.
MOST_WORDS = 1_200_000
GAP = SPACE.copy()
GAP[0x1C:0x20] = True


def word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their tokens: at white space that follows anything else.

    The byte-level pattern never lets a token run from other characters into white space. After a character that
    may be white space outside ASCII no cut is made.
    """
    before = np.concatenate([np.zeros(3, np.uint8), data])
    one, two, three = before[2:-1], before[1:-2], before[:-3]
    wide = (one >= 0x80) & (((three >= 0xE1) & (three <= 0xE3)) | ((two == 0xC2) & ((one == 0x85) | (one == 0xA0))))
    cut = SPACE[data] & ~GAP[one] & ~wide
    cut[bounds[:-1][np.diff(bounds) > 0]] = True
    return np.flatnonzero(cut)


class TokenIds:
    """Ids of whole texts by a byte-level tokenizer file, each text followed by an end id."""

    def __init__(self, path: str, end_id: int):
        # A task has one core; threads of its own would only hold memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_file(path), end_id
        self.forget()

    def forget(self) -> None:
        #: Hashes of known words, ascending, and the slot of each.
        self.known, self.slot = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        #: Ids of all slots in a row, and where each begins. The end id stands in slot 0.
        self.ids, self.start, self.size = np.array([self.end_id], np.uint32), np.zeros(1, np.int64), np.ones(1, np.int64)

    @classmethod
    def of_worker(cls, path: str, end_id: int) -> TokenIds:
        """One for each worker process, which runs many tasks: known words stay known."""
        kept = sys.modules.setdefault("tidepool_worker_tokenizers", SimpleNamespace(by_path={}))
        if (path, end_id) not in kept.by_path:
            kept.by_path[path, end_id] = cls(path, end_id)
        return kept.by_path[path, end_id]

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and each text's bounds in them."""
        data, bounds = text_bytes(column)
        start = word_starts(data, bounds)
        end = np.append(start[1:], len(data))
        hashes, first, which = np.unique(Spans(data)(start, end), return_index=True, return_inverse=True)
        slots = self.slots(hashes, data, start[first], end[first])[which]
        slots = np.insert(slots, np.searchsorted(start, bounds[1:]), 0)
        size = self.size[slots]
        place = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(self.start[slots] - place[:-1], size) + np.arange(place[-1])]
        return ids, np.concatenate([[0], place[1:][slots == 0]])

    def slots(self, hashes: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The slot of each word; its hashes ascend. Words seen for the first time are encoded."""
        if len(self.known) > MOST_WORDS:
            self.forget()
        at = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(at == len(self.known)) if not len(self.known) else np.flatnonzero(self.known[np.minimum(at, len(self.known) - 1)] != hashes)
        if len(new):
            text = data.tobytes()
            words = [text[a:b].decode() for a, b in zip(start[new].tolist(), end[new].tolist())]
            found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            size = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.fromiter(chain.from_iterable(found), np.uint32, int(size.sum()))
            self.known = np.insert(self.known, at[new], hashes[new])
            self.slot = np.insert(self.slot, at[new], len(self.size) + np.arange(len(new)))
            self.start = np.append(self.start, len(self.ids) + np.cumsum(size) - size)
            self.size, self.ids = np.append(self.size, size), np.append(self.ids, ids)
            at = np.searchsorted(self.known, hashes)
        return self.slot[at]
