"""The main text of web pages, chosen by boosted trees over the elements of a page.

Every element and text run gets the log odds that all below it is main text, from its text and links, its names,
depth and neighbours. An element is then taken whole, left out whole or opened, whichever agrees best with all that
is said about what it holds. So no choice within an element can contradict one for the element.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidepool.llm.boosted_trees import BoostedTrees, fit
from tidepool.llm.columns import add_text_columns
from tidepool.llm.dom import TEXT, Blocks
from tidepool.llm.page_layouts import MAIN, PageMaker

#: So many example pages are learned from.
PAGES = 600
#: What an element's own odds count, beside those of a text run.
OWN = 0.5
#: Opening an element with several parts needs so much more in its favour.
OPENING = 3.0
#: Names with less odds either way say nothing about what is below them.
TELLING = 0.7


def summed_up(levels: list[np.ndarray], parent: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each node's value and those of all nodes below it."""
    total = values.astype(float)
    for level in levels[:0:-1]:
        np.add.at(total, parent[level], total[level])
    return total


@dataclass
class Names:
    """How much an element's name, and each word in its class, id and role, speaks for main text."""

    odds: dict[str, float]

    @classmethod
    def learned(cls, names: list[tuple[str, ...]], main: np.ndarray, other: np.ndarray) -> Names:
        seen = defaultdict(lambda: [1.0, 1.0])
        for kinds, flags in enumerate((other, main)):
            for word, n in Counter(w for i in np.flatnonzero(flags) for w in set(names[i])).items():
                seen[word][kinds] += n
        share = main.sum() / max(other.sum(), 1)
        return cls({w: float(np.log(m / o / share)) for w, (o, m) in seen.items()})

    def __call__(self, names: list[tuple[str, ...]]) -> tuple[np.ndarray, np.ndarray]:
        """Of each node: the odds of its element name, and the sum of those of its other words."""
        known = {n: (self.odds.get(n[0], 0.0), sum(self.odds.get(w, 0.0) for w in n[1:])) for n in set(names)}
        return tuple(np.array([known[n] for n in names], float).reshape(-1, 2).T)


def features(blocks: Blocks, levels: list[np.ndarray], names: Names) -> np.ndarray:
    """A row of numbers for each node."""
    parent, depth = np.array(blocks.parent, np.int64), np.array(blocks.depth, float)
    leaf = np.array([n[0] == TEXT for n in blocks.names], bool)
    size = np.array([len(t) for t in blocks.texts], float)
    stops = np.array([t.count(". ") + t.endswith((".", "?", "!")) for t in blocks.texts], float)
    chars, linked, ends, texts = (summed_up(levels, parent, x) for x in (size, np.array(blocks.linked, float), stops, leaf.astype(float)))
    tag, words = names(blocks.names)
    # What the names of elements above say, at the least and at the most.
    nearest = tag + words
    least, most = np.minimum(tag, 0) + np.minimum(words, 0), np.maximum(words, 0) + np.maximum(tag, 0)
    for level in levels[1:]:
        nearest[level] = np.where(np.abs(nearest[level]) > TELLING, nearest[level], nearest[parent[level]])
        least[level], most[level] = np.minimum(least[level], least[parent[level]]), np.maximum(most[level], most[parent[level]])
    pages = np.array(blocks.pages, np.int64)
    page = np.searchsorted(pages, np.arange(len(parent)), "right") - 1
    whole = np.maximum(chars[pages][page], 1)
    before = np.cumsum(size) - size
    root = parent == np.arange(len(parent))
    siblings = np.bincount(parent[~root], minlength=len(parent))[parent].astype(float)
    around = (chars[parent] - chars) / np.maximum(siblings - 1, 1)
    linked_around = (linked[parent] - linked) / np.maximum(chars[parent] - chars, 1)
    return np.stack([tag, words, nearest, least, most, np.log1p(chars), linked / np.maximum(chars, 1), np.log1p(chars / np.maximum(texts, 1)), ends / np.maximum(texts, 1), np.log1p(texts),
                     depth, chars / whole, (before - before[pages][page]) / whole, np.log1p(siblings), np.log1p(np.maximum(around, 0)), linked_around, leaf], axis=1)


def decoded(levels: list[np.ndarray], parent: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """Which nodes are taken: of all ways to take, leave out or open elements, the one that the odds favour most."""
    whole = summed_up(levels, parent, odds)
    parts = np.bincount(parent[parent != np.arange(len(parent))], minlength=len(parent))
    filled, opened = parts > 0, np.where(parts > 1, -OPENING, 0.0)
    best = np.abs(whole)
    for level in levels[::-1]:
        best[level] = np.where(filled[level], np.maximum(np.abs(whole[level]), opened[level]), np.abs(whole[level]))
        inner = level[parent[level] != level]
        np.add.at(opened, parent[inner], best[inner])
    decided, taken = np.zeros(len(odds), bool), np.zeros(len(odds), bool)
    for level in levels:
        above = parent[level]
        follows = decided[above] & (above != level)
        own = ~filled[level] | (np.abs(whole[level]) >= opened[level])
        taken[level] = np.where(follows, taken[above], own & (whole[level] > 0))
        decided[level] = follows | own
    return taken


@dataclass
class PageModel:
    names: Names
    trees: BoostedTrees

    def main_texts(self, pages: list[str | None]) -> list[str]:
        """Each page's blocks of main text, with an empty line between them."""
        blocks = Blocks()
        for html in pages:
            blocks.add_page(html or "")
        levels, parent = blocks.levels(), np.array(blocks.parent, np.int64)
        leaf = np.array([n[0] == TEXT for n in blocks.names], bool)
        odds = self.trees(features(blocks, levels, self.names)) * np.where(leaf, 1, OWN)
        found = np.flatnonzero(decoded(levels, parent, odds) & leaf)
        cuts = np.searchsorted(found, [*blocks.pages, len(parent)])
        return ["\n\n".join(blocks.texts[i] for i in found[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]


def fit_pages(pages: int = PAGES, seed: int = 3) -> PageModel:
    """Learn from example pages of common layouts, whose main text is known."""
    maker, blocks = PageMaker(seed), Blocks()
    for _ in range(pages):
        blocks.add_page(maker.page())
    levels, parent = blocks.levels(), np.array(blocks.parent, np.int64)
    leaf = np.array([n[0] == TEXT for n in blocks.names], bool)
    main = summed_up(levels, parent, np.array([MAIN in t for t in blocks.texts]))
    texts = summed_up(levels, parent, leaf)
    whole, none = (main == texts) & (texts > 0), (main == 0) & (texts > 0)
    names = Names.learned(blocks.names, whole & ~leaf, none & ~leaf)
    # Elements with both kinds of text are opened in any case; nothing is learned from them.
    clear = whole | none
    return PageModel(names, fit(features(blocks, levels, names)[clear], whole[clear]))


def add_main_text(pages: DataFrame, model: PageModel, html_col: str = "html", keep=None) -> DataFrame:
    """Append `text`, the main text of a page, and its number of characters `n_chars`.

    Character references are decoded, and white space of any kind within a block is one space. A null or empty page, and one without
    main text, has an empty text. New columns replace input columns with their names; `keep` names those to return.
    """
    def extract(html: pa.Array) -> dict:
        texts = model.main_texts(html.to_pylist())
        return {"text": texts, "n_chars": [len(t) for t in texts]}

    return add_text_columns(pages, html_col, extract, {"text": "string", "n_chars": "long"}, keep)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return add_main_text(spark.read.parquet(f"{folder}/pages.parquet"), fit_pages(), keep=["page_id", "url"])
