"""Keep documents whose lines are mostly content, as a linear-chain conditional random field labels them.

Each line gets features of its characters and repeats. The field scores a labelling by these features and by
which labels follow each other; its weights are fitted by maximum likelihood on documents of known quality. Viterbi decoding then finds the likeliest labels of a
text's lines together, so an odd line amid prose stays content.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.columns import add_text_columns
from tidepool.llm.statistics import Texts

#: Documents that the weights are fitted on, and the lines of the stretches that they are cut into for that.
FIT_DOCUMENTS, FIT_LINES = 1000, 40
#: Features of a line, the last of them for the line as such.
WIDTH = 9
BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
TYPES = {**dict.fromkeys(BASE, "long"), "content_share": "double", "base_failed": "boolean", "kept": "boolean"}


def line_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line that has a word, and the bounds of each text's such lines."""
    byte_bounds = np.append(texts.line_start, len(texts.data))
    rows = np.stack([*texts.shares(byte_bounds, texts.word_line_bounds), texts.repeated_line, texts.line_words < 4,
                     np.ones(len(texts.line_words))], axis=1)
    rows *= np.log2(1 + texts.line_words)[:, None] / 4  # a long line says more than a short one
    filled = texts.line_words > 0
    return rows[filled], np.concatenate([[0], np.cumsum(filled)])[texts.line_bounds]


class LineField:
    """Two labels, 0 boilerplate and 1 content. Weights: one row a label for lines, and one for each pair."""

    def __init__(self, line: np.ndarray, pair: np.ndarray):
        self.line, self.pair = line, pair

    @classmethod
    def fit(cls, features: list[np.ndarray], labels: list[np.ndarray], weight: np.ndarray, steps: int = 80, rate: float = 0.15) -> LineField:
        """Maximum likelihood of labelled sequences, by gradient ascent (Adam); each sequence has a weight."""
        size = np.array([len(f) for f in features])
        width = features[0].shape[1]
        inside = np.arange(size.max()) < size[:, None]
        padded, known = np.zeros((*inside.shape, width)), np.zeros(inside.shape, int)
        padded[inside], known[inside] = np.concatenate(features), np.concatenate(labels)
        at = np.eye(2)[known] * inside[..., None]
        seen_line = np.einsum("n,nlk,nlf->kf", weight, at, padded)
        seen_pair = np.einsum("n,nlj,nlk->jk", weight, at[:, :-1], at[:, 1:])
        field, state = cls(np.zeros((2, width)), np.zeros((2, 2))), np.zeros((2, 2 * width + 4))
        for step in range(1, steps + 1):
            one, two = field.expected(padded, size, inside, weight)
            values = np.concatenate([field.line.ravel(), field.pair.ravel()])
            gradient = np.concatenate([(seen_line - one).ravel(), (seen_pair - two).ravel()]) - 1e-3 * values
            state[0] = 0.9 * state[0] + 0.1 * gradient
            state[1] = 0.99 * state[1] + 0.01 * gradient**2
            values = values + rate * state[0] / (1 - 0.9**step) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-9)
            field = cls(values[:-4].reshape(2, width), values[-4:].reshape(2, 2))
        return field

    @classmethod
    def fit_documents(cls, features: list[np.ndarray], good: np.ndarray) -> LineField:
        """Fit on documents of known quality. Lines of good ones are content. In the others, a first fit that
        takes each line alone says which lines are boilerplate. Without both kinds, every line is content."""
        if len(set(good.tolist())) < 2:
            return cls(np.outer([0, 1], np.eye(WIDTH)[-1]), np.zeros((2, 2)))
        size = np.array([len(f) for f in features])
        weight = (0.5 / np.bincount(good, minlength=2))[good]
        lines, of = np.concatenate(features), np.repeat(good, size)
        alone = cls.fit(list(lines[:, None]), list(of[:, None]), np.repeat(weight / size, size))
        labels = np.where(of == 1, 1, (lines @ alone.line.T).argmax(1))
        # Sequences are padded to the longest, so long documents are cut; a line counts as much as before.
        cuts = np.concatenate([np.arange(end - n, end, FIT_LINES) for n, end in zip(size, np.cumsum(size))])[1:]
        return cls.fit(np.split(lines, cuts), np.split(labels, cuts), np.repeat(weight / size, -(-size // FIT_LINES)))

    def expected(self, padded, size, inside, weight) -> tuple[np.ndarray, np.ndarray]:
        """Expected feature sums of lines and of neighbouring labels, by forward and backward passes."""
        score, length = padded @ self.line.T, padded.shape[1]
        ahead, back = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for i in range(1, length):
            ahead[:, i] = score[:, i] + np.logaddexp(ahead[:, i - 1, :1] + self.pair[0], ahead[:, i - 1, 1:] + self.pair[1])
        for i in range(length - 2, -1, -1):
            after = score[:, i + 1] + back[:, i + 1]
            back[:, i] = np.where(inside[:, i + 1, None], np.logaddexp(after[:, :1] + self.pair[:, 0], after[:, 1:] + self.pair[:, 1]), 0)
        total = np.logaddexp(*ahead[np.arange(len(size)), size - 1].T)[:, None, None]
        each = np.exp(ahead + back - total) * inside[..., None]
        both = ahead[:, :-1, :, None] + self.pair + (score + back)[:, 1:, None, :] - total[..., None]
        both = np.exp(np.minimum(both, 0)) * inside[:, 1:, None, None]
        return np.einsum("n,nlk,nlf->kf", weight, each, padded), np.einsum("n,nljk->jk", weight, both)

    def labels(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The likeliest labels (Viterbi) of each sequence's lines; sequences advance together."""
        score = features @ self.line.T
        came = np.zeros((len(score), 2), np.int8)
        size = np.diff(bounds)
        order = np.argsort(-size, kind="stable")
        first, size = bounds[:-1][order], size[order]
        best = score.copy()
        steps = int(size[0]) if len(size) else 0
        active = [int(n) for n in np.searchsorted(-size, -np.arange(steps), "left")]
        for i in range(1, steps):
            at = first[: active[i]] + i
            ways = best[at - 1][:, :, None] + self.pair
            came[at] = ways.argmax(1)
            best[at] += ways.max(1)
        labels = np.zeros(len(score), np.int8)
        ends = (first + size - 1)[size > 0]
        labels[ends] = best[ends].argmax(1)
        for i in range(steps - 1, 0, -1):
            at = first[: active[i]] + i
            labels[at - 1] = came[at, labels[at]]
        return labels


def fit_line_field(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   quality_col: str = "quality", documents: int = FIT_DOCUMENTS) -> LineField:
    """Fit on a bounded sample of labelled documents, chosen by a hash of their ids."""
    sample = labels.where(F.col(quality_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(quality_col).cast("int").alias("good"))
    # As many of either quality, where there are.
    sample = sample.where("good = 0").orderBy(F.xxhash64("id")).limit(documents // 2).unionByName(
        sample.where("good = 1").orderBy(F.xxhash64("id")).limit(documents // 2))
    chosen = docs.join(F.broadcast(sample), docs[id_col] == F.col("id")).select(F.col("good"), F.col(text_col).alias("text"))

    def lines(text):
        rows, bounds = line_features(Texts(text))
        return {"lines": [rows[a:b].astype(np.float32).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]}

    rows = add_text_columns(chosen, "text", lines, {"lines": "binary"}, keep=["good"]).where("length(lines) > 0").orderBy("lines").toArrow()
    features = [np.frombuffer(x, np.float32).reshape(-1, WIDTH).astype(float) for x in rows["lines"].to_pylist()]
    return LineField.fit_documents(features, rows["good"].to_numpy())


def judge_lines(docs: DataFrame, field: LineField, text_col: str = "text", least_content: float = 0.5, keep=None) -> DataFrame:
    """Append each document's counts, the share of its words in content lines, and whether it is kept.

    A document fails at once with under 50 words, or when over half its words lie in 3-word windows that recur
    in it; the others are kept if at least `least_content` of their words are in content lines. A null or empty
    text has no words and fails. New columns replace input columns with their names.
    """
    def judge(text):
        texts = Texts(text)
        counts = texts.counts()
        features, bounds = line_features(texts)
        words = texts.line_words[texts.line_words > 0]
        content = np.concatenate([[0], np.cumsum(words * field.labels(features, bounds))])[bounds]
        share = np.diff(content) / np.maximum(counts["n_words"], 1)
        failed = (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])
        return counts | {"content_share": share, "base_failed": failed, "kept": ~failed & (share >= least_content)}

    return add_text_columns(docs, text_col, judge, TYPES, keep)


def content_line_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: quality counts, and whether its lines are mostly content."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    field = fit_line_field(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judge_lines(docs, field, keep=["doc_id"])
