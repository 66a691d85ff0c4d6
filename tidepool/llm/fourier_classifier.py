"""Score document quality with a ridge regression on random Fourier features.

Statistics of each document pass through random cosines, whose inner products approximate a Gaussian kernel,
so a linear fit on them draws curved borders. The fit needs only the sums of its normal equations, which
partitions add up on their own. Isotonic regression then turns raw scores into shares of good documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.columns import add_text_columns
from tidepool.llm.saving import saved
from tidepool.llm.statistics import Texts

#: At most so many labelled documents are learned from, chosen by a hash of their ids.
FIT_DOCUMENTS = 20_000
WAVES = 256
#: Statistics are about 0 to 1; this is the distance at which documents count as unlike.
REACH = 0.5
RIDGE = 1e-3
#: Raw scores, about -0.5 to 1.5, are calibrated in steps of this many a unit.
STEPS = 200
TYPES = {"score": "double", "predicted": "int"}


def document_statistics(texts: Texts) -> np.ndarray:
    """A row of numbers, each about 0 to 1, for each text. An empty text has all 0."""
    counts = texts.counts()
    words = np.maximum(counts["n_words"], 1)
    lines = np.maximum(np.diff(texts.line_bounds), 1)
    return np.stack([*texts.shares(texts.bounds, texts.words.bounds), counts["n_dup_lines"] / lines,
                     np.minimum(counts["word_chars"] / words / 20, 1), np.minimum(np.log10(1 + counts["n_words"]) / 6, 1)], axis=1)


STATISTICS = 9


def waves(statistics: np.ndarray) -> np.ndarray:
    """Random Fourier features of rows of statistics, and a constant."""
    draw = np.random.default_rng(11)
    turns, shifts = draw.normal(0, 1 / REACH, (STATISTICS, WAVES)), draw.uniform(0, 2 * np.pi, WAVES)
    return np.concatenate([np.cos(statistics @ turns + shifts) * np.sqrt(2 / WAVES), np.ones((len(statistics), 1))], axis=1)


@dataclass
class Model:
    """Weights of the waves, and the calibrated score at each step of the raw score."""

    weights: np.ndarray
    calibrated: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        if not len(self.weights):
            return np.full(len(statistics), 0.5)
        return np.interp(waves(statistics) @ self.weights, np.arange(len(self.calibrated)) / STEPS - 0.5, self.calibrated)


def isotonic(mean: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The nearest non-decreasing values, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for value, much in zip(mean, weight):
        pools.append([value, much, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (a, m, i), (b, n, j) = pools[-2:]
            pools[-2:] = [[(a * m + b * n) / (m + n), m + n, i + j]]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                quality_col: str = "quality", documents: int = FIT_DOCUMENTS) -> Model:
    """Learn from at most `documents` rows of labels, quality 0 or 1. Without both, all scores are 0.5."""
    sample = labels.where(F.col(quality_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(quality_col).cast("double").alias("good"))
    sample = sample.orderBy(F.xxhash64("id"), "id").limit(documents)
    chosen = docs.join(F.broadcast(sample), docs[id_col] == F.col("id")).select("good", F.col(text_col).alias("text"))
    rows = add_text_columns(chosen, "text", lambda t: {"row": list(document_statistics(Texts(t)))}, {"row": "array<double>"}, keep=["good"])
    # Few and small rows: read twice below, so that the texts are read once.
    rows = saved(rows.repartition(8))

    def add_up(batches):
        total = np.zeros((WAVES + 1, WAVES + 2))
        for batch in batches:
            made = waves(np.array(batch["row"].to_pylist()).reshape(-1, STATISTICS))
            total += made.T @ np.column_stack([made, batch["good"].to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    total = sum(np.frombuffer(r.sums).reshape(WAVES + 1, WAVES + 2) for r in rows.mapInArrow(add_up, "sums binary").collect())
    count, good = total[-1, -2:]
    if not 0 < good < count:
        return Model(np.zeros(0), np.zeros(0))
    weights = np.linalg.solve(total[:, :-1] + RIDGE * count / WAVES * np.eye(WAVES + 1), total[:, -1])

    def bins(batches):
        for batch in batches:
            raw = waves(np.array(batch["row"].to_pylist()).reshape(-1, STATISTICS)) @ weights
            yield pa.RecordBatch.from_pydict({"bin": np.clip(np.round((raw + 0.5) * STEPS), 0, 2 * STEPS).astype(int), "good": batch["good"]})

    found = rows.mapInArrow(bins, "bin long, good double").groupBy("bin").agg(F.avg("good").alias("mean"), F.count("*").alias("n")).orderBy("bin").collect()
    at, value = [r.bin for r in found], isotonic([r["mean"] for r in found], [r.n for r in found])
    return Model(weights, np.interp(np.arange(2 * STEPS + 1), at, value))


def score_quality(docs: DataFrame, model: Model, text_col: str = "text", keep=None) -> DataFrame:
    """Append a score from 0 to 1, and 1 as prediction where it is at least 0.5.

    The text alone decides; a null text scores as an empty one. New columns replace input columns with their names.
    """
    def score(text):
        scores = np.clip(model(document_statistics(Texts(text))), 0, 1)
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return add_text_columns(docs, text_col, score, TYPES, keep)


def held_out(id_col: str = "doc_id", folds: int = 3, fold: int = 1) -> Column:
    """Whether a document is set aside for testing, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: a quality score learned from labels outside the held-out third."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out()))
    scored = score_quality(docs, model, keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
