"""Mergeable frequency summaries for heavy hitters.

Each task reduces its share of the items to a Misra-Gries summary of at most ``k`` counters
(exact counts per Arrow batch, then the summary rule: subtract the (k+1)-th largest count and keep
the positive rest). Only these summaries are shuffled and summed per item. Every estimate is low by
at most ``N / (k + 1)`` for N items in total, the same bound as one summary over all the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Ship this module's functions to Python workers by value, so tasks run even where the package is
# not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts[counts > cut] - cut
    return kept


def misra_gries(items: Iterator[pd.DataFrame], column: str, k: int) -> Iterator[pd.DataFrame]:
    """Per task: one summary row per kept item, plus one row with a null item and the item total."""
    counts = pd.Series(dtype="int64")
    total = 0
    for batch in items:
        values = batch[column].dropna()
        total += len(values)
        counts = counts.add(values.value_counts(), fill_value=0).astype("int64")
        if len(counts) > 4 * k:
            counts = _reduce(counts, k)
    counts = _reduce(counts, k)
    out = pd.DataFrame({column: counts.index.astype(object), "count": counts.to_numpy(dtype="int64")})
    yield pd.concat([out, pd.DataFrame({column: [None], "count": [total]})], ignore_index=True)


def heavy_hitters(df: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """Items whose share of all items is at least ``support``, with estimated counts.

    Reports every item with true count >= support * N, none below (support - error) * N, and each
    estimate is within error * N (low side) of the true count.
    """
    k = math.ceil(2 / error)
    schema = f"{column} string, count long"
    summaries = df.select(column).mapInPandas(lambda it: misra_gries(it, column, k), schema)
    merged = summaries.groupBy(column).agg(F.sum("count").alias("est_count"))
    n = df.select(column).filter(F.col(column).isNotNull()).agg(F.count(F.lit(1))).scalar()
    threshold = (support - error / 2) * n
    return merged.filter(F.col(column).isNotNull() & (F.col("est_count") >= threshold)) \
        .select(column, F.col("est_count").cast("long"))
