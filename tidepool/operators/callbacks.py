"""User callbacks on DataFrames, for logic the built-in functions cannot express.

Prefer passing ``Column`` expressions: they stay inside Spark's generated code. Python callbacks
run on Arrow batches (pandas), never row by row:

* ``map_rows``          - scalar map / key selector / record interceptor (a column or a pandas UDF)
* ``flat_map_rows``     - one row to zero or more rows (``mapInPandas``)
* ``reduce_by_key``     - associative reduce per key: partial reduce per task, then per key
* ``process_windows``   - a whole window's rows to a function that emits rows (``applyInPandas``)
* ``update_state``      - fold new rows into per-key state on a stream (``applyInPandasWithState``)
* ``for_each_batch``    - a transform plus a custom sink per micro-batch
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

# Ship this module's helpers to Python workers by value, so tasks run where the package is absent.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def map_rows(df: DataFrame, name: str, fn: Column | Callable[[pd.Series], pd.Series],
             inputs: list[str] | None = None, return_type: str = "string") -> DataFrame:
    """Add column ``name``: a Column expression, or a vectorized function of pandas Series."""
    if isinstance(fn, Column):
        return df.withColumn(name, fn)
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(name, udf(*[F.col(c) for c in (inputs or [])]))


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Each Arrow batch of rows to any number of output rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def reduce_by_key(df: DataFrame, keys: list[str], value: str,
                  fn: Callable[[pd.Series], object], schema: str) -> DataFrame:
    """Reduce ``value`` per key with an associative, commutative ``fn`` (a Series to one value).

    Each task first reduces its own rows per key; only those partial results are shuffled and
    reduced again, so a hot key costs one partial row per task.
    """

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reduced = None
        for batch in batches:
            part = batch.groupby(keys, dropna=False, sort=False)[value].agg(fn).reset_index()
            both = part if reduced is None else pd.concat([reduced, part], ignore_index=True)
            # Only one reduced row per key is kept between Arrow batches.
            reduced = both.groupby(keys, dropna=False, sort=False)[value].agg(fn).reset_index()
        if reduced is not None:
            yield reduced

    def final(group: pd.DataFrame) -> pd.DataFrame:
        out = group[keys].iloc[:1].copy()
        out[value] = [fn(group[value])]
        return out

    partials = df.select(*keys, value).mapInPandas(partial, schema)
    return partials.groupBy(*keys).applyInPandas(final, schema)


def process_windows(df: DataFrame, group: list[Column | str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                    schema: str) -> DataFrame:
    """Give all rows of each group (for example a time window and a key) to ``fn`` at once.

    One group is held in one task's memory, so the grouping must keep groups bounded (windows of a
    fixed length, keys split by window).
    """
    return df.groupBy(*group).applyInPandas(fn, schema)


def update_state(stream: DataFrame, keys: list[str], fn, output_schema: str, state_schema: str,
                 mode: str = "append") -> DataFrame:
    """Fold each key's new rows into its stored state across micro-batches and restarts.

    ``fn(key, batches, state)`` follows ``applyInPandasWithState``: it reads and updates
    ``state`` and yields output frames. State is checkpointed with the query.
    """
    return stream.groupBy(*keys).applyInPandasWithState(fn, output_schema, state_schema, mode,
                                                        GroupStateTimeout.NoTimeout)


def for_each_batch(transform: Callable[[DataFrame], DataFrame],
                   sink: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function applying a DataFrame transform, then a custom sink."""

    def run(batch: DataFrame, batch_id: int) -> None:
        sink(transform(batch), batch_id)

    return run
