"""New columns computed from a text column, a few megabytes of text at a time."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from tidepool.llm.arrays import slices
from tidepool.llm.saving import short_batches

#: Types that computed columns may have. A batch of empty values alone wouldn't show its type.
ARROW_TYPES = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary(),
               "array<double>": pa.list_(pa.float64()), "array<string>": pa.list_(pa.string())}


def add_text_columns(docs: DataFrame, text_col: str, compute: Callable[[pa.Array], dict], types: dict[str, str],
                     keep: Sequence[str] | None = None) -> DataFrame:
    """Append columns that `compute` makes from an array of texts; it returns a value list for each name.

    `keep` names the input columns to return, all by default. A new column replaces one with its name, in any case.
    """
    short_batches(docs.sparkSession)
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in types]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*(f"`{c}`" for c in keep)).schema),
                        *(f"`{name}` {kind}" for name, kind in types.items())])

    def run(batches):
        for batch in batches:
            text = batch.column(len(keep))
            for first, end in slices(text):
                made = compute(text.slice(first, end - first))
                yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(first, end - first) for i in range(len(keep))),
                                                  *(pa.array(made[name], ARROW_TYPES[kind]) for name, kind in types.items())], names=[*keep, *types])

    return docs.select(*(docs[f"`{c}`"] for c in keep), docs[f"`{text_col}`"].cast("string").alias("text to read")).mapInArrow(run, schema)
