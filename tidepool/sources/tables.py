"""Batch and streaming readers for Parquet tables kept one per name in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

#: Files of a micro-batch hold about this much at most, unless a number of files is given: jobs keep a
#: batch's new rows on the executors' disks while they write their outputs.
BATCH_BYTES = 256 << 30


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (a Parquet file or a folder of Parquet files)."""
    return spark.read.parquet(table_path(folder, name))


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts, on any file system.

    A path without wildcards becomes a one-path glob (its last character bracketed): it matches a
    folder, whose new files are picked up batch by batch, as well as a single file, which the
    file source would otherwise reject as a bare path.
    """
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def bounded(reader: DataStreamReader, max_files: int | None, max_bytes: int = BATCH_BYTES) -> DataStreamReader:
    """Bound the micro-batches of a file stream by a number of files or else by their size."""
    if max_files:
        return reader.option("maxFilesPerTrigger", str(max_files))
    return reader.option("maxBytesPerTrigger", str(max_bytes))


def stream_table(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Read a Parquet table as a stream of its files, with a declared schema (no inference)."""
    reader = bounded(spark.readStream.schema(schema), max_files_per_trigger, max_bytes_per_trigger)
    return reader.parquet(stream_source_path(path))
