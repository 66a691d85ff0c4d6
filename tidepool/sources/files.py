"""Text files: one row per line, in batch or as a stream of files landing in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.sources.tables import bounded


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files at ``path`` as column ``value`` (lines split on ``\\n`` only)."""
    return spark.read.option("lineSep", "\n").text(path)


def stream_lines(spark: SparkSession, folder: str, with_path: bool = False,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files of a landing folder, one row per line, with a declared schema.

    With ``with_path``, files sit in ``path=<name>`` sub-folders and the name becomes a column;
    otherwise every file below the folder is read. The source records processed files in the
    query checkpoint, so each file is read once across restarts.
    """
    reader = spark.readStream.schema("value STRING, path STRING" if with_path else "value STRING") \
        .option("lineSep", "\n")
    reader = bounded(reader, max_files_per_trigger)
    if not with_path:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.text(folder)
