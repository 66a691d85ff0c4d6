"""Session settings and intermediate results of operators on long texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.session import fresh_folder, shared_root


ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def short_batches(spark: SparkSession) -> None:
    """Hand texts to Python 500 at a time, unless the session has a setting of its own.

    The default of 10,000 rows is meant for numbers; as many long texts fill a worker's memory.
    """
    if spark.conf.get(ROWS_PER_BATCH) == "10000":
        spark.conf.set(ROWS_PER_BATCH, "500")


def saved(rows: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared checkpoint folder. For narrow rows that are all read again."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame, label: str) -> DataFrame:
    """The rows as a Parquet table below the shared folder, of which later steps read the columns they need."""
    folder = fresh_folder(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
