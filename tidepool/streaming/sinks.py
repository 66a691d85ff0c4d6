"""Sinks: routed writes with side outputs, snapshot publishing, log appends and previews.

* ``routed_job`` writes every row once, into one sub-folder per route (kept rows, quarantine,
  rejects), so a job produces its main and side outputs in a single pass over the input.
* ``publish_snapshot`` writes a collection snapshot to a new folder and only then records it as
  the current one in an append-only pointer log; readers never see a half-written snapshot, and
  nothing (input or earlier snapshot) is overwritten or removed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidepool.session import fresh_folder

ROUTE = "route"


def read_route(spark: SparkSession, folder: str, name: str, schema_like: DataFrame | None = None
               ) -> DataFrame:
    """Rows written under one route (an empty frame of ``schema_like``'s columns if none were)."""
    path = f"{folder}/{ROUTE}={name}"
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if schema_like is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema_like.drop(ROUTE).schema)


def routed_job(spark: SparkSession, df: DataFrame, route_col: str, label: str, keep: str = "kept"
               ) -> tuple[DataFrame, str]:
    """Write all rows of ``df`` to a fresh folder, one sub-folder per value of ``route_col``;
    return the rows routed to ``keep`` (without the route column) and the folder."""
    folder = fresh_folder(spark, label)
    df.withColumnRenamed(route_col, ROUTE).write.mode("errorifexists").partitionBy(ROUTE).parquet(folder)
    columns = [c for c in df.columns if c != route_col]
    kept = read_route(spark, folder, keep, df.drop(route_col))
    return kept.select(*columns), folder


def publish_path(spark: SparkSession, root: str, path: str, batch_id: int = 0) -> None:
    """Record ``path`` as the current snapshot of ``root`` in an append-only pointer log.

    Nothing is overwritten or removed: the newest entry (by batch id, then write time) is current.
    """
    spark.createDataFrame([(batch_id, time.time_ns(), path)], "batch_id long, written_ns long, path string") \
        .coalesce(1).write.mode("append").parquet(f"{root}/_published")


def latest_publication(spark: SparkSession, root: str) -> Row | None:
    """``batch_id`` and ``path`` of the snapshot most recently published under ``root``, if there is one."""
    try:
        log = spark.read.schema("batch_id long, written_ns long, path string").parquet(f"{root}/_published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return log.orderBy(F.desc("batch_id"), F.desc("written_ns")).first()


def current_path(spark: SparkSession, root: str) -> str:
    """The snapshot path most recently published under ``root``."""
    return latest_publication(spark, root).path


def publish_snapshot(df: DataFrame, collection_root: str, batch_id: int = 0) -> str:
    """Write a new snapshot folder, then publish it as current. Returns the snapshot path."""
    spark = df.sparkSession
    snapshot = f"{collection_root}/snapshot-{batch_id}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(snapshot)
    publish_path(spark, collection_root, snapshot, batch_id)
    return snapshot


def current_snapshot(spark: SparkSession, collection_root: str) -> DataFrame:
    """The collection as last published."""
    return spark.read.parquet(current_path(spark, collection_root))


def append_log(df: DataFrame, path: str, topic: str, key: str | None, value: str) -> None:
    """Append rows to a log table (or a Kafka topic via ``format('kafka')`` when deployed)."""
    out = df.select(F.lit(topic).alias("topic"),
                    (F.col(key).cast("binary") if key else F.lit(None).cast("binary")).alias("key"),
                    F.col(value).cast("binary").alias("value"))
    out.write.mode("append").parquet(path)


def preview(df: DataFrame, n: int = 20, label: str | None = None) -> None:
    """Print the first rows of a result, optionally under a label."""
    if label:
        print(f"== {label} ==")
    df.show(n, truncate=False)


def evaluate_and_discard(df: DataFrame) -> None:
    """Run the whole plan and drop the rows (Spark's no-op sink), e.g. for load tests."""
    df.write.format("noop").mode("overwrite").save()
