"""Idempotent per-batch landing for ``foreachBatch`` sinks.

Each micro-batch is written to its own attempt folder, ``data/_batch=<id>/_attempt=<token>``, and
then committed by a small marker keyed by the batch id. A batch replayed after a restart finds its
marker and writes nothing, so no batch lands twice; an attempt that failed before its commit is
simply never read. Nothing is deleted. Reading is one scan of ``data`` joined to the commit log on
(batch id, attempt), which Spark turns into partition pruning.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def attempt_token() -> str:
    """A fresh attempt name. It starts with a letter: folder names are partition values, and Spark
    would read an all-digit (or digits-and-"e") name as a number and lose the exact token."""
    return "a" + uuid.uuid4().hex[:12]


class BatchLedger:
    """Rows landed per micro-batch under ``root``, readable as one table of committed batches."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _commit_path(self, batch_id: int) -> str:
        return f"{self.root}/_commits/batch={batch_id}"

    def committed(self, spark: SparkSession, batch_id: int) -> bool:
        try:
            # A stop while the marker was written leaves a folder without rows: not committed.
            return bool(spark.read.parquet(self._commit_path(batch_id)).limit(1).collect())
        except AnalysisException:
            return False

    def committed_batches(self, spark: SparkSession) -> DataFrame | None:
        """The commit log (``_batch``, ``_attempt``), or None before the first commit."""
        try:
            return spark.read.parquet(f"{self.root}/_commits").select("_batch", "_attempt")
        except AnalysisException:
            return None

    @staticmethod
    def new_attempt() -> str:
        return attempt_token()

    def write(self, df: DataFrame, batch_id: int, writer: Callable[[DataFrame, str], None] | None = None,
              attempt: str | None = None) -> bool:
        """Land ``df`` as batch ``batch_id`` unless it already is; returns whether it wrote."""
        spark = df.sparkSession
        if self.committed(spark, batch_id):
            return False
        attempt = attempt or self.new_attempt()
        path = f"{self.root}/data/_batch={batch_id}/_attempt={attempt}"
        (writer or (lambda d, p: d.write.mode("errorifexists").parquet(p)))(df, path)
        spark.createDataFrame([(batch_id, attempt)], "_batch long, _attempt string") \
            .coalesce(1).write.mode("append").parquet(self._commit_path(batch_id))
        return True

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """All committed rows (without the ledger's batch and attempt columns)."""
        try:
            commits = spark.read.parquet(f"{self.root}/_commits").select("_batch", "_attempt")
            reader = spark.read.option("basePath", f"{self.root}/data")
            if schema is not None:
                # Declared partition types, never inferred from folder names.
                reader = reader.schema(f"{schema}, _batch long, _attempt string")
            data = reader.parquet(f"{self.root}/data")
        except AnalysisException:
            if schema is None:
                raise ValueError("no batch has been committed") from None
            return spark.createDataFrame([], schema)
        data = data.withColumn("_batch", data["_batch"].cast("long")) \
            .withColumn("_attempt", data["_attempt"].cast("string"))
        rows = data.join(commits, ["_batch", "_attempt"], "left_semi")
        return rows.drop("_batch", "_attempt")
