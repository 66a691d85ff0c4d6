"""Micro-batches appended once to tables and topics that can't take part in a ledger's commits.

A database or a live topic keeps what a stopped batch had already appended. So each batch gets a name of its own,
stored before its first row goes out, and every row carries it. Only a batch that starts again asks the
table what it holds under that name, and appends the rest. The first attempt reads nothing, and no attempt reads
other batches' rows.

Writers outside Spark's own files may write a task's rows twice when an executor is lost. Such rows are equal in all
columns, the batch's name included; `rows` gives each once.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from functools import reduce
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.streaming.ledger import attempt_token

BATCH = "batch"


class OutsideTable(Protocol):
    #: Columns that name one row of a batch.
    keys: Sequence[str]

    def append(self, rows: DataFrame) -> None:
        """Add rows, which have the batch's name in column `batch`."""

    def written(self, spark: SparkSession, batch: str, since_ms: int) -> DataFrame:
        """The keys of a batch's rows that are there already. Its first row was sent after `since_ms`."""

    def rows(self, spark: SparkSession) -> DataFrame:
        """All rows, each once, without the batch's name."""


class FolderTable:
    """A Parquet table with a folder for each batch."""

    def __init__(self, path: str, schema: str, keys: Sequence[str]):
        self.path, self.schema, self.keys = path.rstrip("/"), schema, list(keys)

    def append(self, rows: DataFrame) -> None:
        rows.write.mode("append").partitionBy(BATCH).parquet(self.path)

    def _read(self, spark: SparkSession, path: str) -> DataFrame:
        try:
            return spark.read.schema(self.schema).parquet(path).drop(BATCH)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], self.schema)

    def written(self, spark: SparkSession, batch: str, since_ms: int) -> DataFrame:
        return self._read(spark, f"{self.path}/{BATCH}={batch}").select(*self.keys)

    def rows(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, self.path)


class JdbcTable:
    """An existing relational table with the rows' columns and a text column `batch`, best with an index on it.

    Rows go through Spark's JDBC writer (prepared inserts), and the database selects a batch's rows.
    """

    def __init__(self, url: str, table: str, keys: Sequence[str], properties: dict[str, str] | None = None):
        self.url, self.table, self.keys, self.properties = url, table, list(keys), properties or {}

    def append(self, rows: DataFrame) -> None:
        rows.write.jdbc(self.url, self.table, mode="append", properties=self.properties)

    def _read(self, spark: SparkSession) -> DataFrame:
        return spark.read.jdbc(self.url, self.table, properties=self.properties)

    def written(self, spark: SparkSession, batch: str, since_ms: int) -> DataFrame:
        return self._read(spark).where(F.col(BATCH) == batch).select(*self.keys)

    def rows(self, spark: SparkSession) -> DataFrame:
        return self._read(spark).distinct().drop(BATCH)


class KafkaTopic:
    """A live topic. Rows have `topic`, `key` and `value`; their other columns and the batch's name travel as headers.

    A batch that starts again reads the topic from `slack_ms` before its first attempt, since the clocks of
    executors and brokers differ.
    """

    def __init__(self, servers: str, topic: str, keys: Sequence[str], types: dict[str, str], slack_ms: int = 600_000):
        self.servers, self.topic, self.keys, self.types, self.slack_ms = servers, topic, list(keys), types, slack_ms

    @staticmethod
    def messages(rows: DataFrame) -> DataFrame:
        """Rows in the form that Kafka's sink takes."""
        more = [c for c in rows.columns if c not in ("topic", "key", "value")]
        headers = F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value")) for c in more])
        return rows.select("topic", "key", "value", headers.alias("headers"))

    def from_messages(self, messages: DataFrame) -> DataFrame:
        """The rows of messages that were read with their headers."""
        held = F.map_from_entries(F.transform("headers", lambda h: F.struct(h["key"], h["value"].cast("string"))))
        return messages.withColumn("_held", held).select(*[F.col("_held")[c].cast(t).alias(c) for c, t in self.types.items()],
                                                         F.col("_held")[BATCH].alias(BATCH), "topic", "key", "value")

    def append(self, rows: DataFrame) -> None:
        self.messages(rows).write.format("kafka").option("kafka.bootstrap.servers", self.servers).save()

    def _read(self, spark: SparkSession, **start: str) -> DataFrame:
        reader = spark.read.format("kafka").option("kafka.bootstrap.servers", self.servers).option("subscribe", self.topic)
        return self.from_messages(reader.option("includeHeaders", "true").options(**start).load())

    def written(self, spark: SparkSession, batch: str, since_ms: int) -> DataFrame:
        start = {"startingTimestamp": str(since_ms - self.slack_ms), "startingOffsetsByTimestampStrategy": "latest"}
        return self._read(spark, **start).where(F.col(BATCH) == batch).select(*self.keys)

    def rows(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, startingOffsets="earliest").distinct().drop(BATCH)


def append_once(rows: DataFrame, table: OutsideTable, root: str, batch_id: int) -> None:
    """Append a micro-batch, or what is missing of it if an earlier attempt stopped. `root` keeps the batches' names."""
    spark, folder = rows.sparkSession, f"{root.rstrip('/')}/_appended/batch={batch_id}"
    try:
        begun = spark.read.schema("name string, since_ms long").parquet(folder).first()
    except AnalysisException:
        begun = None
    if begun:
        held = table.written(spark, begun.name, begun.since_ms).select(*[F.col(k).alias(f"_held_{k}") for k in table.keys]).distinct()
        rows = rows.join(held, reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_held_{k}")) for k in table.keys]), "left_anti")
        name = begun.name
    else:
        name = attempt_token()
        spark.createDataFrame([(name, int(time.time() * 1000))], "name string, since_ms long").coalesce(1).write.mode("append").parquet(folder)
    table.append(rows.withColumn(BATCH, F.lit(name)))
