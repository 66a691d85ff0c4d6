"""The partitioned message log.

A log table has the schema of Spark's Kafka source: ``topic, partition, offset, timestamp, key,
value``, with key and value as raw bytes. ``(topic, partition, offset)`` names one record; a record
may be delivered more than once (identical rows). The same functions serve a Parquet copy of the log
(batch or file stream) and a live Kafka subscription.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import utf8
from tidepool.sources.tables import stream_table

LOG_SCHEMA = "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY"
RECORD_ID = ["topic", "partition", "offset"]


def read_log(spark: SparkSession, path: str, topics: Iterable[str] | None = None,
             partitions: Iterable[int] | None = None) -> DataFrame:
    """Batch read of a log table from its earliest offsets, with the declared log schema.

    ``topics`` subscribes to whole topics, ``partitions`` assigns chosen partitions only. Both become
    filters that reach the Parquet scan.
    """
    df = spark.read.schema(LOG_SCHEMA).parquet(path)
    return select_records(df, topics, partitions)


def stream_log(spark: SparkSession, path: str, topics: Iterable[str] | None = None,
               partitions: Iterable[int] | None = None, max_files_per_trigger: int | None = None
               ) -> DataFrame:
    """The log table as a stream of landed files, starting from the earliest data."""
    df = stream_table(spark, path, LOG_SCHEMA, max_files_per_trigger)
    return select_records(df, topics, partitions)


def subscribe_kafka(spark: SparkSession, servers: str, topics: Iterable[str],
                    starting: str = "earliest") -> DataFrame:
    """A live Kafka subscription with the same columns as the log table."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", starting)
            .load()
            .select(*[F.col(c) for c in ("topic", "partition", "offset", "timestamp", "key", "value")]))


def kafka_assign_option(topic: str, partitions: Iterable[int]) -> str:
    """The ``assign`` option value of the Kafka source for chosen partitions of one topic."""
    parts = ",".join(str(p) for p in sorted(set(partitions)))
    return f'{{"{topic}":[{parts}]}}'


def select_records(df: DataFrame, topics: Iterable[str] | None = None,
                   partitions: Iterable[int] | None = None) -> DataFrame:
    if topics is not None:
        df = df.filter(F.col("topic").isin(list(topics)))
    if partitions is not None:
        df = df.filter(F.col("partition").isin(list(partitions)))
    return df


def even_partition() -> Column:
    return F.col("partition") % 2 == 0


def distinct_records(df: DataFrame, id_columns: list[str] | None = None) -> DataFrame:
    """One row per record: a redelivered ``(topic, partition, offset)`` is kept once.

    Redeliveries are identical rows, so the distinct rows of a projection that keeps the record id
    are the distinct records. Grouping on all projected columns keeps the aggregation hash-based
    with a partial (map-side) step; keeping "any copy" per id instead would need a sort-based
    aggregate over the text and byte columns. Project the columns you need first, so the shuffle
    carries only those.
    """
    ids = id_columns or [c for c in RECORD_ID if c in df.columns]
    missing = [c for c in ids if c not in df.columns]
    if missing:
        raise ValueError(f"the projection must keep the record id columns {missing}")
    return df.distinct()


def decoded(df: DataFrame, key: str | None = "key_str", value: str | None = "value_str") -> DataFrame:
    """Add the key and value as text (invalid UTF-8 replaced by U+FFFD, null stays null)."""
    if key:
        df = df.withColumn(key, utf8("key"))
    if value:
        df = df.withColumn(value, utf8("value"))
    return df
