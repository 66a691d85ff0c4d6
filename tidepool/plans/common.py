"""Inputs shared by several jobs, read from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.logs import distinct_records, read_log
from tidepool.sources.tables import read_table, table_path

TEXT_TOPIC = "text-lines"
ACCESS_TOPIC = "access-lines"
JSON_TOPIC = "json-messages"
BODY_TOPIC = "event-bodies"


def log_path(folder: str) -> str:
    return table_path(folder, "log_records")


def log(spark: SparkSession, folder: str, topics=None, partitions=None) -> DataFrame:
    return read_log(spark, log_path(folder), topics, partitions)


def topic_records(spark: SparkSession, folder: str, topic: str, columns=("timestamp",),
                  keep_null_values: bool = False) -> DataFrame:
    """Distinct records of one topic: ``partition, offset, <columns>, value``."""
    df = log(spark, folder, [topic])
    if not keep_null_values:
        df = df.filter(F.col("value").isNotNull())
    return distinct_records(df.select("partition", "offset", *columns, "value"), ["partition", "offset"])


def ticks(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    """Tick events with each event_id once.

    Repeats are identical rows, so the distinct rows of a projection keeping ``event_id`` are the
    distinct events; this stays a hash aggregate with a map-side step.
    """
    df = read_table(spark, folder, "tick_events")
    if columns:
        df = df.select("event_id", *[c for c in columns if c != "event_id"])
    return df.distinct()


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)
