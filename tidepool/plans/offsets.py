"""Consumer-progress jobs over the log and the offset store."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import offsets as off
from tidepool.operators.filters import younger_than
from tidepool.plans.common import JSON_TOPIC, TEXT_TOPIC, log, table
from tidepool.sources.logs import decoded, distinct_records, even_partition
from tidepool.session import fresh_folder
from tidepool.streaming.sinks import publish_snapshot

GROUP = "ingest-main"


def next_offsets_per_partition(spark: SparkSession, folder: str) -> DataFrame:
    """First offset, next offset and distinct records per (topic, partition)."""
    return off.log_progress(log(spark, folder).select("topic", "partition", "offset"))


def current_stored_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """The current commit and resume position per (group, topic, partition)."""
    return off.current_commits(table(spark, folder, "offset_store"))


def resume_from_stored_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Records the group still has to process after a restart: the stored offsets are read first,
    then each partition is read from its stored next offset."""
    store = table(spark, folder, "offset_store")
    return distinct_records(off.records_to_process(log(spark, folder), store, GROUP))


def consumer_lag_per_partition(spark: SparkSession, folder: str) -> DataFrame:
    """How far each group trails the end of every log partition."""
    return off.lag_per_partition(log(spark, folder).select("topic", "partition", "offset"),
                                 table(spark, folder, "offset_store"))


def commit_offsets_after_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The offset store after the group processed the whole log.

    The processed records are landed first; only then is the new store written and published as
    the current snapshot (a pointer switch), so a failure leaves the old store in place.
    """
    records = distinct_records(log(spark, folder))
    root = fresh_folder(spark, "commit-offsets")
    records.write.mode("errorifexists").partitionBy("topic").parquet(f"{root}/landed")
    landed = spark.read.schema(records.schema).parquet(f"{root}/landed")
    new_store = off.commit_after_ingest(landed.select("topic", "partition", "offset"),
                                        table(spark, folder, "offset_store"), GROUP)
    # The new store is a snapshot published by switching a pointer after it is fully written.
    return spark.read.parquet(publish_snapshot(new_store, f"{root}/offset_store"))


def ttl_filter_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records younger than 10 s at 2026-03-09 00:00 UTC (future records pass)."""
    now = datetime(2026, 3, 9, tzinfo=timezone.utc)
    return distinct_records(log(spark, folder).filter(younger_than("timestamp", 10_000, now)))


def log_subscribe_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the text and JSON topics from the earliest offset, key and value as text."""
    recs = distinct_records(log(spark, folder, [TEXT_TOPIC, JSON_TOPIC]))
    return decoded(recs).select("topic", "partition", "offset", "timestamp", "key_str", "value_str")


def log_assign_even_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Only the even partitions of the JSON topic, as an independently assigned consumer."""
    recs = log(spark, folder, [JSON_TOPIC]).filter(even_partition())
    recs = distinct_records(recs.select("partition", "offset", "timestamp", "value"), ["partition", "offset"])
    return decoded(recs, key=None).select("partition", "offset", "timestamp", "value_str")


# DuckDB statements of the same results over tables registered under their own names.

_CURRENT = """
current AS (
  SELECT group_id, topic, "partition", last_offset FROM offset_store
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition"
                             ORDER BY committed_at DESC, last_offset DESC) = 1)"""

PARTITION_PROGRESS_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS next_offset,
       count(DISTINCT "offset") AS records
FROM log_records GROUP BY topic, "partition\""""

CURRENT_COMMITS_SQL = "WITH" + _CURRENT + """
SELECT group_id, topic, "partition", last_offset, last_offset + 1 AS next_offset FROM current"""

RECORDS_TO_RESUME_SQL = "WITH" + _CURRENT + """,
recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM log_records)
SELECT r.topic, r."partition", r."offset", r."timestamp", r."key", r.value
FROM recs r LEFT JOIN (SELECT * FROM current WHERE group_id = 'ingest-main') c USING (topic, "partition")
WHERE r."offset" >= coalesce(c.last_offset + 1, 0)"""

GROUP_LAG_SQL = "WITH" + _CURRENT + """,
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM log_records GROUP BY 1, 2),
grid AS (SELECT g.group_id, e.* FROM (SELECT DISTINCT group_id FROM offset_store) g CROSS JOIN ends e)
SELECT grid.group_id, grid.topic, grid."partition", end_offset,
       coalesce(c.last_offset + 1, 0) AS committed_next, end_offset - coalesce(c.last_offset + 1, 0) AS lag
FROM grid LEFT JOIN current c USING (group_id, topic, "partition")"""

STORE_AFTER_FULL_INGEST_SQL = "WITH" + _CURRENT + """,
processed AS (SELECT 'ingest-main' AS group_id, topic, "partition", max("offset") AS last_offset
              FROM log_records GROUP BY topic, "partition")
SELECT * FROM processed
UNION ALL
SELECT c.* FROM current c ANTI JOIN processed p USING (group_id, topic, "partition")"""

RECENT_RECORDS_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", "key", value
FROM log_records
WHERE epoch_us(TIMESTAMPTZ '2026-03-09 00:00:00+00') - epoch_us("timestamp") < 10000000"""

SUBSCRIBED_DECODED_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp",
       decode("key") AS key_str, decode(value) AS value_str
FROM log_records WHERE topic IN ('text-lines', 'json-messages')"""

EVEN_PARTITIONS_SQL = """
SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", decode(value) AS value_str
FROM log_records WHERE topic = 'json-messages' AND "partition" % 2 = 0"""
