"""Exactly-once micro-batch processing of events that are told apart by an id.

Ids have no order that could be kept as ranges, so the ids processed so far are a table, sorted by the hour in
which they arrived. A repeat is an identical row and has the hour of the original: a batch is compared only
with the ids of its own hours, and no repeat comes too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.time import bucket_number, micros
from tidepool.streaming.offset_ranges import OnceLedger

SEEN_SCHEMA = "event_id long, hour long"


def arrival_hour():
    """Hours since 1970; events without an arrival time share hour -1."""
    return F.coalesce(bucket_number(micros("arrival_time"), 3_600_000_000), F.lit(-1)).cast("long")


class EventLedger(OnceLedger):
    """``OnceLedger`` for rows with ``event_id`` and ``arrival_time``."""

    def unseen(self, batch: DataFrame) -> DataFrame:
        events = batch.distinct()
        if self.commits(batch.sparkSession) is None:
            return events
        first, last = batch.agg(F.min(arrival_hour()), F.max(arrival_hour())).first()
        seen = self.read_output(batch.sparkSession, "seen", schema=SEEN_SCHEMA).where(F.col("hour").between(first, last))
        return events.withColumn("hour", arrival_hour()).join(seen, ["event_id", "hour"], "left_anti").select(*batch.columns)

    def remember(self, fresh: DataFrame, batch_id: int) -> None:
        ids = fresh.select("event_id", arrival_hour().alias("hour"))
        # Files and row groups of few hours, so that a scan skips the others; a busy hour takes many files.
        ids.repartitionByRange("hour", "event_id").sortWithinPartitions("hour") \
            .write.mode("errorifexists").parquet(self.output_path("seen", batch_id))
