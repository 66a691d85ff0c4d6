"""Hourly quantities per key, reported when an hour ends and again when late events correct it.

An event belongs to the hour of its event time, and is reported at the end of the hour in which it arrived. So what a
report adds to the one before it follows from the events alone: each micro-batch appends such additions, and a report is
the sum of those up to its time. Earlier reports stay as they were, and batches and restarts change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.time import floor_to, instant, micros
from tidepool.streaming.jobs import run_available, tick_stream
from tidepool.streaming.seen_events import EventLedger

HOUR = 3_600_000_000
ADDED = "key string, hour long, reported long, events long, quantity long"


def corrected_hours(spark: SparkSession, tick_path: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A row for each key, hour and time at which something new is reported, with the totals up to then."""
    ledger = EventLedger(f"{root}/state")

    def add(fresh: DataFrame, batch_id: int) -> None:
        hour, arrived = floor_to(micros("event_time"), HOUR), floor_to(micros("arrival_time"), HOUR)
        dated = fresh.where("event_time is not null").select("key", hour.alias("hour"), (F.greatest(hour, arrived) + HOUR).alias("reported"), "n")
        dated.groupBy("key", "hour", "reported").agg(F.count(F.lit(1)).alias("events"), F.coalesce(F.sum("n"), F.lit(0)).alias("quantity")) \
            .write.mode("errorifexists").parquet(ledger.output_path("added", batch_id))

    ticks = tick_stream(spark, tick_path, max_files_per_trigger)
    run_available(ticks.writeStream.foreachBatch(lambda b, i: ledger.process(b, i, add)), f"{root}/checkpoint")
    added = ledger.read_output(spark, "added", schema=ADDED).groupBy("key", "hour", "reported").agg(F.sum("events").alias("events"), F.sum("quantity").alias("change"))
    # An hour has as many rows as hours in which its events arrived.
    so_far = Window.partitionBy("key", "hour").orderBy("reported")
    return added.select("key", instant(F.col("hour")).alias("hour_start"), instant(F.col("reported")).alias("reported_at"),
                        F.sum("events").over(so_far).alias("events"), F.sum("change").over(so_far).alias("quantity"), "change")
