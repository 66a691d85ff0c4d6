"""How late data arrives, to choose watermark delays for the streaming jobs.

A log record is late when an earlier offset of its partition already carried a later timestamp:
its lateness is that running maximum minus its own timestamp. Tick events are late by their
arrival time minus their event time. Both reports give counts, the maximum and approximate
quantiles (t-digest style ``percentile_approx``, merged per task before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import bucket_number, floor_to, instant, micros
from tidepool.operators.ordered import running_aggregate
from tidepool.plans.common import log, ticks
from tidepool.sources.logs import distinct_records


def record_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Each log record once with ``lateness_ms``: how far its timestamp trails the latest timestamp
    of the earlier offsets in its partition (0 when it does not trail)."""
    recs = distinct_records(log(spark, folder).select("topic", "partition", "offset", "timestamp"))
    # Offsets are dense per partition, so offset blocks split a large partition over many tasks.
    chunk = bucket_number(F.col("offset"), 1 << 16)
    ran = running_aggregate(recs, ["topic", "partition"], [F.col("offset")], chunk, micros("timestamp"),
                            "_prior_max_us", how="max", inclusive=False)
    behind = F.greatest(F.col("_prior_max_us") - micros("timestamp"), F.lit(0))
    return ran.select("topic", "partition", "offset", "timestamp",
                      F.coalesce(F.floor(behind / 1000), F.lit(0)).cast("long").alias("lateness_ms"))


def log_lateness_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: records, late records, maximum and approximate 50/99/99.9th percentile lateness."""
    late = record_lateness(spark, folder)
    lateness = F.col("lateness_ms")
    return late.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(lateness > 0).alias("late_records"),
        F.max(lateness).alias("max_lateness_ms"),
        F.percentile_approx(F.when(lateness > 0, lateness), [0.5, 0.99, 0.999], 10_000).alias("late_quantiles_ms"))


def tick_arrival_delay_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per epoch hour of event time: events, events arriving over a minute late, the largest delay
    and approximate median and 99th percentile of arrival minus event time."""
    df = ticks(spark, folder, ["event_time", "arrival_time"]).filter(F.col("event_time").isNotNull())
    delay = F.floor((micros("arrival_time") - micros("event_time")) / 1000).cast("long")
    return (df.withColumn("delay_ms", delay)
            .groupBy(instant(floor_to(micros("event_time"), 3_600_000_000)).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("delay_ms") > 60_000).alias("over_minute"),
                 F.max("delay_ms").alias("max_delay_ms"),
                 F.percentile_approx("delay_ms", [0.5, 0.99], 10_000).alias("delay_quantiles_ms")))
