"""Keyed quantity events (order and load streams): windows, sessions, count windows, running
totals, rankings and approximate distinct counts.

Tick events carry ``event_id, key, n, event_time, arrival_time``; a repeated event_id is the same
event and counts once unless a job says otherwise. Keys are exact strings. Quantities sum with
null adding 0. Ordered jobs (running totals, count windows) follow arrival order, with event_id
breaking ties, and are chunked by arrival minute so a hot key is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import floor_to, instant, micros
from tidepool.operators.facets import date_histogram
from tidepool.operators.ordered import (count_blocks, every_nth, running_totals, sliding_count_sums,
                                        time_chunk)
from tidepool.operators.ranking import top_n
from tidepool.operators.sessions import sessions
from tidepool.operators.windows import sliding_aggregate
from tidepool.plans.common import table, ticks



def arrival_order() -> list:
    return [F.col("arrival_time"), F.col("event_id")]


def quantity():
    return F.coalesce(F.col("n"), F.lit(0))


def tumbling_window_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Events and quantity per key in 10 s event-time windows."""
    df = ticks(spark, folder, ["key", "n", "event_time"])
    return sliding_aggregate(df, "event_time", "10 seconds", keys=["key"],
                             measures={"events": F.lit(1), "total": quantity()})


def sliding_window_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Events and quantity per key in 60 s event-time windows sliding every 10 s."""
    df = ticks(spark, folder, ["key", "n", "event_time"])
    return sliding_aggregate(df, "event_time", "60 seconds", "10 seconds", keys=["key"],
                             measures={"events": F.lit(1), "total": quantity()})


def subsecond_sliding_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and quantity per key in 2500 ms arrival-time windows sliding every 500 ms.

    A load test counts what arrives, so repeated rows are not dropped.
    """
    df = table(spark, folder, "tick_events").select("key", "n", "arrival_time")
    out = sliding_aggregate(df, "arrival_time", "2500 ms", "500 ms", keys=["key"],
                            measures={"rows": F.lit(1), "total": quantity()})
    return out.select("key", "window_start", "rows", "total")


def run_load_test(spark: SparkSession, folder: str) -> int:
    """Evaluate every window of the load test and discard the rows (``noop`` sink); returns 0."""
    subsecond_sliding_load(spark, folder).write.format("noop").mode("overwrite").save()
    return 0


def event_time_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per-key sessions of event time with a 3 s gap: events and quantity per session."""
    df = ticks(spark, folder, ["key", "n", "event_time"])
    return sessions(df, ["key"], "event_time", "3 seconds", {"total": F.col("n")})


def arrival_time_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per-key sessions of arrival time with a 10 s gap."""
    df = ticks(spark, folder, ["key", "n", "arrival_time"])
    return sessions(df, ["key"], "arrival_time", "10 seconds", {"total": F.col("n")})


def session_stats_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: number of 3 s event-time sessions, events, largest session and mean length."""
    s = event_time_sessions(spark, folder)
    length_us = micros("session_end") - micros("session_start")
    # Mean length as one division of exact integer sums, so the result is rounded once.
    return s.groupBy("key").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("events").alias("events"),
        F.max("events").alias("max_events"),
        (F.sum(length_us).cast("double") / (F.count(F.lit(1)) * F.lit(1_000_000.0))).alias("avg_seconds"))


def numbered_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Events per key in arrival order with ``ordinal`` and ``running`` quantity."""
    df = ticks(spark, folder, ["key", "n", "arrival_time"])
    return running_totals(df, ["key"], arrival_order(), F.col("n"), time_chunk("arrival_time", "60 seconds"))


def category_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's running quantity after every event."""
    return numbered_ticks(spark, folder).select("event_id", "key", "arrival_time", "n",
                                                F.col("running").alias("running_total"))


def count_window_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, the quantity of each complete block of 3 consecutive events."""
    return count_blocks(numbered_ticks(spark, folder), ["key"], 3, "event_id", "n")


def sliding_count_window_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, every 2nd event, the quantity of the last (up to) 5 events."""
    return sliding_count_sums(numbered_ticks(spark, folder), ["key"], 5, 2, "event_id")


def count_trigger_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, every 3rd event, the key's all-time running quantity."""
    return every_nth(numbered_ticks(spark, folder), 3).select(
        "key", F.col("ordinal").alias("seq_no"), F.col("event_id").alias("last_event_id"),
        F.col("running").alias("total"))


def running_grand_total(spark: SparkSession, folder: str) -> DataFrame:
    """Total quantity over all keys after every event, in arrival order.

    Computed per 10-second arrival chunk plus the totals of earlier chunks, never in one task.
    """
    df = ticks(spark, folder, ["n", "arrival_time"])
    out = running_totals(df, [], arrival_order(), F.col("n"), time_chunk("arrival_time", "10 seconds"))
    return out.select("event_id", "arrival_time", F.col("running").alias("grand_total"))


def category_totals_with_grand_total(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity per key plus one grand-total row (key null, is_total true)."""
    df = ticks(spark, folder, ["key", "n"])
    return (df.rollup("key").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"),
                                 F.grouping("key").alias("_g"))
            .select("key", (F.col("_g") == 1).alias("is_total"), "total"))


def latest_quantity_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, the latest event (greatest arrival_time, then event_id) with a quantity."""
    df = table(spark, folder, "tick_events").filter(F.col("n").isNotNull())
    latest = F.max_by(F.struct("event_id", "arrival_time", "n"), F.struct("arrival_time", "event_id"))
    return df.groupBy("key").agg(latest.alias("_e")).select("key", "_e.*")


def global_top_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, the five largest quantities (ties by event_id), each in its own slot."""
    df = ticks(spark, folder, ["key", "n"]).filter(F.col("n").isNotNull())
    ranked = top_n(df, ["key"], [F.col("n").desc(), F.col("event_id")], 5)
    return ranked.select("key", F.col("rank").cast("int"), "event_id", "n")


def salted_key_count(spark: SparkSession, folder: str, salts: int = 32) -> DataFrame:
    """Distinct events per key, counted per (key, salt) first so a hot key spreads over tasks.

    The salt is derived from the event id, so both copies of a repeated event land in the same
    (key, salt) group and are counted once there.
    """
    df = table(spark, folder, "tick_events").select("key", "event_id")
    salted = df.withColumn("_salt", F.pmod(F.xxhash64("event_id"), F.lit(salts)))
    partial = salted.groupBy("key", "_salt").agg(F.count_distinct("event_id").alias("_n"))
    return partial.groupBy("key").agg(F.sum("_n").alias("events"))


def approx_distinct_keys_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct keys per epoch hour of event time, estimated with HyperLogLog++."""
    df = table(spark, folder, "tick_events").filter(F.col("event_time").isNotNull())
    hour = instant(floor_to(micros("event_time"), 3_600_000_000)).alias("hour_start")
    return df.groupBy(hour).agg(
        F.greatest(F.approx_count_distinct("key", 0.01), F.lit(1)).cast("long").alias("est_keys"))


def hourly_tick_volume(spark: SparkSession, folder: str) -> DataFrame:
    """One-hour histogram of event time at UTC+8, empty hours included, labelled locally."""
    df = ticks(spark, folder, ["n", "event_time"])
    return date_histogram(df, "event_time", "1 hour", "+08:00", measures={"quantity": F.col("n")},
                          count_name="events")


# DuckDB statements of the same results over tables registered under their own names.

_DISTINCT_TICKS = "WITH t AS (SELECT DISTINCT ON (event_id) * FROM tick_events)"

TEN_SECOND_WINDOW_SUMS_SQL = _DISTINCT_TICKS + """
SELECT "key", to_timestamp(w / 1000) AS window_start, to_timestamp((w + 10000) / 1000) AS window_end,
       count(*) AS events, coalesce(sum(n), 0)::BIGINT AS total
FROM (SELECT "key", n, epoch_ms(event_time) // 10000 * 10000 AS w FROM t WHERE event_time IS NOT NULL)
GROUP BY "key", w"""

MINUTE_WINDOWS_EVERY_10S_SUMS_SQL = _DISTINCT_TICKS + """
, s AS (SELECT "key", n, unnest(range(epoch_ms(event_time) // 10000 * 10000 - 50000,
                                     epoch_ms(event_time) // 10000 * 10000 + 1, 10000)) AS w
        FROM t WHERE event_time IS NOT NULL)
SELECT "key", to_timestamp(w / 1000) AS window_start, to_timestamp((w + 60000) / 1000) AS window_end,
       count(*) AS events, coalesce(sum(n), 0)::BIGINT AS total
FROM s GROUP BY "key", w"""

SUBSECOND_ARRIVAL_WINDOW_SUMS_SQL = """
WITH s AS (SELECT "key", n, unnest(range(epoch_ms(arrival_time) // 500 * 500 - 2000,
                                        epoch_ms(arrival_time) // 500 * 500 + 1, 500)) AS w
           FROM tick_events)
SELECT "key", to_timestamp(w / 1000) AS window_start, count(*) AS "rows", coalesce(sum(n), 0)::BIGINT AS total
FROM s GROUP BY "key", w"""

_EVENT_SESSIONS = _DISTINCT_TICKS + """
, e AS (SELECT "key", n, event_time, epoch_ms(event_time) AS ms FROM t WHERE event_time IS NOT NULL),
f AS (SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY "key" ORDER BY ms) <= 3000 THEN 0 ELSE 1 END AS fresh
      FROM e),
g AS (SELECT *, sum(fresh) OVER (PARTITION BY "key" ORDER BY ms, fresh DESC ROWS UNBOUNDED PRECEDING) AS sid FROM f),
sessions AS (SELECT "key", min(event_time) AS session_start, max(event_time) + INTERVAL 3 SECOND AS session_end,
                    count(*) AS events, coalesce(sum(n), 0)::BIGINT AS total
             FROM g GROUP BY "key", sid)"""

EVENT_TIME_SESSIONS_SQL = _EVENT_SESSIONS + """
SELECT * FROM sessions"""

SESSION_STATS_SQL = _EVENT_SESSIONS + """
SELECT "key", count(*) AS sessions, sum(events)::BIGINT AS events, max(events) AS max_events,
       sum(epoch_ms(session_end) - epoch_ms(session_start))::DOUBLE / (count(*) * 1000.0) AS avg_seconds
FROM sessions GROUP BY "key\""""

ARRIVAL_TIME_SESSIONS_SQL = _DISTINCT_TICKS + """
, e AS (SELECT "key", n, arrival_time, epoch_ms(arrival_time) AS ms FROM t),
f AS (SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY "key" ORDER BY ms) <= 10000 THEN 0 ELSE 1 END AS fresh
      FROM e),
g AS (SELECT *, sum(fresh) OVER (PARTITION BY "key" ORDER BY ms, fresh DESC ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT "key", min(arrival_time) AS session_start, max(arrival_time) + INTERVAL 10 SECOND AS session_end,
       count(*) AS events, coalesce(sum(n), 0)::BIGINT AS total
FROM g GROUP BY "key", sid"""

_NUMBERED = _DISTINCT_TICKS + """
, num AS (SELECT *, row_number() OVER (PARTITION BY "key" ORDER BY arrival_time, event_id) AS i,
                 sum(coalesce(n, 0)) OVER (PARTITION BY "key" ORDER BY arrival_time, event_id
                                           ROWS UNBOUNDED PRECEDING) AS run
          FROM t)"""

RUNNING_TOTALS_PER_KEY_SQL = _NUMBERED + """
SELECT event_id, "key", arrival_time, n, run::BIGINT AS running_total FROM num"""

COUNT_BLOCK_SUMS_SQL = _NUMBERED + """
SELECT "key", (i + 2) // 3 AS block_no, arg_max(event_id, i) AS last_event_id,
       coalesce(sum(n), 0)::BIGINT AS total
FROM num GROUP BY "key", (i + 2) // 3 HAVING count(*) = 3"""

SLIDING_COUNT_SUMS_SQL = _NUMBERED + """
SELECT "key", i AS seq_no, event_id AS last_event_id, least(i, 5)::INTEGER AS events,
       coalesce(sum(n) OVER (PARTITION BY "key" ORDER BY i ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0)::BIGINT
         AS total
FROM num QUALIFY i % 2 = 0"""

EVERY_THIRD_RUNNING_TOTAL_SQL = _NUMBERED + """
SELECT "key", i AS seq_no, event_id AS last_event_id, run::BIGINT AS total FROM num WHERE i % 3 = 0"""

RUNNING_GRAND_TOTAL_SQL = _DISTINCT_TICKS + """
SELECT event_id, arrival_time,
       sum(coalesce(n, 0)) OVER (ORDER BY arrival_time, event_id ROWS UNBOUNDED PRECEDING)::BIGINT AS grand_total
FROM t"""

TOTALS_WITH_GRAND_TOTAL_SQL = _DISTINCT_TICKS + """
SELECT "key", false AS is_total, coalesce(sum(n), 0)::BIGINT AS total FROM t GROUP BY "key"
UNION ALL
SELECT NULL, true, coalesce(sum(n), 0)::BIGINT FROM t"""

LATEST_QUANTITY_SQL = """
SELECT "key", event_id, arrival_time, n FROM tick_events WHERE n IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY "key" ORDER BY arrival_time DESC, event_id DESC) = 1"""

TOP5_QUANTITIES_PER_KEY_SQL = _DISTINCT_TICKS + """
SELECT "key", rank::INTEGER AS rank, event_id, n
FROM (SELECT *, row_number() OVER (PARTITION BY "key" ORDER BY n DESC, event_id) AS rank
      FROM t WHERE n IS NOT NULL)
WHERE rank <= 5"""

DISTINCT_EVENTS_PER_KEY_SQL = """
SELECT "key", count(DISTINCT event_id) AS events FROM tick_events GROUP BY "key\""""

HOURLY_VOLUME_UTC8_SQL = _DISTINCT_TICKS + """
, c AS (SELECT (epoch_ms(event_time) + 28800000) // 3600000 AS b, count(*) AS events,
               coalesce(sum(n), 0) AS quantity
        FROM t WHERE event_time IS NOT NULL GROUP BY b),
r AS (SELECT unnest(range(min(b), max(b) + 1)) AS b FROM c)
SELECT to_timestamp((r.b * 3600000 - 28800000) / 1000) AS bucket_start,
       strftime(make_timestamp(r.b * 3600000 * 1000), '%Y-%m-%d %H:00') AS label,
       coalesce(events, 0)::BIGINT AS events, coalesce(quantity, 0)::BIGINT AS quantity
FROM r LEFT JOIN c USING (b)"""
