"""Jobs that read their tables as streams: checkpointed word totals, per-batch SQL counts,
exactly-once landing of the log, replayed tick totals, watermarked window counts, keyed-state
count windows and a continuing windowed leaderboard.

Each call runs the stream over everything that has landed since the last run on the same state folder
(see ``job_folder``) and returns the published result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.plans.common import log, log_path
from tidepool.session import job_folder
from tidepool.sources.tables import table_path
from tidepool.streaming import hourly_reports, jobs, window_rankings


def stateful_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """All-time comma-separated word counts of the text topic, kept in checkpointed state."""
    out = jobs.stateful_word_totals(spark, log_path(folder), job_folder(spark, "stateful-words"))
    return out.select("word", F.col("total").cast("long"))


def sql_word_count_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Comma-separated word counts per 5-second batch, counted by SQL over a per-batch view."""
    out = jobs.sql_counts_per_batch(spark, log_path(folder), job_folder(spark, "sql-batches"))
    return out.select("batch_start", "word", F.col("total").cast("long"))


def exactly_once_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every log record landed once, as Parquet partitioned by topic."""
    landed = jobs.land_log_exactly_once(spark, log_path(folder), job_folder(spark, "log-landing"))
    return landed.select("topic", "partition", "offset", "timestamp", "key", "value")


def stream_snapshot_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Events and quantity per key after replaying the tick stream, repeats counted once."""
    return jobs.snapshot_totals(spark, table_path(folder, "tick_events"), job_folder(spark, "tick-totals"))


def watermarked_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """10-second event-time window counts per key from the tick stream with a 30 s watermark."""
    return jobs.watermarked_window_counts(spark, table_path(folder, "tick_events"),
                                          job_folder(spark, "tick-windows"))


def hourly_reports_with_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's quantity per hour, reported when the hour ends, with a new row whenever late events correct it."""
    return hourly_reports.corrected_hours(spark, table_path(folder, "tick_events"), job_folder(spark, "hourly-reports"))


def keyed_count_windows_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-key count windows of 3 ticks, carried across batches and restarts."""
    out = jobs.stream_count_window_sums(spark, table_path(folder, "tick_events"), job_folder(spark, "tick-blocks"))
    return out.select("key", "block_no", "last_event_id", "total")


def word_leaderboard_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Top 5 words per 600 s / 20 s window, of windows that ended an hour before the newest record:
    those seldom change any more. A late record still corrects them in the next run."""
    ranked = window_rankings.ranked_word_windows(spark, log_path(folder), job_folder(spark, "stream-top"),
                                                 size="600 seconds", slide="20 seconds", n=5)
    newest = log(spark, folder, ["text-lines"]).where("value is not null").agg(F.unix_micros(F.max("timestamp"))).first()[0]
    return ranked.filter(F.unix_micros("window_end") <= F.lit((newest or 0) - 3600 * 1_000_000))


# DuckDB statements of the same results over tables registered under their own names.

_TEXT_COMMA_WORDS = """
WITH recs AS (
  SELECT DISTINCT ON ("partition", "offset") "timestamp", decode(value) AS line
  FROM log_records WHERE topic = 'text-lines' AND value IS NOT NULL),
w AS (SELECT epoch_ms("timestamp") // 5000 * 5000 AS b,
             unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(line, ','), ',') END) AS word FROM recs)"""

COMMA_WORD_TOTALS_SQL = _TEXT_COMMA_WORDS + """
SELECT word, count(*) AS total FROM w GROUP BY word"""

COMMA_WORD_COUNTS_PER_5S_SQL = _TEXT_COMMA_WORDS + """
SELECT to_timestamp(b / 1000) AS batch_start, word, count(*) AS total FROM w GROUP BY b, word"""

DISTINCT_LOG_RECORDS_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", "key", value
FROM log_records"""

TICK_TOTALS_SQL = """
WITH t AS (SELECT DISTINCT ON (event_id) * FROM tick_events)
SELECT "key", count(*) AS events, coalesce(sum(n), 0)::BIGINT AS total FROM t GROUP BY "key\""""

HOURLY_REPORTS_SQL = """
WITH t AS (SELECT DISTINCT ON (event_id) "key", n, date_trunc('hour', event_time) AS hour_start,
                  greatest(date_trunc('hour', event_time), date_trunc('hour', arrival_time)) + INTERVAL 1 HOUR AS reported_at
           FROM tick_events WHERE event_time IS NOT NULL),
added AS (SELECT "key", hour_start, reported_at, count(*) AS events, coalesce(sum(n), 0) AS change FROM t GROUP BY ALL)
SELECT "key", hour_start, reported_at, (sum(events) OVER w)::BIGINT AS events, (sum(change) OVER w)::BIGINT AS quantity, change::BIGINT AS change
FROM added WINDOW w AS (PARTITION BY "key", hour_start ORDER BY reported_at)"""
