"""Access-log jobs: blocklist filtering and flagging, daily active names (exact and approximate).

Access lines read ``<yyyyMMdd>,<name>``. The name is the second comma field, untrimmed and
case-sensitive; a line without one cannot be judged and goes to a quarantine. The blocklist is a
small static table (active rows only, distinct names), looked up beside the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import delimited_field, utf8
from tidepool.functions.time import compact_date
from tidepool.operators.joins import exclude_listed, flag_listed, listed_keys
from tidepool.operators.offsets import current_commits, with_commits
from tidepool.plans.common import ACCESS_TOPIC, log_path, table, topic_records
from tidepool.session import DATABASE_SETTING, job_folder
from tidepool.sources.logs import stream_log
from tidepool.streaming.deliveries import add_daily_visits
from tidepool.streaming.jobs import run_available
from tidepool.streaming.offset_ranges import OnceLedger
from tidepool.streaming.outside import FolderTable, JdbcTable
from tidepool.streaming.sinks import publish_snapshot

GROUP = "ingest-main"


def access_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``partition, offset, line, name``: each access record once, decoded; name may be null."""
    recs = topic_records(spark, folder, ACCESS_TOPIC, columns=())
    return (recs.withColumn("line", utf8("value")).drop("value")
            .withColumn("name", delimited_field("line", ",", 1)))


def blocklist(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct blocked names (rows with ``listed = false`` block nothing)."""
    return listed_keys(table(spark, folder, "blocked_names"), "name", F.col("listed"))


def access_blocklist_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Every access line with whether its name is blocklisted (no match, or no name, is false)."""
    lines = access_lines(spark, folder)
    return flag_listed(lines, F.col("name"), blocklist(spark, folder)).select(
        "partition", "offset", "name", "listed")


def kept_access_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Access lines whose name is present and not blocked (no side output)."""
    lines = access_lines(spark, folder).filter(F.col("name").isNotNull())
    return exclude_listed(lines, F.col("name"), blocklist(spark, folder))


def access_blocklist_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Drop blocked access lines, pass the rest unchanged (duplicates included).

    The log is read as a stream and each micro-batch is joined to the blocklist, a static lookup
    beside the stream. Every line lands once, routed to ``kept``, ``blocked`` or ``quarantine``
    (lines without a second field, with the reason); the kept lines are returned.
    """
    root = job_folder(spark, "access-filter")
    ledger = OnceLedger(f"{root}/state")
    listed = blocklist(spark, folder)

    def route_batch(fresh: DataFrame, batch_id: int) -> None:
        lines = (fresh.select("partition", "offset", utf8("value").alias("line"))
                 .withColumn("name", delimited_field("line", ",", 1)))
        flagged = flag_listed(lines, F.col("name"), listed)
        route = (F.when(F.col("name").isNull(), F.lit("quarantine"))
                 .when(F.col("listed"), F.lit("blocked")).otherwise(F.lit("kept")))
        rows = flagged.select("partition", "offset", "line", route.alias("route"),
                              F.when(F.col("name").isNull(), F.lit("no second field")).alias("reason"))
        rows.write.mode("errorifexists").partitionBy("route").parquet(ledger.output_path("lines", batch_id))

    stream = stream_log(spark, log_path(folder), [ACCESS_TOPIC]).filter(F.col("value").isNotNull())
    run_available(stream.writeStream.foreachBatch(lambda b, i: ledger.process(b, i, route_batch)),
                  f"{root}/checkpoint")
    landed = ledger.read_output(spark, "lines",
                                schema="partition int, offset long, line string, reason string, route string")
    return landed.filter(F.col("route") == "kept").select("partition", "offset", "line")


def _dated(spark: SparkSession, folder: str) -> DataFrame:
    kept = kept_access_lines(spark, folder)
    return kept.withColumn("day", compact_date(delimited_field("line", ",", 0))).filter(F.col("day").isNotNull())


def daily_active_names(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-blocked names and line count per day written in the line."""
    return _dated(spark, folder).groupBy("day").agg(
        F.count_distinct("name").alias("active"), F.count(F.lit(1)).alias("lines"))


def approx_daily_active_names(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct names per day estimated with HyperLogLog++ (1% relative standard error), which
    merges fixed-size sketches instead of shuffling every distinct name."""
    return _dated(spark, folder).groupBy("day").agg(
        F.greatest(F.approx_count_distinct("name", 0.01), F.lit(1)).cast("long").alias("est_active"))


def access_visits_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per day and name of the access lines that the group has not processed yet.

    The log is read as a stream from the group's stored offsets on. Counts are added to the table `daily_visits`
    of the database that ``spark.tidepool.database`` names, or else to a folder beside the job's state. The
    new offsets are published as a whole offset store once the batches are committed.
    """
    root = job_folder(spark, "access-visits")
    store = table(spark, folder, "offset_store")
    commits = current_commits(store, GROUP).where(F.col("topic") == ACCESS_TOPIC).select("topic", "partition", "next_offset")
    url, keys = spark.conf.get(DATABASE_SETTING, None), ["day", "name"]
    visits = JdbcTable(url, "daily_visits", keys) if url else FolderTable(f"{root}/visits", "day DATE, name STRING, visits BIGINT", keys)
    sums, stored = add_daily_visits(spark, log_path(folder), root, ACCESS_TOPIC, commits, blocklist(spark, folder), visits)
    publish_snapshot(with_commits(store, stored, GROUP), f"{root}/offset-store")
    return sums


def user_activity_update(spark: SparkSession, folder: str) -> DataFrame:
    """The user collection with each user's visits from the access log and traces from the trace collection.

    Users are matched by exact name. The log is read as a stream: a later run on the same state folder adds only new
    visits. The updated collection is published once it is written.
    """
    root = job_folder(spark, "user-activity")
    from_start = spark.createDataFrame([], "topic string, partition int, next_offset long")
    counted = FolderTable(f"{root}/visits", "day DATE, name STRING, visits BIGINT", ["day", "name"])
    daily, _ = add_daily_visits(spark, log_path(folder), root, ACCESS_TOPIC, from_start, blocklist(spark, folder), counted)
    visits = daily.groupBy("name").agg(F.sum("visits").alias("visits"), F.count("day").alias("active_days"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    traces = table(spark, folder, "trace_docs").groupBy("name").agg(F.count(F.lit(1)).alias("traces"), F.max("agent_start_time").alias("last_trace_at"))
    none = F.lit(0).cast("long")
    users = table(spark, folder, "user_docs").select("cid", "name").join(visits, "name", "left").join(traces, "name", "left").select(
        "cid", "name", F.coalesce("visits", none).alias("visits"), F.coalesce("active_days", none).alias("active_days"), "first_day", "last_day",
        F.coalesce("traces", none).alias("traces"), "last_trace_at")
    return spark.read.parquet(publish_snapshot(users, f"{root}/users"))


# DuckDB statements of the same results over tables registered under their own names.

_ACCESS_NAMES = """
WITH recs AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", decode(value) AS line
  FROM log_records WHERE topic = 'access-lines' AND value IS NOT NULL),
named AS (SELECT *, string_split(line, ',')[2] AS name, string_split(line, ',')[1] AS day_text FROM recs),
blocked AS (SELECT DISTINCT name FROM blocked_names WHERE listed)"""

DAILY_VISITS_SINCE_COMMIT_SQL = _ACCESS_NAMES + """
, commits AS (SELECT "partition", arg_max(last_offset, (committed_at, last_offset)) + 1 AS next_offset
              FROM offset_store WHERE group_id = 'ingest-main' AND topic = 'access-lines' GROUP BY "partition"),
dated AS (SELECT name, CASE WHEN regexp_full_match(day_text, '[0-9]{8}') THEN try_strptime(day_text, '%Y%m%d')::DATE END AS day
          FROM named LEFT JOIN commits USING ("partition")
          WHERE "offset" >= coalesce(next_offset, 0) AND name IS NOT NULL AND name NOT IN (SELECT name FROM blocked))
SELECT day, name, count(*) AS visits FROM dated WHERE day IS NOT NULL GROUP BY day, name"""

USERS_WITH_ACTIVITY_SQL = _ACCESS_NAMES + """
, dated AS (SELECT name, CASE WHEN regexp_full_match(day_text, '[0-9]{8}') THEN try_strptime(day_text, '%Y%m%d')::DATE END AS day
            FROM named WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM blocked)),
v AS (SELECT name, count(*) AS visits, count(DISTINCT day) AS active_days, min(day) AS first_day, max(day) AS last_day
      FROM dated WHERE day IS NOT NULL GROUP BY name),
t AS (SELECT name, count(*) AS traces, max(agent_start_time) AS last_trace_at FROM trace_docs GROUP BY name)
SELECT cid, u.name, coalesce(visits, 0) AS visits, coalesce(active_days, 0) AS active_days, first_day, last_day,
       coalesce(traces, 0) AS traces, last_trace_at
FROM user_docs u LEFT JOIN v ON v.name = u.name LEFT JOIN t ON t.name = u.name"""

UNBLOCKED_ACCESS_LINES_SQL = _ACCESS_NAMES + """
SELECT "partition", "offset", line FROM named
WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM blocked)"""

ACCESS_LINES_FLAGGED_SQL = _ACCESS_NAMES + """
SELECT "partition", "offset", name, coalesce(name IN (SELECT name FROM blocked), false) AS listed FROM named"""

DAILY_DISTINCT_UNBLOCKED_NAMES_SQL = _ACCESS_NAMES + """
, kept AS (SELECT name, CASE WHEN regexp_full_match(day_text, '[0-9]{8}')
                             THEN try_strptime(day_text, '%Y%m%d')::DATE END AS day
           FROM named WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM blocked))
SELECT day, count(DISTINCT name) AS active, count(*) AS lines FROM kept WHERE day IS NOT NULL GROUP BY day"""
