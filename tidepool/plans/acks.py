"""Producer send outcomes: delivery statistics and interceptor-style sequence prefixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import bucket_number, micros
from tidepool.operators.ordered import running_totals, time_chunk
from tidepool.plans.common import log, table


def delivery_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: sends, successes, failures and send-to-acknowledge milliseconds."""
    acks = table(spark, folder, "send_acks")
    ms = F.when(F.col("ok") & F.col("acked_at").isNotNull(),
                bucket_number(micros("acked_at") - micros("sent_at"), 1000))
    return acks.groupBy("topic").agg(
        F.count(F.lit(1)).alias("sends"), F.count_if(F.col("ok")).alias("ok_sends"),
        F.count_if(~F.col("ok")).alias("failed"), F.min(ms).cast("long").alias("min_ms"),
        F.max(ms).cast("long").alias("max_ms"), F.avg(ms).alias("avg_ms"))


def message_digest(key, value):
    """32 bytes each for a message's key and value, whatever their size; a null has a mark of its own."""
    none = F.lit("none")
    return F.concat_ws(" ", F.coalesce(F.sha2(key, 256), none), F.coalesce(F.sha2(value, 256), none))


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """For each acknowledged send: is its message in the log at the acknowledged position, changed, or missing?

    Messages are compared by digests, so the log's texts aren't shuffled. Records and sends meet by topic, partition and
    offset together, which spreads a busy log partition over all tasks.
    """
    position = ["topic", "partition", "offset"]
    held = log(spark, folder).select(*position, message_digest(F.col("key"), F.col("value")).alias("held"))
    # Redelivered records are equal.
    held = held.groupBy(*position).agg(F.max("held").alias("held"))
    sends = table(spark, folder, "send_acks").where("ok")
    sends = sends.select("send_id", *position, message_digest(F.col("msg_key").cast("binary"), F.col("payload").cast("binary")).alias("sent"))
    outcome = F.when(F.col("held").isNull(), "missing").when(F.col("held") == F.col("sent"), "stored").otherwise("changed")
    return sends.join(held, position, "left").select("send_id", "topic", outcome.alias("outcome"))


def sequence_prefix_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each payload prefixed with the number of earlier successful sends, in send order."""
    acks = table(spark, folder, "send_acks").select("send_id", "sent_at", "ok", "payload")
    ok = F.col("ok").cast("long")
    numbered = running_totals(acks, [], [F.col("sent_at"), F.col("send_id")], ok,
                              time_chunk("sent_at", "10 seconds"))
    earlier = F.col("running") - F.coalesce(ok, F.lit(0))
    return numbered.select("send_id", F.concat(earlier.cast("string"), F.lit(":"), F.col("payload"))
                           .alias("prefixed"))


# DuckDB statements of the same results over tables registered under their own names.

DELIVERY_STATS_SQL = """
WITH a AS (SELECT *, CASE WHEN ok AND acked_at IS NOT NULL THEN epoch_ms(acked_at) - epoch_ms(sent_at) END AS ms
           FROM send_acks)
SELECT topic, count(*) AS sends, count(*) FILTER (WHERE ok) AS ok_sends, count(*) FILTER (WHERE NOT ok) AS failed,
       min(ms) AS min_ms, max(ms) AS max_ms, avg(ms) AS avg_ms
FROM a GROUP BY topic"""

PREFIXED_PAYLOADS_SQL = """
SELECT send_id,
       coalesce(sum(ok::INTEGER) OVER (ORDER BY sent_at, send_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                0)::BIGINT::VARCHAR || ':' || payload AS prefixed
FROM send_acks"""

SENDS_CHECKED_AGAINST_LOG_SQL = """
WITH held AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "key", value FROM log_records)
SELECT send_id, s.topic, CASE WHEN h.topic IS NULL THEN 'missing'
         WHEN h."key" IS NOT DISTINCT FROM encode(msg_key) AND h.value IS NOT DISTINCT FROM encode(payload) THEN 'stored'
         ELSE 'changed' END AS outcome
FROM send_acks s LEFT JOIN held h ON h.topic = s.topic AND h."partition" = s."partition" AND h."offset" = s."offset"
WHERE ok"""
