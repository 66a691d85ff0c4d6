"""Reports over the trace collection that follow its changes, and its move to a successor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import local_date, parse_local_timestamp
from tidepool.operators import documents as docs
from tidepool.plans.changes import FIELDS, PATCH_FIELDS, TARGET, feed, publish
from tidepool.plans.common import table
from tidepool.plans.traces import START_TIME_PATTERNS, ZONE
from tidepool.session import fresh_folder, job_folder, shared_root
from tidepool.streaming.sinks import latest_publication, publish_path

SUCCESSOR = "trace_docs_v2"
GROUP = ["day", "application_name"]


def with_day(collection: DataFrame) -> DataFrame:
    return collection.where("agent_start_time is not null").withColumn("day", local_date("agent_start_time", ZONE))


def daily_status(dated: DataFrame) -> DataFrame:
    """Documents, and statistics of their status, per day and application."""
    status = F.col("contrast_status")
    return dated.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("docs"), F.count(status).alias("status_count"), F.min(status).alias("status_min"), F.max(status).alias("status_max"),
        F.avg(status).alias("status_avg"), F.coalesce(F.sum(status), F.lit(0)).cast("long").alias("status_sum"))


def in_groups(rows: DataFrame, groups: DataFrame, how: str) -> DataFrame:
    """Rows of the groups (`left_semi`) or of all others (`left_anti`); a null application is a group."""
    marked = groups.select(*[F.col(c).alias(f"_{c}") for c in GROUP])
    return rows.join(marked, F.col("day").eqNullSafe(F.col("_day")) & F.col("application_name").eqNullSafe(F.col("_application_name")), how)


def refreshed(report: DataFrame, before: DataFrame, after: DataFrame, changed_ids: DataFrame) -> DataFrame:
    """The report after changes: only groups that a changed document was or is in are computed again."""
    touched = [with_day(c.select("_id", "agent_start_time", "application_name").join(changed_ids, "_id", "left_semi")).select(*GROUP) for c in (before, after)]
    groups = touched[0].unionAll(touched[1]).distinct()
    return in_groups(report, groups, "left_anti").unionByName(daily_status(in_groups(with_day(after), groups, "left_semi")))


def trace_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and contrast_status statistics per day (UTC+8) and application, of the collection after the change feed.

    Collection, report and rejected updates are written together and then published with the last `seq` that they
    contain. With a state folder (``spark.tidepool.state``), a later run applies only newer changes.
    """
    shared_root(spark)
    root = job_folder(spark, "trace-report")
    changes, published = feed(spark, folder), latest_publication(spark, root)
    if published:
        before = spark.read.parquet(f"{published.path}/collection")
        # Feeds rise in seq, so what comes later is new.
        changes = changes.where(F.col("seq") > published.batch_id)
    else:
        before = table(spark, folder, TARGET).select("_id", "demo_id", "agent_start_time", *FIELDS)
    changes = changes.checkpoint()
    last = changes.agg(F.max("seq")).first()[0]
    if published and last is None:
        return spark.read.parquet(f"{published.path}/report")
    path = fresh_folder(spark, "trace-report")
    docs.apply_feed(before, changes, "doc_id", PATCH_FIELDS).write.mode("errorifexists").parquet(f"{path}/collection")
    docs.feed_rejects(before, changes, "doc_id").write.mode("errorifexists").parquet(f"{path}/rejects")
    after = spark.read.parquet(f"{path}/collection")
    if published:
        ids = changes.select(F.col("doc_id").alias("_id")).distinct()
        report = refreshed(spark.read.parquet(f"{published.path}/report"), before, after, ids)
    else:
        report = daily_status(with_day(after))
    report.write.mode("errorifexists").parquet(f"{path}/report")
    publish_path(spark, root, path, -1 if last is None else last)
    return spark.read.parquet(f"{path}/report")


def migrate_trace_collection(spark: SparkSession, folder: str) -> DataFrame:
    """The trace collection under its successor's mapping, where the start time written as text is an instant.

    Changes addressed to either name apply together, in order. Documents whose text can't be read are rejected with it,
    as are updates that found no document. The old collection stays as it is.
    """
    shared_root(spark)
    changes = feed(spark, folder, targets=(TARGET, SUCCESSOR)).checkpoint()
    stored = table(spark, folder, TARGET).select("_id", "demo_id", "agent_start_time", "agent_start_time_zh", *FIELDS)
    rejects = docs.feed_rejects(stored, changes, "doc_id")
    # Kept for two outputs: the readable documents and the others.
    moved = docs.apply_feed(stored, changes, "doc_id", PATCH_FIELDS).withColumn("read", parse_local_timestamp("agent_start_time_zh", START_TIME_PATTERNS, ZONE)).checkpoint()
    unread = F.col("agent_start_time_zh").isNotNull() & F.col("read").isNull()
    out = moved.where(~unread).select("_id", "demo_id", "content_body", "agent_start_time", F.col("read").alias("agent_start_time_zh"),
                                      "application_name", "name", "contrast_status", "order_id", "remark")
    return publish(spark, out, "migrated-traces", {"unreadable": moved.where(unread).select("_id", "agent_start_time_zh"), "rejects": rejects})
