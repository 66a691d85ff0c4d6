"""Consumer progress over a partitioned log: end offsets, stored commits, resume points, lag.

A commit stores the offset of the last processed record; the resume position is that plus one.
The offset store keeps a history of commits, and the current one per (group, topic, partition) is
the latest by commit time (ties take the larger offset).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTITION = ["topic", "partition"]


def log_progress(log: DataFrame) -> DataFrame:
    """Per (topic, partition): first offset, next offset (highest + 1) and distinct record count."""
    return log.groupBy(*PARTITION).agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("next_offset"),
        F.count_distinct("offset").alias("records"))


def current_commits(store: DataFrame, group: str | None = None) -> DataFrame:
    """The current commit per (group_id, topic, partition) with ``next_offset = last_offset + 1``."""
    if group is not None:
        store = store.filter(F.col("group_id") == group)
    latest = F.max_by(F.col("last_offset"), F.struct("committed_at", "last_offset"))
    return (store.groupBy("group_id", *PARTITION).agg(latest.alias("last_offset"))
            .withColumn("next_offset", F.col("last_offset") + 1))


def not_before(commits: DataFrame) -> Column:
    """False for most records before their partition's ``next_offset``, so that the scan skips them.

    One condition a topic: its least stored offset bounds all partitions that have one.
    """
    stored = commits.where("topic is not null").groupBy("topic").agg(F.min("next_offset").alias("least"), F.collect_set("partition").alias("partitions"))
    partition, conditions = F.col("partition"), F.lit(True)
    for limit in stored.collect():
        conditions &= ~F.col("topic").eqNullSafe(limit.topic) | (F.col("offset") >= limit.least) | partition.isNull() | ~partition.isin(limit.partitions)
    return conditions


def records_to_process(log: DataFrame, store: DataFrame, group: str) -> DataFrame:
    """Log records at or after the group's resume position of their partition.

    The stored offsets are read first, so that the scan skips what lies before the least of a topic; the join
    then cuts each partition exactly.
    """
    commits = current_commits(store, group).select(*PARTITION, "next_offset")
    # The commit table holds one row per partition, far smaller than the log; Spark broadcasts it
    # when its measured size allows and shuffles otherwise.
    joined = log.where(not_before(commits)).join(commits, PARTITION, "left")
    return joined.filter(F.col("offset") >= F.coalesce(F.col("next_offset"), F.lit(0))).drop("next_offset")


def with_commits(store: DataFrame, processed: DataFrame, group: str) -> DataFrame:
    """Current commits of a store, those of ``group`` replaced where ``processed`` has a ``last_offset``."""
    processed = processed.select(F.lit(group).alias("group_id"), *PARTITION, "last_offset")
    current = current_commits(store).select("group_id", *PARTITION, "last_offset")
    return current.join(processed, ["group_id", *PARTITION], "left_anti").unionByName(processed)


def lag_per_partition(log: DataFrame, store: DataFrame) -> DataFrame:
    """For every group of the store and every (topic, partition) of the log: end, committed, lag."""
    ends = log.groupBy(*PARTITION).agg((F.max("offset") + 1).alias("end_offset"))
    # The groups of the store, as one scalar subquery (an array evaluated once) that every
    # partition row is exploded by: one row per (group, partition) without a join of all pairs.
    groups = store.agg(F.sort_array(F.collect_set("group_id"))).scalar()
    commits = current_commits(store).select("group_id", *PARTITION, "next_offset")
    grid = ends.select(F.explode(groups).alias("group_id"), *PARTITION, "end_offset")
    out = grid.join(commits, ["group_id", *PARTITION], "left")
    committed = F.coalesce(F.col("next_offset"), F.lit(0))
    return out.select("group_id", *PARTITION, "end_offset", committed.alias("committed_next"),
                      (F.col("end_offset") - committed).alias("lag"))


def commit_after_ingest(log: DataFrame, store: DataFrame, group: str) -> DataFrame:
    """New content of the offset store after ``group`` processed the whole log.

    The group gets ``max(offset)`` of every log partition plus its current commits for partitions
    not in the log; other groups keep their current commits. Older commit rows are dropped.
    """
    return with_commits(store, log.groupBy(*PARTITION).agg(F.max("offset").alias("last_offset")), group)
