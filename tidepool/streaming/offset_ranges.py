"""Exactly-once micro-batch processing of a partitioned log, with landed offsets kept as ranges.

Offsets are dense within a (topic, partition), so the set of offsets already processed is a short
list of ranges ``[lo, hi]`` (one per island; gaps appear only while records arrive out of order).
Each micro-batch drops records whose offset falls in a processed range (an equi-join on the
partition plus a range condition, with the small range table broadcast when Spark's size checks
allow), hands the new records to the job, and merges their offsets into the ranges. The job's
outputs, the new ranges and the commit marker of a batch are written under one attempt token, and
only the commit makes them visible: a replayed batch changes nothing, redelivered records are
dropped in any order, and this state is sized by the number of gaps, not by the number of records.
Nothing is deleted; attempts that never committed are simply not read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.streaming.ledger import attempt_token

PARTITION = ["topic", "partition"]
RANGES_SCHEMA = "topic string, partition int, lo long, hi long"


BLOCK = 1 << 16


def islands(offsets: DataFrame) -> DataFrame:
    """Runs of consecutive offsets per (topic, partition) as ``lo, hi`` ranges.

    Runs are found within blocks of 65,536 offsets (so one very large log partition is spread over
    many tasks) and the runs that touch across block borders are then merged.
    """
    block = F.floor(F.col("offset") / BLOCK)
    w = Window.partitionBy(*PARTITION, "_block").orderBy("offset")
    keyed = offsets.withColumn("_block", block).withColumn("_run", F.col("offset") - F.row_number().over(w))
    runs = keyed.groupBy(*PARTITION, "_block", "_run") \
        .agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).drop("_block", "_run")
    return merge_ranges(runs)


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges of each (topic, partition)."""
    w = Window.partitionBy(*PARTITION).orderBy("lo", "hi")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    flagged = ranges.withColumn("_reach", F.max("hi").over(before)) \
        .withColumn("_starts", F.when(F.col("_reach").isNull() | (F.col("lo") > F.col("_reach") + 1), 1).otherwise(0))
    grouped = flagged.withColumn("_group", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy(*PARTITION, "_group").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")) \
        .drop("_group")


def not_landed(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Records whose offset lies in no processed range of their partition."""
    r = ranges.select(*[F.col(c).alias(f"_r_{c}") for c in ("topic", "partition", "lo", "hi")])
    cond = ((records["topic"] == r["_r_topic"]) & (records["partition"] == r["_r_partition"])
            & (records["offset"] >= r["_r_lo"]) & (records["offset"] <= r["_r_hi"]))
    return records.join(r, cond, "left_anti")


def processed_before(commits: DataFrame) -> DataFrame:
    """The ranges that stored ``next_offset`` values stand for: all offsets below them."""
    return commits.where("next_offset > 0").select(*PARTITION, F.lit(0).cast("long").alias("lo"), (F.col("next_offset") - 1).alias("hi"))


class OnceLedger:
    """Exactly-once processing of log micro-batches under ``root``.

    ``process`` is the ``foreachBatch`` body: it gives the batch's new records to a handler that
    writes its outputs to ``output_path(name, batch)``, then writes the ranges and commits. One
    query writes to a root at a time, as Spark already requires for its checkpoint. ``start`` holds
    ranges that count as processed before the first batch.
    """

    def __init__(self, root: str, start: DataFrame | None = None):
        self.root = root.rstrip("/")
        self.start = start
        self._attempt: dict[int, str] = {}

    # Commit log ---------------------------------------------------------------------------------

    def _commit_path(self, batch_id: int) -> str:
        return f"{self.root}/_commits/batch={batch_id}"

    def committed(self, spark: SparkSession, batch_id: int) -> bool:
        try:
            # A stop while the marker was written leaves a folder without rows: not committed.
            return bool(spark.read.parquet(self._commit_path(batch_id)).limit(1).collect())
        except AnalysisException:
            return False

    def commits(self, spark: SparkSession) -> DataFrame | None:
        """The commit log (``_batch``, ``_attempt``), or None before the first commit."""
        try:
            return spark.read.parquet(f"{self.root}/_commits").select("_batch", "_attempt")
        except AnalysisException:
            return None

    def latest_commit(self, spark: SparkSession) -> DataFrame | None:
        commits = self.commits(spark)
        if commits is None:
            return None
        return commits.orderBy(F.desc("_batch")).limit(1)

    # Outputs ------------------------------------------------------------------------------------

    def output_path(self, name: str, batch_id: int) -> str:
        """Where the running attempt of ``batch_id`` writes output ``name``."""
        return f"{self.root}/{name}/_batch={batch_id}/_attempt={self._attempt[batch_id]}"

    def read_output(self, spark: SparkSession, name: str, latest_only: bool = False,
                    schema: str | None = None) -> DataFrame | None:
        """Committed rows of output ``name``: of every batch, or of the latest committed batch."""
        commits = self.latest_commit(spark) if latest_only else self.commits(spark)
        try:
            # Partition folders (batch, attempt and the output's own) are read with declared types,
            # never inferred from folder names.
            reader = spark.read.option("basePath", f"{self.root}/{name}")
            if schema is not None:
                reader = reader.schema(f"{schema}, _batch long, _attempt string")
            data = reader.parquet(f"{self.root}/{name}")
        except AnalysisException:
            data = None
        if commits is None or data is None:
            return None if schema is None else spark.createDataFrame([], schema)
        data = data.withColumn("_batch", F.col("_batch").cast("long")) \
            .withColumn("_attempt", F.col("_attempt").cast("string"))
        return data.join(commits, ["_batch", "_attempt"], "left_semi").drop("_batch", "_attempt")

    # Processing ---------------------------------------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int,
                handle: Callable[[DataFrame, int], None]) -> None:
        """Hand the batch's records not processed before to ``handle`` once, then commit."""
        spark = batch.sparkSession
        if self.committed(spark, batch_id):
            return
        self._attempt[batch_id] = attempt_token()
        # The new records feed the job's writes and the ranges: kept for the batch, as usual in
        # foreachBatch; lost blocks are recomputed from the batch's source files.
        fresh = self.unseen(batch).persist()
        try:
            handle(fresh, batch_id)
            self.remember(fresh, batch_id)
            spark.createDataFrame([(batch_id, self._attempt[batch_id])], "_batch long, _attempt string") \
                .coalesce(1).write.mode("append").parquet(self._commit_path(batch_id))
        finally:
            fresh.unpersist()

    def known_ranges(self, spark: SparkSession) -> DataFrame | None:
        """The offsets processed so far: before the first commit, those of the start, or None."""
        if self.commits(spark) is None:
            return self.start
        return self.read_output(spark, "ranges", latest_only=True, schema=RANGES_SCHEMA)

    def unseen(self, batch: DataFrame) -> DataFrame:
        """The batch's records not processed before, each once."""
        known = self.known_ranges(batch.sparkSession)
        return batch.distinct() if known is None else not_landed(batch.distinct(), known)

    def remember(self, fresh: DataFrame, batch_id: int) -> None:
        """Write what tells later batches that these records were processed."""
        known = self.known_ranges(fresh.sparkSession)
        found = islands(fresh.select(*PARTITION, "offset"))
        # Islands of one batch are already merged; older ranges are merged in with them.
        ranges = found if known is None else merge_ranges(known.unionByName(found))
        ranges.write.mode("errorifexists").parquet(self.output_path("ranges", batch_id))
