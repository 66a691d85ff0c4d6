"""Streams that deliver to tables and topics outside the engine, each row once (see ``outside``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import delimited_field, utf8
from tidepool.functions.time import compact_date
from tidepool.operators.joins import exclude_listed
from tidepool.operators.offsets import not_before
from tidepool.sources.logs import stream_log
from tidepool.sources.tables import stream_table
from tidepool.streaming.jobs import run_available
from tidepool.streaming.ledger import BatchLedger
from tidepool.streaming.offset_ranges import OnceLedger, processed_before
from tidepool.streaming.outside import OutsideTable, append_once

LINE_SCHEMA = "path STRING, line_no BIGINT, line STRING"


def publish_lines(spark: SparkSession, lines_path: str, root: str, topic: str, target: OutsideTable,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Publish each line of a table of landed files as a message of ``topic``, keyed by the topic's name.

    Lines are told apart by path and line number, so equal lines are messages of their own. Returns what
    ``target`` holds.
    """
    ledger = BatchLedger(f"{root}/state")

    def publish(batch: DataFrame, batch_id: int) -> None:
        messages = batch.select("path", "line_no", F.lit(topic).alias("topic"), F.lit(topic).cast("binary").alias("key"),
                                F.col("line").cast("binary").alias("value"))
        ledger.write(messages, batch_id, lambda rows, _: append_once(rows, target, ledger.root, batch_id))

    lines = stream_table(spark, lines_path, LINE_SCHEMA, max_files_per_trigger)
    run_available(lines.writeStream.foreachBatch(publish), f"{root}/checkpoint")
    return target.rows(spark)


def add_daily_visits(spark: SparkSession, log_path: str, root: str, topic: str, commits: DataFrame, blocked: DataFrame,
                     target: OutsideTable, max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Count a topic's access lines per day and name from a group's stored offsets on.

    ``commits`` has the group's ``topic, partition, next_offset``; a partition without one starts at 0. Each
    micro-batch appends its counts to ``target`` (``day, name, visits``), which so gets several rows for a day and name, and
    quarantines lines without a valid day or a second field. Returns the sums, and the ``topic, partition,
    last_offset`` to store: up to there, nothing is missing. They become known with the batch's commit.
    """
    ledger = OnceLedger(f"{root}/state", processed_before(commits))

    def add(fresh: DataFrame, batch_id: int) -> None:
        # Records without a value count as processed too: else their offsets would stay open.
        lines = fresh.where("value is not null").select("partition", "offset", utf8("value").alias("line"))
        lines = lines.select("*", compact_date(delimited_field("line", ",", 0)).alias("day"), delimited_field("line", ",", 1).alias("name"))
        whole = F.col("day").isNotNull() & F.col("name").isNotNull()
        lines.where(~whole).select("partition", "offset", "line").write.mode("errorifexists").parquet(ledger.output_path("quarantine", batch_id))
        counts = exclude_listed(lines.where(whole), F.col("name"), blocked).groupBy("day", "name").agg(F.count(F.lit(1)).alias("visits"))
        append_once(counts, target, ledger.root, batch_id)

    # The scan leaves out most of what was processed before; the ledger is exact.
    records = stream_log(spark, log_path, [topic], max_files_per_trigger=max_files_per_trigger).where(not_before(commits))
    run_available(records.writeStream.foreachBatch(lambda b, i: ledger.process(b, i, add)), f"{root}/checkpoint")
    ranges = ledger.known_ranges(spark)
    stored = ranges.where("lo = 0").select("topic", "partition", F.col("hi").alias("last_offset"))
    return target.rows(spark).groupBy("day", "name").agg(F.sum("visits").alias("visits")), stored
