"""Checkpointed streaming jobs over landed log files, tick files and text files.

Every job is a Structured Streaming query with a checkpoint folder: source progress and operator
state are stored there, so a stopped job restarts where it left off without losing or repeating
input. The queries here run with ``availableNow`` (process what has landed, then stop); the same
plans run continuously with a processing-time trigger.

Redelivered log records are dropped per micro-batch against the offset ranges already processed
(``tidepool.streaming.offset_ranges``), so that state grows with the gaps between offsets, not with
the number of records. Repeated tick events are dropped by the ids already processed
(``tidepool.streaming.seen_events``). Windowed rankings append pane counts to tables (``tidepool.streaming.window_rankings``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidepool.functions.text import split_tokens, utf8
from tidepool.functions.time import floor_to, instant, micros
from tidepool.operators.ordered import running_totals, time_chunk
from tidepool.sources.files import stream_lines
from tidepool.sources.logs import LOG_SCHEMA, stream_log
from tidepool.sources.tables import stream_table
from tidepool.streaming.ledger import BatchLedger
from tidepool.streaming.offset_ranges import OnceLedger
from tidepool.streaming.seen_events import EventLedger
from tidepool.streaming.outside import OutsideTable, append_once
from tidepool.streaming.sinks import current_snapshot, latest_publication, publish_snapshot

#: Size of the files that the watermark waits for: after so much input it advances and closes windows.
WATERMARK_BYTES = 64 << 20
TICK_SCHEMA = "event_id BIGINT, key STRING, n BIGINT, event_time TIMESTAMP, arrival_time TIMESTAMP"


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a query over everything that has landed, then stop (state and progress checkpointed)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def snapshot_publisher(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for complete-mode results: each batch's full result is written to
    a new folder and then published as current. Readers always see a whole snapshot; a replayed
    batch publishes an equal snapshot again."""

    def publish(df: DataFrame, batch_id: int) -> None:
        publish_snapshot(df, root, batch_id)

    return publish


def read_published(spark: SparkSession, root: str) -> DataFrame:
    return current_snapshot(spark, root)


# Word counts over the text topic -------------------------------------------------------------

def text_topic_stream(spark: SparkSession, log_path: str, topic: str = "text-lines",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw records of one topic with a value, as a stream (deduplicated later, per batch)."""
    recs = stream_log(spark, log_path, [topic], max_files_per_trigger=max_files_per_trigger)
    return recs.filter(F.col("value").isNotNull())


def stateful_word_totals(spark: SparkSession, log_path: str, root: str, separators: str = ",",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """All-time counts of split tokens of the text topic, kept as checkpointed state.

    Per micro-batch, the records not counted before (offset ranges, see ``OnceLedger``) are
    tokenized and counted, and the counts are added to the totals of the previous committed batch;
    the new totals (every known word) are committed with the batch, so a restart resumes from them
    without losing or double-counting records. Returns the latest totals.
    """
    ledger = OnceLedger(f"{root}/state")

    def count(fresh: DataFrame, batch_id: int) -> None:
        batch_spark = fresh.sparkSession
        words = fresh.select(F.explode(split_tokens(utf8("value"), separators)).alias("word"))
        counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("total"))
        if ledger.commits(batch_spark) is None:
            totals = counts  # first batch: nothing to add to
        else:
            previous = ledger.read_output(batch_spark, "totals", latest_only=True, schema="word string, total long")
            totals = previous.unionByName(counts).groupBy("word").agg(F.sum("total").alias("total"))
        totals.write.mode("errorifexists").parquet(ledger.output_path("totals", batch_id))

    stream = text_topic_stream(spark, log_path, max_files_per_trigger=max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(lambda b, i: ledger.process(b, i, count)),
                  f"{root}/checkpoint")
    return ledger.read_output(spark, "totals", latest_only=True, schema="word string, total long")


def sql_counts_per_batch(spark: SparkSession, log_path: str, root: str, separators: str = ",",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Each micro-batch of words is exposed as the temporary view ``words`` and counted with SQL.

    Words carry the 5-second interval of their record time (``batch_start``). Only records not
    counted before reach the view (offset ranges, see ``OnceLedger``); batch results land with the
    batch's commit, and an interval split over two micro-batches is summed when they are read.
    """
    ledger = OnceLedger(f"{root}/state")

    def count(fresh: DataFrame, batch_id: int) -> None:
        words = fresh.select(instant(floor_to(micros("timestamp"), 5_000_000)).alias("batch_start"),
                             F.explode(split_tokens(utf8("value"), separators)).alias("word"))
        words.createOrReplaceTempView("words")
        try:
            counted = words.sparkSession.sql(
                "SELECT batch_start, word, count(*) AS total FROM words GROUP BY batch_start, word")
            counted.write.mode("errorifexists").parquet(ledger.output_path("counts", batch_id))
        finally:
            words.sparkSession.catalog.dropTempView("words")

    stream = text_topic_stream(spark, log_path, max_files_per_trigger=max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(lambda b, i: ledger.process(b, i, count)),
                  f"{root}/checkpoint")
    landed = ledger.read_output(spark, "counts", schema="batch_start timestamp, word string, total long")
    return landed.groupBy("batch_start", "word").agg(F.sum("total").alias("total"))


# Exactly-once landing of the whole log --------------------------------------------------------

def land_log_exactly_once(spark: SparkSession, log_path: str, root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Land every record once into ``root/landed`` as Parquet partitioned by topic.

    Each micro-batch lands only records whose offsets were not landed before (offset ranges per
    partition, see ``OnceLedger``) and commits them together with the updated ranges, keyed by
    batch id: a replayed batch adds nothing, redelivered records are dropped in any order, and the
    state stays as small as the number of offset gaps. Source progress is in the query
    checkpoint. Returns the landed records.
    """
    ledger = OnceLedger(f"{root}/landed")

    def land(fresh: DataFrame, batch_id: int) -> None:
        fresh.write.mode("errorifexists").partitionBy("topic").parquet(ledger.output_path("records", batch_id))

    recs = stream_log(spark, log_path, max_files_per_trigger=max_files_per_trigger)
    run_available(recs.writeStream.foreachBatch(lambda b, i: ledger.process(b, i, land)), f"{root}/checkpoint")
    landed = ledger.read_output(spark, "records", schema=LOG_SCHEMA)
    return landed.select("topic", "partition", "offset", "timestamp", "key", "value")


# Tick stream totals ---------------------------------------------------------------------------

def tick_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, path, TICK_SCHEMA, max_files_per_trigger)


def snapshot_totals(spark: SparkSession, tick_path: str, root: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Events and quantity per key over the replayed tick stream, each event counted once.

    Per micro-batch, the events not counted before (see ``EventLedger``) are added to the totals of the
    previous committed batch. Repeats are dropped and late events counted however late they come.
    """
    ledger = EventLedger(f"{root}/state")
    schema = "key string, events long, total long"

    def add(fresh: DataFrame, batch_id: int) -> None:
        new = fresh.groupBy("key").agg(F.count(F.lit(1)).alias("events"), F.coalesce(F.sum("n"), F.lit(0)).alias("total"))
        previous = ledger.read_output(fresh.sparkSession, "totals", latest_only=True, schema=schema)
        both = previous.unionByName(new).groupBy("key").agg(F.sum("events").alias("events"), F.sum("total").alias("total"))
        both.write.mode("errorifexists").parquet(ledger.output_path("totals", batch_id))

    ticks = tick_stream(spark, tick_path, max_files_per_trigger)
    run_available(ticks.writeStream.foreachBatch(lambda b, i: ledger.process(b, i, add)), f"{root}/checkpoint")
    return ledger.read_output(spark, "totals", latest_only=True, schema=schema)


def watermarked_window_counts(spark: SparkSession, tick_path: str, root: str, size: str = "10 seconds",
                              delay: str = "30 seconds", max_files_per_trigger: int | None = None
                              ) -> DataFrame:
    """Event-time window counts per key, emitted once the watermark closes a window.

    Events for windows the watermark has already closed are dropped, as on a live stream. Windows
    still open when the input ends are not emitted. Returns the emitted windows.

    Each batch visits all of the state, so batches are bounded by size: many small files make few of them.
    """
    ticks = stream_table(spark, tick_path, TICK_SCHEMA, max_files_per_trigger, WATERMARK_BYTES).filter(F.col("event_time").isNotNull())
    counts = (ticks.withWatermark("event_time", delay)
              .groupBy(F.window("event_time", size).alias("w"), "key")
              .agg(F.count(F.lit(1)).alias("events"), F.coalesce(F.sum("n"), F.lit(0)).alias("total"))
              .select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "events", "total"))
    writer = counts.writeStream.format("parquet").option("path", f"{root}/windows").outputMode("append")
    run_available(writer, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/windows")


# Landed text files ----------------------------------------------------------------------------

def landed_word_counts(spark: SparkSession, text_folder: str, root: str) -> DataFrame:
    """Comma-separated word counts over every file landed in ``text_folder``; each file counts once
    across restarts (the source records processed files in the checkpoint)."""
    words = stream_lines(spark, text_folder).select(F.explode(split_tokens("value", ",")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    run_available(counts.writeStream.outputMode("complete").foreachBatch(snapshot_publisher(f"{root}/out")),
                  f"{root}/checkpoint")
    if latest_publication(spark, f"{root}/out") is None:  # no file has landed yet
        return spark.createDataFrame([], counts.schema)
    return read_published(spark, f"{root}/out")


def per_file_word_counts(spark: SparkSession, text_folder: str, root: str,
                         table: OutsideTable | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Comma-separated word counts per landed file, each micro-batch appended once to ``table``
    (default: Parquet under ``root``; ``JdbcTable`` for a database).

    A file is never split between micro-batches, so counting by (path, word) inside a batch gives
    each file's own counts however many files a batch holds. Returns the table's rows.
    """
    lines = stream_lines(spark, text_folder, with_path=True, max_files_per_trigger=max_files_per_trigger)
    ledger = BatchLedger(f"{root}/out")

    def count_file(batch: DataFrame, batch_id: int) -> None:
        counted = (batch.select("path", F.explode(split_tokens("value", ",")).alias("word"))
                   .groupBy("path", "word").agg(F.count(F.lit(1)).alias("count")))
        ledger.write(counted, batch_id, table and (lambda rows, _: append_once(rows, table, ledger.root, batch_id)))

    run_available(lines.writeStream.foreachBatch(count_file), f"{root}/checkpoint")
    return table.rows(spark) if table else ledger.read(spark, "path string, word string, count long")


# Stream form of count windows --------------------------------------------------------------

def stream_count_window_sums(spark: SparkSession, tick_path: str, root: str, size: int = 3,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-key count windows of ``size`` over the tick stream, carried across batches and restarts.

    Each micro-batch numbers its new events in arrival order, after those that earlier batches numbered, and
    appends its share of every window it touches. Reading adds the shares up and returns complete windows.
    Keys are split by arrival time, so no task holds all events of a busy key.
    """
    ledger = EventLedger(f"{root}/state")
    shares = "key string, block_no long, events long, last_ordinal long, last_event_id long, total long"

    def fold(fresh: DataFrame, batch_id: int) -> None:
        numbered = running_totals(fresh, ["key"], ["arrival_time", "event_id"], F.col("n"), time_chunk("arrival_time", "10 seconds"))
        seen = ledger.read_output(fresh.sparkSession, "numbered", latest_only=True, schema="key string, seen long")
        ordinal = (F.col("ordinal") + F.coalesce("seen", F.lit(0))).alias("ordinal")
        placed = numbered.join(seen, "key", "left").select("key", "event_id", "n", ordinal)
        placed.groupBy("key", F.ceil(F.col("ordinal") / size).alias("block_no")).agg(
            F.count(F.lit(1)).alias("events"), F.max("ordinal").alias("last_ordinal"),
            F.max_by("event_id", "ordinal").alias("last_event_id"), F.coalesce(F.sum("n"), F.lit(0)).alias("total")) \
            .write.mode("errorifexists").parquet(ledger.output_path("shares", batch_id))
        counts = fresh.groupBy("key").agg(F.count(F.lit(1)).alias("seen"))
        seen.unionByName(counts).groupBy("key").agg(F.sum("seen").alias("seen")) \
            .write.mode("errorifexists").parquet(ledger.output_path("numbered", batch_id))

    # Events without a key or an arrival time have no place in a key's order.
    ticks = tick_stream(spark, tick_path, max_files_per_trigger).dropna(subset=["key", "arrival_time"])
    run_available(ticks.writeStream.foreachBatch(lambda b, i: ledger.process(b, i, fold)), f"{root}/checkpoint")
    blocks = ledger.read_output(spark, "shares", schema=shares).groupBy("key", "block_no").agg(
        F.sum("events").alias("events"), F.max_by("last_event_id", "last_ordinal").alias("last_event_id"), F.sum("total").alias("total"))
    return blocks.where(F.col("events") == size).select("key", "block_no", "last_event_id", "total")


def count_each_batch(stream: DataFrame, key: str, root: str) -> DataFrame:
    """Count rows per ``key`` within each micro-batch; nothing carries over between batches.

    Returns the landed counts with their ``batch_id``.
    """
    ledger = BatchLedger(f"{root}/out")

    def count(batch: DataFrame, batch_id: int) -> None:
        ledger.write(batch.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
                     .withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)

    run_available(stream.writeStream.foreachBatch(count), f"{root}/checkpoint")
    key_type = stream.schema[key].dataType.simpleString()
    return ledger.read(spark_of(stream), f"`{key}` {key_type}, count long, batch_id long")


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


# Keyed messages into a collection -------------------------------------------------------------

def upsert_messages_stream(spark: SparkSession, log_path: str, root: str, topic: str = "json-messages",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume keyed JSON messages and keep a collection keyed by record key, restartable.

    Each field keeps the value of the last record (by timestamp, partition, offset) that set it;
    null means unchanged. Per micro-batch, the records not applied before (offset ranges, see
    ``OnceLedger``) are reduced per key and merged into the collection of the previous committed
    batch, field by field by log order; the new collection is committed with the batch. Replaying
    a batch or the whole log changes nothing. Returns the current collection.
    """
    from tidepool.functions.messages import decode_messages

    ledger = OnceLedger(f"{root}/state")
    schema = ("id string, title string, title_at struct<timestamp:timestamp,partition:int,offset:bigint>, "
              "body string, body_at struct<timestamp:timestamp,partition:int,offset:bigint>, "
              "last_at struct<timestamp:timestamp,partition:int,offset:bigint>")

    def newest(value: str, at: str):
        return F.max_by(F.struct(F.col(value).alias(value), F.col(at).alias(at)),
                        F.when(F.col(value).isNotNull(), F.col(at)))

    def merge(fresh: DataFrame, batch_id: int) -> None:
        good = (decode_messages(fresh).filter(F.col("ok") & F.col("key").isNotNull())
                .withColumn("id", utf8("key"))
                .withColumn("_at", F.struct("timestamp", "partition", "offset")))
        batch_rows = good.select("id", "title", F.col("_at").alias("title_at"), "body",
                                 F.col("_at").alias("body_at"), F.col("_at").alias("last_at"))
        previous = ledger.read_output(fresh.sparkSession, "collection", latest_only=True, schema=schema)
        both = previous.unionByName(batch_rows)
        merged = both.groupBy("id").agg(newest("title", "title_at").alias("_t"), newest("body", "body_at").alias("_b"),
                                        F.max("last_at").alias("last_at"))
        merged.select("id", "_t.title", "_t.title_at", "_b.body", "_b.body_at", "last_at") \
            .write.mode("errorifexists").parquet(ledger.output_path("collection", batch_id))

    recs = stream_log(spark, log_path, [topic], max_files_per_trigger=max_files_per_trigger)
    recs = recs.filter(F.col("value").isNotNull())
    run_available(recs.writeStream.foreachBatch(lambda b, i: ledger.process(b, i, merge)), f"{root}/checkpoint")
    current = ledger.read_output(spark, "collection", latest_only=True, schema=schema)
    return current.select("id", "title", "body", F.col("last_at.partition").alias("last_partition"),
                          F.col("last_at.offset").alias("last_offset"))
