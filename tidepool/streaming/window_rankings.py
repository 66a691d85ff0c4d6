"""Sliding-window rankings over a log stream that late records correct.

Each micro-batch (records not seen before, see ``OnceLedger``) is tokenized and counted per slide-long
pane, and its pane counts are appended to a table with a folder for each day. A window is ranked once it has
ended by the clock, and again when later records fall into it; a batch reads only the panes around its own windows.
The windows of a longer span are ranked together: from one window to the next, only the panes at its two ends are counted.
Readers take the newest ranking of each window, so results don't depend on how records were cut into
batches, on their order or on restarts, and no record comes too late.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.text import first_letter, utf8, word_tokens
from tidepool.functions.time import bucket_number, duration_micros, floor_to, instant, micros
from tidepool.operators.ranking import top_n
from tidepool.streaming.jobs import run_available, text_topic_stream
from tidepool.streaming.offset_ranges import OnceLedger


DAY = 86_400_000_000
#: Windows that start within so many window sizes are ranked together.
SPAN = 6
#: A span with more pane counts than this is split by word.
MOST_COUNTS = 2_000_000


def panes_around(panes: DataFrame, windows: DataFrame, size_us: int) -> DataFrame:
    """The panes that may lie in these windows (`ws`): whole days are left out, and most of the others' files."""
    day = lambda us: F.floor(us / DAY)
    held = windows.agg(F.min("ws").alias("first"), F.max("ws").alias("last"), F.collect_set(day(F.col("ws"))).alias("starts"),
                       F.collect_set(day(F.col("ws") + F.lit(size_us - 1))).alias("ends")).first()
    if held.first is None:
        return panes.limit(0)
    return panes.where(F.col("day").isin(sorted({*held.starts, *held.ends})) & F.col("pane").between(held.first, held.last + size_us - 1))


def span_ranking(size_us: int, n: int, letter: list[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Rank the words of each given window (`ws`) from the pane counts of their span."""

    def rank(panes: pa.Table, windows: pa.Table) -> pa.Table:
        panes = panes.sort_by("pane")
        words = pc.dictionary_encode(panes["word"]).combine_chunks()
        words = words if isinstance(words, pa.Array) else pa.concat_arrays(words.chunks)
        order = pc.sort_indices(words.dictionary)
        names = words.dictionary.take(order)
        word = np.argsort(order.to_numpy())[words.indices.to_numpy()]
        group = pc.utf8_slice_codeunits(names, 0, 1).dictionary_encode().indices.to_numpy() if letter else None
        pane, count = panes["pane"].to_numpy(), panes["n"].to_numpy()
        starts = np.sort(windows["ws"].to_numpy())
        totals = np.zeros(len(names), np.int64)
        added = dropped = 0
        found = []
        for first, end in zip(np.searchsorted(pane, starts).tolist(), np.searchsorted(pane, starts + size_us).tolist()):
            np.add.at(totals, word[added:end], count[added:end])
            np.subtract.at(totals, word[dropped:first], count[dropped:first])
            added, dropped = end, first
            # Words are in order, and equal totals stay so.
            held = np.flatnonzero(totals)
            if letter:
                best = held[np.lexsort((-totals[held], group[held]))]
                begins = np.flatnonzero(np.diff(group[best], prepend=-1))
                place = np.arange(len(best)) - np.repeat(begins, np.diff(begins, append=len(best)))
                best, place = best[place < n], place[place < n]
            else:
                best = held[np.argsort(-totals[held], kind="stable")[:n]]
                place = np.arange(len(best))
            found.append((best, totals[best], place + 1))
        best, total, place = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        top = names.take(pa.array(best))
        letters = {"letter": pc.utf8_slice_codeunits(top, 0, 1)} if letter else {}
        return pa.table({"ws": np.repeat(starts, [len(f[0]) for f in found]), **letters, "word": top, "count": total,
                         "rank": place.astype(np.int32)})

    return rank


def rank_windows(panes: DataFrame, windows: DataFrame, size_us: int, n: int, letter: list[str]) -> DataFrame:
    """The top words of each window (`ws`, each once), per first letter if asked for."""
    def span(us):
        return bucket_number(us, SPAN * size_us).alias("span")

    # The windows of a pane start in one span or in two.
    spans = F.array_distinct(F.array(span(F.col("pane") - F.lit(size_us - 1)), span(F.col("pane"))))
    widest = panes.select(F.explode(spans).alias("span")).groupBy("span").count().agg(F.max("count")).first()[0] or 0
    parts = 1 + widest // MOST_COUNTS
    counts = panes.select("pane", "word", "n", F.explode(spans).alias("span"), F.pmod(F.xxhash64("word"), F.lit(parts)).alias("part"))
    asked = windows.select("ws", span(F.col("ws")), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))
    top = counts.groupBy("span", "part").cogroup(asked.groupBy("span", "part")).applyInArrow(
        span_ranking(size_us, n, letter), f"ws long, {''.join(f'{c} string, ' for c in letter)}word string, count long, rank int")
    return top if parts == 1 else top_n(top.drop("rank"), ["ws", *letter], [F.col("count").desc(), F.col("word")], n)


def ranked_word_windows(spark: SparkSession, log_path: str, root: str, size: str = "600 seconds",
                        slide: str = "20 seconds", n: int = 5, by_letter: bool = False,
                        topic: str = "text-lines", max_files_per_trigger: int | None = None,
                        now_us: Callable[[], int] = lambda: time.time_ns() // 1000) -> DataFrame:
    """Top-n words per sliding window (optionally per first letter), from the log read as a stream.

    Windows that haven't ended at ``now_us()`` have no rows yet.
    """
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    if size_us % slide_us:
        raise ValueError("the window size must be a multiple of the slide")
    letter = ["letter"] if by_letter else []
    keys = [*letter, "word"]
    text_keys = "".join(f"{k} string, " for k in keys)
    columns = ["window_start", "window_end", *letter, "rank", "word", "count"]
    panes_schema, ranked_schema = f"pane long, {text_keys}n long, day long", f"ws long, {text_keys}count long, rank int, ranked_in long"
    ledger = OnceLedger(f"{root}/state")

    def windows_of(pane: Column) -> Column:
        return F.sequence(pane - F.lit(size_us - slide_us), pane, F.lit(slide_us))

    def ranked(panes: DataFrame, windows: DataFrame, ranked_in: int) -> DataFrame:
        top = rank_windows(panes, windows, size_us, n, letter)
        return top.select("ws", *keys, "count", F.col("rank").cast("int"), F.lit(ranked_in).cast("long").alias("ranked_in"))

    def rank_ended(fresh: DataFrame, batch_id: int) -> None:
        batch_spark, ended = fresh.sparkSession, F.col("ws") <= now_us() - size_us
        words = fresh.select(micros("timestamp").alias("_t"), F.explode(word_tokens(utf8("value"))).alias("word"))
        if by_letter:
            words = words.withColumn("letter", first_letter("word"))
        panes_path = ledger.output_path("panes", batch_id)
        counts = words.groupBy(floor_to(F.col("_t"), slide_us).alias("pane"), *keys).agg(F.count(F.lit(1)).alias("n"))
        counts.withColumn("day", F.floor(F.col("pane") / DAY)).sortWithinPartitions("day", "pane") \
            .write.mode("errorifexists").partitionBy("day").parquet(panes_path)
        new = batch_spark.read.schema(panes_schema).parquet(panes_path)
        # Windows that the batch touches, and those that hadn't ended before.
        touched = new.select("pane").distinct().select(F.explode(windows_of(F.col("pane"))).alias("ws"))
        waiting = ledger.read_output(batch_spark, "open", latest_only=True, schema="ws long, ended boolean").where("not ended").select("ws")
        windows_path = ledger.output_path("open", batch_id)
        touched.unionAll(waiting).distinct().withColumn("ended", ended).write.mode("errorifexists").parquet(windows_path)
        due = batch_spark.read.schema("ws long, ended boolean").parquet(windows_path).where("ended").select("ws")
        panes = new
        if ledger.commits(batch_spark) is not None:
            panes = new.unionByName(panes_around(ledger.read_output(batch_spark, "panes", schema=panes_schema), due, size_us))
        ranked(panes, due, batch_id).write.mode("errorifexists").parquet(ledger.output_path("ranked", batch_id))

    records = text_topic_stream(spark, log_path, topic, max_files_per_trigger)
    run_available(records.writeStream.foreachBatch(lambda b, i: ledger.process(b, i, rank_ended)), f"{root}/checkpoint")
    rows = ledger.read_output(spark, "ranked", schema=ranked_schema)
    # Windows that have ended since the last batch.
    late = ledger.read_output(spark, "open", latest_only=True, schema="ws long, ended boolean").where(~F.col("ended") & (F.col("ws") <= now_us() - size_us)).select("ws")
    again = (commits := ledger.commits(spark)) is not None and commits.count() > 1
    if not late.isEmpty():
        again = True
        panes = panes_around(ledger.read_output(spark, "panes", schema=panes_schema), late, size_us)
        rows = rows.unionByName(ranked(panes, late, 1 << 62))
    if again:  # a single batch ranks each window once
        rows = rows.withColumn("_newest", F.max("ranked_in").over(Window.partitionBy("ws"))).filter("ranked_in = _newest")
    return rows.withColumn("window_start", instant(F.col("ws"))) \
        .withColumn("window_end", instant(F.col("ws") + F.lit(size_us))).select(*columns)
