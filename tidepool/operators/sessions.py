"""Gap-based sessions per key, on event time or arrival time.

Rows of one key join the current session while the gap to the previous row is at most ``gap``
(exactly one gap apart still merges). Sessions are cut in time chunks at least one gap wide: each
(key, chunk) is sessionized on its own, in parallel even for a hot key, and only a small per-chunk
summary decides which first session of a chunk continues the last session of the chunk before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.time import bucket_number, duration_micros, instant, micros


def sessions(df: DataFrame, keys: list[str], ts: str, gap: str | int,
             measures: dict[str, Column] | None = None, chunk: str | int = "1 minute") -> DataFrame:
    """One row per session: ``keys..., session_start, session_end, events, measures...``.

    ``session_end`` is the last row's time plus the gap. Measures are summed (nulls add 0). Rows with
    a null ``ts`` are skipped.
    """
    measures = measures or {}
    gap_us = duration_micros(gap)
    chunk_us = max(duration_micros(chunk), gap_us)
    rows = (df.filter(F.col(ts).isNotNull())
            .select(*keys, micros(ts).alias("_t"),
                    *[F.coalesce(c, F.lit(0)).alias(name) for name, c in measures.items()])
            .withColumn("_c", bucket_number(F.col("_t"), chunk_us)))
    within = Window.partitionBy(*keys, "_c").orderBy("_t")
    prev = F.lag("_t").over(within)
    rows = rows.withColumn("_new", F.when(prev.isNull() | (F.col("_t") - prev > gap_us), 1).otherwise(0))
    rows = rows.withColumn("_l", F.sum("_new").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    local = (rows.groupBy(*keys, "_c", "_l")
             .agg(F.min("_t").alias("_start"), F.max("_t").alias("_last"),
                  F.count(F.lit(1)).alias("events"), *[F.sum(name).alias(name) for name in measures]))

    by_key = (Window.partitionBy(*keys) if keys else Window).orderBy("_c")
    chunks = (local.groupBy(*keys, "_c")
              .agg(F.min("_start").alias("_first_start"), F.max("_last").alias("_last_last"),
                   F.max("_l").alias("_n_local"), F.max("_start").alias("_last_local_start")))
    merges = ((F.lag("_c").over(by_key) == F.col("_c") - 1)
              & (F.col("_first_start") - F.lag("_last_last").over(by_key) <= gap_us))
    chunks = chunks.withColumn("_merges", F.coalesce(merges, F.lit(False)))
    anchor = F.when((F.col("_n_local") > 1) | ~F.col("_merges"), F.col("_last_local_start"))
    chunks = chunks.withColumn(
        "_open", F.last(anchor, ignorenulls=True).over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    chunks = chunks.select(*keys, "_c", "_merges", F.lag("_open").over(by_key).alias("_inherit"))

    start = F.when((F.col("_l") == 1) & F.col("_merges"), F.col("_inherit")).otherwise(F.col("_start"))
    merged = (local.join(chunks, [*keys, "_c"], "inner")
              .groupBy(*keys, start.alias("_s"))
              .agg(F.max("_last").alias("_e"), F.sum("events").alias("events"),
                   *[F.sum(name).alias(name) for name in measures]))
    return merged.select(*keys, instant(F.col("_s")).alias("session_start"),
                         instant(F.col("_e") + F.lit(gap_us)).alias("session_end"),
                         "events", *measures)
