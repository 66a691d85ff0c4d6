"""Running totals and count-based windows over an ordered stream of rows.

Per-key positions and prefix sums are computed in time chunks so that a hot key (one key may hold a
large share of all rows) is spread over many tasks: each chunk numbers and sums its own rows, a small
table of per-chunk totals gives every chunk its offset, and one join on ``(key, chunk)`` adds the
offsets back. ``chunk`` must not decrease along the order (for example the arrival time floored to a
minute), so every row of an earlier chunk precedes every row of a later one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.time import bucket_number, duration_micros, micros


def time_chunk(ts: str, width: str | int = "60 seconds") -> Column:
    """A chunk number that grows with ``ts``: the index of its ``width``-long interval."""
    return bucket_number(micros(ts), duration_micros(width))


def running_aggregate(df: DataFrame, keys: list[str], order: list[Column | str], chunk: Column,
                      value: Column, out: str, how: str = "sum", inclusive: bool = True) -> DataFrame:
    """Add ``out``: the running ``sum`` or ``max`` of ``value`` over the key's rows in ``order``,
    up to and including the row (``inclusive``) or up to the row before it.

    Each (key, chunk) is aggregated by its own window; a small table of per-chunk results gives each
    chunk the aggregate of all earlier chunks, joined back on (key, chunk). A sum treats null as 0;
    a max ignores nulls (null when nothing precedes).
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    base = df.withColumn("_chunk", chunk).withColumn("_v", F.coalesce(value, F.lit(0)) if how == "sum" else value)
    local = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    frame = local.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    base = base.withColumn("_local", agg("_v").over(frame))
    by_key = Window.partitionBy(*keys) if keys else Window
    before = by_key.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (base.groupBy(*keys, "_chunk").agg(agg("_v").alias("_whole"))
               .select(*keys, "_chunk", agg("_whole").over(before).alias("_earlier")))
    joined = base.join(earlier, [*keys, "_chunk"], "inner")
    if how == "sum":
        result = F.coalesce(F.col("_earlier"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))
    else:
        result = F.greatest(F.col("_earlier"), F.col("_local"))
    return joined.withColumn(out, result).drop("_chunk", "_v", "_local", "_earlier")


def running_totals(df: DataFrame, keys: list[str], order: list[Column | str], value: Column,
                   chunk: Column, ordinal: str = "ordinal", running: str = "running") -> DataFrame:
    """Add ``ordinal`` (1-based position within the key) and ``running`` (sum of ``value`` over
    the key's rows up to and including this one). A null value adds 0."""
    base = df.withColumn("_chunk", chunk).withColumn("_v", F.coalesce(value, F.lit(0)))
    local = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    base = (base.withColumn("_lord", F.row_number().over(local))
            .withColumn("_lsum", F.sum("_v").over(local.rowsBetween(Window.unboundedPreceding, 0))))
    by_key = Window.partitionBy(*keys) if keys else Window
    before = by_key.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (base.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"), F.sum("_v").alias("_s"))
               .select(*keys, "_chunk",
                       F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
                       F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_off_s")))
    joined = base.join(offsets, [*keys, "_chunk"], "inner")
    return (joined.withColumn(ordinal, F.col("_off_n") + F.col("_lord"))
            .withColumn(running, F.col("_off_s") + F.col("_lsum"))
            .drop("_chunk", "_v", "_lord", "_lsum", "_off_n", "_off_s"))


def count_blocks(numbered: DataFrame, keys: list[str], size: int, last_id: str, value: str,
                 ordinal: str = "ordinal") -> DataFrame:
    """Tumbling count windows: sum each complete block of ``size`` consecutive rows per key.

    Block ``b`` (from 1) holds positions ``size*b-size+1 .. size*b``; an unfinished last block emits
    nothing. Returns ``keys..., block_no, last_<id>, total``.
    """
    block = F.ceil(F.col(ordinal) / F.lit(size)).cast("long")
    return (numbered.groupBy(*keys, block.alias("block_no"))
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.max_by(F.col(last_id), F.col(ordinal)).alias(f"last_{last_id}"),
                 F.sum(F.coalesce(F.col(value), F.lit(0))).alias("total"))
            .filter(F.col("_n") == size).drop("_n"))


def sliding_count_sums(numbered: DataFrame, keys: list[str], size: int, slide: int, last_id: str,
                       ordinal: str = "ordinal", running: str = "running") -> DataFrame:
    """Every ``slide`` rows, the sum over the last ``size`` rows (fewer before the window fills).

    Uses prefix sums: the total at position i is ``running(i) - running(i - size)``, looked up by an
    equi-join on ``(key, position)``, which spreads a hot key over all tasks.
    """
    fire = (numbered.filter(F.col(ordinal) % slide == 0)
            .select(*keys, F.col(ordinal).alias("seq_no"), F.col(last_id).alias(f"last_{last_id}"),
                    F.col(running).alias("_run"), (F.col(ordinal) - size).alias("_back")))
    prior = numbered.select(*keys, F.col(ordinal).alias("_back"), F.col(running).alias("_prior"))
    return (fire.join(prior, [*keys, "_back"], "left")
            .select(*keys, "seq_no", f"last_{last_id}",
                    F.least(F.col("seq_no"), F.lit(size)).cast("int").alias("events"),
                    (F.col("_run") - F.coalesce(F.col("_prior"), F.lit(0))).alias("total")))


def every_nth(numbered: DataFrame, n: int, ordinal: str = "ordinal") -> DataFrame:
    """Rows at positions divisible by ``n`` (a count trigger that never purges)."""
    return numbered.filter(F.col(ordinal) % n == 0)
