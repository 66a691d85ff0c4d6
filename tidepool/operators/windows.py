"""Time windows: tumbling, sliding and trailing aggregates over an event-time column.

Batch sliding windows are computed from panes: rows are first summed into panes as long as the
greatest common divisor of window size and slide, and only the pane sums are copied into the
``size / slide`` windows that contain them. A row is never copied once per window, so a 600 s / 20 s
window costs one pre-aggregated pane row per (key, pane) instead of 30 copies of every row.
Only summable measures (counts and sums) are accepted.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.time import duration_micros, floor_to, instant, micros


def _ceil_to(us: Column, width: int, origin: int) -> Column:
    """Smallest ``origin + k * width`` at or after ``us`` (exact integer arithmetic)."""
    return floor_to(us + F.lit(width - 1), width, origin)


def pane_sums(df: DataFrame, ts: str, pane_us: int, keys: list[str], measures: dict[str, Column]
              ) -> DataFrame:
    """Sum measures per key and pane; ``pane`` is the pane start in epoch microseconds."""
    pane = floor_to(micros(ts), pane_us).alias("pane")
    return df.groupBy(*keys, pane).agg(*[F.sum(c).alias(name) for name, c in measures.items()])


def sliding_aggregate(df: DataFrame, ts: str, size: str | int, slide: str | int | None = None,
                      keys: list[str] | None = None, measures: dict[str, Column] | None = None,
                      origin: str | int = 0) -> DataFrame:
    """Sum measures per key in windows ``[start, start + size)`` with starts ``origin + k * slide``.

    Returns ``keys..., window_start, window_end, measures...`` with one row per window holding at
    least one row. ``slide`` defaults to ``size`` (tumbling windows). Rows with a null ``ts`` are
    skipped.
    """
    keys = keys or []
    measures = measures or {"count": F.lit(1)}
    size_us = duration_micros(size)
    slide_us = duration_micros(slide) if slide is not None else size_us
    origin_us = duration_micros(origin) % slide_us
    if slide_us > size_us:
        raise ValueError("windows with gaps (slide > size) are not supported")
    pane_us = gcd(gcd(size_us, slide_us), origin_us) if origin_us else gcd(size_us, slide_us)
    panes = pane_sums(df.filter(F.col(ts).isNotNull()), ts, pane_us, keys, measures)
    if pane_us == size_us == slide_us:
        windows = panes.withColumn("ws", F.col("pane"))
    else:
        first = _ceil_to(F.col("pane") + F.lit(pane_us - size_us), slide_us, origin_us)
        last = floor_to(F.col("pane"), slide_us, origin_us)
        windows = (panes.withColumn("ws", F.explode(F.sequence(first, last, F.lit(slide_us))))
                   .groupBy(*keys, "ws")
                   .agg(*[F.sum(name).alias(name) for name in measures]))
    return windows.select(*keys, instant(F.col("ws")).alias("window_start"),
                          instant(F.col("ws") + F.lit(size_us)).alias("window_end"),
                          *[F.col(name) for name in measures])


def trailing_aggregate(df: DataFrame, ts: str, size: str | int, every: str | int,
                       keys: list[str] | None = None, measures: dict[str, Column] | None = None
                       ) -> DataFrame:
    """Every ``every``, aggregate the last ``size``: windows end at multiples of ``every``."""
    size_us, every_us = duration_micros(size), duration_micros(every)
    return sliding_aggregate(df, ts, size_us, every_us, keys, measures, origin=(-size_us) % every_us)
