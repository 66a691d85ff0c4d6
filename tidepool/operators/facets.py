"""Document facets: field statistics, numeric and date histograms and filter buckets.

Histograms list every bucket between the lowest and highest non-empty one. The bucket numbers are
generated in two levels (blocks of buckets, then buckets within a block) from the one-row bounds,
so a wide range is produced by many tasks rather than one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.time import (MICROS_PER_DAY, bucket_number, date_start_instant, duration_micros,
                                     instant, local_date, micros, offset_micros)

_BLOCK = 4096


def field_stats(df: DataFrame, field: str, where: Column | None = None) -> DataFrame:
    """Count, min, max, avg and sum of the present values of ``field``; an empty sum is 0."""
    if where is not None:
        df = df.filter(where)
    v = F.col(field)
    return df.agg(F.count(v).alias("count"), F.min(v).alias("min"), F.max(v).alias("max"),
                  F.avg(v).alias("avg"), F.coalesce(F.sum(v), F.lit(0)).cast("long").alias("sum"))


def dense_buckets(bounds: DataFrame, lo: str, hi: str) -> DataFrame:
    """Every integer ``b`` with ``lo <= b <= hi`` for the one-row ``bounds``, as column ``b``."""
    blocks = bounds.select(
        F.col(lo).alias("_lo"), F.col(hi).alias("_hi"),
        F.explode(F.sequence(F.floor(F.col(lo) / _BLOCK), F.floor(F.col(hi) / _BLOCK))).alias("_blk"))
    start = F.greatest(F.col("_blk") * _BLOCK, F.col("_lo"))
    stop = F.least(F.col("_blk") * _BLOCK + (_BLOCK - 1), F.col("_hi"))
    # Spread the blocks over tasks before expanding them (adaptive execution folds this back into
    # one small partition when there are only a few blocks).
    return blocks.repartition("_blk").select(
        F.explode(F.sequence(start.cast("long"), stop.cast("long"))).alias("b"))


def _fill_buckets(counts: DataFrame, count_cols: list[str]) -> DataFrame:
    """Left join the counted bucket numbers onto the dense range between their extremes."""
    bounds = counts.agg(F.min("b").alias("lo"), F.max("b").alias("hi")).filter(F.col("lo").isNotNull())
    full = dense_buckets(bounds, "lo", "hi")
    return full.join(counts, "b", "left").select(
        "b", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in count_cols])


def numeric_histogram(df: DataFrame, field: str, interval: float | None = 10, offset: float = 0,
                      where: Column | None = None) -> DataFrame:
    """Fixed-width buckets ``floor((v - offset) / interval) * interval + offset``, empty ones included.

    A null or non-positive interval means 10. Returns ``bucket, doc_count`` ordered by bucket
    descending.
    """
    if interval is None or interval <= 0:
        interval = 10
    if where is not None:
        df = df.filter(where)
    v = F.col(field)
    counts = (df.filter(v.isNotNull())
              .groupBy(F.floor((v - F.lit(offset)) / F.lit(interval)).cast("long").alias("b"))
              .agg(F.count(F.lit(1)).alias("doc_count")))
    key = F.col("b") * F.lit(interval) + F.lit(offset)
    key = key.cast("long") if float(interval).is_integer() and float(offset).is_integer() else key
    return _fill_buckets(counts, ["doc_count"]).select(key.alias("bucket"), "doc_count") \
        .orderBy(F.col("bucket").desc())


def _calendar_bucket(ts: str, interval: str, zone: str) -> tuple[Column, Column]:
    """(bucket number, bucket start instant) of a calendar or fixed interval at a fixed offset."""
    d = local_date(ts, zone)
    if interval in ("month", "1M"):
        num = (F.year(d) * 12 + F.month(d) - 1).cast("long")
        return num, date_start_instant(F.make_date((F.col("b") / 12).cast("int"), F.col("b") % 12 + 1, F.lit(1)), zone)
    if interval in ("week", "1w"):
        # Day 0 of the epoch (1970-01-01) is a Thursday, so Monday-based weeks start 3 days earlier.
        num = F.floor((F.unix_date(d) + 3) / 7).cast("long")
        return num, date_start_instant(F.date_from_unix_date((F.col("b") * 7 - 3).cast("int")), zone)
    if interval in ("day", "1d"):
        num = F.unix_date(d).cast("long")
        return num, date_start_instant(F.date_from_unix_date(F.col("b").cast("int")), zone)
    if interval in ("year", "1y"):
        num = F.year(d).cast("long")
        return num, date_start_instant(F.make_date(F.col("b").cast("int"), F.lit(1), F.lit(1)), zone)
    width = duration_micros(interval if interval != "hour" else "1 hour")
    shift = offset_micros(zone)
    num = bucket_number(micros(ts) + F.lit(shift), width)
    return num, instant(F.col("b") * F.lit(width) - F.lit(shift))


def local_label(start: Column, zone: str, with_time: bool) -> Column:
    """``yyyy-MM-dd`` (or ``yyyy-MM-dd HH:00``) of an instant at a fixed offset."""
    day = F.date_format(local_date(start, zone), "yyyy-MM-dd")
    if not with_time:
        return day
    hour = F.floor(F.pmod(micros(start) + F.lit(offset_micros(zone)), F.lit(MICROS_PER_DAY)) / 3_600_000_000)
    return F.concat(day, F.lit(" "), F.lpad(hour.cast("string"), 2, "0"), F.lit(":00"))


def date_histogram(df: DataFrame, field: str, interval: str = "month", zone: str = "+08:00",
                   measures: dict[str, Column] | None = None, count_name: str = "doc_count",
                   where: Column | None = None) -> DataFrame:
    """Calendar (month, week from Monday, day, year) or fixed (``"1 hour"``) buckets at a zone.

    Returns ``bucket_start, label, <count_name>, measures...`` ascending, one row per bucket from the
    lowest to the highest non-empty one; labels are the local bucket start.
    """
    measures = measures or {}
    if where is not None:
        df = df.filter(where)
    num, start = _calendar_bucket(field, interval, zone)
    counts = (df.filter(F.col(field).isNotNull()).groupBy(num.alias("b"))
              .agg(F.count(F.lit(1)).alias(count_name),
                   *[F.sum(F.coalesce(c, F.lit(0))).alias(name) for name, c in measures.items()]))
    filled = _fill_buckets(counts, [count_name, *measures])
    with_time = interval not in ("month", "1M", "week", "1w", "day", "1d", "year", "1y")
    return (filled.withColumn("bucket_start", start)
            .select("bucket_start", local_label(F.col("bucket_start"), zone, with_time).alias("label"),
                    count_name, *measures)
            .orderBy("bucket_start"))


def filter_buckets(df: DataFrame, filters: dict[str, object], where: Column | None = None) -> DataFrame:
    """One count per filter ``field == value``, named after its field; buckets may overlap.

    All filters are counted in one scan, then turned into rows.
    """
    if where is not None:
        df = df.filter(where)
    counts = df.agg(*[F.count_if(F.col(f) == F.lit(v)).alias(f) for f, v in filters.items()])
    pairs = ", ".join(f"'{f}', `{f}`" for f in filters)
    return counts.selectExpr(f"stack({len(filters)}, {pairs}) as (bucket, doc_count)")
