"""Top-N rankings: per group, per window, globally and in two levels.

``row_number() <= n`` lets Spark insert a per-partition group limit before the shuffle, so only n
rows per group and input partition travel. Ties take separate ranks; the order columns must make
the order total (add the key as the last tie-breaker).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: list[str], order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``, numbered 1..n in column ``rank``."""
    w = (Window.partitionBy(*group) if group else Window).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= n)


def global_top_n(df: DataFrame, order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows overall, numbered 1..n.

    The limit is applied per partition first, then the few survivors are ranked together.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def two_level_top_n(df: DataFrame, key: str, order: list[Column], n: int, buckets: int = 64,
                    rank: str = "rank") -> DataFrame:
    """Top-N per hash bucket of ``key`` first, then the global top-N of the bucket winners.

    Avoids sending every candidate to one task; the global answer equals a plain top-N because the
    global winners are among the winners of their own bucket.
    """
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    local = top_n(df.withColumn("_bucket", bucket), ["_bucket"], order, n, "_local_rank")
    return top_n(local.drop("_bucket", "_local_rank"), [], order, n, rank)
