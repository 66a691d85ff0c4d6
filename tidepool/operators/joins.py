"""Lookups of a stream or table against a static list (a blocklist).

The list side is reduced to its distinct keys first. Spark broadcasts it when its estimated size is
under ``spark.sql.autoBroadcastJoinThreshold`` and, with adaptive execution, when the reduced side
measured at runtime is small; beyond that the same join runs as a shuffle join. Nothing is
broadcast on trust.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def listed_keys(listed: DataFrame, key: str, active: Column | None = None, as_name: str = "_listed_key"
                ) -> DataFrame:
    """Distinct keys of the active rows of a list (``active`` defaults to every row)."""
    rows = listed if active is None else listed.filter(active)
    return rows.select(F.col(key).alias(as_name)).filter(F.col(as_name).isNotNull()).distinct()


def exclude_listed(df: DataFrame, key: Column, listed: DataFrame) -> DataFrame:
    """Drop rows whose key is listed; all other rows pass unchanged, duplicates included."""
    return df.join(listed, key == F.col("_listed_key"), "left_anti")


def flag_listed(df: DataFrame, key: Column, listed: DataFrame, flag: str = "listed") -> DataFrame:
    """Add a boolean: whether the key is listed; no match (or a null key) means false."""
    marked = listed.withColumn("_hit", F.lit(True))
    return (df.join(marked, key == F.col("_listed_key"), "left")
            .withColumn(flag, F.coalesce(F.col("_hit"), F.lit(False)))
            .drop("_listed_key", "_hit"))
