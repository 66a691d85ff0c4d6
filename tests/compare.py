"""Order-insensitive comparison of a Spark result with rows from DuckDB or a brute-force check."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int((v - EPOCH) / dt.timedelta(microseconds=1))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(x) for x in row) for row in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in row) for row in con.sql(sql).fetchall()]


def sort_key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], limit: int = 10) -> None:
    a = sorted(actual, key=sort_key)
    e = sorted(expected, key=sort_key)
    if a == e:
        return
    from collections import Counter
    ca, ce = Counter(a), Counter(e)
    extra = list((ca - ce).elements())[:limit]
    missing = list((ce - ca).elements())[:limit]
    raise AssertionError(f"{len(a)} rows vs {len(e)} expected\nunexpected: {extra}\nmissing: {missing}")
