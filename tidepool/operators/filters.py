"""Search-style predicates and projections over document collections and logs.

Every predicate is a plain ``Column`` so Catalyst can push it into the Parquet scan. Nulls never
match: a comparison with null is not true.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project_fields(df: DataFrame, includes: Iterable[str], excludes: Iterable[str] = (),
                   always: Iterable[str] = ("_id",)) -> DataFrame:
    """Keep the top-level fields matching an include pattern and no exclude pattern (``*`` wildcards);
    exclusions win and the ``always`` fields are kept first."""
    includes, excludes, always = list(includes), list(excludes), [c for c in always if c in df.columns]

    def matches(name: str, patterns: list[str]) -> bool:
        return any(re.fullmatch(".*".join(map(re.escape, p.split("*"))), name, re.S) for p in patterns)

    kept = [c for c in df.columns
            if c not in always and matches(c, includes) and not matches(c, excludes)]
    return df.select(*always, *kept)


def in_range(col: str, gte=None, lt=None) -> Column:
    """Half-open range ``gte <= col < lt``; either bound may be omitted."""
    cond = F.col(col).isNotNull()
    if gte is not None:
        cond = cond & (F.col(col) >= F.lit(gte))
    if lt is not None:
        cond = cond & (F.col(col) < F.lit(lt))
    return cond


def terms(col: str, values: Iterable[object]) -> Column:
    """Exact membership, as on a keyword field: case and spaces matter."""
    return F.col(col).isin(list(values))


def all_of(*predicates: Column) -> Column:
    """Unscored conjunction for a filter: a null in any tested field makes it not true, so the row
    fails. Kept as a plain AND of comparisons so each part reaches the Parquet scan."""
    out = predicates[0]
    for p in predicates[1:]:
        out = out & p
    return out


def nested_matches(array_col: str, predicate) -> Column:
    """Number of elements of an array of structs that satisfy the whole predicate at once."""
    return F.size(F.filter(F.coalesce(F.col(array_col), F.array()),
                           lambda e: F.coalesce(predicate(e), F.lit(False))))


def any_field_equals(df: DataFrame, value: object) -> Column:
    """Any top-level field equal to ``value``, compared only within the value's own type family.

    A string probe looks at string fields only and an integer probe at integer fields only, so
    ``1`` never matches ``"1"``.
    """
    if isinstance(value, str):
        wanted = (T.StringType,)
    elif isinstance(value, bool):
        wanted = (T.BooleanType,)
    elif isinstance(value, int):
        wanted = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    else:
        wanted = (T.FloatType, T.DoubleType, T.DecimalType)
    fields = [f.name for f in df.schema.fields if isinstance(f.dataType, wanted)]
    if not fields:
        return F.lit(False)
    # A plain OR of equalities (null compares as not true), which the Parquet scan can take.
    cond = F.col(fields[0]) == F.lit(value)
    for name in fields[1:]:
        cond = cond | (F.col(name) == F.lit(value))
    return cond


def younger_than(ts: str, ttl_ms: int, now: datetime) -> Column:
    """Records with ``now - ts < ttl`` (milliseconds), strictly; records after ``now`` pass.

    ``now`` must carry a time zone, so the cut-off is one instant whatever the session zone.
    """
    if now.tzinfo is None:
        raise ValueError("now must be a time-zone aware datetime")
    # A bare column against a constant, so that the filter reaches the scan.
    return F.col(ts) > F.lit(now - timedelta(milliseconds=ttl_ms))
