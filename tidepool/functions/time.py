"""Time expressions that do not depend on the session time zone.

Calendar work happens at a fixed UTC offset passed by the caller (``"+08:00"``), using epoch
arithmetic, so results are the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_UNITS = {"ms": 1_000, "millisecond": 1_000, "milliseconds": 1_000,
          "s": MICROS_PER_SECOND, "second": MICROS_PER_SECOND, "seconds": MICROS_PER_SECOND,
          "m": 60 * MICROS_PER_SECOND, "minute": 60 * MICROS_PER_SECOND, "minutes": 60 * MICROS_PER_SECOND,
          "h": 3600 * MICROS_PER_SECOND, "hour": 3600 * MICROS_PER_SECOND, "hours": 3600 * MICROS_PER_SECOND,
          "d": MICROS_PER_DAY, "day": MICROS_PER_DAY, "days": MICROS_PER_DAY}


def duration_micros(duration: str | int) -> int:
    """``"600 seconds"``, ``"2500 ms"``, ``"1 hour"`` or a number of microseconds, as microseconds."""
    if isinstance(duration, int):
        return duration
    m = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+)\s*", duration)
    if not m or m.group(2).lower() not in _UNITS:
        raise ValueError(f"unsupported duration {duration!r}")
    return int(m.group(1)) * _UNITS[m.group(2).lower()]


def offset_micros(zone: str) -> int:
    """A fixed UTC offset such as ``"+08:00"``, ``"-05:30"`` or ``"UTC"`` as microseconds."""
    if zone.upper() in ("UTC", "Z", "+00:00"):
        return 0
    m = re.fullmatch(r"([+-])(\d{2}):?(\d{2})", zone)
    if not m:
        raise ValueError(f"unsupported zone offset {zone!r}")
    sign = 1 if m.group(1) == "+" else -1
    return sign * (int(m.group(2)) * 3600 + int(m.group(3)) * 60) * MICROS_PER_SECOND


def micros(col: Column | str) -> Column:
    """Instant to epoch microseconds."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(c)


def instant(us: Column) -> Column:
    """Epoch microseconds to an instant."""
    return F.timestamp_micros(us)


def floor_to(us: Column, width_us: int, origin_us: int = 0) -> Column:
    """Start of the ``width``-long bucket holding ``us``, buckets aligned at ``origin``.

    Exact integer arithmetic (``pmod`` is never negative), also before the epoch.
    """
    return us - F.pmod(us - F.lit(origin_us), F.lit(width_us))


def bucket_number(us: Column, width_us: int, origin_us: int = 0) -> Column:
    """Index of the ``width``-long bucket holding ``us``: floor division, exact.

    The numerator is an exact multiple of the width, so the quotient is an exact integer.
    """
    return ((floor_to(us, width_us, origin_us) - F.lit(origin_us)) / F.lit(width_us)).cast("long")


def local_date(ts: Column | str, zone: str) -> Column:
    """Calendar date of an instant at a fixed offset."""
    us = micros(ts) + F.lit(offset_micros(zone))
    return F.date_from_unix_date(bucket_number(us, MICROS_PER_DAY).cast("int"))


def compact_date(text: Column) -> Column:
    """The date that eight ASCII digits write as yyyyMMdd; null for anything else."""
    return F.when(text.rlike(r"^[0-9]{8}\z"), F.try_to_date(text, "yyyyMMdd"))


def date_start_instant(d: Column, zone: str) -> Column:
    """The instant of local midnight starting date ``d`` at a fixed offset."""
    return instant(F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY) - F.lit(offset_micros(zone)))


def parse_local_timestamp(text: Column | str, patterns: list[str], zone: str,
                          epoch_millis_digits: bool = True) -> Column:
    """Parse text written as local time at a fixed offset, trying each pattern in order.

    The whole string must match a pattern. With ``epoch_millis_digits`` a string of only digits is
    read as epoch milliseconds. Anything else, empty or null gives null.
    """
    c = F.col(text) if isinstance(text, str) else text
    zoned = F.concat(c, F.lit(zone))
    # Spark's parser is lenient about field widths (``SSS`` takes 1-3 digits), so each pattern
    # also requires the exact shape of its fields.
    tries = [F.when(c.rlike(pattern_shape(p)), F.try_to_timestamp(zoned, F.lit(p + "XXX"))) for p in patterns]
    if epoch_millis_digits:
        millis = c.try_cast("bigint")
        # Beyond this many milliseconds the instant no longer fits Spark's microsecond range.
        tries.append(F.when(c.rlike(r"^[0-9]+\z") & (millis <= F.lit(9_223_372_036_854_775)),
                            F.timestamp_millis(millis)))
    return F.coalesce(*tries)


_FIELD_SHAPES = {"yyyy": "[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}", "HH": "[0-9]{2}", "mm": "[0-9]{2}",
                 "ss": "[0-9]{2}", "SSS": "[0-9]{3}"}


def pattern_shape(pattern: str) -> str:
    """An anchored regex matching exactly the text shape of a datetime pattern (fixed-width fields,
    quoted literals, other characters as themselves)."""
    out, i = "", 0
    while i < len(pattern):
        if pattern[i] == "'":
            end = pattern.index("'", i + 1)
            out += re.escape(pattern[i + 1:end])
            i = end + 1
            continue
        for field, shape in _FIELD_SHAPES.items():
            if pattern.startswith(field, i):
                out += shape
                i += len(field)
                break
        else:
            out += re.escape(pattern[i])
            i += 1
    return rf"^{out}\z"
