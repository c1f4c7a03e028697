"""Time arithmetic in epoch microseconds.

Sample times are ``TIMESTAMP`` values; the jobs convert them once to epoch
microseconds (``BIGINT``), do exact integer arithmetic for windows and grid
times, and convert back at the end.  Grid times are multiples of a step since
the epoch, and a window ``(t - w, t]`` is closed on the right, so a sample at
time ``s`` is seen by the grid times ``t`` with ``s <= t < s + w``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US


def to_micros(value: str | dt.datetime | int) -> int:
    """Epoch microseconds of an ISO-8601 text (UTC when no offset), datetime or int."""
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * SECOND_US + delta.microseconds


def micros(col: str | Column) -> Column:
    """Epoch microseconds of a timestamp column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(c)


def from_micros(col: str | Column) -> Column:
    """Timestamp of an epoch-microsecond column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_micros(c)


def grid_times_covering(ts_us: Column, step_us: int, window_us: int) -> Column:
    """Array of grid times ``t`` (multiples of ``step_us``) with ``ts <= t < ts + window``.

    Every sample maps to at most ``ceil(window / step)`` grid times, so the
    explode that follows multiplies rows by a small constant, never by the
    length of the range.
    """
    shifted = ts_us + F.lit(step_us - 1)
    first = shifted - F.pmod(shifted, F.lit(step_us))
    count = -(-window_us // step_us)
    candidates = F.array(*[first + F.lit(i * step_us) for i in range(count)])
    return F.filter(candidates, lambda t: t < ts_us + F.lit(window_us))


def in_range(col_us: Column, start_us: int | None, end_us: int | None) -> Column:
    """``start < col <= end``; either bound may be open (None)."""
    cond = F.lit(True)
    if start_us is not None:
        cond = cond & (col_us > F.lit(start_us))
    if end_us is not None:
        cond = cond & (col_us <= F.lit(end_us))
    return cond
