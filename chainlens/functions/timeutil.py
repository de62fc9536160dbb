"""Time arithmetic on timestamps as integer microseconds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS = 1_000_000


def micros(ts: Column | str) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def from_micros(us: Column) -> Column:
    return F.timestamp_micros(us)


def floor_to(ts: Column | str, step_seconds: int) -> Column:
    """Floor a timestamp to a multiple of `step_seconds` since the epoch."""
    step = step_seconds * MICROS
    return from_micros(F.floor(micros(ts) / F.lit(step)).cast("long") * F.lit(step))


def utc(value: dt.datetime) -> dt.datetime:
    """A time without a zone is UTC, whatever zone this process runs in."""
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def time_range(df: DataFrame, column: str, step_seconds: int = 0) -> tuple[dt.datetime, dt.datetime]:
    """Earliest and latest value of a timestamp column, floored to the step if one is given.

    The values travel as integers: a fetched timestamp would arrive in the
    local time of this process.
    """
    time = floor_to(column, step_seconds) if step_seconds else F.col(column)
    low, high = df.agg(F.min(micros(time)), F.max(micros(time))).first()
    if low is None:
        raise ValueError(f"no rows to derive a range of {column} from")
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return epoch + dt.timedelta(microseconds=low), epoch + dt.timedelta(microseconds=high)


def latest_step(df: DataFrame, column: str, step_seconds: int) -> dt.datetime:
    """Latest value of a timestamp column, floored to the step."""
    return time_range(df, column, step_seconds)[1]


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed distance in seconds, as a double."""
    return (micros(later) - micros(earlier)).cast("double") / F.lit(float(MICROS))
