"""Time expressions over zone-less UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(unit: str, ts: Column | str) -> Column:
    """Floor a timestamp_ntz to the unit ('minute', 'hour'), keeping the type."""
    return F.date_trunc(unit, _col(ts)).cast("timestamp_ntz")


def minute_bucket(ts: Column | str) -> Column:
    return floor_to("minute", ts)


def shift_minutes(ts: Column | str, minutes: int) -> Column:
    return F.timestamp_add("MINUTE", F.lit(minutes), _col(ts))


def seconds_crossed(start: Column | str, end: Column | str) -> Column:
    """Whole-second boundaries crossed from start to end.

    Both sides are truncated to the second before subtracting, so 00.9 s to
    01.1 s counts as one second.
    """
    return F.timestamp_diff(
        "SECOND", F.date_trunc("second", _col(start)), F.date_trunc("second", _col(end))
    )


def exact_seconds(start: Column | str, end: Column | str) -> Column:
    """end minus start as fractional seconds (microseconds / 1,000,000)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)
