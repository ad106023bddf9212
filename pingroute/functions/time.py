"""Calendar buckets computed from epoch values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _floor_to(ts: Column, unit_micros: int) -> Column:
    micros = F.unix_micros(ts.cast("timestamp"))
    return F.timestamp_micros(F.floor(micros / F.lit(unit_micros)) * F.lit(unit_micros))


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    return _floor_to(ts, MICROS_PER_HOUR)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts.cast("timestamp")) / F.lit(MICROS_PER_DAY)).cast("int"))


def epoch_ms(ts: Column) -> Column:
    """A timestamp in epoch milliseconds, rounded down."""
    return F.floor(F.unix_micros(ts.cast("timestamp")) / F.lit(1000)).cast("long")


def utc_minute_of_ms(ms: Column) -> Column:
    """An epoch-milliseconds value truncated to its UTC minute, as a timestamp."""
    return F.timestamp_micros(F.floor(ms / F.lit(60_000)) * F.lit(MICROS_PER_MINUTE))


def utc_hour_of_ms(ms: Column) -> Column:
    """An epoch-milliseconds value truncated to its UTC hour, as a timestamp."""
    return F.timestamp_micros(F.floor(ms / F.lit(3_600_000)) * F.lit(MICROS_PER_HOUR))
