"""UTC dates and timestamps, computed from the epoch to be independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# A daily run's logical time is 01:00 UTC on its snapshot date, regardless of when it executes.
RUN_HOUR = 1

# Sentinel in epoch microseconds: later than any real timestamp, but safe from arithmetic overflow.
OPEN_END_MICROS = 2**61


def run_time(day: Column | str) -> Column:
    """Return the effective timestamp of the run for a snapshot date."""
    midnight = F.unix_date(day).cast("long") * MICROS_PER_DAY
    return F.timestamp_micros(midnight + RUN_HOUR * MICROS_PER_HOUR)


def epoch_day(micros: Column) -> Column:
    """Convert epoch microseconds to days since the epoch, rounding down."""
    midnight = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return (midnight / MICROS_PER_DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(epoch_day(F.unix_micros(timestamp)))


def is_on_days(timestamp: Column, days: Sequence[date]) -> Column:
    """Check whether a timestamp is on one of the UTC dates, with bounds for predicate pushdown."""
    if not days:
        return F.lit(False)
    start = datetime.combine(min(days), time.min, UTC)
    end = datetime.combine(max(days), time.max, UTC)
    return timestamp.between(start, end) & utc_date(timestamp).isin(list(days))


def day_array(days: Sequence[date]) -> Column:
    """Build an array literal of dates, which may be empty."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return F.expr(f"CAST(array({literals}) AS array<date>)")


def run_number(day: Column, days: Sequence[date]) -> Column:
    """Return a date's zero-based index in the ascending list of run dates; null if absent."""
    return F.nullifzero(F.array_position(day_array(days), day)).cast("int") - 1


def next_run_day(day: Column, days: Sequence[date]) -> Column:
    """Return the next date in the ascending list of run dates; null after the last."""
    return F.get(day_array(days), run_number(day, days) + 1)


def start_micros() -> Column:
    """Return a version's `effective_from` in epoch microseconds."""
    return F.unix_micros("effective_from")


def end_micros() -> Column:
    """Return a version's `effective_to` in epoch microseconds; `OPEN_END_MICROS` if it is open."""
    return F.coalesce(F.unix_micros("effective_to"), F.lit(OPEN_END_MICROS))


def is_effective_at(timestamp: Column) -> Column:
    """Check whether a version is effective at the timestamp (start inclusive, end exclusive)."""
    end = F.col("effective_to")
    return (F.col("effective_from") <= timestamp) & (end.isNull() | (end > timestamp))
