"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)

# Durations in microseconds.
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def floor_time(timestamp: Column | str, interval_micros: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval_micros`` microseconds."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(interval_micros)))


def shift_time(timestamp: Column | str, offset_micros: int) -> Column:
    """Add ``offset_micros`` microseconds to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + offset_micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the UTC week containing ``timestamp``."""
    epoch_day = (
        unix_micros(floor_time(timestamp, MICROS_PER_DAY)) / MICROS_PER_DAY
    ).cast("int")
    return trunc(date_from_unix_date(epoch_day), "week")
