"""Column expressions for timestamps. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    substring,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def floor_time(timestamp: Column | str, unit_micros: int) -> Column:
    """Truncate ``timestamp`` to the start of its second, minute, hour or day."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, unit_micros))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / (MICROS_PER_DAY // MICROS_PER_SECOND)).cast(
            "int"
        )
    )


def format_log_time(timestamp: Column | str) -> Column:
    """Format ``timestamp`` for a log line, for example ``2024-03-01 09:30:05``."""
    utc_timestamp = convert_timezone(None, lit("UTC"), timestamp)
    return substring(utc_timestamp.cast("string"), 1, len("yyyy-MM-dd HH:mm:ss"))
