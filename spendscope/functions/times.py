"""Helpers for timestamps without a time zone (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``timestamp_diff`` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_PADDED_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_LENIENT_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\z"
_EPOCH = datetime(1970, 1, 1)


def parse_time(text: Column, zeros_optional: bool = False) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, or return null if invalid. A plain cast would accept other formats."""
    return F.when(
        text.rlike(
            _LENIENT_TIMESTAMP_PATTERN if zeros_optional else _PADDED_TIMESTAMP_PATTERN
        ),
        text.try_cast("timestamp_ntz"),
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive ``datetime`` to a literal. ``lit`` alone would interpret it in the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def interval_seconds(seconds: int) -> Column:
    """Return an interval literal of the given number of seconds."""
    return F.expr(f"INTERVAL '{seconds:d}' SECOND")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the number of whole wall-clock seconds since 1970-01-01."""
    return (timestamp - timestamp_literal(_EPOCH)).cast("long")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert an ``epoch_seconds`` value back to a timestamp."""
    return timestamp_literal(_EPOCH) + seconds * interval_seconds(1)


def epoch_week(seconds: Column) -> Column:
    """Convert an ``epoch_seconds`` value to whole weeks since the epoch."""
    return F.floor(seconds / (7 * 24 * 3600))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return F.make_timestamp_ntz(
        F.year(timestamp),
        F.month(timestamp),
        F.day(timestamp),
        F.hour(timestamp),
        F.lit(0),
        F.lit(0),
    )
