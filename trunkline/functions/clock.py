"""Arithmetic on wall-clock timestamps (``timestamp_ntz``) that is independent of the session time zone.

``date_trunc``, ``date_format`` and ``unix_timestamp`` convert through the session time zone, which shifts
timestamps that fall into a daylight-saving gap.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
PERIOD_MINUTES = 20


def get_lookback_bounds(
    as_of: datetime, lookback_minutes: int
) -> tuple[datetime, datetime]:
    """Return the start and exclusive end of the lookback window ending at ``as_of``, truncated to the minute."""
    end = as_of.replace(second=0, microsecond=0)
    return end - timedelta(minutes=lookback_minutes), end


def get_previous_day_bounds(as_of: datetime) -> tuple[datetime, datetime]:
    """Return the first and last minute of the calendar day before ``as_of``."""
    midnight = as_of.replace(hour=0, minute=0, second=0, microsecond=0)
    return midnight - timedelta(days=1), midnight - timedelta(minutes=1)


def wall_clock(moment: date) -> Column:
    """Return a ``timestamp_ntz`` literal for a Python date or naive datetime."""
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def minutes(count: int) -> Column:
    """Return an interval literal of ``count`` minutes."""
    return F.expr(f"INTERVAL {count:d} MINUTES")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def to_utc_timestamp(moment: Column) -> Column:
    """Interpret a wall-clock timestamp as UTC, since watermarks do not accept ``timestamp_ntz``."""
    return F.timestamp_seconds(seconds_between(wall_clock(EPOCH), moment))


def floor_minutes(column: str, window_minutes: int) -> Column:
    """Round a timestamp down to the start of its tumbling window of ``window_minutes`` minutes.

    Spark allows only one such expression per ``select`` and drops rows with a null timestamp.
    """
    return F.window(column, f"{window_minutes:d} minutes")["start"]


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the hour."""
    return floor_minutes(column, 60)


def period_start(column: str) -> Column:
    """Round a timestamp down to the start of its monitoring period: minute 0, 20 or 40."""
    return floor_minutes(column, PERIOD_MINUTES)


def file_stamp(moment: Column) -> Column:
    """Format a timestamp as ``YYYYMMDD_HHMMSS`` for use in file names."""
    return F.translate(moment.cast("string").substr(1, 19), " -:", "_")


def format_iso_minute(moment: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM``."""
    return F.translate(moment.cast("string").substr(1, 16), " ", "T")


def period_label(start: Column, end: Column) -> Column:
    """Format a time range to the minute, e.g. ``2026-02-01T00:00 -> 2026-02-04T23:59``."""
    return F.concat_ws(" -> ", format_iso_minute(start), format_iso_minute(end))
