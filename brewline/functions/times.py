"""UTC date and time helpers that are independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, timestamp_millis, unix_millis

from brewline.functions.numbers import floor_div

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def duration_millis(span: timedelta) -> int:
    """Convert a duration to whole milliseconds, the precision of record timestamps."""
    return span // timedelta(milliseconds=1)


def epoch_millis(dt: datetime) -> int:
    """Convert a datetime to epoch milliseconds. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return duration_millis(aware_dt - datetime.fromtimestamp(0, timezone.utc))


def duration(span: timedelta) -> str:
    """Format a duration as an interval string for triggers, windows and watermarks."""
    return f"{duration_millis(span)} milliseconds"


def epoch_hour(timestamp: Column) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor_div(unix_millis(timestamp), HOUR_MS)


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_millis(epoch_hour(timestamp) * HOUR_MS)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_div(unix_millis(timestamp), DAY_MS).cast("int"))
