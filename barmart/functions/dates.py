"""Date arithmetic that is independent of the session time zone.

Business days are Monday to Friday, with no holiday calendar. Indexing them consecutively turns
"the next business day" and "business days between" into integer arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    least,
    lit,
    pmod,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

# 1970-01-01 was a Thursday, three days after the Monday with index 0.
_EPOCH_WEEKDAY = 3
_SECONDS_PER_DAY = 86_400


def is_weekday(day: Column | str) -> Column:
    return weekday(day) < 5


def weekday_number(day: Column | str) -> Column:
    """Return the business-day index, or null for weekends."""
    return when(is_weekday(day), weekday_on_or_before(day).cast("int"))


def weekday_on_or_before(day: Column | str) -> Column:
    """Return the business-day index, rolling weekends back to Friday."""
    return _weeks_since_epoch(day) * 5 + least(weekday(day), lit(4))


def weekday_on_or_after(day: Column | str) -> Column:
    """Return the business-day index, rolling weekends forward to Monday."""
    return _weeks_since_epoch(day) * 5 + least(weekday(day), lit(5))


def weekday_date(day_index: Column) -> Column:
    """Convert a business-day index to a date."""
    days = floor(day_index / 5) * 7 + pmod(day_index, 5) - _EPOCH_WEEKDAY
    return date_from_unix_date(days.cast("int"))


def time_slot(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of a timestamp's fixed-length time bucket, counted from the epoch."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_slot(timestamp, _SECONDS_PER_DAY).cast("int"))


def _weeks_since_epoch(day: Column | str) -> Column:
    return floor((unix_date(day) + _EPOCH_WEEKDAY) / 7)
