"""Timestamp, month and date key expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss, with a space or "T" separator and optional fractional seconds.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
)


def parse_timestamp(text: Column) -> Column:
    """Parse a string as ``timestamp_ntz``; return null if it is partial, invalid or has a zone."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_month(timestamp: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.date_format(timestamp.cast("date"), "yyyy-MM")


def to_month_index(month: Column) -> Column:
    """Convert ``yyyy-MM`` to an integer index in which consecutive months differ by one."""
    return month.substr(1, 4).cast("int") * 12 + month.substr(6, 2).cast("int") - 1


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))


def date_id(day: Column) -> Column:
    """Return the date dimension key for ``day`` as a yyyyMMdd integer."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.day(day)


def day_of(key: Column) -> Column:
    """Convert a yyyyMMdd date key to a date."""
    return F.make_date(F.floor(key / 10000), F.floor(key / 100) % 100, key % 100)
