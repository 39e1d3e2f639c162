"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    lit,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    weekday,
)

from cardsieve.functions.columns import ColumnOrName, as_column

_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(time: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal; plain ``lit`` would assume the system time zone."""
    return lit(time and time.isoformat()).cast("timestamp_ntz")


def timestamp_to_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), timestamp_ntz_literal(_EPOCH)
    )


def ntz_to_timestamp(time: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a ``timestamp``, for systems without an NTZ type."""
    return timestamp_seconds(_seconds_between(timestamp_ntz_literal(_EPOCH), time))


def day(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def start_of_day(time: ColumnOrName) -> Column:
    return day(time).cast("timestamp_ntz")


def week_start(time: ColumnOrName) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    return date_sub(day(time), weekday(day(time)))


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in milliseconds, with microsecond precision."""
    return (_seconds_between(start, end) * 1000).cast("double")


def _seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)")
