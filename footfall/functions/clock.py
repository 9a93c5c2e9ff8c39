"""Arithmetic on timezone-naive UTC timestamps. Results are independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1)


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def time_literal(value: datetime | None) -> Column:
    """Return `value` as a `timestamp_ntz` literal."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def now() -> Column:
    return from_instant(F.current_timestamp())


def date_of(timestamp: Column | str) -> Column:
    return _to_column(timestamp).cast("date")


def start_of_day(day: Column | str) -> Column:
    """Truncate a date or timestamp to midnight."""
    return date_of(day).cast("timestamp_ntz")


def on_or_after(timestamp: Column | str, day: date) -> Column:
    """Check whether `timestamp` is on or after `day`. The predicate can be pushed down to files and databases."""
    return _to_column(timestamp) >= start_of_day(F.lit(day.isoformat()))


def date_before(timestamp: datetime, duration: timedelta) -> date:
    """Return the date of `timestamp` minus `duration`, clamped to `date.min`."""
    return (max(timestamp, datetime.min + duration) - duration).date()


def units_between(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the number of whole `unit`s between two timestamps."""
    return F.call_function("div", _to_column(end) - _to_column(start), F.lit(unit))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    return units_between(start, end, MINUTE)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return units_between(start, end, MICROSECOND)


def micros_to_seconds(micros: Column) -> Column:
    return micros / 1e6


def floor_time(timestamp: Column | str, unit: timedelta) -> Column:
    """Round `timestamp` down to a multiple of `unit`, which must divide a day evenly."""
    return start_of_day(timestamp) + F.lit(unit) * units_between(
        start_of_day(timestamp), timestamp, unit
    )


def minute_end(timestamp: Column | str) -> Column:
    return floor_time(timestamp, MINUTE) + F.lit(MINUTE)


def to_instant(timestamp: Column | str) -> Column:
    """Convert a UTC `timestamp_ntz` to `timestamp`, the only type for which Spark supports watermarks."""
    return F.timestamp_micros(micros_between(time_literal(EPOCH), timestamp))


def from_instant(instant: Column | str) -> Column:
    return time_literal(EPOCH) + F.lit(MICROSECOND) * F.unix_micros(instant)


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for `window` and `withWatermark`."""
    return (
        f"{duration // MICROSECOND} microseconds"
        if duration % SECOND
        else f"{duration // SECOND} seconds"
    )
