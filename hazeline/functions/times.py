"""Arithmetic on timezone-naive UTC timestamps, independent of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.functions.columns import as_column

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = rf"\A((?!0000)\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?)(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal in UTC. A naive ``timestamp`` is assumed to be UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def date_literal(day: date | str) -> Column:
    """Create a date literal by casting a string, because Spark's own conversion fails for years before 1000."""
    return F.lit(str(day)).cast("date")


def is_on_dates(day: Column | str, dates: Iterable[date | str]) -> Column:
    return as_column(day).isin(list(map(date_literal, dates)))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.ffffff][Z|±HH:MM]`` to UTC, returning null for other formats or invalid dates."""
    local_time = F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    sign = F.substring(text, -6, 1)
    offset = F.make_dt_interval(
        hours=F.substring(text, -5, 2).try_cast("int"),
        mins=F.substring(text, -2, 2).try_cast("int"),
    )
    return (
        F.when(sign == "+", local_time - offset)
        .when(sign == "-", local_time + offset)
        .otherwise(local_time)
    )


def date_of(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def day_start(timestamp: Column | str) -> Column:
    return date_of(timestamp).cast("timestamp_ntz")


def hours_interval(hours: Column) -> Column:
    return F.make_dt_interval(hours=hours.cast("int"))


def hour_start(timestamp: Column | str) -> Column:
    return day_start(timestamp) + hours_interval(F.hour(timestamp))


def total_seconds(duration: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return duration.cast("decimal(18, 6)").cast("double")


def time_bucket_of_day(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the zero-based index of the fixed-size bucket that contains ``timestamp``, counting from midnight."""
    return F.call_function(
        "div", as_column(timestamp) - day_start(timestamp), F.lit(bucket_size)
    )


def is_in_date_range(timestamp: Column | str, start: date, end: date) -> Column:
    """Build a predicate for the dates ``start`` to ``end`` inclusive that can be pushed down to the Parquet scan."""
    if start is None or end is None:
        raise ValueError("Both a start date and an end date are required.")
    lower, upper = (
        timestamp_literal(datetime.combine(day, time.min))
        for day in (start, end + timedelta(days=1))
    )
    return (as_column(timestamp) >= lower) & (as_column(timestamp) < upper)
