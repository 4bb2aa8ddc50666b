"""Helpers for batch dates and timezone-naive timestamps.

Spark's built-in `date_trunc`, `unix_micros` and `timestampdiff` convert naive timestamps through
the session time zone, which shifts values that fall in a daylight-saving gap. The expressions in
this module are independent of the session time zone.
"""

import re
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_add,
    expr,
    hour,
    lit,
    make_dt_interval,
    sequence,
    timestamp_micros,
    transform,
    trunc,
    unix_micros,
    when,
)

from ledgerlift.errors import InvalidArgument

DEFAULT_BATCH_DATE = "2025-01-01"

DateLike = str | date

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_batch_date(value: DateLike | None) -> date:
    """Parse a job argument in strict YYYY-MM-DD format, using the default batch date for None."""
    text = DEFAULT_BATCH_DATE if value is None else str(value)
    if not re.fullmatch(_DATE_PATTERN, text):
        raise InvalidArgument(f"expected a date as YYYY-MM-DD, got {value!r}")
    try:
        return date.fromisoformat(text)
    except ValueError as error:
        raise InvalidArgument(f"{value!r} is not a real date: {error}") from None


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(value: DateLike) -> Column:
    """Build a `timestamp_ntz` literal. Dates are interpreted as midnight."""
    return lit(parse_iso_datetime(value).isoformat()).cast("timestamp_ntz")


def parse_iso_datetime(value: DateLike) -> datetime:
    """Parse an ISO date or timestamp into a naive datetime, rejecting values with a time zone."""
    try:
        parsed = datetime.fromisoformat(str(value))
    except ValueError:
        raise InvalidArgument(
            f"expected an ISO date or timestamp, got {value!r}"
        ) from None
    if parsed.tzinfo is not None:
        raise InvalidArgument(
            f"expected a timestamp without a time zone, got {value!r}"
        )
    return parsed


def hours_interval(num_hours: int) -> Column:
    """Return an interval of exactly `num_hours` hours."""
    return expr(f"INTERVAL {int(num_hours)} HOURS")


def microsecond_interval() -> Column:
    """Return an interval of one microsecond, the resolution of Spark timestamps."""
    return expr("INTERVAL 1 MICROSECOND")


def truncate_to_day(col_name: str) -> Column:
    """Truncate a timestamp to its date."""
    return col(col_name).cast("date")


def truncate_to_month(col_name: str) -> Column:
    """Truncate a timestamp or date to the first day of the month."""
    return trunc(truncate_to_day(col_name), "month")


def truncate_to_hour(col_name: str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return truncate_to_day(col_name).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(col_name)
    )


def is_on_days(col_name: str, days: list[str]) -> Column:
    """Check whether a timestamp or date falls on any of `days`, given as ISO date strings.

    The lower bound is logically redundant, but unlike the IN list it lets the scan skip old files.
    """
    if not days:
        return lit(False)
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return expr(
        f"{col_name} >= array_min(array({date_literals})) AND DATE({col_name}) IN ({date_literals})"
    )


def date_sequence(start_date: Column, num_days: int) -> Column:
    """Return an array of `num_days` consecutive dates beginning at `start_date`."""
    return transform(
        sequence(lit(0), lit(num_days - 1)), lambda n: date_add(start_date, n)
    )


def to_event_time(col_name: str) -> Column:
    """Interpret a naive timestamp as UTC, returning the type that streaming watermarks require."""
    since_epoch = col(col_name) - timestamp_literal("1970-01-01")
    return timestamp_micros(call_function("div", since_epoch, microsecond_interval()))


def from_event_time(event_time: Column) -> Column:
    """Convert an event time back to a naive timestamp. Inverse of `to_event_time`."""
    return timestamp_literal("1970-01-01") + microsecond_interval() * unix_micros(
        event_time
    )


def parse_strict_date(text: Column) -> Column:
    """Parse a date in strict YYYY-MM-DD format, returning null if invalid."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_strict_timestamp(text: Column) -> Column:
    """Parse a timestamp in strict YYYY-MM-DD HH:MM:SS format, returning null if invalid."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )
