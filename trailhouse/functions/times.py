"""UTC calendar arithmetic and strict parsing of source timestamp formats.

All functions operate on epoch microseconds, so results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    call_function,
    concat,
    concat_ws,
    date_from_unix_date,
    left,
    lit,
    lpad,
    octet_length,
    overlay,
    pmod,
    substring,
    timestamp_micros,
    trunc,
    try_make_timestamp,
    unix_date,
    unix_micros,
    when,
)

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_HOURS_MINUTES = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIME_PATTERN = (
    rf"\A(?!0000)\d{{4}}-\d\d-\d\d"
    rf"(?:[T ]{_HOURS_MINUTES}(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-]{_HOURS_MINUTES})?)?\z"
)
_ISO_MIDNIGHT = "0000-00-00T00:00:00"
_ACCESS_LOG_TIME_PATTERN = r"\A\d\d/[A-Za-z]{3}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4}\z"
_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def from_epoch_micros(epoch_micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=epoch_micros)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime.combine(day, time.min, UTC)


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def time_bucket_index(instant: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size ``width`` that contains a timestamp."""
    return floor_div(unix_micros(instant), to_micros(width))


def floor_time(instant: Column | str, width: timedelta) -> Column:
    """Truncate a timestamp to the start of its ``width`` bucket, such as a millisecond, minute or hour."""
    epoch_micros = unix_micros(instant)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(width))))


def shift_time(instant: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp."""
    return timestamp_micros(unix_micros(instant) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(instant, DAY).cast("int"))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def day_start(day: Column | str) -> Column:
    """Convert a date column to a timestamp at midnight UTC."""
    return timestamp_micros(unix_date(day).cast("long") * to_micros(DAY))


def format_iso_time(instant: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDThh:mm:ss.sssZ``, truncated to milliseconds."""

    def format_field(unit: timedelta, period: timedelta, width: int) -> Column:
        return lpad(
            pmod(time_bucket_index(instant, unit), lit(period // unit)).cast("string"),
            width,
            "0",
        )

    hms = concat_ws(
        ":",
        format_field(HOUR, DAY, 2),
        format_field(MINUTE, HOUR, 2),
        format_field(SECOND, MINUTE, 2),
    )
    millis = format_field(MILLISECOND, SECOND, 3)
    return concat(
        utc_day(instant).cast("string"), lit("T"), hms, lit("."), millis, lit("Z")
    )


def parse_iso_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD[(T|space)hh:mm[:ss[.fraction]][Z|±hh:mm]]`` to a timestamp, or null if invalid.

    Values without a time zone are treated as UTC. Spark's cast accepts many more formats, falls back to the session
    time zone and rejects a zone directly after the minutes, so values are normalised to a full UTC string first.
    """
    has_offset = (F.length(text) > len(_ISO_MIDNIGHT)) & substring(text, -6, 1).isin(
        "+", "-"
    )
    zone_length = when(text.endswith("Z"), 1).when(has_offset, 6).otherwise(0)
    local_time = left(text, F.length(text) - zone_length)
    as_utc = concat(overlay(lit(_ISO_MIDNIGHT), local_time, 1), lit("Z")).try_cast(
        "timestamp"
    )

    sign = when(substring(text, -6, 1) == "-", -1).otherwise(1)
    offset_minutes = substring(text, -5, 2).try_cast("long") * 60 + substring(
        text, -2, 2
    ).try_cast("long")
    offset = when(has_offset, sign * offset_minutes * to_micros(MINUTE)).otherwise(0)
    is_complete_utc = text.endswith("Z") & (octet_length(text) > len(_ISO_MIDNIGHT))
    timestamp = when(is_complete_utc, text.try_cast("timestamp")).otherwise(
        _local_to_utc(as_utc, offset)
    )
    return when(text.rlike(_ISO_TIME_PATTERN), timestamp)


def parse_access_log_time(text: Column) -> Column:
    """Parse ``dd/Mon/yyyy:hh:mm:ss ±hhmm`` to a timestamp, or null if invalid."""

    def parse_int(start: int, length: int) -> Column:
        return substring(text, start, length).try_cast("int")

    month = array_position(lit(list(_MONTHS)), substring(text, 4, 3)).cast("int")
    year = parse_int(8, 4)
    second = parse_int(19, 2)
    offset_hours = parse_int(23, 2)
    offset_minutes = parse_int(25, 2)
    as_utc = try_make_timestamp(
        year,
        month,
        parse_int(1, 2),
        parse_int(13, 2),
        parse_int(16, 2),
        second,
        lit("UTC"),
    )
    sign = when(substring(text, 22, 1) == "-", -1).otherwise(1)
    offset = (sign * (offset_hours * 60 + offset_minutes)).cast("long") * to_micros(
        MINUTE
    )
    in_range = (year > 0) & (second < 60) & (offset_hours < 24) & (offset_minutes < 60)
    return when(
        text.rlike(_ACCESS_LOG_TIME_PATTERN) & in_range, _local_to_utc(as_utc, offset)
    )


def _local_to_utc(local_time: Column, offset_micros: Column) -> Column:
    """Convert local time to UTC. Return null outside years 1 to 9999, as tables cannot represent those dates."""
    min_micros, max_micros = (
        to_micros(limit.replace(tzinfo=UTC) - EPOCH)
        for limit in (datetime.min, datetime.max)
    )
    epoch_micros = unix_micros(local_time) - offset_micros
    return when(
        epoch_micros.between(min_micros, max_micros), timestamp_micros(epoch_micros)
    )
