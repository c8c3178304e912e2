"""Arithmetic on timezone-naive UTC timestamps.

``date_trunc``, ``unix_micros`` and ``timestampdiff`` convert through the session time zone and give
incorrect results around DST transitions, so these helpers use interval arithmetic instead.
"""

import re
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayline.functions.columns import Expression, as_column

# A ``timedelta`` or a duration string such as "5min" or "1 hour".
Duration = timedelta | str

SECONDS_PER_DAY = 86400

_ISO_CLOCK = r"(?!0000)\d{4}-\d\d-\d\d(?:\z|[T ]\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?)"
_ISO_ZONE = r"Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?"
_ISO_OFFSET = r"^.{10}[^+-]*(.*)"
_BASIC_DATE = r"^(\d{4})(\d\d)(\d\d)(?=T)"
_WEEK_DATE = r"^(\d{4})(-?)W(\d\d)\2([1-7])"
_MISSING_COLON = r"(?<=T\d\d|T\d{4})(?=\d\d)"
_UNIT_SECONDS = {
    **dict.fromkeys(("s", "sec", "second", "seconds"), 1),
    **dict.fromkeys(("m", "min", "minute", "minutes"), 60),
    **dict.fromkeys(("h", "hour", "hours"), 3600),
    **dict.fromkeys(("d", "day", "days"), SECONDS_PER_DAY),
}


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def utc_literal(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Dates map to midnight; timezone-aware datetimes are converted to UTC."""
    if isinstance(value, datetime) and value.tzinfo:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def duration_seconds(duration: Duration) -> int:
    """Convert a duration to whole seconds."""
    if isinstance(duration, timedelta):
        seconds = duration.total_seconds()
    else:
        match = re.fullmatch(r"(\d+) ?([a-z]+)", duration)
        seconds = int(match[1]) * _UNIT_SECONDS.get(match[2], 0) if match else 0
    if seconds <= 0 or seconds % 1:
        raise ValueError(
            f"{duration!r} is not a positive number of seconds, minutes, hours or days"
        )
    return int(seconds)


def interval(duration: Duration) -> Column:
    """Convert a duration to an interval literal."""
    return F.expr(f"INTERVAL {duration_seconds(duration)} SECONDS")


def day_of(timestamp: Expression) -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def month_of(timestamp: Expression) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(day_of(timestamp), "month")


def seconds_between(start: Expression, end: Expression) -> Column:
    """Return the seconds from ``start`` to ``end`` as an exact decimal, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def time_bucket_index(timestamp: Expression, width: Duration) -> Column:
    """Return the index of the ``width``-sized bucket containing the timestamp, counted from a midnight origin."""
    seconds = (as_column(timestamp) - utc_literal(date.min)).cast("bigint")
    return F.floor(seconds / duration_seconds(width))


def to_extended_format(text: Expression) -> Column:
    """Convert ISO 8601 basic-format and week-date strings to extended calendar format. Other input is unchanged."""
    text = as_column(text)
    year, week, day = (
        F.regexp_extract(text, _WEEK_DATE, group).try_cast("int") for group in (1, 3, 4)
    )
    # ISO week 1 is the week containing 4 January.
    january_4 = F.make_date(year, F.lit(1), F.lit(4))
    calendar_date = F.date_add(
        january_4, (week - 1) * 7 + day - 1 - F.weekday(january_4)
    )
    normalized = F.when(
        text.contains("W") & (F.weekofyear(calendar_date) == week),
        F.concat(calendar_date.cast("string"), F.regexp_replace(text, _WEEK_DATE, "")),
    ).otherwise(F.regexp_replace(text, _BASIC_DATE, "$1-$2-$3"))
    return F.when(text.substr(8, 1) == "-", text).otherwise(
        F.regexp_replace(normalized, _MISSING_COLON, ":")
    )


def parse_iso_time(text: Expression) -> Column:
    """Parse an extended-format ISO 8601 string to a UTC timestamp, or null if invalid. The zone defaults to UTC."""
    text = as_column(text)
    local_time = F.regexp_extract(
        text, rf"^({_ISO_CLOCK})(?:{_ISO_ZONE})?\z", 1
    ).try_cast("timestamp_ntz")
    # "-05:30" becomes -530, "+02" becomes 200 and a missing offset becomes 0.
    offset = F.rpad(
        F.replace(F.regexp_extract(text, _ISO_OFFSET, 1), F.lit(":")), 5, "0"
    ).try_cast("int")
    return local_time - F.make_dt_interval(
        F.lit(0), (offset / 100).cast("int"), offset % 100
    )
