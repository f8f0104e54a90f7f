"""UTC date and duration helpers. All results are independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    regexp_replace,
    timestamp_add,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

from dealtrail.functions import ColumnOrName, as_column
from dealtrail.functions.numbers import integer_divide

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
HOURS_PER_DAY = 24
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND

# Regex fragments for the components of an ISO-8601 timestamp.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"[T ]\d\d:\d\d"
_SECOND_PATTERN = r":\d\d(?:\.\d+)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of the given day."""
    return datetime.combine(day, time.min, UTC)


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def elapsed_micros(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def elapsed_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the time from `start` to `end`, truncated to whole hours (10.5 becomes 10)."""
    return integer_divide(elapsed_micros(start, end), MICROS_PER_HOUR)


def elapsed_hours_ntz(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Like `elapsed_hours`, but for timestamps without a time zone."""
    return integer_divide(
        (as_column(end) - as_column(start)).cast("bigint"), SECONDS_PER_HOUR
    )


def format_local_timestamp(timestamp: ColumnOrName, offset_hours: int = 0) -> Column:
    """Format as `YYYY-MM-DD HH:MM:SS[.fraction]` at a fixed offset, trimming fractional zeros."""
    micros = unix_micros(timestamp) + offset_hours * MICROS_PER_HOUR
    epoch = expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", micros, epoch).cast("string")


def format_iso_timestamp(timestamp: ColumnOrName, offset_hours: int) -> Column:
    """Format as ISO-8601 at a fixed offset, with six fractional digits unless all are zero."""
    text = translate(format_local_timestamp(timestamp, offset_hours), " ", "T")
    padded = regexp_replace(concat(text, lit("000000")), r"(\.\d{6})\d*$|0{6}$", "$1")
    return concat(padded, lit(f"{offset_hours:+03d}:00"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 string, assuming UTC if it has no offset. Return null if it is invalid.

    The format is validated first because a plain cast would also accept a year or a time of day.
    """
    no_seconds_pattern = f"^({_DATE_PATTERN}{_HOUR_MINUTE_PATTERN})({_OFFSET_PATTERN})$"
    normalized = (
        when(
            text.rlike(
                f"^{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECOND_PATTERN}{_OFFSET_PATTERN}$"
            ),
            text,
        )
        .when(
            text.rlike(f"^{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECOND_PATTERN}$"),
            concat(text, lit("Z")),
        )
        .when(
            text.rlike(no_seconds_pattern),
            regexp_replace(text, no_seconds_pattern, "$1:00$2"),
        )
        .when(
            text.rlike(f"^{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}$"),
            concat(text, lit(":00Z")),
        )
        .when(text.rlike(f"^{_DATE_PATTERN}$"), concat(text, lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp")
