"""UTC timestamp, date and week functions that are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MICROS_PER_SECOND = 1_000_000

_STRICT_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
# Capture groups: year, month, day, hour, minute, second, fraction, offset.
_LENIENT_TIMESTAMP_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)?|(?<=-\d\d))\z"
)


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 string as a timestamp, defaulting to UTC. Return null if it is invalid.

    A plain cast would accept "2026", give "10:15" today's date and apply the session time zone.
    Nearly all producers send the full format, which takes a fast path that skips normalization.
    """

    def extract_group(group: int, default: str) -> Column:
        extracted = regexp_extract(text, _LENIENT_TIMESTAMP_PATTERN, group)
        return coalesce(nullif(extracted, lit("")), lit(default))

    normalized = format_string(
        "%sT%s:%s:%s.%s%s",
        regexp_replace(text, _LENIENT_TIMESTAMP_PATTERN, "$1-$2-$3"),
        extract_group(4, "00"),
        extract_group(5, "00"),
        extract_group(6, "00"),
        extract_group(7, "0"),
        extract_group(8, "Z"),
    )
    iso_text = when(text.rlike(_STRICT_TIMESTAMP_PATTERN), text).when(
        text.rlike(_LENIENT_TIMESTAMP_PATTERN), normalized
    )
    return iso_text.try_cast("timestamp")


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal, treating a naive datetime as UTC."""
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def shift_timestamp(time: Column | str, delta: timedelta) -> Column:
    """Add `delta` to a timestamp, unaffected by daylight saving in the session time zone."""
    return timestamp_micros(unix_micros(time) + to_micros(delta))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from `start` to `end`, including the fractional part."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def time_bucket(time: Column | str, interval: timedelta = HOUR) -> Column:
    """Return the index of the `interval`-sized bucket containing `time`, from the Unix epoch."""
    return floor(unix_seconds(time) / interval.total_seconds())


def time_bucket_start(bucket: Column, interval: timedelta = HOUR) -> Column:
    """Return the start timestamp for a bucket index produced by `time_bucket`."""
    return timestamp_micros(bucket.cast("bigint") * to_micros(interval))


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(time, DAY).cast("int"))


def parse_date_prefix(text: Column) -> Column:
    """Parse the leading date of an ISO-8601 string, ignoring its offset. Return null if absent."""
    return regexp_substr(text, lit(r"\A\d{4}-\d\d-\d\d")).try_cast("date")


def truncate_to_week(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def utc_week(time: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return truncate_to_week(utc_day(time))
