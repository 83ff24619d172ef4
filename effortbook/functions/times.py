"""Date and time functions for `timestamp_ntz` values stored in UTC."""

from datetime import datetime, timezone
from zoneinfo import ZoneInfo

from effortbook.functions.sql import literal
from effortbook.functions.text import matches

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
_OFFSET_PATTERN = "(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"


def to_local(timestamp: str, zone: str) -> str:
    """Convert a UTC timestamp to local time in `zone`."""
    return f"convert_timezone('UTC', {literal(zone)}, {timestamp})"


def local_date(timestamp: str, zone: str) -> str:
    """Return the local date in `zone` for a UTC timestamp."""
    return f"CAST({to_local(timestamp, zone)} AS DATE)"


def local_month(timestamp: str, zone: str) -> str:
    """Return the first day of the month in `zone` for a UTC timestamp.

    Time zone conversion is applied only near month boundaries.
    """
    return f"trunc(IF(day({timestamp}) BETWEEN 2 AND 27, CAST({timestamp} AS DATE), {local_date(timestamp, zone)}), 'MM')"


def start_of_day(day: str, zone: str) -> str:
    """Return the UTC timestamp at which `day` starts in `zone`."""
    return f"convert_timezone({literal(zone)}, 'UTC', CAST({day} AS TIMESTAMP_NTZ))"


def year_month(day: str) -> str:
    """Format a date or local timestamp as `YYYY-MM`."""
    return f"date_format(CAST({day} AS DATE), 'yyyy-MM')"


def in_local_year(timestamp: str, year: int, zone: str) -> str:
    """Check whether a UTC timestamp falls in `year` in `zone`, using a range that allows predicate pushdown."""
    start, end = (
        datetime(y, 1, 1, tzinfo=ZoneInfo(zone)).astimezone(timezone.utc)
        for y in (year, year + 1)
    )
    return f"({timestamp} >= {literal(start)} AND {timestamp} < {literal(end)})"


def seconds_between(start: str, end: str) -> str:
    """Return the exact seconds from `start` to `end`. Avoids `timestampdiff`, which uses the session time zone."""
    return f"CAST({end} - {start} AS DECIMAL(18, 6))"


def parse_date(text: str) -> str:
    """Parse a valid `YYYY-MM-DD` date, or null for any other input."""
    return f"IF({matches(text, _DATE_PATTERN)}, try_cast({text} AS DATE), NULL)"


def parse_instant(text: str, separator: str) -> str:
    """Parse a timestamp string (date, `separator`, time and offset) to UTC, or null if it is invalid."""
    instant = f"IF({matches(text, _DATE_PATTERN + separator + _TIME_PATTERN + _OFFSET_PATTERN)}, try_cast({text} AS TIMESTAMP_LTZ), NULL)"
    return f"timestampadd(MICROSECOND, unix_micros({instant}), TIMESTAMP_NTZ'1970-01-01 00:00:00')"
