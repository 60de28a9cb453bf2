"""Date parsing that returns null for invalid input, and UTC time arithmetic independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

_YEAR = r"(?!0000)[0-9]{4}"
_STRICT_DATE = rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}\z"
_LENIENT_DATE = rf"(?s)\A *{_YEAR}(-[0-9]{{1,2}}(-[0-9]{{1,2}}([ T].*)?)?)? *\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def strict_date(text: Column) -> Column:
    """Parse a valid date in exactly yyyy-MM-dd format, returning null for anything else."""
    return when(text.rlike(_STRICT_DATE), text.try_cast("date"))


def parse_lenient_date(text: Column) -> Column:
    """Parse a year-first date, returning null if it is invalid.

    Allows surrounding spaces, missing leading zeros, an omitted month or day, and a trailing time.
    """
    return when(text.rlike(_LENIENT_DATE), text.try_cast("date"))


def parse_date_argument(value: date | str) -> date:
    """Parse an argument given as a date or a yyyy-MM-dd string. Raises ValueError for anything else."""
    try:
        parsed_date = date.fromisoformat(str(value))
    except ValueError:
        parsed_date = None
    if parsed_date is None or parsed_date.isoformat() != str(value):
        raise ValueError(f"{value!r} is not a date of the form yyyy-MM-dd")
    return parsed_date


def year_month(date_col: Column) -> Column:
    """Format a date as yyyy-MM."""
    return date_format(date_col, "yyyy-MM")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds between two timestamps, negative if `end` precedes `start`."""
    return unix_micros(end) - unix_micros(start)


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(_floor_micros(timestamp, MICROS_PER_HOUR))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        (_floor_micros(timestamp, MICROS_PER_DAY) / MICROS_PER_DAY).cast("int")
    )


def _floor_micros(timestamp: Column, interval_micros: int) -> Column:
    micros = unix_micros(timestamp)
    return micros - pmod(micros, lit(interval_micros))
