"""Date and timestamp expressions that are independent of the system clock and session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmline.model.codes import CALENDAR_START

# Sentinel day number for open-ended intervals. Sorts after any real date.
OPEN_END_DAY_NUMBER = 2**31 - 1

# Matches a yyyy-MM-dd date (year 1 or later), optionally followed by a time.
_ISO_DAY = r"\A *((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]|\z)"


def day_literal(day: date) -> Column:
    """Create a date literal, casting from a string to avoid time zone and calendar shifts."""
    return F.lit(day.isoformat()).cast("date")


def in_calendar(date_col: str, run_date: date) -> Column:
    """Check whether the date is within the warehouse calendar. A null date yields null."""
    return F.col(date_col).between(day_literal(CALENDAR_START), day_literal(run_date))


def end_day_number(end_date: Column | str) -> Column:
    """Convert an end date to days since the epoch. Null (open-ended) maps to a sentinel that sorts last."""
    return F.coalesce(F.unix_date(end_date), F.lit(OPEN_END_DAY_NUMBER))


def format_iso_day(date_col: str) -> Column:
    """Format a date column as yyyy-MM-dd, keeping its name. Strings preserve years out of range for other tools."""
    return F.col(date_col).cast("string").alias(date_col)


def parse_iso_day(string_col: str) -> Column:
    """Parse an ISO date, returning null for invalid input, including partial and day-first dates."""
    return F.regexp_extract(string_col, _ISO_DAY, 1).try_cast("date")


def time_bucket(timestamp_col: str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains a TIMESTAMP_NTZ value."""
    seconds = (
        F.col(timestamp_col) - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    ).cast("long")
    return F.call_function("div", seconds, F.lit(int(width.total_seconds())))
