"""Date and timestamp helpers, all independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_from_unix_date,
    lit,
    make_date,
    pmod,
    try_to_date,
    unix_micros,
    when,
)

# The source date format, as a Spark datetime pattern and as a regex for strict validation.
DATE_FORMAT = "M/d/yyyy"
DATE_REGEX = r"\A\d\d?/\d\d?/(?!0000)\d{4}\z"

# Fiscal year Y ends on 30 June of Y.
CLOSING_MONTH, CLOSING_DAY = 6, 30


def parse_date(col_name: str) -> Column:
    """Parse a string column strictly as M/d/yyyy, returning null for malformed or invalid dates."""
    return when(col(col_name).rlike(DATE_REGEX), try_to_date(col_name, DATE_FORMAT))


def fiscal_year_of(date_col: Column | str) -> Column:
    """Return the fiscal year of a date."""
    return F.year(add_months(date_col, 12 - CLOSING_MONTH))


def fiscal_year_end(year: Column) -> Column:
    """Return the last day of a fiscal year, or null for years outside 1900-9999."""
    return when(
        year.between(1900, 9999), make_date(year, lit(CLOSING_MONTH), lit(CLOSING_DAY))
    )


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_micros = unix_micros(timestamp_col)
    micros_per_day = lit(to_microseconds(timedelta(days=1)))
    return date_from_unix_date(
        ((epoch_micros - pmod(epoch_micros, micros_per_day)) / micros_per_day).cast(
            "int"
        )
    )


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds for use with ``unix_micros``. A day is always 24 hours."""
    return duration // timedelta(microseconds=1)


def year_start_utc(year: int) -> datetime:
    """Return midnight UTC at the start of a calendar year, the usual cutoff between two loads."""
    return datetime(year, 1, 1, tzinfo=UTC)
