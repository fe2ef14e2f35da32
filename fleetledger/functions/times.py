"""UTC calendar arithmetic on epoch seconds."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    ceil,
    date_from_unix_date,
    expr,
    floor,
    month,
    trunc,
    unix_date,
    year,
)

from fleetledger.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def period_number(epoch_seconds: ColumnOrName, period_seconds: int) -> Column:
    """Return the index, counted from 1970, of the fixed-length period containing a timestamp."""
    return floor(as_column(epoch_seconds) / period_seconds)


def utc_date(epoch_seconds: ColumnOrName) -> Column:
    return date_from_unix_date(
        period_number(epoch_seconds, SECONDS_PER_DAY).cast("int")
    )


def date_to_epoch_seconds(date: ColumnOrName) -> Column:
    """Convert a date to epoch seconds at midnight UTC."""
    return unix_date(date).cast("long") * SECONDS_PER_DAY


def month_start(date: ColumnOrName) -> Column:
    return trunc(date, "month")


def month_number(date: ColumnOrName) -> Column:
    """Return a sequential index for the date's calendar month."""
    return year(date) * 12 + month(date)


def month_start_from_number(month_index: ColumnOrName) -> Column:
    """Convert a ``month_number`` index to the first day of that month."""
    return add_months(
        expr("date'1970-01-01'"), as_column(month_index) - (1970 * 12 + 1)
    )


def hours(seconds: ColumnOrName) -> Column:
    return as_column(seconds).cast("double") / SECONDS_PER_HOUR


def calendar_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar days, so 23:00 to 01:00 counts as one day."""
    return (
        period_number(end, SECONDS_PER_DAY) - period_number(start, SECONDS_PER_DAY)
    ).cast("int")


def billed_days(seconds: ColumnOrName) -> Column:
    """Convert a duration to 24-hour billing days, rounding up."""
    return ceil(as_column(seconds) / SECONDS_PER_DAY)
