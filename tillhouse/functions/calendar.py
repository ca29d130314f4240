"""Date, duration and calendar helpers. All are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def time_literal(time: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def format_path_timestamp(time: datetime) -> str:
    """Format a timestamp for use as a directory name."""
    return time.isoformat().replace("-", "").replace(":", "")


def format_timestamp(time: str) -> Column:
    """Format a timestamp column as yyyy-MM-dd HH:mm:ss."""
    return F.substring_index(F.col(time).cast("string"), ".", 1)


def day_of(time: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(time).cast("date")


def month_start(time: str) -> Column:
    """Return the first day of the month."""
    return F.trunc(day_of(time), "month")


def days_between(start: str, end: str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(day_of(end), day_of(start))


def seconds_between(start: str, end: str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (F.col(end) - F.col(start)).cast("long")


def epoch_seconds(time: str) -> Column:
    """Return the number of whole seconds since the Unix epoch."""
    return (F.col(time) - time_literal(datetime(1970, 1, 1))).cast("long")


def is_weekend(date_col: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.weekday(date_col) >= 5


def calendar_attributes(date_col: Column | str) -> dict[str, Column]:
    """Return date dimension attributes, with Sunday as weekday 0, ISO week numbers and English names."""
    return {
        "day_of_month": F.dayofmonth(date_col),
        "day_of_week": F.dayofweek(date_col) - 1,
        "day_name": F.date_format(date_col, "EEEE"),
        "week_of_year": F.weekofyear(date_col),
        "month_number": F.month(date_col),
        "month_name": F.date_format(date_col, "MMMM"),
        "quarter_number": F.quarter(date_col),
        "year_number": F.year(date_col),
        "is_weekend": is_weekend(date_col),
    }
