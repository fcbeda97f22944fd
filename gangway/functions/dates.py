"""Date and time arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_date(ts_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts_col) / _SECONDS_PER_DAY).cast("int")
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed time between two timestamp columns in fractional seconds."""
    return (F.unix_micros(end_col) - F.unix_micros(start_col)) / 1e6
