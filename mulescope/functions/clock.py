"""Parse times of day, which the ledger stores as strings without a time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_VALID_TIME_PATTERN = r"\A(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"


def is_valid_time(time_col: str) -> Column:
    """Check that the column is exactly H:M:S with one or two digits per part. Never null."""
    return F.coalesce(F.col(time_col).rlike(_VALID_TIME_PATTERN), F.lit(False))


def hour_of_day(time_col: str) -> Column:
    """Return the hour, or null if the time is invalid."""
    return F.when(
        is_valid_time(time_col), F.substring_index(time_col, ":", 1).cast("int")
    )


def second_of_day(time_col: str) -> Column:
    """Return the seconds since midnight, or null if the time is invalid."""
    hour = F.substring_index(time_col, ":", 1).cast("int")
    minute = F.substring_index(F.substring_index(time_col, ":", 2), ":", -1).cast("int")
    second = F.substring_index(time_col, ":", -1).cast("int")
    return F.when(is_valid_time(time_col), hour * 3600 + minute * 60 + second)
