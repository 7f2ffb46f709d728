"""UTC hour and date conversions, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS_PER_MINUTE = 60_000_000


def to_epoch_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)


def hour_start(epoch_hour: Column) -> Column:
    """Return the timestamp at the start of ``epoch_hour``."""
    return F.timestamp_seconds(epoch_hour * SECONDS_PER_HOUR)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
