"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _truncate_timestamp(instant: Column, interval_micros: int) -> Column:
    return F.unix_micros(instant) - F.pmod(
        F.unix_micros(instant), F.lit(interval_micros)
    )


def utc_date(instant: Column) -> Column:
    epoch_days = _truncate_timestamp(instant, MICROS_PER_DAY) / MICROS_PER_DAY
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(_truncate_timestamp(instant, MICROS_PER_HOUR))
