"""UTC parts of an instant, computed from epoch seconds so no session zone leaks in."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# The daily job runs at 01:30 UTC on the day after the day it summarises.
DAILY_CUTOFF_SECONDS = 90 * 60


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_minute(ts: Column) -> Column:
    """Minutes since the epoch: one value per UTC minute."""
    return F.floor(F.unix_seconds(ts) / 60)


def utc_hour(ts: Column) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def day_start_seconds(day: Column) -> Column:
    """Epoch seconds of 00:00 UTC on a date."""
    return F.unix_date(day).cast("long") * SECONDS_PER_DAY


def cutoff_seconds(day: Column) -> Column:
    """Epoch seconds of the daily job's cut-off for a day: 01:30 UTC the next day."""
    return day_start_seconds(day) + SECONDS_PER_DAY + DAILY_CUTOFF_SECONDS
