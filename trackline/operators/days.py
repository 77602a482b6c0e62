"""Day selection and labelling."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackline.functions.timeparts import utc_date


def _date(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def previous_day(df: DataFrame, as_of) -> DataFrame:
    """Rows of the calendar day before the run date ``as_of``. On a table
    partitioned by datestamp the filter prunes to that one folder."""
    return df.where(F.col("datestamp") == F.lit(_date(as_of) - dt.timedelta(days=1)))


def with_datestamp(df: DataFrame, day=None) -> DataFrame:
    """Label rows with their day: the given ``day`` for a summary of one
    processed day, else the UTC date of each row's timestamp_utc."""
    label = F.lit(_date(day)) if day is not None else utc_date(F.col("timestamp_utc"))
    return df.withColumn("datestamp", label)
