"""The published reporting tables: restating repeated loads and reading them."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackline.operators.summaries import current_speed_summaries

_ROW = "__row"


def restate_speed_serving(serving: DataFrame) -> DataFrame:
    """One row per object and day: the latest load wins. Among rows of the same
    load a non-NULL avg_speed beats NULL, then the greater value. Idempotent."""
    rank = F.struct("loaded_at", F.col("avg_speed").isNotNull(), "avg_speed")
    out = serving.groupBy("object_id", "datestamp").agg(
        F.max_by(F.struct("avg_speed", "loaded_at"), rank).alias(_ROW)
    )
    return out.select("object_id", "datestamp", f"{_ROW}.avg_speed", f"{_ROW}.loaded_at")


def restate_last_position_serving(serving: DataFrame) -> DataFrame:
    """One row per object and day: the latest load wins; within one load the
    greater timestamp_utc, then longitude, then latitude (NULL lowest)."""
    rank = F.struct("loaded_at", "timestamp_utc", "longitude", "latitude")
    cols = ["longitude", "latitude", "timestamp_utc", "loaded_at"]
    out = serving.groupBy("object_id", "datestamp").agg(F.max_by(F.struct(*cols), rank).alias(_ROW))
    return out.select("object_id", "datestamp", *[f"{_ROW}.{c}" for c in cols])


def days_before(as_of: dt.date | str, days: int):
    """Inclusive day range from as_of - days to as_of - 1."""
    as_of = F.to_date(F.lit(str(as_of)))
    return F.col("datestamp").between(F.date_sub(as_of, days), F.date_sub(as_of, 1))


def weekly_speed_trend(serving: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Each object's published daily avg_speed over the days before as_of."""
    kept = serving.where(days_before(as_of, days))
    return restate_speed_serving(kept).select("object_id", "datestamp", "avg_speed")


def recent_last_positions(serving: DataFrame, as_of, days: int = 3) -> DataFrame:
    """Each object's published last position for each of the days before as_of."""
    kept = serving.where(days_before(as_of, days))
    return restate_last_position_serving(kept).select(
        "object_id", "datestamp", "longitude", "latitude", "timestamp_utc"
    )


def fleet_daily_speed(serving: DataFrame) -> DataFrame:
    """Per day: objects published, how many reported a speed, and their mean."""
    restated = restate_speed_serving(serving)
    return restated.groupBy("datestamp").agg(
        F.count(F.lit(1)).alias("objects"),
        F.count("avg_speed").alias("reporting"),
        F.avg("avg_speed").alias("mean_speed"),
    )


def speed_rolling_7day(serving: DataFrame, days: int = 7) -> DataFrame:
    """Mean of an object's published speeds over the calendar days ending each day.

    A range frame over the day number: absent days contribute nothing. The
    window holds one object's restated days, one row per day, so it stays
    small even for the busiest object.
    """
    restated = restate_speed_serving(serving).withColumn("__day", F.unix_date("datestamp"))
    frame = Window.partitionBy("object_id").orderBy("__day").rangeBetween(-(days - 1), 0)
    return restated.select(
        "object_id",
        "datestamp",
        F.avg("avg_speed").over(frame).alias("rolling_speed"),
        F.count("avg_speed").over(frame).alias("days_used"),
    )


def serving_duplicate_audit(speed: DataFrame, last_position: DataFrame) -> DataFrame:
    """Per table and day: rows, objects, objects loaded more than once, and
    objects whose loads disagree in any column but loaded_at."""

    def audit(table: DataFrame, target: str, value_cols) -> DataFrame:
        # NaN = NaN and NULL = NULL under Spark's grouping, so distinct value
        # tuples per object count conflicting reloads exactly.
        per_object = table.groupBy("datestamp", "object_id").agg(
            F.count(F.lit(1)).alias("__n"),
            F.count_distinct(F.struct(*value_cols)).alias("__versions"),
        )
        return per_object.groupBy("datestamp").agg(
            F.sum("__n").alias("rows"),
            F.count(F.lit(1)).alias("objects"),
            F.count_if(F.col("__n") > 1).alias("repeated"),
            F.count_if(F.col("__versions") > 1).alias("conflicting"),
        ).select(F.lit(target).alias("target"), "datestamp", "rows", "objects", "repeated", "conflicting")

    return audit(speed, "speed_serving", ["avg_speed"]).unionByName(
        audit(last_position, "last_position_serving", ["longitude", "latitude", "timestamp_utc"])
    )


def speeds_match(a, b):
    """Equal within a relative 1e-9, or both NULL. NaN matches nothing, though
    Spark would take it for equal to itself and above every number."""
    number = ~F.isnan(a) & ~F.isnan(b)
    return (a.isNull() & b.isNull()) | (
        number & (F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b)))
    )


def reconcile_serving_with_summaries(serving: DataFrame, summaries: DataFrame) -> DataFrame:
    """The published speed table beside the summaries in force, per object and day."""
    served = restate_speed_serving(serving).select(
        "object_id", "datestamp", F.col("avg_speed").alias("serving_speed"), F.lit(True).alias("__s")
    )
    summed = current_speed_summaries(summaries).select(
        "object_id", "datestamp", F.col("avg_speed").alias("summary_speed"), F.lit(True).alias("__c")
    )
    both = served.join(summed, on=["object_id", "datestamp"], how="full_outer")
    a, b = F.col("serving_speed"), F.col("summary_speed")
    status = (
        F.when(F.col("__s").isNull(), F.lit("missing_in_serving"))
        .when(F.col("__c").isNull(), F.lit("missing_in_summaries"))
        .when(speeds_match(a, b), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return both.select("object_id", "datestamp", "serving_speed", "summary_speed", status.alias("status"))
