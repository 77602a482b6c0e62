"""Daily speed figures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackline.operators.dedupe import dedupe_by_minute
from trackline.operators.segments import COORDINATE_ORDER, TIME_ORDER, previous_fix, segments, with_distance


TRACK_COLUMNS = ["datestamp", "ingest_seq", "longitude", "latitude", "timestamp_utc"]


def _deduped(fixes: DataFrame, keys: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """The track without superseded same-minute writes; only its own columns are
    read and shuffled, not the long file keys."""
    return dedupe_by_minute(fixes.select(*keys, *TRACK_COLUMNS), [*keys, *within])


def mean_segment_distance(segs: DataFrame, by: Sequence[str]) -> DataFrame:
    """avg_speed: mean of the non-NULL segment distances per group, NULL if none.

    It is kilometres per segment; nothing is divided by time. A group of n
    fixes contributes n - 1 terms, and a lone fix gives NULL.
    """
    return segs.groupBy(*by).agg(F.avg("distance_km").alias("avg_speed"))


def daily_avg_speed(fixes: DataFrame, keys: Sequence[str] = ("object_id",)) -> DataFrame:
    """The daily figure of the original job: fixes paired in coordinate order."""
    by = [*keys, "datestamp"]
    return mean_segment_distance(segments(fixes, COORDINATE_ORDER, keys), by).select(
        *by, "avg_speed"
    )


def daily_avg_speed_and_fixes(fixes: DataFrame, keys: Sequence[str] = ("object_id",)) -> DataFrame:
    """daily_avg_speed with the number of fixes, counted in the same pass."""
    by = [*keys, "datestamp"]
    return segments(fixes, COORDINATE_ORDER, keys).groupBy(*by).agg(
        F.avg("distance_km").alias("avg_speed"), F.count("*").alias("fixes")
    )


def daily_avg_speed_by_time(fixes: DataFrame, keys: Sequence[str] = ("object_id",)) -> DataFrame:
    """The same mean with fixes paired in time order, along the path travelled."""
    by = [*keys, "datestamp"]
    return mean_segment_distance(segments(fixes, TIME_ORDER, keys), by).select(*by, "avg_speed")


def daily_avg_speed_by_time_deduped(fixes: DataFrame, keys: Sequence[str] = ("object_id",)) -> DataFrame:
    """The recommended figure: superseded same-minute writes dropped, time order."""
    return daily_avg_speed_by_time(_deduped(fixes, keys), keys)


def daily_summary(
    fixes: DataFrame, keys: Sequence[str] = ("object_id",), days_apart: bool = False
) -> DataFrame:
    """What the scheduled daily job writes: same-minute rewrites dropped, then
    the coordinate-order mean per object and day.

    With ``days_apart``, a fix only replaces one filed under the same day, as if
    each day were summarised by a run of its own."""
    return daily_avg_speed(_deduped(fixes, keys, ["datestamp"] if days_apart else []), keys)


def daily_speed_kmh(fixes: DataFrame, keys: Sequence[str] = ("object_id",)) -> DataFrame:
    """Distance along the time-ordered track, the hours it spans and true km/h.

    Segments whose distance is NULL are left out of every sum; NaN is kept
    and propagates. speed_kmh is NULL when no hours are covered.
    """
    by = [*keys, "datestamp"]
    deduped = _deduped(fixes, keys).withColumn("__t", F.unix_seconds("timestamp_utc"))
    paired = with_distance(previous_fix(deduped, TIME_ORDER, keys, extra=["__t"]))
    measured = paired.withColumn(
        "__hours", F.when(F.col("distance_km").isNotNull(), (F.col("__t") - F.col("prev___t")) / 3600.0)
    )
    out = measured.groupBy(*by).agg(
        F.count("distance_km").alias("segments"),
        F.sum("distance_km").alias("distance_km"),
        F.sum("__hours").alias("hours"),
    )
    return out.select(
        *by,
        "segments",
        "distance_km",
        "hours",
        F.when(F.col("hours") != 0, F.col("distance_km") / F.col("hours")).alias("speed_kmh"),
    )
