"""Health checks over the position log: coverage, gaps, lateness, filing and ranges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackline.functions.keys import key_folder_day, key_minute, key_object_id, storage_key
from trackline.functions.timeparts import cutoff_seconds, utc_date, utc_hour
from trackline.operators.dedupe import distinct_fixes
from trackline.operators.ordered import with_previous


def coordinate_range_audit(fixes: DataFrame) -> DataFrame:
    """Fixes with unusable coordinates, the ingest never checks them.

    problem is the first that applies: 'null', 'nan', 'latitude_range',
    'longitude_range'. Bounds are inclusive.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    problem = (
        F.when(lat.isNull() | lon.isNull(), F.lit("null"))
        .when(F.isnan(lat) | F.isnan(lon), F.lit("nan"))
        .when(~lat.between(-90.0, 90.0), F.lit("latitude_range"))
        .when(~lon.between(-180.0, 180.0), F.lit("longitude_range"))
    )
    flagged = fixes.select("object_id", "ingest_seq", "datestamp", "longitude", "latitude", problem.alias("problem"))
    return distinct_fixes(flagged.where(F.col("problem").isNotNull()))


def misfiled_fixes(fixes: DataFrame) -> DataFrame:
    """Fixes filed under a day folder other than the UTC date of their fix time."""
    dated = fixes.withColumn("event_date", utc_date(F.col("timestamp_utc")))
    return distinct_fixes(dated.where(F.col("datestamp") != F.col("event_date"))).select(
        "object_id", "ingest_seq", "datestamp", "event_date", "timestamp_utc", "source_key"
    )


def late_fix_report(fixes: DataFrame) -> DataFrame:
    """Per day: fixes, how many were written after the 01:30 UTC cut-off of the
    next day, by how many objects, and the worst lateness in seconds."""
    late_by = F.unix_seconds("written_at") - cutoff_seconds(F.col("datestamp"))
    marked = fixes.select("datestamp", "object_id", late_by.alias("__late_by"))
    late = F.col("__late_by") > 0
    return marked.groupBy("datestamp").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.count_if(late).alias("late_fixes"),
        F.count_distinct(F.when(late, F.col("object_id"))).alias("late_objects"),
        F.max(F.when(late, F.col("__late_by"))).alias("max_late_seconds"),
    )


def poll_coverage(fixes: DataFrame) -> DataFrame:
    """Per object and day: fixes, distinct fixes, UTC hours with a fix and hours without.

    Hours are collected as a 24-bit mask with bit_or, which merges on the map
    side; only ingest_seq needs a distinct count.
    """
    hour_bit = F.call_function("shiftleft", F.lit(1), utc_hour(F.col("timestamp_utc")))
    out = fixes.groupBy("object_id", "datestamp").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.count_distinct("ingest_seq").alias("distinct_fixes"),
        F.bit_count(F.bit_or(hour_bit)).cast("int").alias("hours_covered"),
    )
    return out.withColumn("missing_hours", (F.lit(24) - F.col("hours_covered")).cast("int"))


def poll_gaps(fixes: DataFrame, max_gap_seconds: int = 5400) -> DataFrame:
    """Every stretch longer than max_gap_seconds in which an object sent no fix,
    across day boundaries, over its distinct fix times."""
    times = fixes.select("object_id", F.unix_seconds("timestamp_utc").alias("__t")).distinct()
    paired = with_previous(times, ["object_id"], ["__t"], ["__t"])
    gaps = paired.where(F.col("__t") - F.col("prev___t") > max_gap_seconds)
    return gaps.select(
        "object_id",
        F.timestamp_seconds("prev___t").alias("gap_start"),
        F.timestamp_seconds("__t").alias("gap_end"),
        (F.col("__t") - F.col("prev___t")).alias("gap_seconds"),
    )


def arrival_delay_quantiles(fixes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day: exact count and maximum of the upload delay (written_at minus
    fix time, seconds) and approximate 50th, 95th and 99th percentiles.

    percentile_approx keeps a bounded sketch per day, merged across tasks, so
    its rank error is at most fixes / accuracy.
    """
    delay = F.unix_seconds("written_at") - F.unix_seconds("timestamp_utc")
    rows = distinct_fixes(fixes).select("datestamp", delay.alias("delay"))
    out = rows.groupBy("datestamp").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.max("delay").alias("max_delay"),
        F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy).alias("__q"),
    )
    return out.select(
        "datestamp",
        "fixes",
        "max_delay",
        F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p95"),
        F.col("__q")[2].alias("p99"),
    )


def fix_storage_key(fixes: DataFrame) -> DataFrame:
    """The archive key each fix is filed under, from its object and UTC minute."""
    return distinct_fixes(fixes).select(
        "object_id", "ingest_seq", storage_key(F.col("object_id"), F.col("timestamp_utc")).alias("storage_key")
    )


def archive_listing(fixes: DataFrame) -> DataFrame:
    """The archive as the file store lists it: one row per exact file key."""
    files = fixes.groupBy("source_key").agg(
        F.max("written_at").alias("last_modified"),
        F.count(F.lit(1)).alias("writes"),
        F.max("ingest_seq").alias("last_ingest_seq"),
    )
    key = F.col("source_key")
    return files.select(
        "source_key",
        key_object_id(key).alias("object_id"),
        key_folder_day(key).alias("folder_day"),
        key_minute(key).alias("key_minute"),
        "last_modified",
        "writes",
        "last_ingest_seq",
    )
