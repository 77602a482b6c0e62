"""The position log: Parquet partitioned by datestamp, one folder per UTC day."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from trackline.functions.keys import key_folder_day, key_minute, key_object_id
from trackline.functions.timeparts import utc_minute
from trackline.schemas import LOG_COLUMNS, POSITION_LOG, POSITION_REPORTS

# More than the minutes from 1970 until 2160.
MINUTES_TO_2160 = 100_000_000
# On local disks Hadoop looks for a checksum beside each file, and fails at names with
# a colon. Other file stores ignore these settings.
PLAIN_LOCAL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def read_payloads(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Landed poll reports (object_id, ingest_seq, received_at, payload), read
    with a fixed schema from JSON lines or Parquet."""
    return spark.read.schema(POSITION_REPORTS).format(fmt).load(path)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The whole position log with its fixed schema."""
    return spark.read.schema(POSITION_LOG).parquet(path)


def read_day(spark: SparkSession, path: str, day: dt.date | str) -> DataFrame:
    """One day of the log. The datestamp filter prunes to that day's folder."""
    return read_log(spark, path).where(F.col("datestamp") == F.to_date(F.lit(str(day))))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """An archive of files with one fix each (longitude, latitude, timestamp_utc), filed
    as ``obj=<object_id>/<day>/fix_<day>_<HH:MM>.gz.parquet``.

    Path and file store give the other columns: ``object_id`` and ``datestamp`` come
    from the folders, ``written_at`` is the write time. ``ingest_seq`` counts its
    seconds, and the fix's minute among files of the same second: it is unique for an
    object and follows the order of writing. Files outside an ``obj=`` folder have no
    ``object_id``.
    """
    fix = "longitude DOUBLE, latitude DOUBLE, timestamp_utc TIMESTAMP"
    reader = spark.read.schema(fix).option("recursiveFileLookup", True).options(**PLAIN_LOCAL_FILES)
    files = reader.parquet(path)
    key = F.url_decode("_metadata.file_path")
    written_at = F.col("_metadata.file_modification_time")
    return files.select(
        key_object_id(key).alias("object_id"),
        (F.unix_seconds(written_at) * MINUTES_TO_2160 + utc_minute(key_minute(key))).alias("ingest_seq"),
        "longitude",
        "latitude",
        "timestamp_utc",
        key_folder_day(key).alias("datestamp"),
        F.array_join(F.slice(F.split(key, "/"), -3, 3), "/").alias("source_key"),
        written_at.alias("written_at"),
    )


def write_positions(fixes: DataFrame, path: str, mode: str = "append") -> None:
    """Append log rows under their day folder.

    The rebalance hint lets adaptive execution size the write tasks, so a
    busy day is spread over several files instead of one task per day.
    """
    (
        fixes.select(*LOG_COLUMNS)
        .hint("rebalance", "datestamp")
        .write.mode(mode)
        .partitionBy("datestamp")
        .parquet(path)
    )


def replace_days(df: DataFrame, path: str, files_per_day: int | None = None) -> None:
    """Overwrite only the day partitions present in ``df``; other days stay.

    With files_per_day=1 each day is written by one task as one file, which
    is what a one-file summary wants; otherwise writes are rebalanced.
    """
    if files_per_day == 1:
        df = df.repartition("datestamp")
    else:
        df = df.hint("rebalance", "datestamp")
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("datestamp")
        .parquet(path)
    )


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet folder, or an empty frame of ``schema`` if it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
