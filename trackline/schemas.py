"""Fixed schemas of the tables trackline reads and writes."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


POSITION_REPORTS = _schema(
    ("object_id", LongType()),
    ("ingest_seq", LongType()),
    ("received_at", TimestampType()),
    ("payload", StringType()),
)

POSITION_LOG = _schema(
    ("object_id", LongType()),
    ("ingest_seq", LongType()),
    ("longitude", DoubleType()),
    ("latitude", DoubleType()),
    ("timestamp_utc", TimestampType()),
    ("datestamp", DateType()),
    ("source_key", StringType()),
    ("written_at", TimestampType()),
)

SPEED_SUMMARIES = _schema(
    ("object_id", LongType()),
    ("avg_speed", DoubleType()),
    ("datestamp", DateType()),
    ("run_id", LongType()),
    ("written_at", TimestampType()),
)

SPEED_SERVING = _schema(
    ("object_id", LongType()),
    ("avg_speed", DoubleType()),
    ("datestamp", DateType()),
    ("loaded_at", TimestampType()),
)

LAST_POSITION_SERVING = _schema(
    ("object_id", LongType()),
    ("longitude", DoubleType()),
    ("latitude", DoubleType()),
    ("timestamp_utc", TimestampType()),
    ("datestamp", DateType()),
    ("loaded_at", TimestampType()),
)

QUARANTINE = _schema(
    ("object_id", LongType()),
    ("ingest_seq", LongType()),
    ("received_at", TimestampType()),
    ("payload", StringType()),
    ("outcome", StringType()),
    ("received_date", DateType()),
)

OBJECTS = _schema(("object_id", LongType()), ("object_class", StringType()))

TABLES = {
    "objects": OBJECTS,
    "position_reports": POSITION_REPORTS,
    "position_log": POSITION_LOG,
    "speed_summaries": SPEED_SUMMARIES,
    "speed_serving": SPEED_SERVING,
    "last_position_serving": LAST_POSITION_SERVING,
}

FIX_COLUMNS = ["object_id", "ingest_seq", "longitude", "latitude", "timestamp_utc", "datestamp"]
LOG_COLUMNS = POSITION_LOG.fieldNames()

DAILY_SPEED = _schema(
    ("object_id", LongType()),
    ("avg_speed", DoubleType()),
    ("datestamp", DateType()),
)
