"""Streaming report of unbroken polling stretches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackline.session import use_utc

SESSION = "object_id LONG, start_time TIMESTAMP, end_time TIMESTAMP, fixes LONG"
# A fix written later than this after its time does not count.
MAX_DELAY_SECONDS = 5400


def polling_sessions(log: DataFrame, max_gap_seconds: int = 5400) -> DataFrame:
    """Each stretch in which an object's fixes lie at most ``max_gap_seconds`` apart,
    with its first and last fix time and the number of fixes.

    Copies of a fix count once. A session is final, and emitted, when some object has a
    fix more than the gap and MAX_DELAY_SECONDS after its end: no fix that counts can
    still extend it. Spark keeps only open sessions and recent fixes as state.
    """
    delay = F.unix_seconds("written_at") - F.unix_seconds("timestamp_utc")
    counted = log.where(delay.between(0, MAX_DELAY_SECONDS)).select("object_id", "ingest_seq", "timestamp_utc")
    # Times are whole seconds. The half seconds keep those that lie exactly at a limit
    # on its near side: such fixes are not late, and such gaps end no session.
    counted = counted.withWatermark("timestamp_utc", f"{MAX_DELAY_SECONDS * 1000 + 500} milliseconds")
    fixes = counted.dropDuplicatesWithinWatermark(["object_id", "ingest_seq"])
    session = F.session_window("timestamp_utc", f"{max_gap_seconds * 1000 + 500} milliseconds")
    return fixes.groupBy("object_id", session).agg(
        F.min("timestamp_utc").alias("start_time"), F.max("timestamp_utc").alias("end_time"), F.count("*").alias("fixes")
    ).drop("session_window")


def start_polling_sessions(
    log: DataFrame, output: str, checkpoint: str, max_gap_seconds: int = 5400, available_now: bool = False
) -> StreamingQuery:
    """Append closed sessions to the Parquet folder ``output``. Restarted from its
    checkpoint, the stream goes on where it stopped and repeats none."""
    use_utc(log.sparkSession)
    writer = polling_sessions(log, max_gap_seconds).writeStream.queryName("polling_sessions").format("parquet")
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(output)
