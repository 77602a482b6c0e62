"""Streaming daily summary: close each UTC day at its cut-off and emit it.

Day D closes at 01:30 UTC on D + 1, the time the scheduled job runs. A log row
counts for its day only if it was written at or before that day's cut-off. A day
is emitted once some row written at or after its cut-off has been seen. A counted
row that arrives later still corrects its day.

State kept under ``state``, partitioned by micro-batch so that a replayed batch
rewrites only its own files:

- ``counted``: what the figure needs of the counted rows, by datestamp and batch;
- ``progress``: the latest written_at seen up to each batch.

The output table holds one folder per closed day, written by dynamic
partition overwrite, so a replayed close writes the same rows again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from trackline.functions.timeparts import cutoff_seconds
from trackline.operators.speed import TRACK_COLUMNS, daily_summary
from trackline.schemas import DAILY_SPEED, POSITION_LOG
from trackline.sources.position_log import read_or_empty
from trackline.streaming.common import overwrite_partitions, start

BATCH_ID = StructField("batch_id", LongType(), True)
PROGRESS = StructType([StructField("high_water", TimestampType(), True), BATCH_ID])
COUNTED = StructType([*[f for f in POSITION_LOG.fields if f.name in ("object_id", *TRACK_COLUMNS)], BATCH_ID])


def read_log_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Log rows as a stream with the log's fixed schema."""
    reader = spark.readStream.schema(POSITION_LOG)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def close_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state: str, output: str) -> None:
    """Count one micro-batch's rows, then emit every day whose cut-off is now
    behind the latest write seen, and emit anew those closed before that this
    batch has rows of."""
    this_batch = F.lit(batch_id).cast("long").alias("batch_id")
    in_time = batch.where(F.unix_seconds("written_at") <= cutoff_seconds(F.col("datestamp")))
    overwrite_partitions(
        in_time.select("object_id", *TRACK_COLUMNS, this_batch), f"{state}/counted", "datestamp", "batch_id"
    )

    # Batches follow each other without gaps, so the last one's folder is enough.
    progress = read_or_empty(spark, f"{state}/progress", PROGRESS)
    before = progress.where(F.col("batch_id") == batch_id - 1).agg(F.max("high_water")).first()[0]
    latest = batch.agg(F.max("written_at")).first()[0]
    high = max((t for t in (before, latest) if t is not None), default=None)
    if high is None:
        return
    reached = spark.range(1).select(F.lit(high).cast("timestamp").alias("high_water"), this_batch)
    overwrite_partitions(reached, f"{state}/progress", "batch_id")

    # All three conditions are on the day folders and prune them.
    counted = read_or_empty(spark, f"{state}/counted", COUNTED)
    cutoff = cutoff_seconds(F.col("datestamp"))
    closed = cutoff <= F.unix_seconds(F.lit(high).cast("timestamp"))
    closed_before = F.lit(False) if before is None else cutoff <= F.unix_seconds(F.lit(before).cast("timestamp"))
    touched = counted.where(F.col("batch_id") == batch_id).select("datestamp").distinct()
    rows = counted.where(closed & ~closed_before).unionByName(
        counted.where(closed_before).join(F.broadcast(touched), "datestamp", "left_semi").select(*counted.columns)
    )
    # Days that close together are still summarised one by one.
    summary = daily_summary(rows, days_apart=True).select("object_id", "avg_speed", "datestamp")
    overwrite_partitions(summary.hint("rebalance", "datestamp"), output, "datestamp")


def start_daily_speed(
    log_rows: DataFrame,
    output: str,
    checkpoint: str,
    state: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Emit each object's avg_speed for every day as it closes, or is corrected, into ``output``
    partitioned by datestamp, with the daily job's figure over the rows that
    were written by the day's cut-off."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        close_batch(batch.sparkSession, batch, batch_id, state, output)

    return start(log_rows, handle, checkpoint, "daily_speed", available_now, processing_time)


def read_daily_speed(spark: SparkSession, output: str) -> DataFrame:
    """The emitted summaries: object_id, datestamp, avg_speed."""
    return read_or_empty(spark, output, DAILY_SPEED).select("object_id", "datestamp", "avg_speed")
