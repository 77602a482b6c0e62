"""Streaming publish: replace a day in both serving tables whenever a summary run lands.

A run's rows may arrive over several micro-batches. Every batch's summary
rows are kept under ``state``/summaries, partitioned by day and batch, and
the days a batch touches are then republished from all rows kept for them:
the day's run in force goes to the speed table, and each object's
last-written fix of that day to the last-position table, both by replacing
the day's folder. Publishing is a function of the rows kept so far, so a
replayed batch publishes the same tables again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from trackline.operators.summaries import current_runs, current_speed_summaries
from trackline.plans.daily import publish_rows, read_published
from trackline.schemas import POSITION_LOG, SPEED_SUMMARIES
from trackline.sources.position_log import read_or_empty
from trackline.sources.serving import ServingTables
from trackline.streaming.common import overwrite_partitions, start

KEPT = StructType([*SPEED_SUMMARIES.fields, StructField("batch_id", LongType(), True)])


def read_summary_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Summary rows as a stream with their fixed schema."""
    reader = spark.readStream.schema(SPEED_SUMMARIES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def publish_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, log_path: str, tables: ServingTables, state: str
) -> None:
    """Keep one micro-batch of summary rows and republish the days it touches."""
    rows = batch.select(*SPEED_SUMMARIES.fieldNames())
    overwrite_partitions(rows.withColumn("batch_id", F.lit(batch_id)), f"{state}/summaries", "datestamp", "batch_id")
    # One value per day: bounded by the calendar. It prunes both the kept
    # summaries and the log to the touched days' folders.
    days = [row[0] for row in rows.select("datestamp").distinct().collect()]
    if not days:
        return
    kept = read_or_empty(spark, f"{state}/summaries", KEPT).where(F.col("datestamp").isin(days)).drop("batch_id")
    current = current_speed_summaries(kept)
    runs = kept.join(F.broadcast(current_runs(kept)), ["datestamp", "run_id"], "left_semi")
    loaded_at = runs.groupBy("datestamp").agg(F.max("written_at").alias("loaded_at"))
    speed_rows = current.join(F.broadcast(loaded_at), "datestamp").select(
        "object_id", "avg_speed", "datestamp", "loaded_at"
    )
    # Read anew in every batch: the day's log files may have landed since the start.
    log = read_or_empty(spark, log_path, POSITION_LOG)
    publish_rows(spark, speed_rows, log.where(F.col("datestamp").isin(days)), tables, "replace")


def start_publish(
    summaries: DataFrame,
    log_path: str,
    tables: ServingTables,
    checkpoint: str,
    state: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep both serving tables equal, day by day, to the runs in force."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch.sparkSession, batch, batch_id, log_path, tables, state)

    return start(summaries, handle, checkpoint, "publish_summaries", available_now, processing_time)


def read_serving(spark: SparkSession, tables: ServingTables) -> DataFrame:
    """Both serving tables in the published layout."""
    return read_published(spark, tables)
