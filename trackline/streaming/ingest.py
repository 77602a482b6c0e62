"""Streaming ingest of landed poll reports into the position log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trackline.plans.daily import ingest_reports
from trackline.schemas import POSITION_REPORTS
from trackline.streaming.common import attempt_dir, start


def read_report_stream(spark: SparkSession, landing: str, fmt: str = "parquet", files_per_batch: int | None = None):
    """Landed reports as a stream with their fixed schema."""
    reader = spark.readStream.schema(POSITION_REPORTS).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(landing)


def start_ingest(
    reports: DataFrame,
    log_path: str,
    quarantine_path: str,
    checkpoint: str,
    state: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Validate each micro-batch of reports, quarantine rejects and append
    accepted fixes to the day-partitioned log.

    A redelivered report that lands in a later micro-batch than its original
    finds the original in the log and is skipped; a replayed micro-batch is
    skipped the same way, so the log holds each accepted report once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_reports(batch.sparkSession, batch, log_path, quarantine_path, attempt_dir(state, batch_id))

    return start(reports, handle, checkpoint, "ingest_position_reports", available_now, processing_time)
