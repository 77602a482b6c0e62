"""Landed poll reports: decode, validate and turn into fixes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackline.functions.keys import storage_key
from trackline.functions.payload import ACCEPTED, parse_payload
from trackline.functions.timeparts import utc_date
from trackline.operators.dedupe import distinct_fixes
from trackline.schemas import FIX_COLUMNS, LOG_COLUMNS


def parse_position_reports(reports: DataFrame, keep_payload: str = "all") -> DataFrame:
    """One row per distinct report with its outcome and, when accepted, the
    parsed longitude, latitude and timestamp_utc. Redelivered copies count once.

    Each report is decoded where it is read and only then deduplicated, so the
    shuffle carries the small decoded fields rather than the raw payload
    (error pages can be long); the payload travels only when a caller keeps it.
    With keep_payload="rejected", accepted reports have a NULL payload from then on.
    A redelivered copy is the whole row again, so it decodes the same.
    """
    parsed = parse_payload(reports.select("object_id", "ingest_seq", "received_at", "payload"), into="__p")
    if keep_payload == "rejected":
        parsed = parsed.withColumn("payload", F.when(F.col("__p.outcome") != ACCEPTED, F.col("payload")))
    return distinct_fixes(parsed).select(
        "object_id",
        "ingest_seq",
        "received_at",
        "payload",
        "__p.outcome",
        "__p.longitude",
        "__p.latitude",
        "__p.timestamp_utc",
    )


ON_ERROR = ("drop", "raise")


def parse_positions(payloads: DataFrame, on_error: str = "drop") -> DataFrame:
    """Landed reports as flat fixes (object_id, ingest_seq, longitude,
    latitude, timestamp_utc), without the quarantine.

    on_error="drop" leaves rejected reports out; "raise" fails the job on the
    first rejected report, naming its object, sequence and reason. The check
    is a column expression, so it runs in the tasks and nothing is collected.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")
    parsed = parse_position_reports(payloads)
    if on_error == "raise":
        failure = F.raise_error(
            F.format_string("rejected report object_id=%d ingest_seq=%d: %s", "object_id", "ingest_seq", "outcome")
        )
        parsed = parsed.withColumn(
            "outcome", F.when(F.col("outcome") == ACCEPTED, F.col("outcome")).otherwise(failure.cast("string"))
        )
    return parsed.where(F.col("outcome") == ACCEPTED).select(
        "object_id", "ingest_seq", "longitude", "latitude", "timestamp_utc"
    )


def accepted_fixes(parsed: DataFrame) -> DataFrame:
    """Accepted reports as log rows. The file key comes from the fix time and
    the file is written when the report lands."""
    ok = parsed.where(F.col("outcome") == ACCEPTED)
    return ok.select(
        *[c for c in FIX_COLUMNS if c != "datestamp"],
        utc_date(F.col("timestamp_utc")).alias("datestamp"),
        storage_key(F.col("object_id"), F.col("timestamp_utc")).alias("source_key"),
        F.col("received_at").alias("written_at"),
    ).select(*LOG_COLUMNS)


def rejected_reports(parsed: DataFrame) -> DataFrame:
    """Rejected reports with their outcome, for the quarantine."""
    bad = parsed.where(F.col("outcome") != ACCEPTED)
    return bad.select(
        "object_id", "ingest_seq", "received_at", "payload", "outcome",
        utc_date(F.col("received_at")).alias("received_date"),
    )


def report_reject_counts(parsed: DataFrame) -> DataFrame:
    """Per UTC landing day and outcome, the number of distinct reports."""
    return parsed.groupBy(utc_date(F.col("received_at")).alias("received_date"), "outcome").agg(
        F.count(F.lit(1)).alias("reports")
    )
