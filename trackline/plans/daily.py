"""The scheduled jobs: ingest, summarise, publish, and the whole daily cycle.

Jobs that write take their locations as arguments. Results that a later step
would otherwise recompute from the data it just changed are first written to
a run folder under the shared checkpoint folder, which also cuts the lineage.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackline.operators.days import previous_day
from trackline.operators.dedupe import dedupe_by_minute
from trackline.operators.positions import last_position_by_arrival
from trackline.operators.serving import restate_last_position_serving, restate_speed_serving
from trackline.operators.reports import accepted_fixes, parse_position_reports, rejected_reports
from trackline.operators.speed import daily_summary
from trackline.operators.summaries import current_speed_summaries, stale_object_days
from trackline.schemas import (
    FIX_COLUMNS,
    LAST_POSITION_SERVING,
    LOG_COLUMNS,
    POSITION_LOG,
    QUARANTINE,
    SPEED_SERVING,
)
from trackline.session import new_run_dir, remove_folder, session_setting, use_utc
from trackline.sources.position_log import read_archive, read_day, read_log, read_or_empty, replace_days, write_positions
from trackline.sources.serving import (
    ServingTables,
    create_serving_tables,
    load_avg_speed,
    load_last_position,
    register_loads,
    read_avg_speed,
    read_last_position,
    read_summaries,
    write_daily_summary,
)

UTC = dt.timezone.utc
# The daily job runs at 01:30 UTC on the run date.
RUN_TIME = dt.time(1, 30)

PUBLISHED_COLUMNS = ["target", "object_id", "datestamp", "avg_speed", "longitude", "latitude", "timestamp_utc"]


class MissingDayError(RuntimeError):
    """The day a job was asked to process has no input."""


def as_date(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def scheduled_at(as_of) -> dt.datetime:
    """When the daily job for a run date runs: 01:30 UTC that day."""
    return dt.datetime.combine(as_date(as_of), RUN_TIME, tzinfo=UTC)


def default_run_id(as_of) -> int:
    """A run id that is the same for every run of one run date: yyyymmdd."""
    return int(as_date(as_of).strftime("%Y%m%d"))


def _stage(df: DataFrame, run_dir: str, name: str) -> DataFrame:
    """Write an intermediate result to the run folder and read it back."""
    path = f"{run_dir}/{name}"
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Ingest -------------------------------------------------------------------


def _only_days_of(table: DataFrame, rows: DataFrame, day: str) -> DataFrame:
    """The day folders of ``table`` that ``rows`` have values of. The days are at
    most those of the calendar, and broadcasting them prunes the folders read."""
    return table.join(F.broadcast(rows.select(day).distinct()), day, "left_semi")


def ingest_reports(
    spark: SparkSession, reports: DataFrame, log_path: str, quarantine_path: str, run_dir: str
) -> DataFrame:
    """Validate landed reports, quarantine rejects with their outcome and append
    accepted fixes to the day-partitioned log. Returns the appended fixes.

    Reports already in the log (same object_id, ingest_seq) are skipped, so a
    rerun over the same reports, or a micro-batch replayed after a failure,
    appends nothing. A report's fix always lands under the same day folder,
    so only the log's folders for the days being added are read.
    """
    use_utc(spark)
    # Decoded once and kept: both the accepted fixes and the rejects come from it.
    parsed = _stage(parse_position_reports(reports, keep_payload="rejected"), run_dir, "parsed")
    keys = ["object_id", "ingest_seq", "datestamp"]
    accepted = accepted_fixes(parsed)
    known = _only_days_of(read_or_empty(spark, log_path, POSITION_LOG), accepted, "datestamp").select(*keys)
    fresh = _stage(accepted.join(known, on=keys, how="left_anti"), run_dir, "fresh")

    # A redelivered report is the same row again, with the same landing day.
    rejects = rejected_reports(parsed)
    quarantined = read_or_empty(spark, quarantine_path, QUARANTINE)
    quarantined = _only_days_of(quarantined, rejects, "received_date").select("object_id", "ingest_seq")
    rejects = rejects.join(quarantined, on=["object_id", "ingest_seq"], how="left_anti")
    rejects = _stage(rejects, run_dir, "rejected")

    rejects.hint("rebalance", "received_date").write.mode("append").partitionBy("received_date").parquet(
        quarantine_path
    )
    write_positions(fresh, log_path)
    # The returned fixes are read from their own copy; the other two have served.
    for name in ("parsed", "rejected"):
        remove_folder(spark, f"{run_dir}/{name}")
    return fresh.select(*FIX_COLUMNS)


def rebuild_log(spark: SparkSession, landings: DataFrame, log_path: str, quarantine_path: str) -> DataFrame:
    """Replace the whole log, and the quarantine, by what the raw landings give:
    of an object's accepted reports in one UTC minute, only the last stays. The
    same landings give the same log. Returns the rebuilt log."""
    use_utc(spark)
    # Every payload is decoded before anything is replaced.
    run_dir = new_run_dir(spark, "rebuild_log")
    parsed = _stage(parse_position_reports(landings, keep_payload="rejected"), run_dir, "parsed")
    fixes = _stage(dedupe_by_minute(accepted_fixes(parsed)), run_dir, "fixes")
    rejects = rejected_reports(parsed).hint("rebalance", "received_date")
    rejects.write.mode("overwrite").partitionBy("received_date").parquet(quarantine_path)
    write_positions(fixes, log_path, mode="overwrite")
    remove_folder(spark, run_dir)
    return read_or_empty(spark, log_path, POSITION_LOG)


def import_archive(spark: SparkSession, archive_path: str, log_path: str) -> DataFrame:
    """Turn an archive of one-fix files into a new day-partitioned log at ``log_path``,
    where none may be yet. Returns the log; ``last_of_day`` marks the file written last
    among an object's files of a day, the later minute among those of one second."""
    use_utc(spark)
    # Spark counts a file as 4 MB at least, which makes a task of every few fixes.
    with session_setting(spark, "spark.sql.files.openCostInBytes", "64k"):
        write_positions(read_archive(spark, archive_path), log_path, mode="error")
    day = Window.partitionBy("object_id", "datestamp")
    last = F.col("ingest_seq") == F.max("ingest_seq").over(day)
    return read_log(spark, log_path).withColumn("last_of_day", last)


# Summaries ------------------------------------------------------------------


def _with_run(summary: DataFrame, run_id: int, written_at: dt.datetime) -> DataFrame:
    return summary.select(
        "object_id",
        "avg_speed",
        "datestamp",
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.lit(written_at).cast("timestamp").alias("written_at"),
    )


def daily_speed_run(
    spark: SparkSession,
    log_path: str,
    summary_path: str,
    as_of,
    run_id: int | None = None,
    written_at: dt.datetime | None = None,
) -> DataFrame:
    """Summarise the day before as_of and replace that day's summary partition
    with one file. Only that day's log partition is read, however late its
    files were written. Fails, writing nothing, if the day has no fixes.
    Returns the day's summary rows as written."""
    use_utc(spark)
    day = as_date(as_of) - dt.timedelta(days=1)
    fixes = read_day(spark, log_path, day)
    if fixes.isEmpty():
        raise MissingDayError(f"no fixes for {day} in {log_path}")
    run_id = default_run_id(as_of) if run_id is None else run_id
    summary = _with_run(daily_summary(fixes), run_id, written_at or scheduled_at(as_of))
    write_daily_summary(summary, summary_path)
    written = read_summaries(spark, summary_path)
    return written.where((F.col("datestamp") == F.lit(day)) & (F.col("run_id") == run_id))


def backfill_daily_speed(
    spark: SparkSession,
    log_path: str,
    summary_path: str,
    run_id: int,
    written_at: dt.datetime,
) -> DataFrame:
    """Recompute the summary of every day in the log at once and replace each
    of those day partitions; days not in the log keep their summaries."""
    use_utc(spark)
    fixes = read_or_empty(spark, log_path, POSITION_LOG)
    summary = _with_run(daily_summary(fixes), run_id, written_at)
    replace_days(summary, summary_path)
    return read_summaries(spark, summary_path).where(F.col("run_id") == run_id)


# Publish ----------------------------------------------------------------------


def _published(speed: DataFrame, last: DataFrame) -> DataFrame:
    s = speed.select(
        F.lit("avg_speed").alias("target"),
        "object_id",
        "datestamp",
        "avg_speed",
        F.lit(None).cast("double").alias("longitude"),
        F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("timestamp").alias("timestamp_utc"),
    )
    p = last.select(
        F.lit("last_position").alias("target"),
        "object_id",
        "datestamp",
        F.lit(None).cast("double").alias("avg_speed"),
        "longitude",
        "latitude",
        "timestamp_utc",
    )
    return s.unionByName(p)


def publish_rows(
    spark: SparkSession,
    speed_rows: DataFrame,
    fixes: DataFrame,
    tables: ServingTables,
    mode: str = "replace",
    database: str | None = None,
) -> DataFrame:
    """Load speed rows (object_id, datestamp, avg_speed, loaded_at) and, for
    the same days, each object's last-written fix into the serving tables.

    The last-position rows of a day take that day's loaded_at. In 'replace'
    mode the loaded days are swapped whole; 'append' adds to them.
    """
    create_serving_tables(spark, tables, database)
    days = speed_rows.groupBy("datestamp").agg(F.max("loaded_at").alias("loaded_at"))
    # One row per loaded day: small by construction, so it is broadcast.
    last = last_position_by_arrival(fixes.join(F.broadcast(days.select("datestamp")), "datestamp", "left_semi"))
    last = last.join(F.broadcast(days), "datestamp")
    load_avg_speed(speed_rows, tables, mode)
    load_last_position(last, tables, mode)
    register_loads(spark, database)
    return days


def read_published(spark: SparkSession, tables: ServingTables, loads: DataFrame | None = None) -> DataFrame:
    """Serving rows in the published layout, optionally only those of some loads
    (datestamp, loaded_at)."""
    speed, last = read_avg_speed(spark, tables), read_last_position(spark, tables)
    if loads is not None:
        speed = speed.join(F.broadcast(loads), ["datestamp", "loaded_at"], "left_semi")
        last = last.join(F.broadcast(loads), ["datestamp", "loaded_at"], "left_semi")
    return _published(speed, last).select(*PUBLISHED_COLUMNS)


def publish_day(
    spark: SparkSession,
    summaries: DataFrame,
    fixes: DataFrame,
    tables: ServingTables,
    as_of,
    mode: str = "replace",
    database: str | None = None,
    run_dir: str | None = None,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Publish the day before as_of: its current summaries into the speed table
    and each object's last-written fix into the last-position table.

    Fails, loading nothing, when the day has no fixes or no summary. Rows carry
    ``loaded_at``, the time of this load. When replacing, it may be left out: the
    current run's write time then stands in, so publishing the same run twice
    gives the same tables. Appended loads are told apart by it and need it.
    """
    if mode == "append" and loaded_at is None:
        raise ValueError("an appended load needs its own loaded_at")
    use_utc(spark)
    day = F.lit(as_date(as_of) - dt.timedelta(days=1))
    label = as_date(as_of) - dt.timedelta(days=1)
    day_summaries = summaries.where(F.col("datestamp") == day)
    day_fixes = fixes.where(F.col("datestamp") == day)
    if day_fixes.isEmpty():
        raise MissingDayError(f"no fixes for {label}")
    current = current_speed_summaries(day_summaries)
    if current.isEmpty():
        raise MissingDayError(f"no summary for {label}")
    written = day_summaries.join(current.select("datestamp", "run_id").distinct(), ["datestamp", "run_id"])
    load_time = F.max("written_at") if loaded_at is None else F.lit(loaded_at).cast("timestamp")
    times = written.groupBy("datestamp").agg(load_time.alias("loaded_at"))
    speed_rows = current.join(times, "datestamp").select("object_id", "avg_speed", "datestamp", "loaded_at")
    loads = publish_rows(spark, speed_rows, day_fixes, tables, mode, database)
    loads = _stage(loads, run_dir, "loads") if run_dir else loads
    return read_published(spark, tables, loads)


def republish_all_days(
    spark: SparkSession,
    summaries: DataFrame,
    fixes: DataFrame,
    tables: ServingTables,
    database: str | None = None,
) -> DataFrame:
    """Rebuild both serving tables for every summarised day from the summaries
    in force and the log, replacing their whole contents."""
    use_utc(spark)
    current = current_speed_summaries(summaries)
    runs = summaries.join(current.select("datestamp", "run_id").distinct(), ["datestamp", "run_id"])
    loaded_at = runs.groupBy("datestamp").agg(F.max("written_at").alias("loaded_at"))
    speed_rows = current.join(F.broadcast(loaded_at), "datestamp").select(
        "object_id", "avg_speed", "datestamp", "loaded_at"
    )
    create_serving_tables(spark, tables, database)
    last = last_position_by_arrival(fixes.join(F.broadcast(loaded_at.select("datestamp")), "datestamp", "left_semi"))
    last = last.join(F.broadcast(loaded_at), "datestamp")
    last = last.select(*LAST_POSITION_SERVING.fieldNames())
    for rows, path in ((speed_rows, tables.avg_speed), (last, tables.last_position)):
        rows.hint("rebalance", "datestamp").write.mode("overwrite").partitionBy("datestamp").parquet(path)
    register_loads(spark, database)
    return read_published(spark, tables)


def daily_cycle(
    spark: SparkSession,
    reports: DataFrame,
    log_path: str,
    quarantine_path: str,
    summary_path: str,
    tables: ServingTables,
    as_of,
    run_dir: str,
    database: str | None = None,
) -> DataFrame:
    """One run date end to end: ingest landed reports into the log, summarise
    the previous day into the summary store, then publish that summary and the
    day's last-written fixes in replace mode. Rerunning with the same inputs
    leaves every table as it was."""
    use_utc(spark)
    ingest_reports(spark, reports, log_path, quarantine_path, f"{run_dir}/ingest")
    run_id = default_run_id(as_of)
    summary = daily_speed_run(spark, log_path, summary_path, as_of, run_id=run_id)
    speed_rows = summary.select("object_id", "avg_speed", "datestamp", F.col("written_at").alias("loaded_at"))
    fixes = previous_day(read_or_empty(spark, log_path, POSITION_LOG), as_of)
    loads = _stage(publish_rows(spark, speed_rows, fixes, tables, "replace", database), run_dir, "loads")
    return read_published(spark, tables, loads)


def apply_late_fixes(
    spark: SparkSession,
    log_path: str,
    summary_path: str,
    tables: ServingTables,
    run_dir: str,
    run_id: int,
    written_at: dt.datetime,
    database: str | None = None,
) -> DataFrame:
    """Recompute the summary of every object-day that has files newer than it, or none,
    and publish those days again. Returns the object-days with both figures.

    A mended day gets a new run, ``run_id`` written at ``written_at``, which takes over
    the day's other summaries as they are. All other days stay untouched. Give the time
    of this run: files written later are left for the next one, and a second run over
    the same log finds nothing to do. Summaries are replaced last, so that a run that
    failed before can be repeated whole.
    """
    use_utc(spark)
    keys = ["object_id", "datestamp"]
    log, summaries = read_or_empty(spark, log_path, POSITION_LOG), read_summaries(spark, summary_path)
    stale = _stage(stale_object_days(log, summaries), run_dir, "stale")
    log = _only_days_of(log, stale, "datestamp")
    speeds = daily_summary(log.join(stale.select(*keys), keys, "left_semi"), days_apart=True)
    mended = _stage(stale.join(speeds, keys), run_dir, "mended")

    others = current_speed_summaries(_only_days_of(summaries, stale, "datestamp")).join(stale.select(*keys), keys, "left_anti")
    columns = [*keys, "avg_speed"]
    summary = _with_run(others.select(*columns).unionByName(mended.select(*columns)), run_id, written_at)
    summary = _stage(summary, run_dir, "summary")
    publish_rows(spark, summary.withColumnRenamed("written_at", "loaded_at"), log, tables, "replace", database)
    write_daily_summary(summary, summary_path)
    return mended.select(*keys, "previous_speed", "avg_speed", "late_fixes")


# Maintenance ----------------------------------------------------------------------


def compact_position_log(spark: SparkSession, log_path: str, run_dir: str) -> DataFrame:
    """Rewrite every day partition of the log into fewer, larger files.

    The rows are copied to the run folder first and the log's days are then
    overwritten from that copy, so no task reads a file that is being
    replaced. Adaptive execution sizes the write tasks from the rebalance
    hint: small days become one file, a very large day several.
    """
    log = read_or_empty(spark, log_path, POSITION_LOG)
    copy = _stage(log, run_dir, "log_copy")
    replace_days(copy.select(*LOG_COLUMNS), log_path)
    return read_or_empty(spark, log_path, POSITION_LOG)


def rewrite_table(spark: SparkSession, path: str, rows: DataFrame, run_dir: str, partition: str = "datestamp"):
    """Replace a day-partitioned table's whole contents with ``rows``."""
    staged = _stage(rows, run_dir, "rewrite")
    staged.hint("rebalance", partition).write.mode("overwrite").partitionBy(partition).parquet(path)
    return spark.read.schema(staged.schema).parquet(path)


def restate_speed_serving_table(spark: SparkSession, path: str, run_dir: str) -> DataFrame:
    """Rewrite the speed serving table with one row per object and day, the latest load."""
    table = read_or_empty(spark, path, SPEED_SERVING)
    rows = restate_speed_serving(table).select(*SPEED_SERVING.fieldNames())
    return rewrite_table(spark, path, rows, run_dir).select(*SPEED_SERVING.fieldNames())


def restate_last_position_serving_table(spark: SparkSession, path: str, run_dir: str) -> DataFrame:
    """Rewrite the last-position serving table with one row per object and day, the latest load."""
    table = read_or_empty(spark, path, LAST_POSITION_SERVING)
    rows = restate_last_position_serving(table).select(*LAST_POSITION_SERVING.fieldNames())
    return rewrite_table(spark, path, rows, run_dir).select(*LAST_POSITION_SERVING.fieldNames())
