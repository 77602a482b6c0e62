"""Taking over an archive of one-fix files, and the stream of polling sessions."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from trackline.plans import daily
from trackline.plans.daily import import_archive
from trackline.schemas import POSITION_LOG
from trackline.session import session_setting
from trackline.streaming import sessions
from trackline.streaming.daily_speed import read_log_stream

UTC = dt.timezone.utc
NOON = dt.datetime(2026, 3, 2, 12, tzinfo=UTC)


def _write_fix(root, object_id, at, written, latitude=1.0):
    name = f"obj={object_id}/{at:%Y-%m-%d}/fix_{at:%Y-%m-%d}_{at:%H:%M}.gz.parquet"
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    columns = {"longitude": [2.0], "latitude": pa.array([latitude], pa.float64()), "timestamp_utc": pa.array([at], pa.timestamp("us", "UTC"))}
    pq.write_table(pa.table(columns), path, compression="gzip")
    os.utime(path, (written.timestamp(), written.timestamp()))


def test_import_takes_object_day_and_order_from_the_files(spark, tmp_path):
    minutes, late = lambda n: NOON + dt.timedelta(minutes=n), NOON + dt.timedelta(days=2)
    archive, log = str(tmp_path / "archive"), str(tmp_path / "log")
    _write_fix(archive, 1, minutes(0), late)  # uploaded late, in the same second as the next
    _write_fix(archive, 1, minutes(5), late, latitude=None)
    _write_fix(archive, 1, minutes(9), minutes(10), latitude=float("nan"))
    _write_fix(archive, 1, minutes(900), minutes(901))  # the next day
    _write_fix(archive, 2, minutes(0), minutes(1))
    found = import_archive(spark, archive, log).orderBy("object_id", "timestamp_utc").collect()
    assert [(r.object_id, r.datestamp.day, r.last_of_day) for r in found] == [
        (1, 2, False), (1, 2, True), (1, 2, False), (1, 3, True), (2, 2, True)
    ]
    assert found[1].latitude is None and found[2].latitude != found[2].latitude
    assert found[0].written_at.astimezone(UTC) == late and found[0].source_key.startswith("obj=1/2026-03-02/fix_")
    assert sorted(name for name in os.listdir(log) if "=" in name) == ["datestamp=2026-03-02", "datestamp=2026-03-03"]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        import_archive(spark, archive, log)


def test_import_reads_many_files_in_a_task(spark, tmp_path, monkeypatch):
    for n in range(100):
        _write_fix(str(tmp_path / "archive"), 1, NOON + dt.timedelta(minutes=n), NOON + dt.timedelta(hours=2))
    tasks, write, cost = [], daily.write_positions, spark.conf.get("spark.sql.files.openCostInBytes")

    def write_and_count(fixes, *args, **options):
        tasks.append(fixes.rdd.getNumPartitions())
        write(fixes, *args, **options)

    monkeypatch.setattr(daily, "write_positions", write_and_count)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "8m"):
        assert daily.import_archive(spark, str(tmp_path / "archive"), str(tmp_path / "log")).count() == 100
    assert tasks[0] <= 2 * spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.files.openCostInBytes") == cost


def test_sessions_close_once_and_only_after_silence(spark, tmp_path):
    landing, output, checkpoint = (str(tmp_path / name) for name in ("landing", "sessions", "checkpoint"))
    at = lambda seconds: NOON + dt.timedelta(seconds=seconds)

    def land(*fixes):
        """Fixes as (object, sequence, seconds, delay); returns all sessions so far."""
        rows = [(o, n, None, None, at(s), NOON.date(), "k", at(s + delay)) for o, n, s, delay in fixes]
        spark.createDataFrame(rows, POSITION_LOG).write.mode("append").parquet(landing)
        sessions.start_polling_sessions(read_log_stream(spark, landing), output, checkpoint, available_now=True).awaitTermination()
        found = spark.read.schema(sessions.SESSION).parquet(output).collect()
        seconds = lambda t: int((t.astimezone(UTC) - NOON).total_seconds())
        return sorted((r.object_id, seconds(r.start_time), seconds(r.end_time), r.fixes) for r in found)

    # A gap of 5400 seconds goes on; a fix given again counts once; one that is too late never.
    assert land((1, 1, 0, 0), (1, 2, 5400, 5), (1, 2, 5400, 5), (1, 3, 5460, 5401), (2, 1, 100, 0)) == []
    assert land((1, 2, 5400, 5), (2, 2, 10_900, 0)) == []  # 10,800 after object 2's first session
    assert land((2, 3, 10_901, 0)) == [(2, 100, 100, 1)]
    assert land((3, 1, 10_900 + 5300, 0), (1, 4, 10_800, 5400)) == [(2, 100, 100, 1)]
    assert land((3, 2, 21_601, 0)) == [(1, 0, 10_800, 3), (2, 100, 100, 1)]
    assert land((3, 3, 21_702, 0)) == [(1, 0, 10_800, 3), (2, 100, 100, 1), (2, 10_900, 10_901, 2)]
