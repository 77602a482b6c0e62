"""What each job must do besides its result, on small hand-worked tables."""

import datetime as dt
import json
import math
import os

import pytest

from pyspark.sql import functions as F
from tests.duck import diff
from trackline.functions.payload import parse_payload
from trackline.operators.ordered import with_previous
from trackline.operators.serving import reconcile_serving_with_summaries
from trackline.plans import daily
from trackline.schemas import POSITION_LOG, POSITION_REPORTS, SPEED_SERVING, SPEED_SUMMARIES
from trackline.sources.position_log import read_or_empty, write_positions
from trackline.sources.tables import read_table
from trackline.streaming import daily_speed

UTC = dt.timezone.utc
D1, D2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)


def at(day, hour, minute=0):
    return dt.datetime(day.year, day.month, day.day, hour, minute, tzinfo=UTC)


def log_row(seq, day, hour, lat, lon=0.0, object_id=1, written=None, minute=0):
    when = at(day, hour, minute)
    return (object_id, seq, lon, lat, when, day, f"k{seq}", written or when)


def payload(when, lat="1.5", lon=2):
    return json.dumps({"timestamp": int(when.timestamp()), "position": {"latitude": lat, "longitude": lon}})


def parquet_files(path):
    return [f for _, _, files in os.walk(path) for f in files if f.endswith(".parquet")]


def test_predecessors_are_right_whatever_columns_are_read(spark, small_dir):
    log = read_table(spark, os.path.join(os.path.dirname(small_dir), "sf0.1"), "position_log").dropDuplicates(["object_id", "ingest_seq"])
    by, order = ["object_id", "datestamp"], ["timestamp_utc", "ingest_seq"]
    plain = log.selectExpr(
        "object_id", "ingest_seq", "lag(latitude) over (partition by object_id, datestamp order by timestamp_utc, ingest_seq) as expected"
    )
    for slices in (None, 40):
        found = with_previous(log, by, order, ["latitude", "longitude"], slices=slices).select("object_id", "ingest_seq", "prev_latitude")
        both = found.join(plain, ["object_id", "ingest_seq"])
        assert both.where(~F.col("prev_latitude").eqNullSafe(F.col("expected"))).count() == 0


@pytest.mark.parametrize(
    ("text", "outcome"),
    [
        (payload(at(D1, 1)), "accepted"),
        (payload(at(D1, 1)) + " \n", "accepted"),
        (payload(at(D1, 1)) + ' {"a":1}', "not_json"),
        (payload(at(D1, 1)) + " junk}", "not_json"),
        (payload(at(D1, 1)) + "] junk", "not_json"),
        (payload(at(D1, 1)) + "}, junk", "not_json"),
        (payload(at(D1, 1)) + ", null", "not_json"),
        (payload(at(D1, 1))[:-1] + ', "message": [{"a": 1}], "message": "b"}', "accepted"),
        (payload(at(D1, 1), lat=".5"), "accepted"),
        (payload(at(D1, 1), lat="."), "bad_number"),
        ("[1]", "not_json"),
        ("", "not_json"),
        (None, "not_json"),
    ],
)
def test_payload_outcomes(spark, text, outcome):
    row = parse_payload(spark.createDataFrame([(text,)], "payload string")).first()
    assert row.decoded.outcome == outcome


def test_ingest_quarantines_and_repeats_nothing(spark, tmp_path):
    log, bad, work = (str(tmp_path / n) for n in ("log", "quarantine", "work"))
    rows = [(1, 1, at(D1, 2), payload(at(D1, 1))), (1, 2, at(D2, 2), "<html>"), (1, 2, at(D2, 2), "<html>"), (1, 3, at(D2, 3), payload(at(D2, 1)))]
    reports = spark.createDataFrame(rows, POSITION_REPORTS)
    assert daily.ingest_reports(spark, reports, log, bad, f"{work}/1").count() == 2
    assert daily.ingest_reports(spark, reports, log, bad, f"{work}/2").count() == 0
    assert read_or_empty(spark, log, POSITION_LOG).count() == 2
    kept = spark.read.parquet(bad).collect()
    assert [(r.ingest_seq, r.payload, r.outcome, r.received_date) for r in kept] == [(2, "<html>", "not_json", D2)]
    assert os.listdir(f"{work}/1") == ["fresh"]


def test_daily_run_needs_its_day_and_leaves_others(spark, tmp_path):
    log, out = str(tmp_path / "log"), str(tmp_path / "summaries")
    write_positions(spark.createDataFrame([log_row(1, D1, 1, 0.0), log_row(2, D1, 2, 1.0), log_row(3, D2, 1, 0.0)], POSITION_LOG), log)
    with pytest.raises(daily.MissingDayError):
        daily.daily_speed_run(spark, log, out, D1)
    assert not os.path.exists(out)
    daily.daily_speed_run(spark, log, out, D2)
    daily.daily_speed_run(spark, log, out, D2 + dt.timedelta(days=1))
    daily.daily_speed_run(spark, log, out, D2 + dt.timedelta(days=1), run_id=7)
    runs = {r.datestamp: (r.run_id, r.avg_speed) for r in spark.read.parquet(out).collect()}
    assert runs[D1][0] == 20260303 and math.isclose(runs[D1][1], math.pi / 180 * 6371) and runs[D2] == (7, None)


def test_compaction_leaves_fewer_files(spark, tmp_path):
    log = str(tmp_path / "log")
    for seq in range(6):
        write_positions(spark.createDataFrame([log_row(seq, D1, seq, 0.0)], POSITION_LOG), log)
    assert len(parquet_files(log)) == 6
    assert daily.compact_position_log(spark, log, str(tmp_path / "work")).count() == 6
    assert len(parquet_files(log)) == 1


def test_rebuilt_log_keeps_the_last_report_of_a_minute(spark, tmp_path):
    log, bad = str(tmp_path / "log"), str(tmp_path / "bad")
    rows = [(1, 1, at(D1, 2), payload(at(D1, 1), "1")), (1, 2, at(D1, 3), payload(at(D1, 1), "2")), (1, 3, at(D1, 3), "é\n\"")]
    landings = spark.createDataFrame(rows, POSITION_REPORTS)
    for _ in range(2):
        assert [(r.ingest_seq, r.latitude) for r in daily.rebuild_log(spark, landings, log, bad).collect()] == [(2, 2.0)]
        assert [r.payload for r in spark.read.parquet(bad).collect()] == ["é\n\""]


def test_nan_speeds_match_nothing(spark):
    nan = float("nan")
    served = [(i, s, D1, at(D2, 3)) for i, s in enumerate([nan, nan, None, 5.0])]
    summed = [(i, s, D1, 1, at(D2, 2)) for i, s in enumerate([5.0, nan, None, 5.0])]
    found = reconcile_serving_with_summaries(spark.createDataFrame(served, SPEED_SERVING), spark.createDataFrame(summed, SPEED_SUMMARIES))
    assert [r.status for r in found.orderBy("object_id").collect()] == ["mismatch", "mismatch", "match", "match"]


def test_late_rows_correct_a_closed_day(spark, tmp_path):
    landing, out, state, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "state", "checkpoint"))
    slices = [
        [log_row(1, D1, 1, 0.0), log_row(2, D1, 3, 1.0)],
        [log_row(3, D2, 5, 0.0)],  # closes the first day
        [log_row(4, D1, 5, 4.0), log_row(5, D1, 6, 9.0, written=at(D2, 4))],  # in time, too late
    ]
    found = []
    for rows in slices:
        spark.createDataFrame(rows, POSITION_LOG).coalesce(1).write.mode("append").parquet(landing)
        stream = daily_speed.read_log_stream(spark, landing)
        daily_speed.start_daily_speed(stream, out, checkpoint, state, available_now=True).awaitTermination()
        rows = daily_speed.read_daily_speed(spark, out).collect()
        found.append([(r.datestamp, round(r.avg_speed / (math.pi / 180 * 6371), 6)) for r in rows])
    assert found == [[], [(D1, 1.0)], [(D1, 2.0)]]


def test_days_closing_together_are_deduplicated_apart(spark, tmp_path):
    # The second day's folder holds a later write of a minute of the first day.
    moved = (1, 9, 0.0, 50.0, at(D1, 2), D2, "k9", at(D2, 1))
    rows = [log_row(1, D1, 1, 0.0), log_row(2, D1, 2, 1.0), moved, log_row(3, D2 + dt.timedelta(days=1), 5, 0.0)]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    spark.createDataFrame(rows, POSITION_LOG).write.parquet(landing)
    stream = daily_speed.read_log_stream(spark, landing)
    daily_speed.start_daily_speed(stream, out, str(tmp_path / "c"), str(tmp_path / "s"), available_now=True).awaitTermination()
    found = {r.datestamp: r.avg_speed for r in daily_speed.read_daily_speed(spark, out).collect()}
    assert math.isclose(found[D1], math.pi / 180 * 6371) and found[D2] is None
