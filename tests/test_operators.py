"""Operators on small rows built here, checked against brute-force Python.

The rows include the awkward cases the log can hold: NULL and NaN
coordinates, repeated rows, ties in the sort order, lone fixes and one
object that holds a large share of all rows.
"""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from trackline.functions.geo import EARTH_RADIUS_KM, haversine_km
from trackline.functions.payload import ACCEPTED, BAD_EPOCH, BAD_NUMBER, MISSING_FIELD, NOT_JSON, parse_payload
from trackline.operators.days import previous_day, with_datestamp
from trackline.operators.dedupe import dedupe_by_minute
from trackline.operators.extent import antimeridian_crossings, coverage_map, daily_track_extent
from trackline.operators.ordered import with_previous
from trackline.operators.reports import parse_positions
from trackline.operators.speed import daily_avg_speed, daily_avg_speed_by_time, daily_summary
from trackline.schemas import POSITION_LOG, POSITION_REPORTS
from trackline.sources.tables import read_table

UTC = dt.timezone.utc
DAY = dt.date(2026, 3, 1)


def brute_haversine(lat1, lon1, lat2, lon2):
    if None in (lat1, lon1, lat2, lon2):
        return None
    if any(math.isnan(v) for v in (lat1, lon1, lat2, lon2)):
        return float("nan")
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2) - math.radians(lon1)
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(h, 1.0)))


def same(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def log_row(obj, seq, lat, lon, minute, day=DAY, written_delay=60):
    ts = dt.datetime(day.year, day.month, day.day, tzinfo=UTC) + dt.timedelta(minutes=minute)
    key = f"{obj}/{ts:%Y-%m-%d}/{ts:%H%M}.json"
    return (obj, seq, lon, lat, ts, ts.date(), key, ts + dt.timedelta(seconds=written_delay))


def test_haversine_matches_formula(spark):
    points = [
        (0.0, 0.0, 0.0, 1.0),
        (51.5, -0.12, 40.7, -74.0),
        (90.0, 0.0, -90.0, 0.0),
        (0.0, 0.0, 0.0, 180.0),
        (10.0, 20.0, 10.0, 20.0),
        (None, 1.0, 2.0, 3.0),
        (float("nan"), 1.0, 2.0, 3.0),
        (-33.9, 151.2, 33.9, -28.8),
    ]
    df = spark.createDataFrame(points, "a double, b double, c double, d double")
    got = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("km")).collect()
    for p, row in zip(points, got):
        assert same(row.km, brute_haversine(*p)), p


def test_with_previous_spreads_a_hot_group_and_matches_lag(spark):
    rng = random.Random(7)
    rows = []
    # Object 1 holds about a third of all rows; ties on the order key are
    # made interchangeable by carrying the key in the value.
    for i in range(600):
        rows.append((1, rng.randint(0, 400), i))
    for obj in range(2, 40):
        for i in range(rng.randint(1, 30)):
            rows.append((obj, rng.randint(0, 50), 1000 * obj + i))
    rows.append((99, None, 5))
    rows.append((99, 3, 6))
    df = spark.createDataFrame(rows, "g long, k long, v long").withColumn("datestamp", F.lit(DAY))
    got = with_previous(df, ["g", "datestamp"], ["k", "v"], ["v"], slices=16).collect()

    expected = {}
    by_group = {}
    for g, k, v in rows:
        by_group.setdefault(g, []).append((k, v))
    for g, items in by_group.items():
        items.sort(key=lambda kv: (kv[0] is not None, kv[0] if kv[0] is not None else 0, kv[1]))
        prev = None
        for k, v in items:
            expected[(g, v)] = prev
            prev = v
    assert len(got) == len(rows)
    for r in got:
        assert r.prev_v == expected[(r.g, r.v)], (r.g, r.k, r.v)


def test_with_previous_never_crosses_a_day(spark):
    rows = [(1, 1, dt.date(2026, 3, 1)), (1, 2, dt.date(2026, 3, 1)), (1, 3, dt.date(2026, 3, 2))]
    df = spark.createDataFrame(rows, "g long, k long, datestamp date")
    got = {r.k: r.prev_k for r in with_previous(df, ["g", "datestamp"], ["k"], ["k"], slices=3).collect()}
    assert got == {1: None, 2: 1, 3: None}


def test_dedupe_by_minute_keeps_the_last_write(spark):
    rows = [
        log_row(1, 10, 1.0, 1.0, 0),
        log_row(1, 11, float("nan"), 2.0, 0),  # a later write with NaN still wins its minute
        log_row(1, 12, 3.0, 3.0, 1),
        log_row(1, 12, 3.0, 3.0, 1),  # a repeated copy of the same row
        log_row(2, 5, None, None, 0),
        log_row(2, 4, 4.0, 4.0, 0),
    ]
    df = spark.createDataFrame(rows, POSITION_LOG)
    got = sorted((r.object_id, r.ingest_seq) for r in dedupe_by_minute(df).collect())
    assert got == [(1, 11), (1, 12), (2, 5)]


def test_daily_speed_orders_and_lone_fixes(spark):
    rows = [
        log_row(1, 1, 0.0, 0.0, 0),
        log_row(1, 2, 0.0, 2.0, 60),
        log_row(1, 3, 0.0, 1.0, 120),
        log_row(2, 1, 5.0, 5.0, 0),  # a lone fix has no segment
        log_row(3, 1, None, 1.0, 0),
        log_row(3, 2, 1.0, 1.0, 60),
    ]
    df = spark.createDataFrame(rows, POSITION_LOG)
    by_coord = {r.object_id: r.avg_speed for r in daily_avg_speed(df).collect()}
    by_time = {r.object_id: r.avg_speed for r in daily_avg_speed_by_time(df).collect()}
    one_degree = brute_haversine(0.0, 0.0, 0.0, 1.0)
    # Coordinate order visits lon 0, 1, 2; time order goes 0, 2, 1.
    assert same(by_coord[1], one_degree)
    assert same(by_time[1], (2 * one_degree + one_degree) / 2, 1e-6)
    assert by_coord[2] is None and by_time[2] is None
    assert by_coord[3] is None and by_time[3] is None


# Poll responses made up for the test, good and malformed.
PAYLOADS = [
    ('{"timestamp": 1772323200, "position": {"latitude": "12.5", "longitude": "-3.25"}}', ACCEPTED),
    ('{"timestamp": "1772323200", "position": {"latitude": 12.5, "longitude": -3.25}}', ACCEPTED),
    ('{"timestamp": 1772323200.9, "position": {"latitude": 1e1, "longitude": 0}}', ACCEPTED),
    ("not json at all", NOT_JSON),
    ("[1, 2, 3]", NOT_JSON),
    (None, NOT_JSON),
    ('{"timestamp": 1772323200}', MISSING_FIELD),
    ('{"timestamp": 1772323200, "position": {"latitude": null, "longitude": 1}}', MISSING_FIELD),
    ('{"timestamp": 1772323200, "position": {"latitude": "north", "longitude": 1}}', BAD_NUMBER),
    ('{"timestamp": "soon", "position": {"latitude": 1, "longitude": 1}}', BAD_EPOCH),
    ('{"timestamp": 99999999999999, "position": {"latitude": 1, "longitude": 1}}', BAD_EPOCH),
]


@pytest.mark.parametrize("payload,outcome", PAYLOADS)
def test_parse_payload_outcomes(spark, payload, outcome):
    df = spark.createDataFrame([(payload,)], "payload string")
    row = parse_payload(df, into="p").first().p
    assert row.outcome == outcome
    if outcome == ACCEPTED:
        assert row.timestamp_utc == dt.datetime(2026, 3, 1, tzinfo=UTC).astimezone().replace(tzinfo=None) or (
            row.timestamp_utc.replace(tzinfo=None) == dt.datetime(2026, 3, 1)
        )
        assert row.latitude is not None and row.longitude is not None
    else:
        assert row.latitude is None and row.timestamp_utc is None


def _report_rows():
    # Poll responses made up for the test: one good, one truncated, one repeated.
    good = '{"timestamp": 1772323200, "position": {"latitude": "1.5", "longitude": "2.5"}}'
    return [
        (1, 1, dt.datetime(2026, 3, 1, 0, 0, 5), good),
        (1, 2, dt.datetime(2026, 3, 1, 1, 0, 5), '{"timestamp": 17723'),
        (1, 1, dt.datetime(2026, 3, 1, 0, 0, 5), good),
    ]


def test_parse_positions_drop_keeps_only_good_reports(spark):
    reports = spark.createDataFrame(_report_rows(), POSITION_REPORTS)
    rows = parse_positions(reports).collect()
    assert [(r.object_id, r.ingest_seq, r.latitude, r.longitude) for r in rows] == [(1, 1, 1.5, 2.5)]


def test_parse_positions_raise_fails_on_a_bad_report(spark):
    reports = spark.createDataFrame(_report_rows(), POSITION_REPORTS)
    with pytest.raises(Exception, match="ingest_seq=2: not_json"):
        parse_positions(reports, on_error="raise").collect()
    with pytest.raises(ValueError):
        parse_positions(reports, on_error="ignore")


def test_previous_day_and_with_datestamp(spark):
    rows = [log_row(1, i, 0.0, 0.0, 0) for i in range(2)]
    df = spark.createDataFrame(rows, POSITION_LOG)
    assert previous_day(df, DAY + dt.timedelta(days=1)).count() == 2
    assert previous_day(df, DAY).count() == 0
    labelled = with_datestamp(df.drop("datestamp"))
    assert {r.datestamp for r in labelled.collect()} == {DAY}
    fixed = with_datestamp(df, "2026-01-01")
    assert {r.datestamp for r in fixed.collect()} == {dt.date(2026, 1, 1)}


def brute_extent(lons):
    """Smallest covering arc by trying every fix as the western edge."""
    best = None
    for west in sorted(set(lons)):
        span = max((lon - west) % 360.0 for lon in lons)
        if best is None or span < best[0] - 1e-12:
            best = (span, west)
    span, west = best
    return west, (west + span + 180.0) % 360.0 - 180.0 if west + span > 180.0 else west + span, span


def test_daily_track_extent_matches_brute_force(spark):
    groups = {
        1: [170.0, -175.0, 178.5, -179.0],  # crosses the antimeridian
        2: [-10.0, 5.0, 20.0],  # no crossing
        3: [42.0],  # one position
        4: [-90.0, 90.0],  # two equal gaps: the arc that starts furthest west
        5: [0.0, 120.0, -120.0],  # three equal gaps
    }
    rows = []
    for obj, lons in groups.items():
        for i, lon in enumerate(lons):
            rows.append(log_row(obj, i, float(i), lon, i))
    rows.append(log_row(1, 0, 0.0, 170.0, 0))  # a repeated row
    rows.append(log_row(2, 10, None, 50.0, 10))  # unusable coordinates are left out
    rows.append(log_row(2, 11, float("nan"), 50.0, 11))
    rows.append(log_row(2, 12, 95.0, 50.0, 12))
    rows.append(log_row(2, 13, 1.0, 200.0, 13))
    got = {r.object_id: r for r in daily_track_extent(spark.createDataFrame(rows, POSITION_LOG)).collect()}
    assert set(got) == set(groups)
    for obj, lons in groups.items():
        r = got[obj]
        west, east, span = brute_extent(lons)
        assert r.fixes == len(lons)
        assert (r.min_latitude, r.max_latitude) == (0.0, float(len(lons) - 1))
        assert same(r.longitude_span, span, 1e-9), (obj, r, span)
        assert same(r.west_longitude, west) and same(r.east_longitude, east), (obj, r, west, east)


def test_antimeridian_crossings_counts_each_way(spark):
    # Longitudes in time order: east over 180, back west, then a long step
    # that does not cross; a NULL fix in between is skipped, not a break.
    track = [170.0, -170.0, None, 175.0, 10.0, -100.0]
    rows = [log_row(1, i, 0.0, lon, i) for i, lon in enumerate(track)]
    rows.append(log_row(2, 0, 0.0, 179.0, 0))  # a lone fix
    rows.append(log_row(3, 0, 0.0, 179.0, 0))
    rows.append(log_row(3, 1, 0.0, -179.0, 0))  # a later write in the same minute replaces it
    rows.append(log_row(3, 2, 0.0, 170.0, 5))
    got = {r.object_id: r for r in antimeridian_crossings(spark.createDataFrame(rows, POSITION_LOG)).collect()}
    assert (got[1].steps, got[1].eastward_crossings, got[1].westward_crossings) == (4, 1, 1)
    assert (got[2].steps, got[2].eastward_crossings, got[2].westward_crossings) == (0, 0, 0)
    assert (got[3].steps, got[3].eastward_crossings, got[3].westward_crossings) == (1, 0, 1)


def test_daily_summary_shuffles_twice_and_hashes(spark, small_dir):
    log = read_table(spark, small_dir, "position_log")
    plan = daily_summary(log)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2 and "SortAggregate" not in plan


def test_map_cells_at_the_edges(spark):
    places = [(180.0, 90.0), (-180.0, 90.0), (0.0, -90.0), (179.9, -0.1), (200.0, 0.0), (None, 0.0), (0.0, float("nan"))]
    at = lambda i: dt.datetime(2026, 3, 1, 0, i, tzinfo=UTC)
    rows = [(i % 2, i, lon, lat, at(i)) for i, (lon, lat) in enumerate(places)]
    log = spark.createDataFrame(rows + rows[:2], "object_id long, ingest_seq long, longitude double, latitude double, timestamp_utc timestamp")
    found = {(r.zoom, r.x, r.y): (r.fixes, r.objects) for r in coverage_map(log, max_zoom=2).collect()}
    assert found == {
        (0, 0, 0): (4, 2),
        (1, 0, 0): (2, 2), (1, 1, 1): (2, 2),
        (2, 0, 0): (2, 2), (2, 2, 3): (1, 1), (2, 3, 2): (1, 1),
    }
