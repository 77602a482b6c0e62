"""Tracks for the map, turnover of objects, passes and orbit changes, on made-up tracks."""

import datetime as dt

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.duck import diff
from tests.test_movement import FIXES, T0, _objects, _orbit
from trackline.functions.arcs import km_between, km_from_arc, needed_places, unit_vectors
from trackline.functions.smoothing import smooth, solve_tridiagonal
from trackline.operators import orbital, tracks, turnover

LOG = "object_id long, datestamp date"


def _nearest_on_arc(place, start, end):
    """Distance from an arc, by trying many points of it."""
    share = np.linspace(0, 1, 4001)[:, None]
    points = (1 - share) * start + share * end
    return km_between(points / np.linalg.norm(points, axis=1, keepdims=True), place).min()


@pytest.mark.parametrize("place", [(1, 5), (-3, -20), (0.5, 40), (89, 5), (-2, -175)])
def test_distance_from_arc(place):
    start, end, place = (unit_vectors(*p) for p in [(0, -10), (4, 30), place])
    assert km_from_arc(place, start, end) == pytest.approx(_nearest_on_arc(place, start, end), abs=0.01)
    assert km_from_arc(place, start, start) == pytest.approx(km_between(place, start))


@settings(max_examples=60, deadline=None)
@given(
    steps=st.lists(st.tuples(st.integers(-3, 3), st.integers(-3, 3)), min_size=1, max_size=40),
    origin=st.sampled_from([(0, 0), (52, 179.9), (89.8, 10)]),
    max_km=st.sampled_from([0.5, 10.0, 40.0]),
)
def test_line_is_near_and_has_no_needless_place(steps, origin, max_km):
    way = np.cumsum(np.array(steps) * 0.05, axis=0) + origin
    places = unit_vectors(way[:, 0], way[:, 1])
    line = needed_places(places, max_km)
    assert line[0] == 0 and line[-1] == len(places) - 1

    def farthest(before, after):
        return max(km_from_arc(places[i], places[before], places[after]) for i in range(before + 1, after))

    assert all(farthest(a, b) <= max_km for a, b in zip(line, line[1:]) if b - a > 1)
    assert all(farthest(a, b) > max_km for a, b in zip(line, line[2:]))


def test_simplified_track_per_day(spark):
    # A straight way across midnight and the antimeridian, with one step aside.
    way = [(0.0, 179.6), (0.0, 179.7), (1.0, 179.8), (0.0, 179.9), (0.0, -180.0), (0.0, -179.9), (0.0, -179.8)]
    rows = [(1, i, lon, lat, T0 + dt.timedelta(hours=i)) for i, (lat, lon) in enumerate(way)]
    rows += [(1, 50, float("nan"), 0.0, T0 + dt.timedelta(minutes=90)), (2, 0, 5.0, 5.0, T0), (2, 0, 5.0, 5.0, T0)]
    found = tracks.simplified_tracks(spark.createDataFrame(rows, FIXES)).collect()
    assert sorted((r.object_id, r.day.day, r.ingest_seq) for r in found) == [
        (1, 2, 0), (1, 2, 1), (1, 2, 2), (1, 2, 3), (1, 3, 4), (1, 3, 6), (2, 2, 0),
    ]
    assert tracks.simplified_tracks(spark.createDataFrame([], FIXES)).count() == 0


def test_tridiagonal_systems_equal_plain_solution():
    rng = np.random.default_rng(2)
    for n in (1, 2, 3, 8, 37):
        lower, upper, right = rng.normal(size=(3, 2, n))
        lower[:, 0], upper[:, -1] = 0, 0
        middle = 1 + np.abs(lower) + np.abs(upper)
        found = solve_tridiagonal(lower, middle, upper, right)
        for row in range(2):
            matrix = np.diag(middle[row]) + np.diag(lower[row, 1:], -1) + np.diag(upper[row, :-1], 1)
            assert np.allclose(found[row], np.linalg.solve(matrix, right[row]))


def test_smoothing_beats_fixes_and_is_the_least_sum():
    rng = np.random.default_rng(4)
    hours = rng.uniform(0.2, 3, 499)
    true = np.cumsum(np.append(0, rng.normal(size=499) * 0.01 * np.sqrt(hours)))
    measured = true + rng.normal(size=500) * 0.01
    measured[25::50] += 2.0  # made-up bad fixes
    x = smooth(measured[None], hours, 0.01, 0.05)[0]
    assert np.abs(x - true)[25::50].max() < 0.4
    assert np.sqrt(np.mean((x - true) ** 2)) < np.sqrt(np.mean((measured - true) ** 2)) / 5

    def total(x):
        return (2 * (np.sqrt(1 + ((x - measured) / 0.01) ** 2) - 1)).sum() + (np.diff(x) ** 2 / (0.05**2 * hours)).sum()

    assert all(total(x) < total(x + rng.normal(size=500) * 1e-4) for _ in range(20))


def test_smoothed_pieces_equal_whole_track(spark):
    """Five months of fixes, which are more than one piece, across the antimeridian."""
    rng = np.random.default_rng(6)
    n = 1800
    lat, lon = np.cumsum(rng.normal(size=(2, n)) * 0.03, axis=1) + [[10], [179.9]]
    lat[::100] += 5  # made-up bad fixes
    rows = [(1, i, float((x + 180) % 360 - 180), float(y), T0 + dt.timedelta(hours=2 * i)) for i, (x, y) in enumerate(zip(lon, lat))]
    log = spark.createDataFrame(rows + rows[:3] + [(2, 0, 1.0, 1.0, T0), (3, 0, 1.0, 1.0, T0)], FIXES)
    found = tracks.smoothed_tracks(log, _objects(spark, (1, "surface"), (2, "surface"), (3, "orbital"))).toPandas()
    assert found[found.object_id != 1][["object_id", "latitude", "longitude"]].values.tolist() == [[2, 1.0, 1.0]]
    one = found[found.object_id == 1].sort_values("ingest_seq")
    whole = smooth(np.stack([lat, lon]), np.full(n - 1, 2.0), 0.01, 0.05)
    assert np.allclose(one.latitude, whole[0], atol=1e-8)
    assert np.allclose((one.longitude - whole[1] + 180) % 360, 180, atol=1e-8)


def test_digests_of_many_objects(spark):
    first, second = dt.date(2026, 3, 2), dt.date(2026, 3, 15)
    ids = spark.range(60_000)
    log = ids.selectExpr("id AS object_id", f"DATE '{first}' AS datestamp").unionByName(
        ids.selectExpr("id + 40000 AS object_id", f"DATE '{second}' AS datestamp")
    )
    row = turnover.returning_objects(turnover.daily_digests(log)).first()
    assert (row.week_a, row.week_b) == (first, dt.date(2026, 3, 9))
    found, exact = np.array([row.objects_a, row.objects_b, row.returning]), np.array([60_000, 60_000, 20_000])
    assert np.abs(found - exact).max() <= 0.05 * 100_000
    assert turnover.returning_objects(turnover.daily_digests(spark.createDataFrame([], LOG))).count() == 0


def test_passes_hold_the_fixes_of_the_day(spark):
    start = 4 * 3600  # the day after T0's
    past, day = np.arange(start, start + 3 * 86400, 3000), np.arange(start + 3 * 86400, start + 4 * 86400, 60)
    log = spark.createDataFrame(_orbit(1, past) + _orbit(2, past[:7]), FIXES)
    site = ("here", 40.0, 179.0)
    as_of = dt.date(2026, 3, 6)
    objects = _objects(spark, (1, "orbital"), (2, "orbital"))
    passes = orbital.forecast_site_passes(log, objects, as_of, [site], 1500.0).collect()
    assert {r.object_id for r in passes} == {1} and len(passes) > 2
    assert all(r.start_time <= r.closest_time <= r.end_time and r.closest_km <= 1500 for r in passes)
    flown = _orbit(1, day)
    km = km_between(unit_vectors(np.array([r[3] for r in flown]), np.array([r[2] for r in flown])), unit_vectors(*site[1:]))
    for (*_, time), off in zip(flown, km):
        inside = any(r.start_time <= time.replace(tzinfo=None) <= r.end_time for r in passes)
        assert inside == (off <= 1500) or abs(off - 1500) < 20


def test_orbit_changes_are_found_once(spark):
    rng = np.random.default_rng(8)
    seconds = np.sort(rng.choice(20 * 1440, 20 * 24, replace=False)) * 60
    half = 10.4 * 86400
    higher = np.where(seconds > half, half + (seconds - half) * 1.002, seconds)
    lower = np.where(seconds > half, half + (seconds - half) * 0.998, seconds)
    rows = _orbit(1, seconds)
    # The same places, reached later or earlier from the change on.
    for craft, times in ((2, higher), (3, lower)):
        rows += [(craft, i, x, y, T0 + dt.timedelta(seconds=round(t))) for (_, i, x, y, _), t in zip(_orbit(craft, seconds), times)]
    objects = _objects(spark, (1, "orbital"), (2, "orbital"), (3, "orbital"))
    found = {r.object_id: r for r in orbital.orbit_changes(spark.createDataFrame(rows, FIXES), objects).collect()}
    assert {k: r.direction for k, r in found.items()} == {2: "raised", 3: "lowered"}
    for r, ratio in ((found[2], 1.002), (found[3], 0.998)):
        assert abs(r.change_time.replace(tzinfo=dt.timezone.utc) - T0 - dt.timedelta(seconds=half)) < dt.timedelta(days=1)
        assert r.period_after_s / r.period_before_s == pytest.approx(ratio, abs=2e-4)
