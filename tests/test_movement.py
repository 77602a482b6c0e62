"""Movement jobs on hand-worked tracks and against a plain search."""

import datetime as dt
import os

import numpy as np

from tests.duck import diff
from trackline.functions.orbits import EARTH_TURN, best_period
from trackline.operators import approaches, orbital

T0 = dt.datetime(2026, 3, 2, 20, tzinfo=dt.timezone.utc)
FIXES = "object_id long, ingest_seq long, longitude double, latitude double, timestamp_utc timestamp"


def _track(object_id, places):
    """One fix an hour, from 20:00, at the given latitudes on the prime meridian."""
    return [(object_id, i, 0.0, lat, T0 + dt.timedelta(hours=i)) for i, lat in enumerate(places)]


def _orbit(object_id, seconds, period=5580.0, tilt=51.6):
    """Fixes on a circular orbit over the turning Earth, from T0 on."""
    seconds = np.asarray(seconds)
    u = 2 * np.pi * seconds / period
    lat = np.degrees(np.arcsin(np.sin(np.radians(tilt)) * np.sin(u)))
    lon = np.degrees(np.arctan2(np.cos(np.radians(tilt)) * np.sin(u), np.cos(u)) - EARTH_TURN * seconds)
    lon = (lon + 180) % 360 - 180
    return [(object_id, int(s), float(x), float(y), T0 + dt.timedelta(seconds=int(s))) for s, x, y in zip(seconds, lon.round(4), lat.round(4))]


def _objects(spark, *rows):
    return spark.createDataFrame(rows, "object_id long, object_class string")


def test_speed_counts_whole_orbits_between_polls(spark):
    rng = np.random.default_rng(5)
    day = 4 * 3600 + np.sort(rng.choice(1440, 24, replace=False)) * 60  # the day after T0's
    rows = _orbit(1, day) + _orbit(2, day[:4]) + _orbit(3, day) + [(1, 10**6, 0.0, None, T0), (1, 10**6 + 1, 0.0, 95.0, T0 + dt.timedelta(hours=9, seconds=30))]
    log = spark.createDataFrame(rows + rows[:5], FIXES)
    found = orbital.daily_orbital_speed(log, _objects(spark, (1, "orbital"), (2, "orbital"), (3, "surface"))).collect()
    found = {r.object_id: r for r in found}
    assert sorted(found) == [1, 2] and found[1].day == dt.date(2026, 3, 3)
    assert abs(found[1].period_s - 5580) < 2 and abs(found[1].speed_kmh - 2 * np.pi * 6371 * 3600 / 5580) < 10
    assert (found[2].fixes, found[2].period_s, found[2].speed_kmh) == (4, None, None)


def test_period_is_about_as_good_as_any():
    rng = np.random.default_rng(8)
    for n in [5, 6, 8, 24, 60] * 3:
        t = np.sort(rng.choice(rng.choice([60, 400, 1440]), n, replace=False)) * 60.0
        y = np.sin(np.radians(60)) * np.sin(2 * np.pi * t / rng.uniform(5000, 7000) + rng.uniform(0, 6))
        y[rng.random(n) < 0.1] *= -1  # fixes that lie elsewhere

        def misfit(period):
            waves = np.stack([np.sin(2 * np.pi * t / period), np.cos(2 * np.pi * t / period)], axis=1)
            return np.sqrt(np.mean((waves @ np.linalg.lstsq(waves, y, rcond=None)[0] - y) ** 2))

        assert misfit(best_period(t, y[:, None])) <= min(map(misfit, np.arange(5000, 7000, 0.5))) + 0.001


def test_forecast_rests_on_earlier_fixes_only(spark):
    polls = np.arange(0, 4 * 86400, 3700)
    as_of = dt.date(2026, 3, 5)
    moved = [(o, s, (x + 300) % 360 - 180 if at.date() == as_of else x, y, at) for o, s, x, y, at in _orbit(1, polls)]
    objects = _objects(spark, (1, "orbital"), (2, "orbital"), (3, None))
    told = [
        orbital.forecast_positions(spark.createDataFrame(rows + _orbit(2, polls[60:]) + _orbit(3, polls), FIXES), objects, as_of).collect()
        for rows in (_orbit(1, polls), moved)
    ]
    places = [{r.timestamp_utc: (r.latitude, r.longitude) for r in rows if r.object_id == 1} for rows in told]
    assert places[0] == places[1] and len(places[0]) > 20
    assert max(r.error_km for r in told[0] if r.object_id == 1) < 25
    assert min(r.error_km for r in told[1] if r.object_id == 1) > 100
    few = [r for r in told[0] if r.object_id == 2]
    assert few and all((r.latitude, r.longitude, r.error_km) == (None, None, None) for r in few)
    assert {r.object_id for r in told[0]} == {1, 2}


def test_near_fixes_across_midnight_pole_and_antimeridian(spark):
    at = lambda s: dt.datetime(2026, 3, 2, 23, 59, 30, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)
    rows = [
        (1, 1, 179.5, 0.0, at(0)), (2, 1, -179.5, 0.0, at(60)),  # 111 km
        (3, 1, 0.0, 89.5, at(0)), (4, 1, 180.0, 89.5, at(40)), (4, 2, 90.0, 89.9, at(-50)),
        (5, 1, 50.0, 0.0, at(0)), (6, 1, 50.0, 0.0, at(61)), (7, 1, 50.0, 1.81, at(0)),  # too late, too far
        (8, 1, None, 0.0, at(0)), (9, 1, float("nan"), 0.0, at(0)),
    ]
    found = approaches.close_approaches(spark.createDataFrame(rows + rows[:3], FIXES)).orderBy("object_a").collect()
    assert [(r.object_a, r.object_b, r.day.day, r.matches, round(r.min_distance_km)) for r in found] == [(1, 2, 2, 1, 111), (3, 4, 2, 2, 57)]
