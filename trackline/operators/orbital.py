"""Speeds and forecasts of orbital craft, from circular orbits fitted to their fixes.

Only one fix a minute counts, so a day of one craft has at most 1,440 of them and
even the busiest is fitted in a task of bounded size.
"""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackline.functions import orbits
from trackline.functions.arcs import km_between, unit_vectors
from trackline.functions.geo import EARTH_RADIUS_KM, haversine_km
from trackline.functions.timeparts import SECONDS_PER_DAY, day_start_seconds, utc_date
from trackline.operators.dedupe import dedupe_by_minute
from trackline.operators.extent import valid_coordinates
from trackline.operators.movement import TRACK

LEAST_DAILY_FIXES = 5
FORECAST_DAYS = 3
LEAST_FORECAST_FIXES = 8
# A change of orbit is one that days of fixes before and after it agree on.
LASTING_DAYS = 4
AGREEING_DAYS = 3
LEAST_PERIOD_CHANGE = 0.0004


def _orbital_fixes(fixes: DataFrame, objects: DataFrame) -> DataFrame:
    craft = objects.where("object_class = 'orbital'").select("object_id")
    return dedupe_by_minute(fixes.select(*TRACK).join(craft, "object_id", "left_semi"))


def _periods(seconds: pd.Series, latitudes: pd.Series) -> pd.Series:
    """The period of the sine wave that latitudes follow; NULL for too few fixes."""
    return pd.Series(
        [
            orbits.best_period(np.asarray(t, dtype=float), np.sin(np.radians(lat))[:, None]) if len(t) >= LEAST_DAILY_FIXES else None
            for t, lat in zip(seconds, latitudes)
        ],
        dtype="float64",
    )


def daily_orbital_speed(fixes: DataFrame, objects: DataFrame) -> DataFrame:
    """Per orbital craft and UTC day: its fixes with a valid latitude, the period of
    its orbit in seconds and its speed over ground level in km/h.

    Distances between fixes miss whole orbits flown between two polls; the period
    does not. Days of fewer than five fixes have neither figure.
    """
    usable = _orbital_fixes(fixes, objects).where("abs(latitude) <= 90")
    point = F.struct(F.unix_seconds("timestamp_utc").alias("t"), "latitude")
    days = usable.groupBy("object_id", utc_date(F.col("timestamp_utc")).alias("day")).agg(F.collect_list(point).alias("points"))
    period = F.pandas_udf(_periods, "double")
    fitted = days.withColumn("period_s", period(F.col("points.t"), F.col("points.latitude")))
    return fitted.select(
        "object_id",
        "day",
        F.size("points").cast("long").alias("fixes"),
        "period_s",
        (2 * np.pi * EARTH_RADIUS_KM * 3600 / F.col("period_s")).alias("speed_kmh"),
    )


def _forecasts(seconds: pd.Series, latitudes: pd.Series, longitudes: pd.Series, wanted: pd.Series) -> pd.DataFrame:
    out = []
    for t, lat, lon, at in zip(seconds, latitudes, longitudes, wanted):
        if len(t) < LEAST_FORECAST_FIXES:
            out.append(([None] * len(at), [None] * len(at)))
        else:
            out.append(orbits.forecast(np.asarray(t, dtype=float), lat, lon, np.asarray(at, dtype=float)))
    return pd.DataFrame(out, columns=["latitude", "longitude"])


def forecast_positions(fixes: DataFrame, objects: DataFrame, as_of: dt.date) -> DataFrame:
    """For every valid fix of an orbital craft on the UTC day ``as_of``: where its
    fixes of the three days before put it at that instant, and the distance to
    where it was. All three are NULL for a craft with fewer than eight such fixes."""
    midnight = dt.datetime.combine(as_of, dt.time(), dt.timezone.utc)
    start, t = int(midnight.timestamp()), F.unix_seconds("timestamp_utc")
    # Plain instants, which the scan of the log can compare with its files' ranges.
    first, end = midnight - dt.timedelta(days=FORECAST_DAYS), midnight + dt.timedelta(days=1)
    recent = fixes.where((F.col("timestamp_utc") >= F.lit(first)) & (F.col("timestamp_utc") < F.lit(end)))
    usable = _orbital_fixes(recent, objects).where("abs(latitude) <= 90 and abs(longitude) <= 180")
    point = F.struct(t.alias("t"), "latitude", "longitude", "timestamp_utc")
    craft = usable.groupBy("object_id").agg(
        F.collect_list(F.when(t < start, point)).alias("past"), F.collect_list(F.when(t >= start, point)).alias("asked")
    )
    forecast = F.pandas_udf(_forecasts, "latitude array<double>, longitude array<double>")
    told = forecast(F.col("past.t"), F.col("past.latitude"), F.col("past.longitude"), F.col("asked.t"))
    craft = craft.where(F.size("asked") > 0).withColumn("told", told)
    each = F.arrays_zip("asked", F.col("told.latitude").alias("latitude"), F.col("told.longitude").alias("longitude"))
    return craft.select("object_id", F.inline(each)).select(
        "object_id",
        "asked.timestamp_utc",
        "latitude",
        "longitude",
        haversine_km(F.col("latitude"), F.col("longitude"), F.col("asked.latitude"), F.col("asked.longitude")).alias("error_km"),
    )


def forecast_site_passes(
    fixes: DataFrame, objects: DataFrame, as_of: dt.date, sites: list[tuple[str, float, float]], radius_km: float = 2000.0
) -> DataFrame:
    """When each orbital craft will be within ``radius_km`` of each site (name, latitude,
    longitude) on the UTC day ``as_of``, told by its fixes of the three days before.

    Times are whole seconds, the first and last of a pass. One that goes on at midnight
    is cut there. Craft with fewer than eight such fixes have no rows.
    """
    midnight = dt.datetime.combine(as_of, dt.time(), dt.timezone.utc)
    time, start = F.col("timestamp_utc"), int(midnight.timestamp())
    past = fixes.where((time >= F.lit(midnight - dt.timedelta(days=FORECAST_DAYS))) & (time < F.lit(midnight)))
    usable = _orbital_fixes(past, objects).where(valid_coordinates())

    def passes(track: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(track) >= LEAST_FORECAST_FIXES:
            seconds, latitude, longitude = (track[c].to_numpy(dtype=float) for c in ("t", "latitude", "longitude"))
            craft = unit_vectors(*orbits.forecast(seconds, latitude, longitude, start + np.arange(SECONDS_PER_DAY + 1.0)))
            for site, *place in sites:
                km = km_between(craft, unit_vectors(*place))
                edges = np.flatnonzero(np.diff(km <= radius_km, prepend=False, append=False))
                for first, end in zip(edges[::2], edges[1::2]):
                    closest = first + km[first:end].argmin()
                    found.append((site, track["object_id"].iloc[0], start + first, start + end - 1, start + closest, km[closest]))
        # The last second is the next day's first.
        found = [row for row in found if row[2] < start + SECONDS_PER_DAY]
        return pd.DataFrame(found, columns=["site", "object_id", "first", "last", "closest", "km"])

    tracks = usable.select("object_id", F.unix_seconds("timestamp_utc").alias("t"), "latitude", "longitude")
    schema = "site string, object_id long, first long, last long, closest long, km double"
    return tracks.groupBy("object_id").applyInPandas(passes, schema).select(
        "site",
        "object_id",
        F.timestamp_seconds("first").alias("start_time"),
        F.timestamp_seconds("last").alias("end_time"),
        F.timestamp_seconds("closest").alias("closest_time"),
        F.col("km").alias("closest_km"),
    )


def _middle(values: Column) -> Column:
    return values[F.floor(F.size(values) / 2).cast("int")]


def orbit_changes(fixes: DataFrame, objects: DataFrame, least_change: float = LEAST_PERIOD_CHANGE) -> DataFrame:
    """When an orbital craft's period changed for good, by at least the share ``least_change``.

    Each day's fixes give a period. A change shows at a midnight if at least three of the
    four days before agree on one period and three of the four after on another. It shows
    at the midnights around it, and their mean is its time, within a day. Days with fewer
    than eight fixes do not count, as several periods fit them.
    """
    days = daily_orbital_speed(fixes, objects).where(F.col("fixes") >= LEAST_FORECAST_FIXES)
    craft = Window.partitionBy("object_id").orderBy("n")
    days = days.select("object_id", F.unix_date("day").alias("n"), day_start_seconds(F.col("day")).alias("midnight"), "period_s")
    around = days.select(
        "*",
        F.array_sort(F.collect_list("period_s").over(craft.rangeBetween(-LASTING_DAYS, -1))).alias("earlier"),
        F.array_sort(F.collect_list("period_s").over(craft.rangeBetween(0, LASTING_DAYS - 1))).alias("later"),
    ).where((F.size("earlier") >= AGREEING_DAYS) & (F.size("later") >= AGREEING_DAYS))
    around = around.select("*", _middle(F.col("earlier")).alias("before"), _middle(F.col("later")).alias("after"))

    def agreed(periods: str, middle: str) -> Column:
        near = F.filter(periods, lambda p: F.abs(p / F.col(middle) - 1) < least_change / 2)
        return F.size(near) >= AGREEING_DAYS

    changed = F.abs(F.col("after") / F.col("before") - 1) >= least_change
    shown = around.where(changed & agreed("earlier", "before") & agreed("later", "after"))
    # Midnights closer together than a period has to last show the same change.
    new = F.coalesce(F.col("n") - F.lag("n").over(craft) >= LASTING_DAYS, F.lit(True))
    shown = shown.withColumn("new", new.cast("int")).withColumn("change", F.sum("new").over(craft))
    changes = shown.groupBy("object_id", "change").agg(
        F.timestamp_seconds(F.avg("midnight").cast("long")).alias("change_time"),
        F.min_by("before", "n").alias("period_before_s"),
        F.max_by("after", "n").alias("period_after_s"),
    )
    raised = F.col("period_after_s") > F.col("period_before_s")
    return changes.drop("change").withColumn("direction", F.when(raised, "raised").otherwise("lowered"))
