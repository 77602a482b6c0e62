"""Tracks made ready for a map: thinned to the fixes that draw them, and smoothed."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackline.functions.arcs import needed_places, unit_vectors
from trackline.functions.smoothing import smooth
from trackline.functions.timeparts import SECONDS_PER_DAY, utc_date
from trackline.operators.dedupe import dedupe_by_minute
from trackline.operators.extent import valid_coordinates
from trackline.operators.movement import TRACK

# A track is smoothed in pieces of so many days, each together with the fixes of the
# days around it. With steady polls a fix no longer counts after a few dozen others.
PIECE_DAYS = 120
AROUND_DAYS = 30


def simplified_tracks(fixes: DataFrame, max_km: float = 10.0) -> DataFrame:
    """The fixes needed to draw each object's track of a UTC day within ``max_km``.

    Superseded same-minute writes and fixes without valid coordinates are left out
    first. A track's first and last fix always stay; every fix left out lies within
    ``max_km`` of the great-circle arc between those kept around it. A day has at most
    one fix a minute, so even a busy object's track fits in a task.
    """
    usable = dedupe_by_minute(fixes.select(*TRACK)).where(valid_coordinates())
    fix = F.struct("timestamp_utc", "ingest_seq", "latitude", "longitude")
    days = usable.groupBy("object_id", utc_date(F.col("timestamp_utc")).alias("day"))
    days = days.agg(F.array_sort(F.collect_list(fix)).alias("track"))

    @F.pandas_udf("array<int>")
    def needed(latitudes: pd.Series, longitudes: pd.Series) -> pd.Series:
        return pd.Series([needed_places(unit_vectors(lat, lon), max_km) for lat, lon in zip(latitudes, longitudes)])

    kept = days.withColumn("needed", needed("track.latitude", "track.longitude"))
    kept = kept.select("object_id", "day", F.inline(F.transform("needed", lambda i: F.col("track")[i])))
    return kept.select("object_id", "day", "ingest_seq", "timestamp_utc", "latitude", "longitude")


def smoothed_tracks(fixes: DataFrame, objects: DataFrame, noise: float = 0.01, drift: float = 0.05) -> DataFrame:
    """The fixes of surface craft, moved to where a smooth track puts them.

    ``noise`` is the usual error of a fix and ``drift`` the usual way of an hour, in
    degrees. Superseded same-minute writes and fixes without valid coordinates are left
    out first. Tracks run across days and the antimeridian.
    """
    craft = objects.where("object_class = 'surface'").select("object_id")
    usable = dedupe_by_minute(fixes.select(*TRACK).join(craft, "object_id", "left_semi")).where(valid_coordinates())
    day = F.unix_seconds("timestamp_utc") / SECONDS_PER_DAY
    first, last = (F.floor((day + around) / PIECE_DAYS) for around in (-AROUND_DAYS, AROUND_DAYS))
    pieces = usable.select(
        "object_id",
        "ingest_seq",
        "timestamp_utc",
        "latitude",
        "longitude",
        F.unix_seconds("timestamp_utc").alias("t"),
        F.floor(day / PIECE_DAYS).alias("home"),
        F.explode(F.sequence(first, last)).alias("piece"),
    )

    def smoothed(track: pd.DataFrame) -> pd.DataFrame:
        track = track.sort_values("t")
        measured = np.stack([track["latitude"], np.unwrap(track["longitude"], period=360)])
        latitude, longitude = smooth(measured, np.diff(track["t"]) / 3600, noise, drift)
        track = track.assign(latitude=latitude, longitude=(longitude + 180) % 360 - 180)
        return track.loc[track["home"] == track["piece"], schema.fieldNames()]

    schema = usable.select("object_id", "ingest_seq", "timestamp_utc", "latitude", "longitude").schema
    return pieces.groupBy("object_id", "piece").applyInPandas(smoothed, schema)
