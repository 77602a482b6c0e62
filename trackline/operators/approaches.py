"""Which objects came near each other.

Space is cut into cubes around the Earth's centre and time into slots, so poles,
the antimeridian and midnight need no care. One fix of a pair is filed in the cube
and slot that hold it, the other in all that its reach touches; they meet in exactly
one, by an ordinary join on equal keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackline.functions.geo import EARTH_RADIUS_KM, haversine_km
from trackline.functions.timeparts import utc_date
from trackline.operators.dedupe import dedupe_by_minute
from trackline.operators.movement import TRACK

CELL = ["slot", "cube_x", "cube_y", "cube_z"]


def close_approaches(fixes: DataFrame, max_km: float = 200.0, max_seconds: int = 60) -> DataFrame:
    """Per pair of objects and UTC day of the first one's fix: how many of their
    fixes lie at most ``max_seconds`` and ``max_km`` apart, and the least distance.

    Superseded same-minute writes and fixes without valid coordinates are left out
    first. ``object_a`` is the smaller id.
    """
    usable = dedupe_by_minute(fixes.select(*TRACK)).where("abs(latitude) <= 90 and abs(longitude) <= 180")
    up, along = F.radians("latitude"), F.radians("longitude")
    # Straight through the Earth is never longer than along the ground.
    places = usable.select(
        "object_id",
        "latitude",
        "longitude",
        F.unix_seconds("timestamp_utc").alias("slot"),
        (EARTH_RADIUS_KM * F.cos(up) * F.cos(along)).alias("cube_x"),
        (EARTH_RADIUS_KM * F.cos(up) * F.sin(along)).alias("cube_y"),
        (EARTH_RADIUS_KM * F.sin(up)).alias("cube_z"),
    ).withColumn("t", F.col("slot"))
    reach = {"slot": max(max_seconds, 1)} | dict.fromkeys(CELL[1:], max(max_km, 1e-3) * (1 + 1e-6))

    def cell(axis: str, by: int = 0) -> Column:
        return F.floor((F.col(axis) + by * reach[axis]) / (2 * reach[axis]))

    filed = places.select("object_id", "latitude", "longitude", "t", *[cell(axis).alias(axis) for axis in CELL])
    reaching = places
    for axis in CELL:
        reaching = reaching.withColumn(axis, F.explode(F.sequence(cell(axis, -1), cell(axis, 1))))

    a, b = reaching.alias("a"), filed.alias("b")
    same_cell = [F.col(f"a.{axis}") == F.col(f"b.{axis}") for axis in CELL]
    near = (F.col("a.object_id") < F.col("b.object_id")) & (F.abs(F.col("a.t") - F.col("b.t")) <= max_seconds)
    for same in same_cell:
        near = near & same
    distance = haversine_km(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"))
    met = a.join(b, near).select(
        F.col("a.object_id").alias("object_a"),
        F.col("b.object_id").alias("object_b"),
        utc_date(F.timestamp_seconds("a.t")).alias("day"),
        distance.alias("distance_km"),
    )
    return met.where(F.col("distance_km") <= max_km).groupBy("object_a", "object_b", "day").agg(
        F.count("*").alias("matches"), F.min("distance_km").alias("min_distance_km")
    )
