"""Where a track goes in a day: the area it covers, for sizing the dashboard
map, and its crossings of the antimeridian.

Longitude wraps at ±180, so the covering arc is not simply max - min: a
track that crosses the antimeridian covers a short arc across it. The
smallest arc holding every fix is the whole circle less the widest empty gap
between neighbouring fixes in longitude order, counting the wrap from the
easternmost fix round to the westernmost.

Also how many fixes fall into each cell of a map, at every zoom level.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackline.operators.dedupe import dedupe_by_minute, distinct_fixes
from trackline.operators.ordered import with_previous_in_group
from trackline.operators.segments import TIME_ORDER

EXTENT_COLUMNS = [
    "object_id",
    "datestamp",
    "fixes",
    "min_latitude",
    "max_latitude",
    "west_longitude",
    "east_longitude",
    "longitude_span",
]


def valid_coordinates():
    """Coordinates present, numbers and inside the degree ranges."""
    return F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0) & ~(
        F.isnan("latitude") | F.isnan("longitude")
    )


def daily_track_extent(fixes: DataFrame, keys: Sequence[str] = ("object_id",)) -> DataFrame:
    """Per object and day, over fixes with valid coordinates (copies counted
    once): the number of fixes, the latitude range, and the smallest
    longitude arc covering them, from west_longitude eastward to
    east_longitude, longitude_span degrees wide (0 for a single position,
    below 360 always). When two gaps are equally widest, the arc that starts
    furthest west is taken, so a track with no crossing gets west <= east.
    """
    by = [*keys, "datestamp"]
    usable = distinct_fixes(
        fixes.where(valid_coordinates()).select(*keys, "ingest_seq", "datestamp", "latitude", "longitude"),
        [*keys, "ingest_seq"],
    )
    paired = with_previous_in_group(usable, by, ["longitude"], ["longitude"])
    # The widest inner gap, ties to the smallest end longitude: structs compare
    # field by field, so maximise (gap, -end).
    gap = F.col("longitude") - F.col("prev_longitude")
    inner = F.when(
        F.col("prev_longitude").isNotNull(),
        F.struct(gap.alias("gap"), (-F.col("longitude")).alias("neg_end"),
                 F.col("longitude").alias("end"), F.col("prev_longitude").alias("start")),
    )
    agg = paired.groupBy(*by).agg(
        F.count(F.lit(1)).alias("fixes"),
        F.min("latitude").alias("min_latitude"),
        F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("__lo"),
        F.max("longitude").alias("__hi"),
        F.max(inner).alias("__inner"),
    )
    wrap = F.col("__lo") + 360.0 - F.col("__hi")
    # The wrap gap ends at the westernmost fix, the smallest end of all, so it wins ties.
    use_wrap = F.col("__inner").isNull() | (wrap >= F.col("__inner.gap"))
    return agg.select(
        *by,
        "fixes",
        "min_latitude",
        "max_latitude",
        F.when(use_wrap, F.col("__lo")).otherwise(F.col("__inner.end")).alias("west_longitude"),
        F.when(use_wrap, F.col("__hi")).otherwise(F.col("__inner.start")).alias("east_longitude"),
        (360.0 - F.when(use_wrap, wrap).otherwise(F.col("__inner.gap"))).alias("longitude_span"),
    )


def antimeridian_crossings(fixes: DataFrame, keys: Sequence[str] = ("object_id",)) -> DataFrame:
    """Per object and day, how many steps between consecutive valid fixes in
    time order cross the antimeridian, eastward (from east of 0 to west of 0)
    and westward. A step crosses when its shorter way round passes ±180,
    that is when the longitudes differ by more than 180 degrees.
    Superseded same-minute writes are dropped first; segments never cross a
    day. Object-days with one valid fix have no steps and count zero.
    """
    by = [*keys, "datestamp"]
    track = fixes.select(*by, "ingest_seq", "longitude", "latitude", "timestamp_utc")
    usable = dedupe_by_minute(track, keys).where(valid_coordinates())
    paired = with_previous_in_group(usable, by, TIME_ORDER, ["longitude"])
    step = F.col("longitude") - F.col("prev_longitude")
    crosses = F.abs(step) > 180.0
    return paired.groupBy(*by).agg(
        F.count("prev_longitude").alias("steps"),
        F.count(F.when(crosses & (step < 0), True)).alias("eastward_crossings"),
        F.count(F.when(crosses & (step > 0), True)).alias("westward_crossings"),
    )


def coverage_map(fixes: DataFrame, max_zoom: int = 8) -> DataFrame:
    """Fixes and distinct objects in each cell of the map, for every zoom from 0 on.

    At zoom z the map has 2^z columns, counted eastward from longitude -180, and 2^z
    rows, counted southward from latitude 90. Superseded same-minute writes and fixes
    without valid coordinates are left out. Fixes are counted once, by object and cell
    of the finest level; all other levels add up these counts.
    """
    cells = 2**max_zoom
    usable = dedupe_by_minute(fixes.select("object_id", "ingest_seq", "latitude", "longitude", "timestamp_utc")).where(valid_coordinates())
    # The eastern edge is the western one; the south pole has no row of its own.
    x = F.pmod(F.floor((F.col("longitude") + 180.0) * cells / 360.0), F.lit(cells)).cast("int")
    y = F.least(F.floor((90.0 - F.col("latitude")) * cells / 180.0), F.lit(cells - 1)).cast("int")
    finest = usable.groupBy("object_id", x.alias("x"), y.alias("y")).agg(F.count("*").alias("n"))
    levels = finest.select("object_id", "n", "x", "y", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))).alias("zoom"))
    cell = [F.expr(f"shiftright({c}, {max_zoom} - zoom)").alias(c) for c in ("x", "y")]
    objects = levels.select("zoom", *cell, "object_id", "n").groupBy("zoom", "x", "y", "object_id").agg(F.sum("n").alias("n"))
    return objects.groupBy("zoom", "x", "y").agg(F.sum("n").alias("fixes"), F.count("*").alias("objects"))
