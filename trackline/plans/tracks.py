"""Track jobs over the position log: segments, daily speeds and last positions."""

from pyspark.sql import DataFrame, SparkSession

from trackline.operators import extent, positions, speed
from trackline.operators.dedupe import dedupe_by_minute as dedupe_minutes
from trackline.operators.segments import COORDINATE_ORDER, SEGMENT_COLUMNS, TIME_ORDER, segments
from trackline.plans.sqltext import (
    COORDINATE_ORDER_SQL,
    DEDUPED_LOG_SQL,
    VALID_COORDINATES_SQL,
    TIME_ORDER_SQL,
    haversine_sql,
    segments_sql,
)
from trackline.session import use_utc
from trackline.sources.tables import read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "position_log")


def segments_by_coordinate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fix paired with its predecessor in latitude-longitude order within its object and day."""
    return segments(_log(spark, tables_dir), COORDINATE_ORDER).select(*SEGMENT_COLUMNS)


SEGMENTS_BY_COORDINATE_SQL = segments_sql("SELECT * FROM position_log", COORDINATE_ORDER_SQL)


def segments_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fix paired with its predecessor in time order within its object and day."""
    return segments(_log(spark, tables_dir), TIME_ORDER).select(*SEGMENT_COLUMNS)


SEGMENTS_BY_TIME_SQL = segments_sql("SELECT * FROM position_log", TIME_ORDER_SQL)


def daily_avg_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each object's daily avg_speed as the original job computes it: coordinate order, no dedupe."""
    return speed.daily_avg_speed(_log(spark, tables_dir))


DAILY_AVG_SPEED_SQL = f"""
SELECT object_id, datestamp, avg(distance_km) AS avg_speed
FROM ({SEGMENTS_BY_COORDINATE_SQL}) s GROUP BY object_id, datestamp
"""


def daily_avg_speed_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each object's daily avg_speed with fixes paired in time order."""
    return speed.daily_avg_speed_by_time(_log(spark, tables_dir))


DAILY_AVG_SPEED_BY_TIME_SQL = f"""
SELECT object_id, datestamp, avg(distance_km) AS avg_speed
FROM ({SEGMENTS_BY_TIME_SQL}) s GROUP BY object_id, datestamp
"""


def daily_avg_speed_by_time_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recommended daily figure: same-minute rewrites dropped, then time order."""
    return speed.daily_avg_speed_by_time_deduped(_log(spark, tables_dir))


DAILY_AVG_SPEED_BY_TIME_DEDUPED_SQL = f"""
SELECT object_id, datestamp, avg(distance_km) AS avg_speed
FROM ({segments_sql(DEDUPED_LOG_SQL, TIME_ORDER_SQL)}) s GROUP BY object_id, datestamp
"""


def daily_speed_kmh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily distance along the time-ordered track, the hours it covers and true km/h."""
    return speed.daily_speed_kmh(_log(spark, tables_dir))


DAILY_SPEED_KMH_SQL = f"""
WITH p AS (
  SELECT object_id, datestamp, timestamp_utc,
         {haversine_sql('prev_latitude', 'prev_longitude', 'latitude', 'longitude')} AS d,
         (epoch(timestamp_utc) - epoch(prev_ts)) / 3600.0 AS h
  FROM (SELECT *, lag(latitude) OVER w AS prev_latitude, lag(longitude) OVER w AS prev_longitude,
               lag(timestamp_utc) OVER w AS prev_ts
        FROM ({DEDUPED_LOG_SQL}) x
        WINDOW w AS (PARTITION BY object_id, datestamp ORDER BY {TIME_ORDER_SQL})) y)
SELECT object_id, datestamp, count(d) AS segments,
       sum(d) AS distance_km,
       sum(CASE WHEN d IS NOT NULL THEN h END) AS hours,
       CASE WHEN sum(CASE WHEN d IS NOT NULL THEN h END) <> 0
            THEN sum(d) / sum(CASE WHEN d IS NOT NULL THEN h END) END AS speed_kmh
FROM p GROUP BY object_id, datestamp
"""


def dedupe_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the last-written fix of each object and UTC minute."""
    log = _log(spark, tables_dir)
    return dedupe_minutes(log).select(*log.columns)


DEDUPE_BY_MINUTE_SQL = f"""
SELECT object_id, ingest_seq, longitude, latitude, timestamp_utc, datestamp, source_key, written_at
FROM ({DEDUPED_LOG_SQL}) d
"""


def compare_speed_orderings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each object-day's avg_speed paired in coordinate order beside time order, with fix counts."""
    log = _log(spark, tables_dir)
    by = ["object_id", "datestamp"]
    coord = speed.daily_avg_speed_and_fixes(log).withColumnRenamed("avg_speed", "speed_by_coordinate")
    timed = speed.daily_avg_speed_by_time(log).withColumnRenamed("avg_speed", "speed_by_time")
    return coord.join(timed, on=by).select(*by, "speed_by_coordinate", "speed_by_time", "fixes")


COMPARE_SPEED_ORDERINGS_SQL = f"""
SELECT c.object_id, c.datestamp, c.avg_speed AS speed_by_coordinate, t.avg_speed AS speed_by_time, n.fixes
FROM ({DAILY_AVG_SPEED_SQL}) c
JOIN ({DAILY_AVG_SPEED_BY_TIME_SQL}) t USING (object_id, datestamp)
JOIN (SELECT object_id, datestamp, count(*) AS fixes FROM position_log GROUP BY ALL) n USING (object_id, datestamp)
"""


def last_position_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each object's last-written fix of each day."""
    return positions.last_position_by_arrival(_log(spark, tables_dir))


LAST_POSITION_BY_ARRIVAL_SQL = """
SELECT object_id, datestamp, ingest_seq, longitude, latitude, timestamp_utc FROM (
  SELECT *, row_number() OVER (PARTITION BY object_id, datestamp ORDER BY ingest_seq DESC) AS rn_
  FROM position_log) WHERE rn_ = 1
"""


def last_position_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each object's latest observed fix of each day."""
    return positions.last_position_by_time(_log(spark, tables_dir))


LAST_POSITION_BY_TIME_SQL = """
SELECT object_id, datestamp, ingest_seq, longitude, latitude, timestamp_utc FROM (
  SELECT *, row_number() OVER (PARTITION BY object_id, datestamp
                               ORDER BY timestamp_utc DESC, ingest_seq DESC) AS rn_
  FROM position_log) WHERE rn_ = 1
"""


def current_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each object's latest usable fix in the whole log."""
    return positions.current_positions(_log(spark, tables_dir))


CURRENT_POSITIONS_SQL = """
SELECT object_id, ingest_seq, longitude, latitude, timestamp_utc, datestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY timestamp_utc DESC, ingest_seq DESC) AS rn_
  FROM position_log
  WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(longitude) AND NOT isnan(latitude))
WHERE rn_ = 1
"""


def compare_last_position_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last fix by file arrival beside last fix by fix time, per object and day."""
    return positions.compare_last_position_rules(_log(spark, tables_dir))


COMPARE_LAST_POSITION_RULES_SQL = f"""
SELECT a.object_id, a.datestamp, a.ingest_seq AS arrival_seq, a.timestamp_utc AS arrival_time,
       t.ingest_seq AS time_seq, t.timestamp_utc AS latest_time, a.ingest_seq <> t.ingest_seq AS differs
FROM ({LAST_POSITION_BY_ARRIVAL_SQL}) a JOIN ({LAST_POSITION_BY_TIME_SQL}) t USING (object_id, datestamp)
"""


def daily_track_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per object and day, the latitude range and the smallest longitude arc
    covering every valid fix, across the antimeridian where that is shorter."""
    return extent.daily_track_extent(_log(spark, tables_dir))


DAILY_TRACK_EXTENT_SQL = """
WITH u AS (
  SELECT DISTINCT ON (object_id, ingest_seq) object_id, ingest_seq, datestamp, latitude, longitude
  FROM position_log
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT isnan(latitude) AND NOT isnan(longitude)),
g AS (
  SELECT object_id, datestamp, longitude AS e,
         lag(longitude) OVER (PARTITION BY object_id, datestamp ORDER BY longitude) AS s
  FROM u),
best AS (
  SELECT object_id, datestamp, e, s, e - s AS gap FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id, datestamp ORDER BY e - s DESC, e ASC) AS rn_
    FROM g WHERE s IS NOT NULL) WHERE rn_ = 1),
a AS (
  SELECT object_id, datestamp, count(*) AS fixes, min(latitude) AS min_latitude,
         max(latitude) AS max_latitude, min(longitude) AS lo, max(longitude) AS hi
  FROM u GROUP BY object_id, datestamp)
SELECT a.object_id, a.datestamp, fixes, min_latitude, max_latitude,
       CASE WHEN best.gap IS NULL OR lo + 360 - hi >= best.gap THEN lo ELSE best.e END AS west_longitude,
       CASE WHEN best.gap IS NULL OR lo + 360 - hi >= best.gap THEN hi ELSE best.s END AS east_longitude,
       360 - CASE WHEN best.gap IS NULL OR lo + 360 - hi >= best.gap THEN lo + 360 - hi ELSE best.gap END
         AS longitude_span
FROM a LEFT JOIN best USING (object_id, datestamp)
"""


def antimeridian_crossings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per object and day, time-ordered steps between valid fixes and how many cross ±180 each way."""
    return extent.antimeridian_crossings(_log(spark, tables_dir))


ANTIMERIDIAN_CROSSINGS_SQL = f"""
WITH u AS (
  SELECT * FROM ({DEDUPED_LOG_SQL}) d
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT isnan(latitude) AND NOT isnan(longitude)),
s AS (
  SELECT object_id, datestamp,
         longitude - lag(longitude) OVER (PARTITION BY object_id, datestamp ORDER BY {TIME_ORDER_SQL}) AS step
  FROM u)
SELECT object_id, datestamp, count(step) AS steps,
       count(*) FILTER (WHERE abs(step) > 180 AND step < 0) AS eastward_crossings,
       count(*) FILTER (WHERE abs(step) > 180 AND step > 0) AS westward_crossings
FROM s GROUP BY object_id, datestamp
"""


def coverage_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many fixes and objects fall into each map cell, at zoom levels 0 to 8."""
    return extent.coverage_map(_log(spark, tables_dir))


COVERAGE_MAP_SQL = f"""
SELECT zoom::INT AS zoom, try_cast(floor((longitude + 180) * pow(2, zoom) / 360) AS INT) % pow(2, zoom)::INT AS x,
       least(try_cast(floor((90 - latitude) * pow(2, zoom) / 180) AS INT), pow(2, zoom)::INT - 1) AS y,
       count(*) AS fixes, count(DISTINCT object_id) AS objects
FROM ({DEDUPED_LOG_SQL}) d, range(9) z(zoom)
WHERE {VALID_COORDINATES_SQL} GROUP BY ALL
"""
