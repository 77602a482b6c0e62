"""Shared pieces of the SQL statements of the jobs."""


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Haversine distance in km (R = 6371) with the term above 1 read as 1."""
    h = (
        f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * "
        f"pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))"
    )
    return f"(2 * 6371.0 * asin(sqrt(CASE WHEN {h} > 1 AND NOT isnan({h}) THEN 1.0 ELSE {h} END)))"


COORDINATE_ORDER_SQL = (
    "latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, timestamp_utc ASC, ingest_seq ASC"
)
TIME_ORDER_SQL = "timestamp_utc ASC, ingest_seq ASC"

# Same-minute rewrites dropped: per object and UTC minute the greatest ingest_seq.
DEDUPED_LOG_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (
    PARTITION BY object_id, floor(epoch(timestamp_utc) / 60) ORDER BY ingest_seq DESC) AS rn_
  FROM position_log) WHERE rn_ = 1
"""


def segments_sql(source: str, order: str) -> str:
    return f"""
SELECT object_id, ingest_seq, datestamp, longitude, latitude, timestamp_utc,
       prev_latitude, prev_longitude,
       {haversine_sql('prev_latitude', 'prev_longitude', 'latitude', 'longitude')} AS distance_km
FROM (
  SELECT *, lag(latitude) OVER w AS prev_latitude, lag(longitude) OVER w AS prev_longitude
  FROM ({source}) src
  WINDOW w AS (PARTITION BY object_id, datestamp ORDER BY {order})
) paired
"""


def restated_speed_sql(where: str = "TRUE") -> str:
    return f"""
SELECT object_id, datestamp, avg_speed, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY object_id, datestamp
    ORDER BY loaded_at DESC, (avg_speed IS NOT NULL) DESC, avg_speed DESC NULLS LAST) AS rn_
  FROM speed_serving WHERE {where}) WHERE rn_ = 1
"""


def restated_last_position_sql(where: str = "TRUE") -> str:
    return f"""
SELECT object_id, datestamp, longitude, latitude, timestamp_utc, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY object_id, datestamp
    ORDER BY loaded_at DESC, timestamp_utc DESC NULLS LAST, longitude DESC NULLS LAST,
             latitude DESC NULLS LAST) AS rn_
  FROM last_position_serving WHERE {where}) WHERE rn_ = 1
"""


# The run in force for each day: greatest written_at, ties to the greater run_id.
CURRENT_RUNS_SQL = """
SELECT datestamp, run_id FROM (
  SELECT datestamp, run_id, row_number() OVER (
    PARTITION BY datestamp ORDER BY written_at DESC, run_id DESC) AS rn_
  FROM speed_summaries) WHERE rn_ = 1
"""

CURRENT_SUMMARIES_SQL = f"""
SELECT DISTINCT s.object_id, s.datestamp, s.avg_speed, s.run_id
FROM speed_summaries s JOIN ({CURRENT_RUNS_SQL}) c USING (datestamp, run_id)
"""

# NaN is named, as the ranges that files state for a column leave it out.
VALID_COORDINATES_SQL = "abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT isnan(latitude) AND NOT isnan(longitude)"
