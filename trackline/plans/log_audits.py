"""Audit jobs over the position log."""

from pyspark.sql import DataFrame, SparkSession

from trackline.operators import audits
from trackline.session import use_utc
from trackline.sources.tables import read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "position_log")


# One row per (object_id, ingest_seq): rows equal on these keys are copies.
_DISTINCT_LOG = "SELECT DISTINCT ON (object_id, ingest_seq) * FROM position_log"


def coordinate_range_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged fixes whose coordinates are NULL, NaN or out of range."""
    return audits.coordinate_range_audit(_log(spark, tables_dir))


COORDINATE_RANGE_AUDIT_SQL = f"""
SELECT * FROM (
  SELECT object_id, ingest_seq, datestamp, longitude, latitude,
    CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'null'
         WHEN isnan(latitude) OR isnan(longitude) THEN 'nan'
         WHEN latitude < -90 OR latitude > 90 THEN 'latitude_range'
         WHEN longitude < -180 OR longitude > 180 THEN 'longitude_range' END AS problem
  FROM ({_DISTINCT_LOG}) d) WHERE problem IS NOT NULL
"""


def misfiled_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged fixes filed under a day other than the UTC date of their fix time."""
    return audits.misfiled_fixes(_log(spark, tables_dir))


MISFILED_FIXES_SQL = f"""
SELECT object_id, ingest_seq, datestamp, CAST(timezone('UTC', timestamp_utc) AS DATE) AS event_date,
       timestamp_utc, source_key
FROM ({_DISTINCT_LOG}) d WHERE datestamp <> CAST(timezone('UTC', timestamp_utc) AS DATE)
"""


def late_fix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, fixes written after the daily job's 01:30 UTC cut-off."""
    return audits.late_fix_report(_log(spark, tables_dir))


LATE_FIX_REPORT_SQL = """
WITH m AS (SELECT datestamp, object_id,
                  epoch(written_at) - (epoch(CAST(datestamp AS TIMESTAMP)) + 86400 + 5400) AS late_by
           FROM position_log)
SELECT datestamp, count(*) AS fixes, count(*) FILTER (WHERE late_by > 0) AS late_fixes,
       count(DISTINCT object_id) FILTER (WHERE late_by > 0) AS late_objects,
       CAST(max(late_by) FILTER (WHERE late_by > 0) AS BIGINT) AS max_late_seconds
FROM m GROUP BY datestamp
"""


def poll_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per object and day, fixes and the UTC hours with and without one."""
    return audits.poll_coverage(_log(spark, tables_dir))


POLL_COVERAGE_SQL = """
SELECT object_id, datestamp, count(*) AS fixes, count(DISTINCT ingest_seq) AS distinct_fixes,
       CAST(count(DISTINCT hour(timezone('UTC', timestamp_utc))) AS INTEGER) AS hours_covered,
       CAST(24 - count(DISTINCT hour(timezone('UTC', timestamp_utc))) AS INTEGER) AS missing_hours
FROM position_log GROUP BY object_id, datestamp
"""


def poll_gaps(spark: SparkSession, tables_dir: str, max_gap_seconds: int = 5400) -> DataFrame:
    """Stretches longer than max_gap_seconds without a fix, per object, across days."""
    return audits.poll_gaps(_log(spark, tables_dir), max_gap_seconds)


POLL_GAPS_SQL = """
SELECT object_id, prev_t AS gap_start, t AS gap_end, CAST(epoch(t) - epoch(prev_t) AS BIGINT) AS gap_seconds
FROM (SELECT object_id, t, lag(t) OVER (PARTITION BY object_id ORDER BY t) AS prev_t
      FROM (SELECT DISTINCT object_id, timestamp_utc AS t FROM position_log) d) p
WHERE epoch(t) - epoch(prev_t) > 5400
"""


def arrival_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, exact count and maximum of the upload delay with approximate percentiles."""
    return audits.arrival_delay_quantiles(_log(spark, tables_dir))


# Exact nearest-rank percentiles: the delay at rank ceil(q * fixes).
ARRIVAL_DELAY_QUANTILES_SQL = f"""
WITH d AS (SELECT datestamp, CAST(epoch(written_at) - epoch(timestamp_utc) AS BIGINT) AS delay
           FROM ({_DISTINCT_LOG}) x),
r AS (SELECT datestamp, delay, row_number() OVER (PARTITION BY datestamp ORDER BY delay) AS rk,
             count(*) OVER (PARTITION BY datestamp) AS n FROM d)
SELECT datestamp, max(n) AS fixes, max(delay) AS max_delay,
       max(delay) FILTER (WHERE rk = ceil(0.50 * n)) AS p50,
       max(delay) FILTER (WHERE rk = ceil(0.95 * n)) AS p95,
       max(delay) FILTER (WHERE rk = ceil(0.99 * n)) AS p99
FROM r GROUP BY datestamp
"""


def fix_storage_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive key every logged fix is filed under."""
    return audits.fix_storage_key(_log(spark, tables_dir))


FIX_STORAGE_KEY_SQL = f"""
SELECT object_id, ingest_seq,
       'obj=' || object_id || '/' || strftime(timezone('UTC', timestamp_utc), '%Y-%m-%d') || '/fix_' ||
       strftime(timezone('UTC', timestamp_utc), '%Y-%m-%d_%H:%M') || '.gz.parquet' AS storage_key
FROM ({_DISTINCT_LOG}) d
"""


def archive_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per archive file key with its object, day, minute, write time and writes."""
    return audits.archive_listing(_log(spark, tables_dir))


ARCHIVE_LISTING_SQL = """
WITH f AS (SELECT source_key, max(written_at) AS last_modified, count(*) AS writes,
                  max(ingest_seq) AS last_ingest_seq, string_split(source_key, '/') AS parts
           FROM position_log GROUP BY source_key)
SELECT source_key,
       CASE WHEN starts_with(parts[-3], 'obj=') THEN TRY_CAST(substr(parts[-3], 5) AS BIGINT) END AS object_id,
       TRY_CAST(try_strptime(parts[-2], '%Y-%m-%d') AS DATE) AS folder_day,
       timezone('UTC', try_strptime(regexp_extract(parts[-1], '^fix_(\\d{4}-\\d{2}-\\d{2}_\\d{2}:\\d{2})', 1),
                                    '%Y-%m-%d_%H:%M')) AS key_minute,
       last_modified, writes, last_ingest_seq
FROM f
"""
