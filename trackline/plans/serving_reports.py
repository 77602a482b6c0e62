"""Jobs over the summary store and the published serving tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.operators import serving, summaries
from trackline.plans.sqltext import (
    CURRENT_RUNS_SQL,
    CURRENT_SUMMARIES_SQL,
    restated_last_position_sql,
    restated_speed_sql,
)
from trackline.session import use_utc
from trackline.sources.tables import read_table


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def next_day_after_latest(df: DataFrame) -> dt.date:
    """The run date that follows the latest datestamp of a table: one scalar
    aggregate, so a report can default to the most recent window."""
    latest = df.agg(F.max("datestamp")).first()[0]
    if latest is None:
        raise ValueError("the table has no rows, so there is no latest day")
    return latest + dt.timedelta(days=1)


def current_speed_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary rows in force: each day's latest run only."""
    return summaries.current_speed_summaries(_table(spark, tables_dir, "speed_summaries"))


CURRENT_SPEED_SUMMARIES_SQL = CURRENT_SUMMARIES_SQL


def summary_run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and run: write time, rows, objects, NULL speeds and whether it is in force."""
    return summaries.summary_run_audit(_table(spark, tables_dir, "speed_summaries"))


SUMMARY_RUN_AUDIT_SQL = f"""
SELECT s.datestamp, s.run_id, max(written_at) AS written_at, count(*) AS rows,
       count(DISTINCT object_id) AS objects, count(*) FILTER (WHERE avg_speed IS NULL) AS null_speeds,
       s.run_id = max(c.run_id) AS is_current
FROM speed_summaries s JOIN ({CURRENT_RUNS_SQL}) c USING (datestamp)
GROUP BY s.datestamp, s.run_id
"""


def missing_summary_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object-days with fixes but no summary in force, or a summary but no fixes."""
    log = _table(spark, tables_dir, "position_log")
    return summaries.missing_summary_days(log, read_table(spark, tables_dir, "speed_summaries"))


MISSING_SUMMARY_DAYS_SQL = f"""
WITH l AS (SELECT DISTINCT object_id, datestamp FROM position_log),
c AS (SELECT DISTINCT object_id, datestamp FROM ({CURRENT_SUMMARIES_SQL}) x)
SELECT object_id, datestamp, 'no_summary' AS status FROM (SELECT * FROM l EXCEPT SELECT * FROM c)
UNION ALL
SELECT object_id, datestamp, 'no_fixes' AS status FROM (SELECT * FROM c EXCEPT SELECT * FROM l)
"""


def restated_speed_serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The speed serving table with repeated loads collapsed to the latest."""
    return serving.restate_speed_serving(_table(spark, tables_dir, "speed_serving"))


RESTATE_SPEED_SERVING_SQL = restated_speed_sql()


def restated_last_position_serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last-position serving table with repeated loads collapsed to the latest."""
    return serving.restate_last_position_serving(_table(spark, tables_dir, "last_position_serving"))


RESTATE_LAST_POSITION_SERVING_SQL = restated_last_position_sql()


def weekly_speed_trend(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """Published daily speeds of the days before as_of (default: the day after the latest)."""
    table = _table(spark, tables_dir, "speed_serving")
    as_of = as_of or next_day_after_latest(table)
    return serving.weekly_speed_trend(table, as_of, days)


WEEKLY_SPEED_TREND_SQL = """
SELECT object_id, datestamp, avg_speed FROM (
""" + restated_speed_sql(
    "datestamp BETWEEN (SELECT max(datestamp) FROM speed_serving) - 6 "
    "AND (SELECT max(datestamp) FROM speed_serving)"
) + ") w"


def recent_last_positions(spark: SparkSession, tables_dir: str, as_of=None, days: int = 3) -> DataFrame:
    """Published last positions of the days before as_of (default: the day after the latest)."""
    table = _table(spark, tables_dir, "last_position_serving")
    as_of = as_of or next_day_after_latest(table)
    return serving.recent_last_positions(table, as_of, days)


RECENT_LAST_POSITIONS_SQL = """
SELECT object_id, datestamp, longitude, latitude, timestamp_utc FROM (
""" + restated_last_position_sql(
    "datestamp BETWEEN (SELECT max(datestamp) FROM last_position_serving) - 2 "
    "AND (SELECT max(datestamp) FROM last_position_serving)"
) + ") w"


def fleet_daily_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: objects published, how many reported a speed and their mean."""
    return serving.fleet_daily_speed(_table(spark, tables_dir, "speed_serving"))


FLEET_DAILY_SPEED_SQL = f"""
SELECT datestamp, count(*) AS objects, count(avg_speed) AS reporting, avg(avg_speed) AS mean_speed
FROM ({restated_speed_sql()}) r GROUP BY datestamp
"""


def speed_rolling_7day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per published object-day, the mean published speed over the 7 days ending that day."""
    return serving.speed_rolling_7day(_table(spark, tables_dir, "speed_serving"))


SPEED_ROLLING_7DAY_SQL = f"""
SELECT object_id, datestamp,
       avg(avg_speed) OVER w AS rolling_speed, count(avg_speed) OVER w AS days_used
FROM ({restated_speed_sql()}) r
WINDOW w AS (PARTITION BY object_id ORDER BY datestamp
             RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""


def serving_duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per serving table and day: rows, objects, repeated loads and conflicting reloads."""
    return serving.serving_duplicate_audit(
        _table(spark, tables_dir, "speed_serving"), read_table(spark, tables_dir, "last_position_serving")
    )


SERVING_DUPLICATE_AUDIT_SQL = """
WITH s AS (SELECT datestamp, object_id, count(*) AS n, count(DISTINCT (avg_speed,)) AS v
           FROM speed_serving GROUP BY ALL),
p AS (SELECT datestamp, object_id, count(*) AS n,
             count(DISTINCT (longitude, latitude, timestamp_utc)) AS v
      FROM last_position_serving GROUP BY ALL)
SELECT 'speed_serving' AS target, datestamp, sum(n)::BIGINT AS rows, count(*) AS objects,
       count(*) FILTER (WHERE n > 1) AS repeated, count(*) FILTER (WHERE v > 1) AS conflicting
FROM s GROUP BY datestamp
UNION ALL
SELECT 'last_position_serving', datestamp, sum(n)::BIGINT, count(*),
       count(*) FILTER (WHERE n > 1), count(*) FILTER (WHERE v > 1)
FROM p GROUP BY datestamp
"""


def reconcile_serving_with_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published speeds checked against the summaries in force, per object and day."""
    return serving.reconcile_serving_with_summaries(
        _table(spark, tables_dir, "speed_serving"), read_table(spark, tables_dir, "speed_summaries")
    )


RECONCILE_SERVING_WITH_SUMMARIES_SQL = f"""
SELECT coalesce(s.object_id, c.object_id) AS object_id, coalesce(s.datestamp, c.datestamp) AS datestamp,
       s.avg_speed AS serving_speed, c.avg_speed AS summary_speed,
       CASE WHEN s.object_id IS NULL THEN 'missing_in_serving'
            WHEN c.object_id IS NULL THEN 'missing_in_summaries'
            WHEN (s.avg_speed IS NULL AND c.avg_speed IS NULL)
              OR abs(s.avg_speed - c.avg_speed) <= 1e-9 * greatest(abs(s.avg_speed), abs(c.avg_speed))
            THEN 'match' ELSE 'mismatch' END AS status
FROM ({restated_speed_sql()}) s
FULL OUTER JOIN ({CURRENT_SUMMARIES_SQL}) c ON s.object_id = c.object_id AND s.datestamp = c.datestamp
"""
