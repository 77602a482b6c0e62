"""The reporting database: both serving tables under names that SQL can query."""

from pyspark.sql import DataFrame, SparkSession

from trackline.session import new_run_dir, use_utc
from trackline.sources.serving import (
    ServingTables,
    create_serving_tables,
    load_avg_speed,
    load_last_position,
    register_loads,
)
from trackline.sources.tables import read_table

# Per object and day, the latest load of either table and how many there were.
DAILY_REPORT_SQL = """
WITH s AS (
  SELECT object_id, datestamp, avg_speed, row_number() OVER (PARTITION BY object_id, datestamp ORDER BY loaded_at DESC) AS n
  FROM {avg_speed}),
p AS (
  SELECT object_id, datestamp, longitude, latitude, timestamp_utc,
         row_number() OVER (PARTITION BY object_id, datestamp ORDER BY loaded_at DESC) AS n
  FROM {last_position}),
sl AS (SELECT object_id, datestamp, count(DISTINCT loaded_at) AS loads FROM {avg_speed} GROUP BY object_id, datestamp),
pl AS (SELECT object_id, datestamp, count(DISTINCT loaded_at) AS loads FROM {last_position} GROUP BY object_id, datestamp)
SELECT object_id, datestamp, s.avg_speed, coalesce(sl.loads, 0) AS speed_loads,
       p.longitude, p.latitude, p.timestamp_utc, coalesce(pl.loads, 0) AS position_loads
FROM (SELECT * FROM s WHERE n = 1) s JOIN sl USING (object_id, datestamp)
FULL JOIN ((SELECT * FROM p WHERE n = 1) p JOIN pl USING (object_id, datestamp)) USING (object_id, datestamp)
"""


def load_reporting_database(
    spark: SparkSession, speed: DataFrame, last_position: DataFrame, database: str, tables: ServingTables
) -> DataFrame:
    """Create the tables ``avg_speed`` and ``last_position`` of ``database`` if they are
    missing, load all given rows, repeated loads included, and return the daily
    report that SQL gives over them. Loading the same rows again changes nothing:
    the days they hold are replaced."""
    use_utc(spark)
    create_serving_tables(spark, tables, database)
    load_avg_speed(speed, tables)
    load_last_position(last_position, tables)
    register_loads(spark, database)
    return spark.sql(DAILY_REPORT_SQL.format(avg_speed=f"{database}.avg_speed", last_position=f"{database}.last_position"))


def build_reporting_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the published history into a new reporting database and report from it."""
    run = new_run_dir(spark, "reporting")
    return load_reporting_database(
        spark,
        read_table(spark, tables_dir, "speed_serving"),
        read_table(spark, tables_dir, "last_position_serving"),
        f"reporting_{run.rsplit('/', 1)[-1]}",
        ServingTables.under(run),
    )


BUILD_REPORTING_DATABASE_SQL = DAILY_REPORT_SQL.format(avg_speed="speed_serving", last_position="last_position_serving")
