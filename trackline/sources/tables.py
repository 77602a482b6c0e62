"""Named tables in a folder, read with their fixed schemas."""

from pyspark.sql import DataFrame, SparkSession

from trackline.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))

