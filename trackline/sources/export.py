"""CSV extracts for the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Instants are written with their UTC offset so a reader in any zone gets them back.
CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX",
    "dateFormat": "yyyy-MM-dd",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write a CSV folder; each of its files begins with a header row."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an extract back with its schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
