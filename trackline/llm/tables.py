"""Reading text tables and keeping intermediate results in the shared folder."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.session import new_run_dir
from trackline.sources.tables import table_path


# Texts that Spark hands to Python at a time. Its default suits rows of numbers.
BATCH_TEXTS = 1_000


def read_texts(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` with the schema found in its files. Also sets the
    session to hand rows to Python in batches that suit whole texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_TEXTS)
    return spark.read.parquet(table_path(folder, name))


def whole_text(column: str = "text") -> Column:
    """The whole text; NULL counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart that share an id, or have none, by their texts; only copies
    of a row share a key. Spark takes keys with a NULL id for equal too."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def staged(df: DataFrame, job: str, path: str | None = None) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder, or to ``path``, and read it back.

    Cuts the lineage: executors lost later cost no recomputation of ``df``.
    """
    path = path or new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def list_array(rows: list[np.ndarray | None], dtype: type) -> pa.Array:
    """An Arrow array of arrays, made from their numbers all at once."""
    ends = np.cumsum([0, *(0 if row is None else len(row) for row in rows)], dtype=np.int32)
    numbers = pa.array(np.concatenate([np.array([], dtype=dtype), *(row for row in rows if row is not None)]))
    absent = pa.array([row is None for row in rows], pa.bool_())
    return pa.ListArray.from_arrays(ends, numbers, mask=absent)


def shuffle_partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


# A table of at most so many short rows is sent whole to every executor.
BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, marked for broadcast if counting finds at most ``rows`` rows; a
    larger one is joined by shuffling."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
