"""Same-minute deduplication of the position log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackline.functions.timeparts import utc_minute

def dedupe_by_minute(fixes: DataFrame, keys: Sequence[str] = ("object_id",)) -> DataFrame:
    """Keep, per object and UTC minute, only the row written last (greatest ingest_seq).

    The archive names files by minute, so a second fix in the same minute
    replaces the first even when its coordinates are NULL or NaN. This is an
    aggregate, not a window: partial aggregation collapses each minute on the
    map side, so a busy object never lands in one task. Each column has an
    aggregate of its own, which Spark hashes; a row in a struct would be sorted.
    """
    last = [F.max_by(c, "ingest_seq").alias(c) for c in fixes.columns if c not in keys]
    kept = fixes.groupBy(*keys, utc_minute(F.col("timestamp_utc")).alias("__minute")).agg(*last)
    return kept.select(*fixes.columns)


def distinct_fixes(df: DataFrame, keys: Sequence[str] = ("object_id", "ingest_seq")) -> DataFrame:
    """One row per (object_id, ingest_seq): rows equal on these keys are copies."""
    return df.dropDuplicates(list(keys))
