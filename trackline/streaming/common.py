"""Shared pieces of the streaming jobs."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trackline.session import use_utc


def start(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ``handle`` as a foreachBatch sink with its checkpoint.

    available_now processes what has landed, in as many micro-batches as the
    source's limits ask for, then stops; otherwise the query keeps running,
    on ``processing_time`` if given.
    """
    use_utc(stream.sparkSession)
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handle)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def attempt_dir(state: str, batch_id: int) -> str:
    """A fresh folder for one attempt at one micro-batch: a replay gets its own."""
    return f"{state}/work/batch={batch_id}/{uuid.uuid4().hex}"


def overwrite_partitions(df: DataFrame, path: str, *partitions: str) -> None:
    """Replace exactly the partitions present in ``df``; a replay of the same
    rows rewrites the same partitions with the same content."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )
