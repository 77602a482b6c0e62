"""Structured Streaming versions of the ingest, daily summary and publish jobs.

Each job is a ``foreachBatch`` sink over a file stream. A micro-batch is
handed to the same DataFrame operators the batch jobs use, and every write it
makes is either a dynamic overwrite of the partitions it owns or an append
guarded by an anti-join, so replaying a batch after a failure changes nothing.
Progress lives in the stream's checkpoint plus small bookkeeping tables under
the job's state folder, both of which must sit on storage every executor and
the driver can reach.
"""

from trackline.streaming.daily_speed import start_daily_speed
from trackline.streaming.ingest import start_ingest
from trackline.streaming.publish import start_publish

__all__ = ["start_daily_speed", "start_ingest", "start_publish"]
