"""trackline: position-feed analytics on Spark.

Turns raw JSON position reports into a typed, day-partitioned position log,
measures great-circle segment distances, computes daily average speeds and
each day's last known position, and publishes them as reporting tables.
Every operator is a DataFrame transform built from Spark SQL built-ins, so
it runs unchanged on a laptop or a large cluster, in batch or streaming.
"""

__version__ = "0.1.0"
