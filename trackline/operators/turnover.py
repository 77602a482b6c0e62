"""Which objects come back: counts of distinct objects from small daily digests.

A digest is a theta sketch of a day's objects. It holds every object while there are
few and a fixed number of hashes beyond that, so its size is bounded. Digests of
several days combine to one of all of them, and two digests tell how many objects
they share, without the log.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hashes kept, as a power of two: 128 KB a day and a standard error below 1 percent.
DIGEST_SIZE = 14


def daily_digests(fixes: DataFrame) -> DataFrame:
    """One digest of the objects in each day folder of the log."""
    return fixes.groupBy("datestamp").agg(F.theta_sketch_agg("object_id", DIGEST_SIZE).alias("objects"))


def returning_objects(digests: DataFrame) -> DataFrame:
    """For every two weeks, from Monday to Sunday, that have digests: the objects seen in
    each and in both. The figures are exact up to some ten thousand objects."""
    latest = F.lit(digests.agg(F.max("datestamp")).first()[0]).cast("date")
    weeks = digests.groupBy(F.trunc("datestamp", "week").cast("date").alias("week"))
    weeks = weeks.agg(F.theta_union_agg("objects", DIGEST_SIZE).alias("objects"))
    # Every week is paired with those after it by their dates.
    later = F.expr("week + interval 7 days").cast("date")
    earlier = weeks.where(later <= latest).select(
        F.col("week").alias("week_a"),
        F.col("objects").alias("a"),
        F.explode(F.sequence(later, latest, F.expr("interval 7 days"))).alias("week_b"),
    )
    pairs = earlier.join(weeks.select(F.col("week").alias("week_b"), F.col("objects").alias("b")), "week_b")
    return pairs.select(
        "week_a",
        "week_b",
        F.theta_sketch_estimate("a").alias("objects_a"),
        F.theta_sketch_estimate("b").alias("objects_b"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("returning"),
    )
