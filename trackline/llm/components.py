"""Connected components of a graph held in a DataFrame of links.

Alternates two steps until nothing changes: every node's larger neighbours are
linked to its smallest one, then its smaller neighbours are. Both only need each
node's smallest neighbour. For the few nodes that hold a good share of all links,
such as the root of a large component, it is sent to every task, and their links
stay where they are; all others are joined by node. Each round is written to the
shared checkpoint folder.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackline.llm.tables import staged
from trackline.session import new_run_dir, remove_folder

# A node with more than one in so many links is a hub, so there are fewer hubs.
HUB_SHARE = 2_000


def _with_least(links: DataFrame, total: int) -> DataFrame:
    """``links`` with ``m``, the smallest ``v`` of each ``u``."""
    least = links.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
    hubs = F.broadcast(least.where(F.col("n") > total / HUB_SHARE).select("u", "m"))
    others = links.join(hubs.select("u"), "u", "left_anti").join(least.where(F.col("n") <= total / HUB_SHARE).select("u", "m"), "u")
    return links.join(hubs, "u").unionByName(others)


def _large_star(links: DataFrame, total: int) -> DataFrame:
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    linked = _with_least(both, 2 * total).where("v > u")
    return linked.select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()


def _small_star(links: DataFrame, total: int) -> DataFrame:
    # Every link runs from the larger node u to the smaller node v.
    linked = _with_least(links, total)
    moved = linked.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(linked.select("u", F.col("m").alias("v"))).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(links: DataFrame, job: str = "components") -> DataFrame:
    """``links`` has two columns u and v of one ordered type, in any order and
    with repeats. Returns (node, component) for every linked node, where
    component is the smallest node that can be reached from it."""
    links = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v")
    spark, folder = links.sparkSession, new_run_dir(links.sparkSession, job)
    links = staged(links.distinct(), job, f"{folder}/0")
    seen, turn = None, 0
    while (now := _fingerprint(links)) != seen:
        seen, turn = now, turn + 1
        links = staged(_small_star(_large_star(links, now[0]), now[0]), job, f"{folder}/{turn}")
        remove_folder(spark, f"{folder}/{turn - 1}")
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
