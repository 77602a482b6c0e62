"""Predecessors and running totals in a sort order.

Groups of a bounded size, such as an object's fixes of one day, take a plain
``lag``: :func:`with_previous_in_group`.

An object's fixes of all days have no such bound, and one busy object can hold a
large share of them; one task would carry it alone. In :func:`with_previous` the
rows are therefore first range-partitioned on the full (group, order) key: Spark
samples the key distribution and cuts it into slices of similar size, so a hot
group is spread over many slices while small groups share one. ``lag`` then runs
inside each (group, slice). Only the first row of a slice needs a row of an
earlier one: a second ``lag`` runs over the first and last rows of a group's
slices, a few rows for each.

:func:`with_running_total` adds up pieces of a group on their own, such as days,
and then the totals of the pieces.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLICE = "__slice"
_PLACE = "__place"
_EDGE = "__edge"
_WITHIN = "__within_"
_TOTAL = "__total"
_EARLIER = "__earlier"


def with_previous_in_group(
    df: DataFrame, by: Sequence[str], order: Sequence[str], values: Sequence[str], prefix: str = "prev_"
) -> DataFrame:
    """As :func:`with_previous`, for groups that each fit in one task."""
    track = Window.partitionBy(*by).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.select("*", *[F.lag(v).over(track).alias(prefix + v) for v in values])


def with_previous(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    prefix: str = "prev_",
    slices: int | None = None,
) -> DataFrame:
    """Add ``prefix + v`` for every column ``v`` in ``values``: its value on the
    row just before in ascending ``order`` (NULL first, NaN last) within ``by``.

    The first row of each group gets NULL. ``order`` should be a total order
    within a group; rows that tie on it must be interchangeable. ``slices`` is
    the number of range partitions, spark.sql.shuffle.partitions if not given:
    as in any shuffle, choose it so that a slice fits in a task's memory.
    """
    by, order, values = list(by), list(order), list(values)
    keys = [F.col(c).asc_nulls_first() for c in by + order]
    ranged = df.repartitionByRange(slices, *keys) if slices else df.repartitionByRange(*keys)
    # Slice numbers are taken once, from the one shuffle that made the slices.
    ranged = ranged.withColumn(_SLICE, F.spark_partition_id())

    within = Window.partitionBy(*by, _SLICE).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    placed = ranged.select(
        "*",
        *[F.lag(v).over(within).alias(_WITHIN + v) for v in values],
        F.row_number().over(within).alias(_PLACE),
        F.lead(F.lit(False), 1, True).over(within).alias(_EDGE),
    )
    # -1 brings a group's edge rows together; all others stay in their slices.
    edge = F.when(F.col(_EDGE) | (F.col(_PLACE) == 1), F.lit(-1)).otherwise(F.col(_SLICE))
    across = Window.partitionBy(*by, _EDGE).orderBy(_SLICE, _PLACE)
    return placed.withColumn(_EDGE, edge).select(
        *[F.col(c) for c in df.columns],
        *[
            F.when(F.col(_PLACE) == 1, F.lag(v).over(across)).otherwise(F.col(_WITHIN + v)).alias(prefix + v)
            for v in values
        ],
    )


def with_running_total(
    df: DataFrame, by: Sequence[str], piece: str, order: Sequence[str], amount: Column, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over a group's rows up to and including this
    one. Rows are in ascending ``piece``, then ``order``; no piece may be NULL. Only the
    rows of one piece, and one total for each piece of a group, share a task."""
    pieces = df.groupBy(*by, piece).agg(F.sum(amount).alias(_TOTAL))
    before = Window.partitionBy(*by).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(*by, piece, F.sum(_TOTAL).over(before).alias(_EARLIER))
    within = Window.partitionBy(*by, piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = df.withColumn(name, F.sum(amount).over(within)).join(pieces, [*by, piece])
    total = F.when(F.col(_EARLIER).isNull(), F.col(name)).otherwise(F.col(name) + F.col(_EARLIER))
    return summed.select(*df.columns, total.alias(name))
