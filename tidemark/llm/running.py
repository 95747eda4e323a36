"""Running totals over groups of any size, in two levels.

A window over a whole group would put a source that holds a third of all rows
into one task. Here the rows of a group are cut into buckets along their order,
the buckets' sums are accumulated first, and the window runs inside a bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 20_000


def shuffle_position(key: Column, seed: int) -> Column:
    """A repeatable pseudo-random number from 0 up to 1 for each key."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11)
    return bits / F.lit(float(1 << 53))


def with_running_total(
    df: DataFrame,
    group: Sequence[str],
    position: Column,
    value: Column,
    total: str,
    group_total: str,
    ties: Sequence[Column] = (),
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add the running total of ``value`` in each group, and the group's total.

    ``position`` leads the order. It must spread the rows of a group about
    evenly from 0 to 1, for it also cuts the group into buckets. Rows that are
    equal in ``position`` and ``ties`` share one running total. NULL group
    values form a group; an empty table stays empty.
    """
    buckets = max(1, -(-df.count() // rows_per_bucket))
    bucketed = df.withColumns(
        {
            "_position": position,
            "_bucket": F.least(F.floor(position * buckets), F.lit(buckets - 1)),
            "_value": value,
        }
    )
    sums = bucketed.groupBy(*group, "_bucket").agg(F.sum("_value").alias("_sum"))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        *(F.col(c).alias(f"_of_{i}") for i, c in enumerate(group)),
        F.col("_bucket").alias("_at"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_sum").over(whole).alias(group_total),
    )
    same = F.col("_bucket") == F.col("_at")
    for i, c in enumerate(group):
        same &= F.col(c).eqNullSafe(F.col(f"_of_{i}"))
    inside = (
        Window.partitionBy(*group, "_bucket")
        .orderBy("_position", *ties)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    if ties:
        inside = Window.partitionBy(*group, "_bucket").orderBy("_position", *ties)
    return (
        bucketed.withColumn("_inside", F.sum("_value").over(inside))
        .join(starts, same)
        .withColumn(total, F.col("_before") + F.col("_inside"))
        .drop("_position", "_bucket", "_value", "_inside", "_before", "_at", *(f"_of_{i}" for i in range(len(group))))
    )
