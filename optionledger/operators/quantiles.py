"""Exact order statistics per group without sending a group to one task.

A fixed-size sketch first brackets the wanted rank of each group between two
of its values. Then every row is counted: below the bracket, above it, or under
its own value inside it. These counts are combined on the map side, so what
is sorted per group is the few distinct values inside the bracket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The sketch misses a rank by at most one in so many rows.
ACCURACY = 10_000
# Distance of the bracket's ends from the wanted rank, in such misses.
MARGIN = 3


def lower_quantile(df: DataFrame, group: str, value: str, q: float = 0.5, name: str = "quantile") -> DataFrame:
    """Per group, the smallest value with at least ``q`` of the group's rows at or below it.

    Null values are ignored. Returns one row per group: ``group`` and ``name``.
    """
    rows = df.where(F.col(value).isNotNull() & F.col(group).isNotNull()).select(group, value)
    number = F.col(value).cast("double")
    ends = [max(0.0, q - MARGIN / ACCURACY), min(1.0, q + MARGIN / ACCURACY)]
    brackets = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n"),
                                       F.percentile_approx(number, ends, ACCURACY).alias("_ends"))
    place = F.when(number < F.get("_ends", F.lit(0)), -1).when(number > F.get("_ends", F.lit(1)), 1).otherwise(0)
    placed = rows.join(brackets, group).withColumn("_place", place)
    counts = placed.groupBy(group, "_n", "_place", F.when(F.col("_place") == 0, F.col(value)).alias(name)).agg(
        F.count(F.lit(1)).alias("_c"))
    upto = F.sum("_c").over(Window.partitionBy(group).orderBy("_place", name))
    rank = F.ceil(F.col("_n") * F.lit(q))
    return counts.withColumn("_upto", upto).where(
        (F.col("_upto") >= rank) & (F.col("_upto") - F.col("_c") < rank)).select(group, name)
