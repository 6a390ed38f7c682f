"""Running totals within groups of any size, in a reproducible random order, with DataFrame operations only.

Rows of a group are ordered by a uniform 64-bit key. Equal ranges of that key
form slices of about equal size, so even a group with a third of all rows is
spread over many tasks: totals are taken per slice, summed up over the few
slices of each group, and added to the running total inside each slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slices of each group; a slice is the unit that one task sorts.
SLICES = 1024


def shuffle_key(seed: int, *columns: str) -> Column:
    """A uniform key that depends on the seed and the columns' values alone."""
    return F.xxhash64(F.lit(seed), *columns)


def total_before(df: DataFrame, group: str, key: str, tie: list[str], value: Column, name: str, slices: int = SLICES) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that come earlier by ``key``, then ``tie``.

    Null groups form one group. Rows equal in all these columns count one
    after the other, in either order.
    """
    cut = F.shiftright(key, 64 - (slices.bit_length() - 1))
    rows = df.withColumns({"_slice": cut, "_value": value})
    sums = rows.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_at")).agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_group", "_at", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carry"))
    inside = Window.partitionBy(group, "_slice").orderBy(key, *tie).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(sums, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_at")))
        .withColumn(name, F.col("_carry") + F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .drop("_slice", "_value", "_group", "_at", "_carry")
    )
