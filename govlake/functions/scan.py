"""Running aggregates within a key, without gathering a key into one task.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one
task, so a key holding a third of the rows makes one task do a third of the
work.  ``prefix_before`` computes the same running aggregates in parallel:

1. range-partition the rows on (key, order), so a large key is cut into
   several contiguous slices of similar size, and checkpoint them to the
   shared folder: range bounds come from a seeded sample that differs between
   executions, so the slices are fixed once and both reads below (and any
   recomputation after a lost executor) see the same slice of every row;
2. run the window inside each (slice, key) piece;
3. total each (slice, key) piece (one row per piece) and carry the totals of
   earlier slices forward with a window over those small rows;
4. combine the carried value with the in-slice value.

Only associative aggregates (count, sum, min, max) split this way.  The order
must be total (end it with a unique column) so the slices are reproducible.

Slicing costs a checkpoint and a few small stages, so it is used only when a
key is large: the largest key's row count is measured first (one aggregate
with map-side merging), and while it stays within ``MAX_KEY_ROWS`` the plain
window runs instead.  Both paths give the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from govlake.session import shared_dir

_AGG = {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max}
# Rows of one key that a single task may scan with a plain window.
MAX_KEY_ROWS = 2_000_000
# How the totals of earlier slices combine.
_CARRY = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}


def _combine(kind: str, inner: Column, carried: Column) -> Column:
    if kind == "count":
        return (F.coalesce(inner, F.lit(0)) + F.coalesce(carried, F.lit(0))).cast("bigint")
    if kind == "sum":
        return F.when(inner.isNull(), carried).when(carried.isNull(), inner).otherwise(inner + carried)
    if kind == "min":
        return F.least(inner, carried)
    return F.greatest(inner, carried)


def largest_key_rows(df: DataFrame, keys: list[str]) -> int:
    """Row count of the largest key (0 for no rows)."""
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def _window_value(kind: str, value: Column) -> Column:
    return value.cast("bigint") if kind == "count" else value


def prefix_before(
    df: DataFrame,
    keys: list[str],
    order: list,
    values: list[tuple[str, str, Column]],
    slices: int | None = None,
    max_key_rows: int | None = None,
    sliced: bool | None = None,
) -> DataFrame:
    """Adds, per row, aggregates over the rows of its key strictly before it.

    ``values`` lists ``(name, kind, expr)`` with kind one of count, sum, min,
    max; count counts non-null ``expr``.  Rows with no earlier row get 0 for
    count and null otherwise.  ``order`` holds column names or sort
    expressions and must order the rows of a key totally.  ``sliced`` forces
    the choice (a caller that measured its keys once passes it on); left
    unset, the largest key is measured against ``max_key_rows`` (by default
    ``MAX_KEY_ROWS``).
    """
    if sliced is None:
        sliced = largest_key_rows(df, keys) > (MAX_KEY_ROWS if max_key_rows is None else max_key_rows)
    if not sliced:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.select("*", *[_window_value(kind, _AGG[kind](expr).over(w)).alias(name) for name, kind, expr in values])
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    base = df.select("*", *[expr.alias(f"_v_{name}") for name, _, expr in values])
    shared_dir(df.sparkSession)
    sliced = base.repartitionByRange(n, *keys, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()

    inner_w = Window.partitionBy("_slice", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.select("*", *[_AGG[kind](f"_v_{name}").over(inner_w).alias(f"_in_{name}") for name, kind, _ in values])

    totals = sliced.groupBy("_slice", *keys).agg(*[_AGG[kind](f"_v_{name}").alias(f"_t_{name}") for name, kind, _ in values])
    across_w = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        F.col("_slice").alias("_c_slice"),
        *[F.col(k).alias(f"_c_key_{i}") for i, k in enumerate(keys)],
        *[_CARRY[kind](f"_t_{name}").over(across_w).alias(f"_c_{name}") for name, kind, _ in values],
    )
    cond = local["_slice"] == carried["_c_slice"]
    for i, k in enumerate(keys):
        cond = cond & local[k].eqNullSafe(carried[f"_c_key_{i}"])
    joined = local.join(carried, cond, "left")
    out = joined.select(
        *df.columns,
        *[_combine(kind, F.col(f"_in_{name}"), F.col(f"_c_{name}")).alias(name) for name, kind, _ in values],
    )
    return out


def number_within(
    df: DataFrame,
    keys: list[str],
    order: list,
    name: str,
    slices: int | None = None,
    max_key_rows: int | None = None,
    sliced: bool | None = None,
) -> DataFrame:
    """1-based position of each row within its key in ``order`` (a skew-proof row_number)."""
    counted = prefix_before(df, keys, order, [(name, "count", F.lit(1))], slices, max_key_rows, sliced)
    return counted.withColumn(name, (F.col(name) + 1).cast("int"))
