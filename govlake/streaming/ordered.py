"""Exactly-once micro-batch plumbing and per-event lateness for file streams.

Every micro-batch writes its outputs under ``batch_id=<n>`` with overwrite,
so when a query restarts from its checkpoint and replays the last batch, the
replay replaces that batch's output instead of adding to it.

Lateness is decided per event, in arrival order: an event is late when its
event time is more than ``delay`` before the largest event time among the
events that arrived before it.  The running maximum is a prefix maximum:
per arrival bucket first (a small aggregate), then within each bucket, so
no single task has to see a whole micro-batch in order.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from govlake.sources.keyed import _fs


def read_arrivals(spark: SparkSession, source_dir: str, schema: str, files_per_batch: int | None) -> DataFrame:
    """The parquet files of a folder as a stream; without ``files_per_batch`` a batch takes all files that are there."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def batch_path(out_dir: str, name: str, batch_id: int) -> str:
    return os.path.join(out_dir, name, f"batch_id={batch_id}")


def write_batch(df: DataFrame, out_dir: str, name: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(out_dir, name, batch_id))


def read_batches(spark: SparkSession, out_dir: str, name: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows written by earlier batches (all batches when ``before`` is None)."""
    root = os.path.join(out_dir, name)
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return spark.createDataFrame([], schema + ", batch_id int")
    df = spark.read.schema(schema + ", batch_id int").option("basePath", root).parquet(root)
    return df if before is None else df.where(F.col("batch_id") < before)


def prefix_max_before(df: DataFrame, order_cols: list[str], value_col: str, bucket: Column) -> DataFrame:
    """Adds ``prev_max``: the largest ``value_col`` over rows strictly earlier in ``order_cols`` order.

    Of rows with equal ``order_cols``, which are copies, one stays. Rows are
    grouped into arrival buckets; bucket maxima are combined with a small
    ordered pass. Copies share a bucket and are neighbours there, so they are
    found by the same window as the exact prefix, after one shuffle.
    """
    tagged = df.withColumn("_bucket", bucket)
    per_bucket = tagged.groupBy("_bucket").agg(F.max(value_col).alias("_bmax"))
    carried = per_bucket.withColumn(
        "_carry", F.max("_bmax").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_bucket", "_carry")
    ordered = Window.partitionBy("_bucket").orderBy(*order_cols)
    place = F.struct(*order_cols)
    out = tagged.join(carried, "_bucket").select(
        "*",
        F.max(value_col).over(ordered.rowsBetween(Window.unboundedPreceding, -1)).alias("_inner"),
        F.lag(place).over(ordered).eqNullSafe(place).alias("_copy"),
    )
    return out.where(~F.col("_copy")).withColumn("prev_max", F.greatest("_carry", "_inner")).drop("_bucket", "_carry", "_inner", "_copy")
