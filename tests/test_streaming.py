"""Stream batches and keyed tables are written by many tasks into few files; all rows are made up for the tests."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from govlake.sources.label_events import ingest_label_log
from govlake.sources.tables import SCHEMAS
from govlake.streaming.sanitize import start_sanitize_stream


def test_sanitizer_deals_one_large_file_to_several_tasks(spark, scratch_dir):
    files = spark.range(400).select(F.col("id").alias("file_id"), F.lit("a/b").alias("repo"), F.lit("x.md").alias("path"), F.lit("acme text").alias("text"), F.current_timestamp().alias("committed_at"))
    files.coalesce(1).write.parquet(os.path.join(scratch_dir, "source"))
    values = spark.createDataFrame([("acme", "workspace", "<W>", True)], "value string, category string, placeholder string, scan boolean")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")  # many splits, of which one has the rows
    try:
        start_sanitize_stream(spark, os.path.join(scratch_dir, "source"), values, os.path.join(scratch_dir, "out")).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    staged = spark.read.parquet(os.path.join(scratch_dir, "out", "staged"))
    assert staged.where("sanitized_text = '<W> text'").count() == 400
    assert staged.select(F.input_file_name()).distinct().count() > 1


def test_clean_events_have_one_file_for_each_small_repository(spark, scratch_dir):
    names = [x.strip().split()[0] for x in SCHEMAS["label_log"].split(",")]
    row = {"event_id": F.col("id"), "repo": F.concat(F.lit("r"), F.col("id") % 20), "number": F.lit(1).cast("long"), "label": F.lit("Blocked"), "added": F.lit(True), "actor": F.lit("x")}
    log = spark.range(2000).select(*[row.get(c, F.lit("2025-01-01").cast("timestamp")).alias(c) for c in names])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as with rows enough for every task
    try:
        assert ingest_label_log(spark, log, scratch_dir).count() == 2000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(os.path.join(scratch_dir, "clean", "v*", "repo=*", "*.parquet"))) == 20
