"""Continuous sanitizer: repository files arriving as a stream.

Each micro-batch is redacted, written, read back, verified and routed to
the clean or quarantine partition.  The dictionary is a static table joined
to every batch.  Outputs are keyed by batch id, so a restart from the
checkpoint never writes a file twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from govlake.operators.redaction import sanitize, verify_text
from govlake.sources.tables import SCHEMAS
from govlake.streaming.ordered import batch_path, read_arrivals, read_batches, write_batch

STAGED_SCHEMA = "file_id bigint, repo string, path string, sanitized_text string, replaced bigint, guids bigint"
PUBLISHED_SCHEMA = STAGED_SCHEMA + ", failures bigint, status string"


def start_sanitize_stream(
    spark: SparkSession,
    source_dir: str,
    known_values: DataFrame,
    out_dir: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over parquet files of repository rows in ``source_dir``."""
    files = read_arrivals(spark, source_dir, SCHEMAS["repo_files"], files_per_batch)

    # A file may hold all its rows in one split, whatever its size, so each batch is dealt anew.
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.repartition(tasks)
        write_batch(sanitize(batch, known_values).select(*STAGED_SCHEMA_COLUMNS), out_dir, "staged", batch_id)
        staged = spark.read.schema(STAGED_SCHEMA).parquet(batch_path(out_dir, "staged", batch_id))
        verified = verify_text(staged, known_values).select(*PUBLISHED_COLUMNS)
        write_batch(verified, out_dir, "published", batch_id, partition_by=["status"])

    writer = files.writeStream.foreachBatch(process).option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


STAGED_SCHEMA_COLUMNS = [c.split(" ")[0] for c in STAGED_SCHEMA.split(", ")]
PUBLISHED_COLUMNS = STAGED_SCHEMA_COLUMNS + ["failures", "status"]


def sanitize_stream_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything the stream has published so far, one row per file."""
    published = read_batches(spark, out_dir, "published", PUBLISHED_SCHEMA)
    return published.select("file_id", "sanitized_text", "replaced", "guids", "failures", "status")
