"""Sanitize-and-publish job.

Stage 1 redacts every file and writes the sanitized text.  Stage 2 reads
what was actually written, verifies it, and writes clean and quarantined
files to separate status partitions together with per-repository
statistics.  Verifying the written output (not the in-memory result) is the
point: a writer bug or a truncated file cannot pass as clean.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlake.operators.redaction import (
    PATTERN_REDACTED_SQL,
    PROBES_SQL,
    RESIDUAL_SECRETS_SQL,
    redaction_stats,
    sanitize,
    verify_rows,
    verify_text,
)
from govlake.session import spread

STAGED_SCHEMA = "file_id bigint, repo string, path string, sanitized_text string, replaced bigint, guids bigint"
PUBLISHED_SCHEMA = STAGED_SCHEMA + ", failures bigint, status string"


def write_staged(files: DataFrame, known_values: DataFrame, out_dir: str) -> str:
    path = os.path.join(out_dir, "staged")
    sanitize(files, known_values).select("file_id", "repo", "path", "sanitized_text", "replaced", "guids").write.mode(
        "overwrite"
    ).parquet(path)
    return path


def sanitize_publish(spark: SparkSession, files: DataFrame, known_values: DataFrame, out_dir: str) -> DataFrame:
    """Redact, write, read back, verify and route each file to clean or quarantine."""
    staged = spread(spark.read.schema(STAGED_SCHEMA).parquet(write_staged(files, known_values, out_dir)))
    verified = verify_text(staged, known_values).select(
        "file_id", "repo", "path", "sanitized_text", "replaced", "guids", "failures", "status"
    )
    published = os.path.join(out_dir, "published")
    verified.write.mode("overwrite").partitionBy("status").parquet(published)
    result = spark.read.schema(PUBLISHED_SCHEMA).parquet(published)
    redaction_stats(result).write.mode("overwrite").parquet(os.path.join(out_dir, "redaction_stats"))
    return result


def verify_written(spark: SparkSession, files: DataFrame, known_values: DataFrame, out_dir: str) -> DataFrame:
    """Failure rows of the text as read back from the staged output."""
    staged = spark.read.schema(STAGED_SCHEMA).parquet(write_staged(files, known_values, out_dir))
    return verify_rows(staged, known_values)


def write_sanitized(spark: SparkSession, sanitized: DataFrame, folder: str) -> DataFrame:
    """Write sanitized rows partitioned by status (replacing earlier output) and check the round trip.

    ``sanitized`` needs file_id, repo, path, sanitized_text and status.
    """
    sanitized.select("file_id", "repo", "path", "sanitized_text", "status").write.mode("overwrite").partitionBy(
        "status"
    ).parquet(folder)
    back = spark.read.schema("file_id bigint, repo string, path string, sanitized_text string, status string").parquet(
        folder
    )
    expected = sanitized.select("file_id", F.col("sanitized_text").alias("_expected"))
    return back.join(expected, "file_id", "left").select(
        "file_id",
        "status",
        back["sanitized_text"].eqNullSafe(F.col("_expected")).alias("round_trip_equal"),
        F.char_length(back["sanitized_text"]).cast("bigint").alias("n_chars"),
    )

# Reference SQL over the tables as views; the tests compare the job with it.
SANITIZE_PUBLISH_SQL = """
WITH s AS (""" + PATTERN_REDACTED_SQL + """),
p AS (""" + PROBES_SQL + """),
per AS (SELECT file_id, count(*) AS n FROM p GROUP BY file_id),
v AS (
    SELECT s.file_id, s.text AS sanitized_text, s.replaced, s.guids,
           CASE WHEN s.text IS NULL THEN 0 ELSE coalesce(per.n, 0) + """ + RESIDUAL_SECRETS_SQL.format(t="s.text") + """ END AS failures
    FROM s LEFT JOIN per USING (file_id)
)
SELECT file_id, sanitized_text, CAST(replaced AS BIGINT) AS replaced, guids, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'clean' ELSE 'quarantine' END AS status
FROM v
"""
