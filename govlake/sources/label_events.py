"""Ingestion of label log files into a clean, keyed event table.

Rows are validated against the workflow vocabulary; bad rows go to a
quarantine folder with a reason; good rows are merged by event id into a
keyed table partitioned by repository, so reruns and overlapping batches
add nothing twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlake import rules
from govlake.sources.keyed import merge_into

CLEAN_SCHEMA = (
    "event_id bigint, number bigint, ts timestamp, label string, added boolean, actor string, "
    "received_at timestamp, repo string"
)
CLEAN_COLUMNS = ["event_id", "repo", "number", "ts", "label", "added", "actor", "received_at"]


def quarantine_reason():
    unknown = ~F.coalesce(F.lower("label").isin(rules.WORKFLOW_LABELS), F.lit(False))
    return F.when(unknown, F.lit("unknown_label")).when(F.col("actor").isNull(), F.lit("null_actor"))


def reduce_events(rows: DataFrame) -> DataFrame:
    """One row per event id; copies of an event are equal, the smallest row is kept for determinism."""
    cols = [c for c in CLEAN_COLUMNS if c != "event_id"]
    return rows.groupBy("event_id").agg(F.min(F.struct(*cols)).alias("r")).select(
        "event_id", *[F.col(f"r.{c}").alias(c) for c in cols]
    )


def reduce_quarantine(rows: DataFrame) -> DataFrame:
    cols = [c for c in CLEAN_COLUMNS if c != "event_id"] + ["reason"]
    return rows.groupBy("event_id").agg(F.min(F.struct(*cols)).alias("r")).select(
        "event_id", *[F.col(f"r.{c}").alias(c) for c in cols]
    )


def ingest_label_log(spark: SparkSession, log: DataFrame, out_dir: str) -> DataFrame:
    """Quarantine bad rows, merge good rows into the clean table, return the clean table."""
    tagged = log.withColumn("reason", quarantine_reason())
    bad = tagged.where(F.col("reason").isNotNull()).select(*CLEAN_COLUMNS, "reason")
    merge_into(spark, os.path.join(out_dir, "quarantine"), bad, reduce_quarantine, CLEAN_SCHEMA + ", reason string")
    good = tagged.where(F.col("reason").isNull()).withColumn("label", F.lower("label")).select(*CLEAN_COLUMNS)
    merged = merge_into(spark, os.path.join(out_dir, "clean"), good, reduce_events, CLEAN_SCHEMA, partition_by=["repo"])
    return merged.select(*CLEAN_COLUMNS)


# Reference SQL over the tables as views; the tests compare the job with it.
LABEL_LOG_INGEST_SQL = """
SELECT DISTINCT event_id, repo, number, ts, lower(label) AS label, added, actor, received_at
FROM label_log
WHERE lower(label) IN ('fabric-dev-agent', 'agent-in-progress', 'blocked', 'ready-for-review',
                       'fabric-review-agent', 'changes-requested', 'approved-by-agent', 'human-decision-required')
  AND actor IS NOT NULL
"""
