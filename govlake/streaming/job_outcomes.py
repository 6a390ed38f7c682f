"""Job outcomes maintained from the run log read as a stream.

Events are taken in order of arrival; an event more than ``delay`` older than
the newest earlier event is dropped as late and counted.  Outcomes are those of
the batch rule over the kept events, except that a run still inside its
deadline at the final watermark is not reported yet (no Pending rows).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from govlake.operators import runs
from govlake.sources.tables import SCHEMAS
from govlake.streaming.ordered import read_arrivals, read_batches
from govlake.streaming.ticket_state import ordered_keep, read_events

EVENT_SCHEMA = SCHEMAS["run_log"]
DAY = 86_400


def arrival_time() -> Column:
    """When an event arrives: at its ``ts``, or two days later if its id is a multiple of 50. The log does not record it."""
    delay = F.when(F.col("event_id") % 50 == 0, 2 * DAY).otherwise(0)
    return F.col("ts") + F.make_dt_interval(secs=delay)


def start_job_outcome_stream(
    spark: SparkSession, source_dir: str, out_dir: str, delay_seconds: int = DAY, files_per_batch: int | None = 1
) -> StreamingQuery:
    events = read_arrivals(spark, source_dir, EVENT_SCHEMA, files_per_batch)

    def process(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.withColumn("arrived_at", arrival_time())
        ordered_keep(spark, arrived, batch_id, out_dir, ["arrived_at", "event_id"], delay_seconds, 3600)

    return (
        events.writeStream.foreachBatch(process)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def job_outcome_result(
    spark: SparkSession, out_dir: str, timeout_seconds: int = runs.DEFAULT_TIMEOUT_SECONDS, delay_seconds: int = DAY
) -> DataFrame:
    kept = read_events(spark, out_dir, EVENT_SCHEMA, late=False).drop("batch_id")
    late = read_events(spark, out_dir, EVENT_SCHEMA, late=True).groupBy("run_id").agg(F.count_distinct("event_id").alias("late"))
    final_max = read_batches(spark, out_dir, "marks", "max_ts timestamp").agg(F.max("max_ts")).first()[0]
    watermark = final_max - dt.timedelta(seconds=delay_seconds) if final_max is not None else None
    outcomes = runs.job_outcomes(kept, timeout_seconds, as_of=watermark).where(F.col("status") != "Pending")
    return outcomes.join(late, "run_id", "left").select(
        "run_id", "status", "completed_at", "duration_seconds", F.coalesce("late", F.lit(0)).cast("bigint").alias("late")
    )
