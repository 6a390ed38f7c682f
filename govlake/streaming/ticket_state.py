"""Ticket state maintained from the label log read as a stream.

Events arrive in received_at order.  Each micro-batch drops repeated event
ids, decides lateness per event against the largest event time that arrived
before it (carried across batches in a small per-batch table), and counts the
dropped events.  No event older than that largest time less the delay can still
be kept, so the changes before this horizon are final: they are folded into one
state row per ticket. Only events after the horizon wait for the next batch.
A batch therefore works on its own events, those that wait, and the states.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from govlake import rules
from govlake.operators import history, tickets
from govlake.sources.tables import SCHEMAS
from govlake.streaming.ordered import prefix_max_before, read_arrivals, read_batches, write_batch

EVENT_SCHEMA = SCHEMAS["label_log"]
MARK_SCHEMA = "max_ts timestamp"
#: Labels in force at the horizon, with the changes up to it that were not allowed and those that began a review.
STATE_SCHEMA = "repo string, number bigint, labels array<string>, illegal bigint, cycles bigint"
DELAY_SECONDS = 3600


def ordered_keep(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    out_dir: str,
    order_cols: list[str],
    delay_seconds: int,
    bucket_seconds: int,
) -> None:
    """Split one micro-batch into kept and late events and advance the carried maximum.

    Copies of an event are equal rows, their time of arrival included, so only
    events that arrived no earlier than the batch's first are looked up.
    """
    arrival = order_cols[0]
    first = batch.agg(F.unix_micros(F.min(arrival))).first()[0]
    prior = read_batches(spark, out_dir, "arrived", f"event_id bigint, {arrival} timestamp", before=batch_id)
    prior = prior.where(F.col(arrival) >= F.timestamp_micros(F.lit(first))).select("event_id")
    events = batch if prior.isEmpty() else batch.join(prior, "event_id", "left_anti").select(batch.columns)
    # The maximum carried from earlier batches, as a scalar subquery (one value, no join).
    carried = read_batches(spark, out_dir, "marks", MARK_SCHEMA, before=batch_id).agg(F.max("max_ts")).scalar()
    bucket = F.floor(F.unix_seconds(F.col(arrival)) / F.lit(bucket_seconds))
    ranked = prefix_max_before(events, order_cols, "ts", bucket)
    late = F.col("ts") < F.greatest("prev_max", carried) - F.make_dt_interval(secs=F.lit(delay_seconds))
    ranked = ranked.withColumn("late", F.coalesce(late, F.lit(False))).drop("prev_max")
    write_batch(ranked, out_dir, "arrived", batch_id, partition_by=["late"])
    arrived = read_batches(spark, out_dir, "arrived", "ts timestamp").where(F.col("batch_id") == batch_id)
    write_batch(arrived.agg(F.greatest(F.max("ts"), carried).alias("max_ts")), out_dir, "marks", batch_id)


def read_events(spark: SparkSession, out_dir: str, schema: str, late: bool) -> DataFrame:
    """The late events of all batches, or those that were kept, with their ``batch_id``."""
    return read_batches(spark, out_dir, "arrived", schema + ", late boolean").where(F.col("late") == late).drop("late")


def horizon(spark: SparkSession, out_dir: str, before: int, delay_seconds: int) -> int | None:
    """Event time, in microseconds, up to which the batches before ``before`` settled all changes."""
    newest = read_batches(spark, out_dir, "marks", MARK_SCHEMA, before=before).agg(F.unix_micros(F.max("max_ts"))).first()[0]
    return None if newest is None else newest - delay_seconds * 1_000_000


def advance(state: DataFrame, events: DataFrame, since: int | None, until: int | None) -> DataFrame:
    """Ticket states after the changes before ``until`` (all, if null), given the states at ``since`` and the events from then on.

    ``events`` holds no copies.
    """
    at = F.unix_micros("ts")
    if until is not None:
        events = events.where(at < until)
    sliced = history.has_hot_ticket(events)
    events = events.select("repo", "number", "ts", F.lower("label").alias("label"), "added", "actor", "event_id")
    if since is not None:  # the labels in force count as added just before
        in_force = state.select("repo", "number", F.explode("labels").alias("label"))
        before = {"ts": F.timestamp_micros(F.lit(since - 1)), "added": F.lit(True), "actor": F.lit(None).cast("string"), "event_id": F.lit(-1).cast("bigint")}
        events = events.unionByName(in_force.withColumns(before))
    if not sliced:
        events = events.repartition("repo", "number")
    changes = history.stage_changes(events, sliced)
    if since is not None:
        changes = changes.where(at >= since)
    counts = changes.groupBy("repo", "number").agg(
        F.count(F.when(F.col("status") != "allowed", 1)).alias("more_illegal"),
        F.count(F.when(F.col("to_stage") == "ready_for_review", 1)).alias("more_cycles"),
    )
    out = state.join(history.last_labels(events), ["repo", "number"], "full").join(counts, ["repo", "number"], "left")
    total = lambda old, new: (F.coalesce(old, F.lit(0)) + F.coalesce(new, F.lit(0))).alias(old)
    return out.select("repo", "number", F.coalesce("last_labels", "labels").alias("labels"), total("illegal", "more_illegal"), total("cycles", "more_cycles"))


def _after(spark: SparkSession, out_dir: str, name: str, schema: str, batch_id: int) -> DataFrame:
    """What ``name`` held after the batch ``batch_id``."""
    return read_batches(spark, out_dir, name, schema).where(F.col("batch_id") == batch_id).drop("batch_id")


def start_ticket_state_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    delay_seconds: int = DELAY_SECONDS,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    events = read_arrivals(spark, source_dir, EVENT_SCHEMA, files_per_batch)

    def process(batch: DataFrame, batch_id: int) -> None:
        ordered_keep(spark, batch, batch_id, out_dir, ["received_at", "event_id"], delay_seconds, 3600)
        since, until = (horizon(spark, out_dir, n, delay_seconds) for n in (batch_id, batch_id + 1))
        kept = read_events(spark, out_dir, EVENT_SCHEMA, late=False).where(F.col("batch_id") == batch_id).drop("batch_id")
        open_events = _after(spark, out_dir, "waiting", EVENT_SCHEMA, batch_id - 1).unionByName(kept)
        state = _after(spark, out_dir, "state", STATE_SCHEMA, batch_id - 1)
        write_batch(advance(state, open_events, since, until), out_dir, "state", batch_id)
        write_batch(open_events.where(F.unix_micros("ts") >= F.lit(until)), out_dir, "waiting", batch_id)

    return (
        events.writeStream.foreachBatch(process)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def ticket_state_result(spark: SparkSession, out_dir: str, terms: DataFrame, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """Current labels, stage, conflicts, illegal changes, ceiling flag and late count per ticket."""
    newest = read_batches(spark, out_dir, "marks", MARK_SCHEMA).agg(F.max("batch_id")).first()[0]
    newest = -1 if newest is None else newest
    state, waiting = (_after(spark, out_dir, name, schema, newest) for name, schema in (("state", STATE_SCHEMA), ("waiting", EVENT_SCHEMA)))
    current = advance(state, waiting, horizon(spark, out_dir, newest + 1, delay_seconds), None)
    late = read_events(spark, out_dir, EVENT_SCHEMA, late=True).groupBy("repo", "number").agg(F.count("*").alias("late"))
    maxima = terms.select("repo", "number", "max_iterations")
    out = current.join(maxima, ["repo", "number"], "left").join(late, ["repo", "number"], "left")
    return out.select(
        "repo",
        "number",
        "labels",
        tickets.stage_of("labels").alias("stage"),
        tickets.conflict_numbers(F.col("labels")).alias("conflicts"),
        "illegal",
        (F.col("cycles") >= F.coalesce("max_iterations", F.lit(rules.DEFAULT_MAX_ITERATIONS))).alias("ceiling_reached"),
        F.coalesce("late", F.lit(0)).cast("bigint").alias("late"),
    )
