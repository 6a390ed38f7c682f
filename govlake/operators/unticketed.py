"""Catalog changes that no ticket accounts for.

Captures of a workspace are taken for tickets, but together they also show what
happened in between. Each capture is compared with the workspace's next one,
except where a ticket was at work over the whole time between the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.functions.scan import prefix_before
from govlake.operators.inventory import item_status


def successive_captures(catalog: DataFrame) -> DataFrame:
    """``scope, seen_before, seen_at``: each capture's time with that of the scope's next capture."""
    times = catalog.select("scope", F.col("captured_at").alias("seen_before")).distinct()
    latest_first = [F.col("seen_before").desc()]
    return prefix_before(times, ["scope"], latest_first, [("seen_at", "min", F.col("seen_before"))]).where("seen_at is not null")


def outside_tickets(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """The pairs of captures that lie within no ticket's work.

    A ticket is at work in a scope from its first capture before to its last
    capture after; without both it accounts for nothing. Of all tickets that
    had begun by a pair's first capture, only the latest end matters, so tickets
    and pairs are ordered together and never joined.
    """
    at = F.col("captured_at")
    work = catalog.groupBy("scope", "ticket_id").agg(
        F.min(F.when(F.col("phase") == "before", at)).alias("at"), F.max(F.when(F.col("phase") == "after", at)).alias("ended")
    ).where("at is not null and ended is not null")
    both = work.unionByName(pairs.withColumn("at", F.col("seen_before")), allowMissingColumns=True)
    order = ["at", F.col("seen_at").asc_nulls_first(), "ticket_id"]
    told = prefix_before(both, ["scope"], order, [("latest_end", "max", F.col("ended"))])
    return told.where("seen_at is not null and (latest_end is null or latest_end < seen_at)").select("scope", "seen_before", "seen_at")


def unticketed_changes(catalog: DataFrame) -> DataFrame:
    """One row per item that differs between two successive captures while no ticket was at work.

    An item listed twice in a capture is ``ambiguous``, one without a hash ``unknown``.
    """
    pairs = outside_tickets(successive_captures(catalog), catalog)
    sides = F.explode(F.array(F.struct(F.col("seen_before").alias("captured_at"), F.lit(True).alias("earlier")), F.struct(F.col("seen_at").alias("captured_at"), F.lit(False).alias("earlier"))))
    sides = pairs.withColumn("side", sides).select("scope", "seen_before", "seen_at", "side.*")
    earlier = F.col("earlier")
    items = catalog.select("scope", "captured_at", "item_name", "item_type", "definition_hash").join(sides, ["scope", "captured_at"])
    compared = items.groupBy("scope", "item_name", "item_type", "seen_before", "seen_at").agg(
        F.count(F.when(earlier, 1)).alias("nb"),
        F.count(F.when(~earlier, 1)).alias("na"),
        F.max(F.when(earlier, F.col("definition_hash"))).alias("hb"),
        F.max(F.when(~earlier, F.col("definition_hash"))).alias("ha"),
    )
    return compared.select("scope", "item_name", "item_type", "seen_before", "seen_at", item_status().alias("change")).where("change != 'unchanged'")


# Reference SQL over the tables as views; the tests compare the job with it.
UNTICKETED_CHANGES_SQL = """
WITH captures AS (SELECT DISTINCT scope, captured_at FROM catalog_items),
pairs AS (
    SELECT scope, captured_at AS seen_before, lead(captured_at) OVER (PARTITION BY scope ORDER BY captured_at) AS seen_at
    FROM captures
),
work AS (
    SELECT scope, ticket_id, min(captured_at) FILTER (WHERE phase = 'before') AS started,
           max(captured_at) FILTER (WHERE phase = 'after') AS ended
    FROM catalog_items GROUP BY scope, ticket_id
),
open_pairs AS (
    SELECT * FROM pairs p WHERE seen_at IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM work w WHERE w.scope = p.scope AND w.started <= p.seen_before AND w.ended >= p.seen_at)
),
items AS (
    SELECT scope, captured_at, item_name, item_type, count(*) AS n, max(definition_hash) AS h
    FROM catalog_items GROUP BY scope, captured_at, item_name, item_type
),
b AS (SELECT p.*, item_name, item_type, n, h FROM open_pairs p JOIN items i ON i.scope = p.scope AND i.captured_at = seen_before),
a AS (SELECT p.*, item_name, item_type, n, h FROM open_pairs p JOIN items i ON i.scope = p.scope AND i.captured_at = seen_at),
compared AS (
    SELECT scope, item_name, item_type, seen_before, seen_at,
           CASE WHEN b.n > 1 OR a.n > 1 THEN 'ambiguous'
                WHEN b.n IS NULL THEN 'added'
                WHEN a.n IS NULL THEN 'removed'
                WHEN b.h IS NULL OR a.h IS NULL THEN 'unknown'
                WHEN b.h <> a.h THEN 'modified' END AS change
    FROM b FULL JOIN a USING (scope, item_name, item_type, seen_before, seen_at)
)
SELECT * FROM compared WHERE change IS NOT NULL
"""
