"""Comparison of data tables captured before and after a ticket's work.

An item inventory shows that a table is still there, not that its rows were
overwritten. Here the rows themselves are compared, partition by partition.
Equal rows of both phases cancel out in one aggregate over the row's values, so
a ticket that holds a large share of all rows is spread over all tasks, and no
two rows are ever paired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_COLUMNS = ["record_id", "amount", "note"]


def _same_key(left: str, right: str, columns: list[str]) -> Column:
    out = F.lit(True)
    for name in columns:
        out &= F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}"))
    return out


def fingerprint_diff(captures: DataFrame, terms: DataFrame, row_columns: list[str] = ROW_COLUMNS) -> DataFrame:
    """One row per partition of a captured table: its row counts, how it changed, and whether the ticket declares that.

    A partition is the ``same`` if both phases hold equal rows equally often,
    whatever their order; null equals only null. A table without any row of the
    ticket in one phase is ``incomplete``, and nothing is said about its changes.
    """
    table, partition = ["ticket_id", "table_name"], ["ticket_id", "table_name", "part_key"]
    before = F.when(F.col("phase") == "before", 1).otherwise(0)
    after = F.when(F.col("phase") == "after", 1).otherwise(0)
    rows = captures.groupBy(*partition, *row_columns).agg(F.sum(before).alias("before_rows"), F.sum(after).alias("after_rows"))
    parts = rows.groupBy(*partition).agg(
        F.sum("before_rows").alias("before_rows"),
        F.sum("after_rows").alias("after_rows"),
        F.bool_or(F.col("before_rows") != F.col("after_rows")).alias("differs"),
    )
    whole = captures.groupBy(*table).agg((F.bool_or(F.col("phase") == "before") & F.bool_or(F.col("phase") == "after")).alias("complete"))
    declared = terms.select("ticket_id", F.inline("allowed_paths")).filter("access = 'write' and path like 'Tables/%'")
    declared = declared.select("ticket_id", F.substring("path", len("Tables/") + 1, 1 << 30).alias("table_name"), F.lit(True).alias("declared")).distinct()
    tables = whole.alias("w").join(declared.alias("d"), _same_key("w", "d", table), "left").select("w.*", "d.declared")
    status = (
        F.when(~F.col("complete"), "incomplete")
        .when(F.col("before_rows") == 0, "added")
        .when(F.col("after_rows") == 0, "removed")
        .when(F.col("differs"), "changed")
        .otherwise("same")
    )
    undeclared = F.when(F.col("complete"), (F.col("status") != "same") & F.col("declared").isNull())
    out = parts.alias("p").join(tables.alias("t"), _same_key("p", "t", table)).select("p.*", "t.complete", "t.declared")
    return out.withColumn("status", status).withColumn("undeclared", undeclared).select(*partition, "before_rows", "after_rows", "status", "undeclared")


# Reference SQL over the tables as views; the tests compare the job with it.
FINGERPRINT_DIFF_SQL = """
WITH r AS (
    SELECT ticket_id, table_name, part_key, record_id, amount, note,
           count(*) FILTER (phase = 'before') AS b, count(*) FILTER (phase = 'after') AS a
    FROM table_captures GROUP BY ALL),
t AS (
    SELECT ticket_id, table_name, bool_or(phase = 'before') AND bool_or(phase = 'after') AS complete
    FROM table_captures GROUP BY ALL),
p AS (
    SELECT ticket_id, table_name, part_key, CAST(sum(b) AS BIGINT) AS before_rows, CAST(sum(a) AS BIGINT) AS after_rows,
           CASE WHEN NOT any_value(complete) THEN 'incomplete' WHEN sum(b) = 0 THEN 'added' WHEN sum(a) = 0 THEN 'removed'
                WHEN bool_or(a <> b) THEN 'changed' ELSE 'same' END AS status
    FROM r JOIN t USING (ticket_id, table_name) GROUP BY ticket_id, table_name, part_key)
SELECT *, CASE WHEN status <> 'incomplete' THEN status <> 'same' AND NOT EXISTS (
           SELECT 1 FROM (SELECT ticket_id, unnest(allowed_paths) AS x FROM ticket_terms) w
           WHERE w.ticket_id = p.ticket_id AND w.x.path = 'Tables/' || p.table_name AND w.x.access = 'write') END AS undeclared
FROM p
"""
