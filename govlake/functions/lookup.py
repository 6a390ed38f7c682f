"""Small rule tables attached to large tables.

A rule table (a dictionary of sensitive values, a transition list) is sent to
every executor only after its row count is checked. Callers that may get more
rows than that find the few they need for each text through an index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Values that are looked for one by one in every text.
MAX_SCANNED_VALUES = 1_000


def count_at_most(df: DataFrame, limit: int) -> int:
    """Row count of ``df``, reading no more than ``limit + 1`` rows."""
    return df.limit(limit + 1).count()


def is_small(df: DataFrame, limit: int) -> bool:
    return count_at_most(df, limit) <= limit


def ranked(df: DataFrame, order_cols: list, rank_col: str) -> DataFrame:
    """Number a rule table 1..n in ``order_cols`` order.

    Rule tables are small and bounded; numbering them needs one ordered pass.
    """
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)))


def packed(entries: DataFrame, order_col: str, fields: list[str]) -> DataFrame:
    """A small rule table as one row: the array ``entries`` of its rows in ``order_col`` order."""
    return entries.agg(F.sort_array(F.collect_list(F.struct(order_col, *fields))).alias("entries"))


def with_entries(df: DataFrame, table: DataFrame) -> DataFrame:
    """Attach a packed rule table to every row of ``df``.

    The right side has exactly one row by construction (a global aggregate),
    so this adds a column and never multiplies rows.
    """
    return df.crossJoin(F.broadcast(table))
