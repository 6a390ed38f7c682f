"""Ticket and pull-request listings fetched from the code host.

Payloads are JSON arrays stored as text.  They are parsed into Spark's
variant type, each element read with the explicit field list below (never
an inferred schema), and bad payloads are kept as rejects with a reason
instead of disappearing as empty lists.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from govlake.functions.text import is_blank
from govlake.sources.keyed import merge_into

# Explicit schema of one listed element: (member, Spark type).
LISTING_FIELDS = [
    ("number", "bigint"),
    ("title", "string"),
    ("createdAt", "string"),
    ("url", "string"),
    ("state", "string"),
    ("headRefName", "string"),
    ("baseRefName", "string"),
    ("isDraft", "boolean"),
]

LISTING_COLUMNS = [
    "fetch_id",
    "pos",
    "repo",
    "kind",
    "number",
    "title",
    "labels",
    "created_at",
    "url",
    "is_open",
    "head_ref",
    "base_ref",
    "is_draft",
]


def _get(v: Column, member: str, dtype: str) -> Column:
    return F.try_variant_get(v, f"$.{member}", dtype)


def _without_repeats(text: Column) -> Column:
    """Valid JSON with only the last of several members of the same name; null for other texts."""

    def rewrite(texts: pd.Series) -> pd.Series:
        import json

        def refuse(name: str) -> None:
            raise ValueError(f"{name} is not JSON")

        def one(value: str | None) -> str | None:
            try:
                return None if value is None else json.dumps(json.loads(value, parse_constant=refuse))
            except (ValueError, RecursionError):
                return None

        return texts.map(one)

    return F.pandas_udf(rewrite, "string")(text)


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Adds ``doc`` (variant) and ``reject_reason`` (null when the payload is a JSON array).

    Variants refuse objects that repeat a member. Such payloads, valid JSON all
    the same, are rewritten first; only texts that did not parse go through Python.
    """
    raw = F.col("payload")
    payloads = payloads.withColumn("_first", F.try_parse_json(raw))
    payloads = payloads.withColumn("_rest", _without_repeats(F.when(F.col("_first").isNull() & ~is_blank(raw), raw)))
    doc = F.coalesce("_first", F.try_parse_json("_rest"))
    reason = (
        F.when(raw.isNull(), F.lit("null"))
        .when(is_blank(raw), F.lit("blank"))
        .when(doc.isNull(), F.lit("not_json"))
        .when(~F.schema_of_variant(doc).startswith("ARRAY"), F.lit("not_array"))
    )
    return payloads.withColumn("doc", doc).withColumn("reject_reason", reason).drop("_first", "_rest")


def listing_rejects(payloads: DataFrame) -> DataFrame:
    return parse_payloads(payloads).where(F.col("reject_reason").isNotNull()).select(
        "fetch_id", "repo", "kind", "fetched_at", F.col("reject_reason").alias("reason")
    )


def ingest_listings(payloads: DataFrame, keep_fetched_at: bool = False) -> DataFrame:
    """One row per listed object element of every valid payload."""
    parsed = parse_payloads(payloads).where(F.col("reject_reason").isNull())
    elements = parsed.select(
        "fetch_id",
        "repo",
        "kind",
        "fetched_at",
        F.posexplode(F.try_variant_get("doc", "$", "array<variant>")).alias("pos", "e"),
    ).where(F.schema_of_variant("e").startswith("OBJECT"))
    e = F.col("e")
    is_pull = F.col("kind") == "pulls"
    labels = F.coalesce(F.try_variant_get(e, "$.labels", "array<variant>"), F.array().cast("array<variant>"))
    names = F.filter(F.transform(labels, lambda x: F.try_variant_get(x, "$.name", "string")), lambda n: n.isNotNull())
    cols = {
        "number": _get(e, "number", "bigint"),
        "title": _get(e, "title", "string"),
        "labels": names,
        # A time without a date would be read as a time of today.
        "created_at": F.when(_get(e, "createdAt", "string").rlike(r"^\s*\d{4}-"), F.try_to_timestamp(_get(e, "createdAt", "string"))),
        "url": _get(e, "url", "string"),
        "is_open": F.when(is_pull, F.lit(True)).otherwise(
            F.coalesce(F.upper(_get(e, "state", "string")) == "OPEN", F.lit(False))
        ),
        "head_ref": F.when(is_pull, _get(e, "headRefName", "string")),
        "base_ref": F.when(is_pull, _get(e, "baseRefName", "string")),
        "is_draft": F.when(is_pull, F.coalesce(_get(e, "isDraft", "boolean"), F.lit(False))),
    }
    out = elements.select(
        "fetch_id",
        F.col("pos").cast("int").alias("pos"),
        "repo",
        "kind",
        "fetched_at",
        *[c.alias(n) for n, c in cols.items()],
    )
    return out if keep_fetched_at else out.select(*LISTING_COLUMNS)


TICKETS_SCHEMA = (
    "repo string, kind string, number bigint, title string, labels array<string>, created_at timestamp, "
    "url string, is_open boolean, head_ref string, base_ref string, is_draft boolean, "
    "last_fetched_at timestamp, last_fetch_id bigint, last_pos int, fetch_ids array<bigint>"
)
TICKET_COLUMNS = [
    "repo",
    "kind",
    "number",
    "title",
    "labels",
    "created_at",
    "is_open",
    "base_ref",
    "is_draft",
    "last_fetched_at",
    "fetches",
]


def ticket_candidates(listed: DataFrame) -> DataFrame:
    """Listed rows shaped like stored tickets, each carrying its own fetch."""
    return listed.select(
        "repo",
        "kind",
        "number",
        "title",
        F.array_distinct(F.transform("labels", F.lower)).alias("labels"),
        "created_at",
        "url",
        "is_open",
        "head_ref",
        "base_ref",
        "is_draft",
        F.col("fetched_at").alias("last_fetched_at"),
        F.col("fetch_id").alias("last_fetch_id"),
        F.col("pos").alias("last_pos"),
        F.array("fetch_id").alias("fetch_ids"),
    )


def reduce_tickets(rows: DataFrame) -> DataFrame:
    """One row per (repo, kind, number): the latest fetch wins, fetch ids accumulate.

    Latest means largest fetched_at, then largest fetch_id, then smallest
    position.  The reduction is an aggregate with partial (map-side) merging,
    so it is independent of input order and safe to repeat.
    """
    value_cols = [c for c in TICKETS_SCHEMA_COLUMNS if c not in ("repo", "kind", "number", "fetch_ids")]
    winner = F.max_by(
        F.struct(*value_cols),
        F.struct("last_fetched_at", "last_fetch_id", (-F.col("last_pos")).alias("neg_pos")),
    )
    out = rows.groupBy("repo", "kind", "number").agg(
        winner.alias("w"), F.array_distinct(F.flatten(F.collect_list("fetch_ids"))).alias("fetch_ids")
    )
    return out.select("repo", "kind", "number", *[F.col(f"w.{c}").alias(c) for c in value_cols], F.array_sort("fetch_ids").alias("fetch_ids"))


TICKETS_SCHEMA_COLUMNS = [part.strip().split(" ")[0] for part in TICKETS_SCHEMA.split(", ")]


def current_tickets(payloads: DataFrame) -> DataFrame:
    """Current state of every ticket from all fetches at once (no stored table)."""
    return with_fetches(reduce_tickets(ticket_candidates(ingest_listings(payloads, keep_fetched_at=True))))


def with_fetches(tickets: DataFrame) -> DataFrame:
    return tickets.withColumn("fetches", F.size("fetch_ids").cast("bigint"))


def upsert_tickets(spark: SparkSession, payloads: DataFrame, table_dir: str) -> DataFrame:
    """Merge new listing payloads into the keyed tickets table under ``table_dir``."""
    candidates = ticket_candidates(ingest_listings(payloads, keep_fetched_at=True))
    return with_fetches(merge_into(spark, table_dir, candidates, reduce_tickets, TICKETS_SCHEMA))


# Reference SQL over the tables as views; the tests compare the job with it.
LISTED_ROWS_SQL = """
    SELECT fetch_id, CAST(pos AS INTEGER) AS pos, repo, kind, fetched_at,
           TRY_CAST(json_extract(e, '$.number') AS BIGINT) AS number,
           json_extract_string(e, '$.title') AS title,
           coalesce(list_filter(
               list_transform(
                   CASE WHEN json_type(e, '$.labels') = 'ARRAY'
                        THEN CAST(json_extract(e, '$.labels') AS JSON[]) ELSE [] END,
                   lambda x: CASE WHEN json_type(x) = 'OBJECT' THEN json_extract_string(x, '$.name') END),
               lambda n: n IS NOT NULL), []) AS labels,
           TRY_CAST(json_extract_string(e, '$.createdAt') AS TIMESTAMPTZ) AS created_at,
           json_extract_string(e, '$.url') AS url,
           CASE WHEN kind = 'pulls' THEN true
                ELSE coalesce(upper(json_extract_string(e, '$.state')) = 'OPEN', false) END AS is_open,
           CASE WHEN kind = 'pulls' THEN json_extract_string(e, '$.headRefName') END AS head_ref,
           CASE WHEN kind = 'pulls' THEN json_extract_string(e, '$.baseRefName') END AS base_ref,
           CASE WHEN kind = 'pulls' THEN coalesce(TRY_CAST(json_extract(e, '$.isDraft') AS BOOLEAN), false) END AS is_draft
    FROM (
        SELECT fetch_id, repo, kind, fetched_at, pos,
               json_extract(payload, '$[' || pos || ']') AS e
        FROM (
            SELECT *, unnest(range(CAST(json_array_length(payload) AS BIGINT))) AS pos
            FROM listing_payloads
            WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'ARRAY'
        )
    )
    WHERE json_type(e) = 'OBJECT'
"""

INGEST_LISTINGS_SQL = "SELECT * EXCLUDE (fetched_at) FROM (" + LISTED_ROWS_SQL + ")"

CURRENT_TICKETS_SQL = """
    SELECT repo, kind, number, title,
           list_filter(list_transform(labels, lambda x: lower(x)),
                       lambda x, i: list_position(list_transform(labels, lambda y: lower(y)), x) = i) AS labels,
           created_at, is_open, head_ref, base_ref, is_draft, fetched_at AS last_fetched_at, fetches
    FROM (
        SELECT *,
               row_number() OVER (PARTITION BY repo, kind, number
                                  ORDER BY fetched_at DESC, fetch_id DESC, pos) AS rn,
               count(DISTINCT fetch_id) OVER (PARTITION BY repo, kind, number) AS fetches
        FROM (""" + LISTED_ROWS_SQL + """)
    )
    WHERE rn = 1
"""

TICKET_LISTING_UPSERT_SQL = "SELECT * EXCLUDE (head_ref) FROM (" + CURRENT_TICKETS_SQL + ")"
