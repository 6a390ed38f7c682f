"""Explicit schemas of the governance tables and their reader.

Every table is read with a declared schema, never inferred, so a drifted
file fails loudly instead of silently changing column types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "known_values": "value string, category string, placeholder string, scan boolean",
    "repo_files": "file_id bigint, repo string, path string, text string, committed_at timestamp",
    "listing_payloads": "fetch_id bigint, repo string, kind string, fetched_at timestamp, payload string",
    "label_log": (
        "event_id bigint, repo string, number bigint, ts timestamp, label string, added boolean, "
        "actor string, received_at timestamp"
    ),
    "run_log": (
        "event_id bigint, ticket_id string, scope string, run_id string, ts timestamp, status string, "
        "detail string, parameters map<string,string>"
    ),
    "catalog_items": (
        "capture_id bigint, ticket_id string, scope string, phase string, captured_at timestamp, "
        "item_name string, item_type string, item_id string, definition_hash string, last_modified timestamp"
    ),
    "item_definitions": (
        "definition_id bigint, scope string, item_name string, item_type string, item_id string, "
        "path string, content string, modified_at timestamp"
    ),
    "work_steps": (
        "step_id bigint, ticket_id string, scope string, step string, ts timestamp, item_name string, "
        "item_type string, data_path string, definition_hash string, snapshot_path string"
    ),
    "ticket_terms": (
        "ticket_id string, repo string, number bigint, issued_at timestamp, moves_data boolean, "
        "deploys boolean, target string, named_items array<string>, allowed_files array<string>, "
        "allowed_items array<struct<item_name:string,item_type:string>>, "
        "allowed_paths array<struct<path:string,access:string>>, "
        "expectations array<struct<table_name:string,expected_rows:bigint,tolerance:double>>, "
        "max_iterations int"
    ),
    "evidence_docs": "doc_id bigint, ticket_id string, received_at timestamp, body string",
    "review_notes": "review_id bigint, ticket_id string, written_at timestamp, text string",
    "load_rows": (
        "row_id bigint, ticket_id string, table_name string, side string, source_row_id bigint, "
        "group_key string, amount decimal(18,2), loaded_at timestamp"
    ),
    "evidence_archive": "doc_id bigint, ticket_id string, received_at timestamp, body string",
    "table_captures": (
        "capture_row_id bigint, ticket_id string, table_name string, phase string, part_key string, "
        "record_id bigint, amount decimal(18,2), note string, captured_at timestamp"
    ),
    "claim_links": "claim_id bigint, ticket_id string, kind string, text string, artifacts array<string>, stated_at timestamp",
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one governance table from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base_dir).repo_files`` reads on first use."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
