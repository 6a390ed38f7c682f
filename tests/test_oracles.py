"""Spark jobs compared with their reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pytest

from govlake import jobs
from govlake.functions import scan
from govlake.oracles import ORACLE_SQL


def normal(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return str(v)
    if isinstance(v, list):
        return tuple(normal(x) for x in v)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _compare(spark, tables_dir, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in sorted(os.listdir(tables_dir)):
        table = file.split(".")[0]
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables_dir}/{file}')")
    want_rel = con.sql(ORACLE_SQL[name])
    cols = want_rel.columns
    want = sorted((tuple(normal(x) for x in row) for row in want_rel.fetchall()), key=repr)
    job_df = getattr(jobs, name)(spark, tables_dir)
    assert job_df.columns == cols
    got_df = job_df.select(*cols)
    got = sorted((tuple(normal(x) for x in row) for row in got_df.collect()), key=repr)
    assert got == want


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_equals_reference_sql(spark, tables_dir, name):
    _compare(spark, tables_dir, name)


# Jobs with running aggregates per key; with a zero budget every key counts as
# too large for one task, so the sliced path runs on the sample tables.
SLICED_JOBS = [
    "overlapping_runs",
    "snapshot_coverage",
    "reversal_steps",
    "label_history",
    "audit_transitions",
    "iteration_ceiling",
    "ticket_cycle_times",
    "run_outcome_audit",
    "unticketed_changes_job",
]


@pytest.mark.parametrize("name", [n for n in SLICED_JOBS if n in ORACLE_SQL])
def test_sliced_job_equals_reference_sql(spark, tables_dir, name, monkeypatch):
    monkeypatch.setattr(scan, "MAX_KEY_ROWS", 0)
    _compare(spark, tables_dir, name)
