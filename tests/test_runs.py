"""Job outcomes and overlapping runs against plain-Python versions."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
from govlake.sources.tables import read_table

T0 = dt.datetime(2026, 1, 1)


def event_rows(spec):
    return [
        (i, "o#1", "ws", run, T0 + dt.timedelta(seconds=sec), status, detail, {})
        for i, (run, sec, status, detail) in enumerate(spec, start=1)
    ]


SCHEMA = "event_id bigint, ticket_id string, scope string, run_id string, ts timestamp, status string, detail string, parameters map<string,string>"


def brute_overlaps(outcomes):
    out = {}
    for r in outcomes:
        others = [
            o for o in outcomes
            if o["run_id"] != r["run_id"] and o["scope"] == r["scope"] and o["submitted_at"] <= r["submitted_at"]
            and (o["completed_at"] is None or o["completed_at"] > r["submitted_at"])
        ]
        if others:
            out[r["run_id"]] = (len(others), min(o["run_id"] for o in others))
    return out


def test_run_log_has_expected_columns(spark, sf001):
    cols = pq.read_schema(f"{sf001}/run_log.parquet").names
    assert {"run_id", "ts", "status"} <= set(cols)
