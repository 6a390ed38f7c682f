"""Ticket rules over every subset of the eight workflow labels, and name derivation."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import re

import pytest
from pyspark.sql import functions as F

from govlake import jobs, rules
from govlake.operators import tickets
from govlake.sources import listings


def py_conflicts(labels):
    return [i for i, combo in enumerate(rules.FORBIDDEN_COMBINATIONS, start=1) if all(c in labels for c in combo)]


def py_stage(labels):
    if py_conflicts(labels):
        return "ambiguous"
    for label, stage in rules.STAGE_ORDER:
        if label in labels:
            return stage
    return "untracked"


def py_eligible(labels):
    return rules.LABEL_ELIGIBLE in labels and not any(b in labels for b in rules.BLOCKING_LABELS)


def all_subsets():
    out = []
    for n in range(len(rules.WORKFLOW_LABELS) + 1):
        out += [list(c) for c in itertools.combinations(rules.WORKFLOW_LABELS, n)]
    return out


def test_rules_on_all_256_label_sets(spark):
    subsets = all_subsets()
    assert len(subsets) == 256
    rows = [("r", "issues", i, f"t{i}", s, None, True, None, None, None) for i, s in enumerate(subsets)]
    df = spark.createDataFrame(
        rows,
        "repo string, kind string, number bigint, title string, labels array<string>, created_at timestamp, "
        "is_open boolean, head_ref string, base_ref string, is_draft boolean",
    )
    conflicts = {r.number: (list(r.conflicts), r.valid) for r in tickets.label_conflicts(df).collect()}
    stages = {r.number: r.stage for r in tickets.ticket_stages(df).collect()}
    eligible = {r.number for r in tickets.eligible_tickets(df).collect()}
    for i, s in enumerate(subsets):
        assert conflicts[i] == (py_conflicts(s), not py_conflicts(s))
        assert stages[i] == py_stage(s)
        assert (i in eligible) == py_eligible(s)


def test_slug_and_branch_rules(spark):
    titles = [
        (1, "  Add Margin Gold!  "),
        (2, None),
        (3, "!!!"),
        (4, "A" * 39 + "-b-and more"),
        (5, "Ünïcode Title 42"),
    ]
    df = spark.createDataFrame(
        [("r", "issues", n, t, [], None, True, None, None, None) for n, t in titles],
        "repo string, kind string, number bigint, title string, labels array<string>, created_at timestamp, "
        "is_open boolean, head_ref string, base_ref string, is_draft boolean",
    )
    got = {r.number: r.slug for r in tickets.derive_names(df).collect()}

    def py_slug(t):
        s = re.sub("[^a-z0-9]+", "-", (t or "").lower()).strip("-")[:40].strip("-")
        return s or "ticket"

    assert got == {n: py_slug(t) for n, t in titles}
    assert got[1] == "add-margin-gold"


def test_branch_classes(spark):
    heads = [(1, None), (2, "  "), (3, "MAIN"), (4, "feature/issue-12-add-gold"), (5, "feature/issue-12-add-gold\n"), (6, "feature/issue-x-a")]
    df = spark.createDataFrame(
        [("r", "pulls", n, "t", [], None, True, h, "main", False) for n, h in heads],
        "repo string, kind string, number bigint, title string, labels array<string>, created_at timestamp, "
        "is_open boolean, head_ref string, base_ref string, is_draft boolean",
    )
    got = {r.number: r["class"] for r in tickets.audit_branch_names(df).collect()}
    assert got == {1: "blank", 2: "blank", 3: "protected", 4: "valid", 5: "malformed", 6: "malformed"}


def payload_rows():
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    a = [
        {"number": 1, "title": "One", "labels": [{"name": "Fabric-Dev-Agent"}], "createdAt": "2026-01-01T00:00:00Z", "url": "u", "state": "OPEN"},
        {"number": 2, "title": "Two", "createdAt": "not a date", "url": "u", "state": "closed"},
        5,
    ]
    b = [{"number": 1, "title": "One again", "labels": None, "createdAt": "2026-01-01T00:00:00Z", "url": "u", "state": "OPEN"}]
    return [
        (1, "r", "issues", t0, json.dumps(a)),
        (2, "r", "issues", t0 + dt.timedelta(hours=1), json.dumps(b)),
        (3, "r", "issues", t0, None),
        (4, "r", "issues", t0, "   "),
        (5, "r", "issues", t0, "[{"),
        (6, "r", "issues", t0, '{"number": 1}'),
        (7, "r", "issues", t0, "[]"),
        (8, "r", "pulls", t0, '[{"number": 8, "title": "x", "title": "y", "isDraft": true}, {"number": 9}]'),
        (9, "r", "pulls", t0, '[{"number": 8, "number": NaN}]'),
    ]


def test_ingest_and_upsert(spark, scratch_dir):
    payloads = spark.createDataFrame(payload_rows(), "fetch_id bigint, repo string, kind string, fetched_at timestamp, payload string")
    rows = {(r.fetch_id, r.pos): r for r in listings.ingest_listings(payloads).collect()}
    assert set(rows) == {(1, 0), (1, 1), (2, 0), (8, 0), (8, 1)}
    assert rows[(8, 0)].title == "y" and rows[(8, 0)].is_draft and rows[(8, 1)].number == 9
    assert rows[(1, 0)].labels == ["Fabric-Dev-Agent"] and rows[(1, 0)].is_open
    assert rows[(1, 1)].created_at is None and rows[(1, 1)].labels == [] and not rows[(1, 1)].is_open
    rejects = {r.fetch_id: r.reason for r in listings.listing_rejects(payloads).collect()}
    assert rejects == {3: "null", 4: "blank", 5: "not_json", 6: "not_array", 9: "not_json"}
    first = listings.upsert_tickets(spark, payloads.where(F.col("fetch_id") == 2), scratch_dir)
    second = listings.upsert_tickets(spark, payloads, scratch_dir)
    again = listings.upsert_tickets(spark, payloads, scratch_dir)
    assert first.count() == 1
    cur = {r.number: r for r in second.collect()}
    assert cur[1].title == "One again" and cur[1].fetches == 2 and cur[1].labels == []
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, second.collect()))
    assert sorted(map(tuple, listings.current_tickets(payloads).collect())) == sorted(map(tuple, second.collect()))


@pytest.mark.parametrize("job, table", [(jobs.ticket_listing_upsert, "listing_payloads"), (jobs.label_log_ingest, "label_log")])
def test_merging_jobs_build_on_their_table(spark, sf001, scratch_dir, job, table):
    whole = spark.read.parquet(f"{sf001}/{table}.parquet")
    key = whole.columns[0]
    for part in (0, 1):
        whole.where(F.col(key) % 2 == part).write.parquet(f"{scratch_dir}/in{part}/{table}.parquet")
    for part in (0, 1, 1):
        merged = job(spark, f"{scratch_dir}/in{part}", f"{scratch_dir}/table")
    assert sorted(map(str, merged.collect())) == sorted(map(str, job(spark, sf001).collect()))
