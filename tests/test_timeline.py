"""Time lines against plain Python over the label history and the logs."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from govlake import jobs
from govlake.functions import scan
from govlake.operators.evidence import parsed_packages
from govlake.sources.tables import Tables


@pytest.fixture(params=[None, 0], ids=["whole keys", "sliced keys"])
def slicing(request, monkeypatch):
    if request.param is not None:
        monkeypatch.setattr(scan, "MAX_KEY_ROWS", request.param)


def stages(spark, tables_dir) -> dict[str, list]:
    out = defaultdict(list)
    for r in sorted(jobs.label_history(spark, tables_dir).collect(), key=lambda r: r.valid_from):
        out[f"{r.repo}#{r.number}"].append(r)
    return out


def test_timeline(spark, sf001, slicing):
    t, history = Tables(spark, sf001), stages(spark, sf001)
    verdict = {r.review_id: r.verdict or r.status for r in jobs.extract_verdicts(spark, sf001).collect()}
    entries = defaultdict(set)
    for r in t.label_log.collect():
        entries[f"{r.repo}#{r.number}"].add((r.ts, "label_log", r.event_id, ("+" if r.added else "-") + r.label.lower()))
    for r in t.work_steps.collect():
        entries[r.ticket_id].add((r.ts, "work_steps", r.step_id, r.step))
    for r in t.run_log.collect():
        entries[r.ticket_id].add((r.ts, "run_log", r.event_id, r.status.lower()))
    for r in t.review_notes.collect():
        entries[r.ticket_id].add((r.written_at, "review_notes", r.review_id, verdict[r.review_id]))
    for r in t.evidence_docs.collect():
        entries[r.ticket_id].add((r.received_at, "evidence_docs", r.doc_id, "received"))
    expected = set()
    for ticket, rows in entries.items():
        last = None
        for seq, (at, source, id_, what) in enumerate(sorted(rows), 1):
            stage = next((h.stage for h in reversed(history[ticket]) if h.valid_from <= at), "untracked")
            writes = what in ("create", "modify", "data_write") if source == "work_steps" else source == "run_log" and what == "submitted"
            expected.add((ticket, seq, at, source, id_, what, stage, writes and stage != "in_progress", None if last is None else (at - last).total_seconds()))
            last = at
    found = [tuple(r) for r in jobs.ticket_timeline_job(spark, sf001).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_claim_overlaps(spark, tables_dir, slicing):
    newest = max(r.ts for r in Tables(spark, tables_dir).label_log.select("ts").collect())
    spans = defaultdict(list)
    for ticket, rows in stages(spark, tables_dir).items():
        claims = spans[ticket.split("#")[0]]
        own = []
        for r in rows:
            start, end = r.valid_from, r.valid_to or newest
            if "agent-in-progress" in r.labels and start < end:
                own = own[:-1] + [(own[-1][0], end)] if own and own[-1][1] == start else [*own, (start, end)]
        claims += own
    expected = set()
    for repo, claims in spans.items():
        edges = sorted({x for c in claims for x in c})
        at_once = [(a, b, sum(s <= a < e for s, e in claims)) for a, b in zip(edges, edges[1:])]
        peak = max((n for *_, n in at_once), default=0)
        over = sum((b - a).total_seconds() for a, b, n in at_once if n > 1)
        expected.add((repo, len(claims), peak, next((a for a, _, n in at_once if n == peak and peak), None), round(over, 4)))
    assert {(*tuple(r)[:4], round(r.over_seconds, 4)) for r in jobs.claim_overlap_history(spark, tables_dir).collect()} == expected


def test_recorded_iterations(spark, tables_dir, slicing):
    t, history = Tables(spark, tables_dir), stages(spark, tables_dir)
    maximum = {r.ticket_id: r.max_iterations for r in t.ticket_terms.collect()}
    whole = lambda x: int(x) if isinstance(x, (int, float)) and not isinstance(x, bool) and x == int(x) else None
    expected = set()
    for r in parsed_packages(t.evidence_archive).drop("v").collect():
        recorded = json.loads(r.body.removeprefix("﻿")).get("iterations")
        count, most = (whole(recorded.get(k)) if isinstance(recorded, dict) else None for k in ("count", "maximum"))
        before = ["untracked"] + [h.stage for h in history[r.ticket_id]]
        cycles = sum(h.stage == "ready_for_review" != last and h.valid_from <= r.received_at for last, h in zip(before, history[r.ticket_id]))
        seen, limit = max(cycles, 1), maximum.get(r.ticket_id) or 3
        status = "unrecorded" if count is None or most is None else "wrong_maximum" if most != limit else "understated" if count < seen else "overstated" if count > seen else "consistent"
        expected.add((r.doc_id, r.ticket_id, count, most, seen, limit, status, seen > limit))
    found = [tuple(r) for r in jobs.audit_recorded_iterations(spark, tables_dir).collect()]
    assert len(found) == len(expected) and set(found) == expected
