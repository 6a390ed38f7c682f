"""The merge brief against the reports that it builds on, put together in plain Python."""

from __future__ import annotations

from govlake import jobs
from govlake.operators.evidence import parsed_packages
from govlake.sources.tables import Tables


def test_brief_agrees_with_its_reports(spark, tables_dir):
    t = Tables(spark, tables_dir)
    rows = lambda name: getattr(jobs, name)(spark, tables_dir).collect()
    verdict = {r.review_id: r.verdict for r in rows("extract_verdicts")}
    latest = {}
    for r in sorted(t.review_notes.collect(), key=lambda r: (r.written_at, r.review_id)):
        latest[r.ticket_id] = r.review_id
    package = {}
    for r in sorted(t.evidence_docs.drop("body").collect(), key=lambda r: (r.received_at, r.doc_id)):
        package[r.ticket_id] = r.doc_id
    parsed, outside = {r.doc_id for r in parsed_packages(t.evidence_docs).select("doc_id").collect()}, {r.doc_id for r in rows("scope_violations")}
    still = {r.ticket_id for r in t.ticket_terms.collect() if r.moves_data is False}
    met = {
        "evidence": {r.ticket_id: r.verdict == "APPROVED" for r in rows("review_verdicts")},
        "scope": {k: d not in outside for k, d in package.items() if d in parsed},
        "inventory": {r.ticket_id: r.passed for r in rows("inventory_change_audit")},
        "order": {r.ticket_id: r.ok for r in rows("audit_step_order")},
        "runs": dict.fromkeys(still, True) | {r.ticket_id: r.failed == r.unknown == 0 for r in rows("run_outcome_audit")},
        "reconciliation": dict.fromkeys(still, True) | {r.ticket_id: r.passed for r in rows("reconciliation_job")},
        "iterations": {f"{r.repo}#{r.number}": not r.exceeded for r in rows("iteration_ceiling")},
    }
    expected = set()
    for ticket, review in latest.items():
        if verdict.get(review) == "APPROVED":
            unmet = tuple(sorted(n for n, m in met.items() if m.get(ticket) is False))
            unknown = tuple(sorted(n for n, m in met.items() if m.get(ticket) is None))
            expected.add((ticket, review, unmet, unknown, not unmet and not unknown))
    found = [(r.ticket_id, r.review_id, tuple(r.unmet), tuple(r.undetermined), r.may_merge) for r in rows("merge_brief_job")]
    assert len(found) == len(set(found)) and set(found) == expected and expected
