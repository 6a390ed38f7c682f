"""Tracing of claims against plain Python, and one made-up claim for each status."""

from __future__ import annotations

import json

from govlake import jobs
from govlake.operators.claims import ARTIFACT_NAMES, trace_claim_artifacts
from govlake.operators.evidence import parsed_packages
from govlake.sources.tables import SCHEMAS, Tables

plain = lambda text: text.strip(" ").lower()


def plain_trace(links, packages) -> set[tuple]:
    known, admitted = set(), set()
    for ticket, body in packages:
        package = json.loads(body.removeprefix("﻿"))
        strings = lambda array, name: [e[name] for e in (package.get(array) if isinstance(package.get(array), list) else []) if isinstance(e, dict) and isinstance(e.get(name), str)]
        known |= {(ticket, plain(x)) for at in ARTIFACT_NAMES for x in strings(*at)}
        admitted |= {(ticket, plain(x)) for x in strings("unsupportedClaims", "claim")}
    out = set()
    for r in links:
        names = {a for a in r.artifacts or [] if a and plain(a)}
        missing = sorted(a for a in names if (r.ticket_id, plain(a)) not in known)
        status = "no_artifacts" if not names else "backed" if not missing else "unbacked" if len(missing) == len(names) else "partly_backed"
        out.add((r.claim_id, r.ticket_id, r.kind, status, tuple(missing), (r.ticket_id, plain(r.text)) in admitted))
    return out


def as_rows(df) -> list[tuple]:
    return [(r.claim_id, r.ticket_id, r.kind, r.status, tuple(r.missing), r.self_declared) for r in df.collect()]


def test_claims_on_tables(spark, tables_dir):
    t = Tables(spark, tables_dir)
    packages = [(r.ticket_id, r.body) for r in parsed_packages(t.evidence_archive).select("ticket_id", "body").collect()]
    found = as_rows(jobs.trace_claim_artifacts(spark, tables_dir))
    assert len(found) == len(set(found)) and set(found) == plain_trace(t.claim_links.collect(), packages)


def test_each_status(spark):
    body = {"jobs": [{"runId": "AB-1", "name": "load"}, 5], "changedArtifacts": [{"path": "a/b.py"}], "smokeTests": None, "unsupportedClaims": [{"claim": "It is fast"}]}
    packages = spark.createDataFrame([(1, "t", None, json.dumps(body)), (2, "u", None, "[")], SCHEMAS["evidence_archive"])
    named = {1: ["ab-1", "A/B.py"], 2: ["load", "gone"], 3: ["gone"], 4: [None, " "], 5: None}
    rows = [(k, "t", "claim", " it is FAST " if k == 3 else "x", a, None) for k, a in named.items()] + [(6, "u", "criterion", "x", ["load"], None)]
    found = {r[0]: r[3:] for r in as_rows(trace_claim_artifacts(spark.createDataFrame(rows, SCHEMAS["claim_links"]), packages))}
    assert found == {
        1: ("backed", (), False),
        2: ("partly_backed", ("gone",), False),
        3: ("unbacked", ("gone",), True),
        4: ("no_artifacts", (), False),
        5: ("no_artifacts", (), False),
        6: ("unbacked", ("load",), False),
    }
