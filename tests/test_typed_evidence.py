"""Typed evidence tables against the json module."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

from govlake import jobs
from govlake.sources.tables import Tables

JOB = {"name": str, "runId": str, "submittedUtc": datetime, "completedUtc": datetime, "terminalStatus": str, "durationSeconds": float, "verifiedByReadBack": bool, "failureDetail": str}


def typed(value, kind) -> tuple:
    """The value in its type, and whether it is of another one."""
    if value is None:
        return None, False
    if kind is datetime:
        good = isinstance(value, str) and re.fullmatch(r"\d{4}-\d\d-\d\d[Tt]\d\d:\d\d:\d\d(\.\d+)?([Zz]|[+-]\d\d:\d\d)", value)
        try:
            return datetime.fromisoformat(value.upper()).astimezone(timezone.utc).replace(tzinfo=None) if good else None, not good
        except ValueError:
            return None, True
    good = isinstance(value, (int, float)) and not isinstance(value, bool) if kind is float else isinstance(value, kind)
    return (kind(value) if good else None), not good


def plain_jobs(docs: list) -> set[tuple]:
    def once(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated member")
        return dict(pairs)

    out = set()
    for doc in docs:
        try:
            package = json.loads((doc.body or "").removeprefix("\ufeff"), object_pairs_hook=once)
        except ValueError:
            continue
        found = package.get("jobs") if isinstance(package, dict) else None
        for pos, job in enumerate(found if isinstance(found, list) else []):
            if isinstance(job, dict):
                values = [typed(job.get(name), kind) for name, kind in JOB.items()]
                out.add((doc.doc_id, pos, *(v for v, _ in values), tuple(sorted(n for n, (_, bad) in zip(JOB, values) if bad))))
            else:
                out.add((doc.doc_id, pos, *[None] * len(JOB), ("*",)))
    return out


def test_jobs_equal_plain_version(spark, tables_dir):
    found = {(*tuple(r)[:-1], tuple(r.bad_members)) for r in jobs.typed_evidence_tables(spark, tables_dir).collect()}
    assert found and found == plain_jobs(Tables(spark, tables_dir).evidence_archive.collect())
