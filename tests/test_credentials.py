"""The rotation list against plain Python; all credentials here were made up for these tests."""

from __future__ import annotations

import hashlib
import re
from datetime import datetime, timedelta

from govlake import jobs
from govlake.operators.credentials import rotation_list
from govlake.sources.tables import SCHEMAS, Tables

KEYS = {"password", "passwd", "secret", "clientsecret", "apikey", "accesstoken", "refreshtoken"}


def plain_credentials(text: str) -> set[tuple[str, str]]:
    out = {(kind, m[0]) for kind, pattern in (("token", r"(?i)(?:gh[opus]_|github_pat_)[A-Za-z0-9_]{20,}"), ("cloud_key", r"AKIA[0-9A-Z]{16}"), ("jwt", r"(?:eyJ[A-Za-z0-9_-]{10,}\.){2}")) for m in re.finditer(pattern, text)}
    out |= {("bearer", m[1]) for m in re.finditer(r"(?i)bearer[ \t\n\r\f\v]+([A-Za-z0-9._\-]{20,})", text)}
    for m in re.finditer(r"-{5}BEGIN [A-Z ]*PRIVATE KEY-{5}", text):
        end = re.compile(r"-{5}END [A-Z ]*PRIVATE KEY-{5}").search(text, m.end())
        out.add(("private_key", text[m.start() : end.end() if end else len(text)]))
    return out


def plain_list(files, reviews, packages, runs) -> set[tuple]:
    rows = [("repo_files", r.committed_at, plain_credentials(r.text or "")) for r in files]
    rows += [("review_notes", r.written_at, plain_credentials(r.text or "")) for r in reviews]
    rows += [("evidence_docs", r.received_at, plain_credentials(r.body or "")) for r in packages]
    for r in runs:
        values = {k: v for k, v in (r.parameters or {}).items() if v is not None}
        named = {("parameter", v) for k, v in values.items() if k.lower() in KEYS and v.strip(" \t\n\r\f\v")}
        rows.append(("run_log", r.ts, named.union(*(plain_credentials(v) for v in values.values()))))
    places: dict[tuple[str, str], list] = {}
    for source, seen, found in rows:
        for kind, value in found:
            places.setdefault((kind, hashlib.sha256(value.encode()).hexdigest()), []).append((seen, source))
    return {(*key, min(s for s, _ in at), len(at), tuple(sorted({s for _, s in at}))) for key, at in places.items()}


def test_list_on_tables(spark, tables_dir):
    t = Tables(spark, tables_dir)
    found = {(*tuple(r)[:4], tuple(r.sources)) for r in jobs.rotation_list_job(spark, tables_dir).collect()}
    assert found and found == plain_list(*(x.collect() for x in (t.repo_files, t.review_notes, t.evidence_docs, t.run_log)))


def test_overlapping_and_repeated_values(spark):
    start, token, head, end = datetime(2025, 1, 1), "ghp_" + "a1" * 12, "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    texts = [None, "", f"{token} {token}", f"Bearer\n {token}", f"{head}\nabc\n{head}\ndef{end} x {head}tail\n", head + "BEGIN PRIVATE KEY-----"]
    files = spark.createDataFrame([(k, "r", "p", t, start + timedelta(days=k)) for k, t in enumerate(texts)], SCHEMAS["repo_files"])
    runs = [(1, "t", "s", "r", start, "Running", None, {"APIKEY": token, "note": token, "secret": " ", "password": None}), (2, "t", "s", "r", start, "x", None, {})]
    runs = spark.createDataFrame(runs, SCHEMAS["run_log"])
    reviews, packages = (spark.createDataFrame([], SCHEMAS[name]) for name in ("review_notes", "evidence_docs"))
    found = {(*tuple(r)[:4], tuple(r.sources)) for r in rotation_list(files, reviews, packages, runs).collect()}
    assert found == plain_list(files.collect(), [], [], runs.collect())
    assert ("token", hashlib.sha256(token.encode()).hexdigest(), start, 3, ("repo_files", "run_log")) in found
