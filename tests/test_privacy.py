"""Privacy scan and redaction, checked against plain-Python versions of the rules."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from govlake import rules
from govlake.operators import privacy
from govlake.sources.tables import read_table

PY_PATTERNS = [(c, re.compile(p)) for c, p in rules.SCAN_PATTERNS]


def strip(text):
    return text[1:] if text is not None and text.startswith("\ufeff") else text


def py_matches(text):
    out = []
    for cat, rx in PY_PATTERNS:
        found = [m.group(0) for m in rx.finditer(text)]
        if cat == "email":
            found = [m for m in found if m.lower() != rules.ALLOWED_ADDRESS]
        out += [(cat, i + 1, m) for i, m in enumerate(found)]
    return out


def rows(path, table):
    return pq.read_table(f"{path}/{table}.parquet").to_pylist()


def test_scan_patterns_matches_python(spark, tables_dir):
    files = read_table(spark, tables_dir, "repo_files")
    got = Counter(tuple(r) for r in privacy.scan_patterns(files).collect())
    want = Counter()
    for r in rows(tables_dir, "repo_files"):
        text = strip(r["text"])
        if text is None:
            continue
        for cat, occ, m in py_matches(text):
            want[(r["file_id"], cat, occ, hashlib.sha256(m.encode()).hexdigest())] += 1
    assert got == want
    assert {k[1] for k in want} == {c for c, _ in rules.SCAN_PATTERNS}


def test_scan_known_values_matches_python(spark, tables_dir):
    files = read_table(spark, tables_dir, "repo_files")
    kv = read_table(spark, tables_dir, "known_values")
    got = sorted(tuple(r) for r in privacy.scan_known_values(files, kv).collect())
    dictionary = sorted(
        (r["value"], r["category"]) for r in rows(tables_dir, "known_values") if r["scan"] and r["value"].strip() != ""
    )
    want = []
    for r in rows(tables_dir, "repo_files"):
        text = strip(r["text"])
        if text is None:
            continue
        for rank, (value, cat) in enumerate(sorted(dictionary, key=lambda x: x[0].encode()), start=1):
            if value in text:
                want.append((r["file_id"], cat, rank))
    assert got == sorted(want)


def py_redact(text, dictionary):
    replaced = 0
    for value, placeholder in sorted(dictionary, key=lambda x: (-len(x[0]), x[0].encode())):
        n = text.count(value)
        replaced += n
        text = text.replace(value, placeholder)
    return text, replaced


def test_back_to_back_addresses_and_allowed_address(spark):
    # Made-up addresses for the test.
    df = spark.createDataFrame(
        [(1, "r", "p", "x@a.bcy@d.ef TEST@example.invalid", None)],
        "file_id bigint, repo string, path string, text string, committed_at timestamp",
    )
    got = sorted(r.occurrence for r in privacy.scan_patterns(df).where(F.col("category") == "email").collect())
    want = [m.group(0) for m in re.finditer(rules.PATTERN_EMAIL, "x@a.bcy@d.ef TEST@example.invalid")]
    want = [m for m in want if m.lower() != rules.ALLOWED_ADDRESS]
    assert got == list(range(1, len(want) + 1))


def test_read_corpus_keeps_hidden_and_missing(spark):
    df = spark.createDataFrame(
        [(1, "r", ".env", "\ufeffSECRET=1", None), (2, "r", "_private/a", None, None), (3, "r", "a", "", None)],
        "file_id bigint, repo string, path string, text string, committed_at timestamp",
    )
    out = {r.file_id: r for r in privacy.read_corpus(df).collect()}
    assert out[1].text == "SECRET=1" and out[1].had_bom and out[1].n_chars == 8 and out[1].status == "ok"
    assert out[2].text is None and out[2].status == "missing" and out[2].n_chars is None
    assert out[3].status == "ok" and out[3].n_chars == 0


def test_filter_paths_classes(spark):
    paths = [
        (1, "Config/Environment.Local.JSON"),
        (2, "tests/unit/test_a.py"),
        (3, "tests/notes.local.md"),
        (4, "docs/review-standard.md"),
        (5, "src/main.py"),
        (6, "worktrees/developer/issue-1/x.md"),
        (7, "README.md"),
    ]
    df = spark.createDataFrame(paths, "file_id bigint, path string")
    got = {r.file_id: r["class"] for r in privacy.filter_paths(df).collect()}
    assert got == {1: "forbidden", 2: "included", 3: "excluded", 4: "included", 5: "excluded", 6: "excluded", 7: "included"}


def test_privacy_gate_total_row_and_counts(spark, sf001):
    files = read_table(spark, sf001, "repo_files")
    kv = read_table(spark, sf001, "known_values")
    gate = privacy.privacy_gate(files, kv).collect()
    total = [r for r in gate if r.repo is None]
    assert len(total) == 1
    per_repo = [r for r in gate if r.repo is not None]
    assert total[0].files_checked == sum(r.files_checked for r in per_repo) == files.count()
    assert total[0].violations == sum(r.violations for r in per_repo)
    assert all(r.passed == (r.violations == 0) for r in gate)
    assert total[0].distinct_violations == privacy.distinct_findings(files, kv).count()


def test_sanitized_output_verifies_clean_where_marked(spark, sf001, scratch_dir):
    from govlake.plans import sanitize

    files = read_table(spark, sf001, "repo_files")
    kv = read_table(spark, sf001, "known_values")
    out = sanitize.sanitize_publish(spark, files, kv, scratch_dir)
    assert out.count() == files.count()
    clean = out.where(F.col("status") == "clean")
    assert clean.where(F.col("failures") != 0).count() == 0
    back = sanitize.write_sanitized(spark, out, scratch_dir + "/again")
    assert back.where(~F.col("round_trip_equal")).count() == 0
    assert back.count() == files.count()


def test_approx_distinct_is_exact_for_small_counts(spark, sf001):
    files = read_table(spark, sf001, "repo_files")
    approx = {(r.repo, r.category): (r.distinct_values, r.matches) for r in privacy.approx_distinct_secrets(files).collect()}
    exact = {}
    for r in privacy.scan_patterns(files).join(files.select("file_id", "repo"), "file_id").collect():
        e = exact.setdefault((r.repo, r.category), [set(), 0])
        e[0].add(r.match_hash)
        e[1] += 1
    assert approx == {k: (len(v[0]), v[1]) for k, v in exact.items()}
