"""Runnable jobs: one function per report, each taking (spark, tables_dir).

``tables_dir`` holds the governance tables as ``<name>.parquet``.  Jobs with
side outputs write them under the session's shared folder
(``spark.checkpoint.dir``) and return the DataFrame of their main result.
Parameters that the reports need but the tables do not carry (the run time
of a plan, the as-of time of a backlog) default to the newest time found in
the input, so a rerun over the same tables gives the same answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlake.operators import captures, claims, credentials, evidence, history, inventory, omissions, privacy, reconcile, redaction, runs, tickets, timeline, typed_evidence, unticketed
from govlake.plans import audits, dispatch, merge_brief, reviews, sanitize
from govlake.plans import privacy_gate as gate_plan
from govlake.session import configure, output_dir
from govlake.sources import label_events, listings
from govlake.sources.tables import Tables


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    configure(spark)
    return Tables(spark, tables_dir)


# Privacy scan -------------------------------------------------------------


def privacy_gate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return gate_plan.privacy_gate_job(spark, tables_dir, output_dir(spark, "privacy_gate_job"))


def read_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return privacy.read_corpus(_t(spark, tables_dir).repo_files)


def filter_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return privacy.filter_paths(_t(spark, tables_dir).repo_files)


def scan_known_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return privacy.scan_known_values(t.repo_files, t.known_values)


def rotation_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return credentials.rotation_list(t.repo_files, t.review_notes, t.evidence_docs, t.run_log)


def scan_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return privacy.scan_patterns(_t(spark, tables_dir).repo_files)


def distinct_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return privacy.distinct_findings(t.repo_files, t.known_values)


def privacy_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return privacy.privacy_gate(t.repo_files, t.known_values)


def locate_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return privacy.locate_findings(_t(spark, tables_dir).repo_files)


def locate_exposure_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return privacy.locate_exposure_by_month(t.repo_files, t.known_values)


def secret_kinds_by_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return privacy.secret_kinds_by_repo(t.repo_files, t.known_values)


def approx_distinct_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return privacy.approx_distinct_secrets(_t(spark, tables_dir).repo_files)


# Sanitizer ----------------------------------------------------------------


def sanitize_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    out = sanitize.sanitize_publish(spark, t.repo_files, t.known_values, output_dir(spark, "sanitize_publish"))
    return out.select("file_id", "sanitized_text", "replaced", "guids", "failures", "status")


def redact_known_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return redaction.redact_known_values(t.repo_files, t.known_values)


def redact_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return redaction.redact_patterns(t.repo_files, t.known_values)


def verify_redaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return sanitize.verify_written(spark, t.repo_files, t.known_values, output_dir(spark, "verify_redaction"))


def redaction_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    published = sanitize.sanitize_publish(spark, t.repo_files, t.known_values, output_dir(spark, "redaction_stats"))
    return redaction.redaction_stats(published)


def write_sanitized(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    base = output_dir(spark, "write_sanitized")
    published = sanitize.sanitize_publish(spark, t.repo_files, t.known_values, base + "/run")
    return sanitize.write_sanitized(spark, published, base + "/sanitized")


def redact_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = _t(spark, tables_dir).run_log
    return redaction.redact_parameters(runs).select("event_id", "run_id", "parameters", "redacted")


# Listings and ticket state -------------------------------------------------


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.current_tickets(_t(spark, tables_dir).listing_payloads)


def ingest_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    payloads = _t(spark, tables_dir).listing_payloads
    listings.listing_rejects(payloads).write.mode("overwrite").parquet(output_dir(spark, "listing_rejects"))
    return listings.ingest_listings(payloads)


def ticket_listing_upsert(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the listings into the tickets table in ``table_dir``, by default a new one."""
    payloads = _t(spark, tables_dir).listing_payloads
    table = listings.upsert_tickets(spark, payloads, table_dir or output_dir(spark, "tickets"))
    return table.select(*listings.TICKET_COLUMNS)


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tickets.label_conflicts(_current(spark, tables_dir))


def eligible_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tickets.eligible_tickets(_current(spark, tables_dir))


def review_ready(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tickets.review_ready(_current(spark, tables_dir))


def ticket_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tickets.ticket_stages(_current(spark, tables_dir))


def claim_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tickets.claim_load(_current(spark, tables_dir))


def oldest_eligible(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tickets.oldest_eligible(_current(spark, tables_dir))


def oldest_ready(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tickets.oldest_ready(_current(spark, tables_dir))


def derive_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tickets.derive_names(_current(spark, tables_dir))


def audit_branch_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tickets.audit_branch_names(_current(spark, tables_dir))


def orphan_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return tickets.orphan_claims(listings.current_tickets(t.listing_payloads), t.ticket_terms)


def stage_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    payloads = _t(spark, tables_dir).listing_payloads
    as_of = dispatch.latest_fetch(payloads)
    return tickets.stage_backlog(listings.current_tickets(payloads), F.lit(as_of).cast("timestamp"))


def build_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    payloads = _t(spark, tables_dir).listing_payloads
    run_ts = dispatch.latest_fetch(payloads)
    tickets = listings.current_tickets(payloads)
    manifests = dispatch.build_manifests(dispatch.selected_items(tickets), tickets, run_ts)
    folder = output_dir(spark, "manifests")
    dispatch.write_manifests(manifests, folder)
    return manifests


def developer_dispatch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    payloads = _t(spark, tables_dir).listing_payloads
    return dispatch.developer_dispatch_plan(
        spark, payloads, output_dir(spark, "developer_dispatch"), dispatch.latest_fetch(payloads)
    )


def reviewer_dispatch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    payloads = _t(spark, tables_dir).listing_payloads
    return dispatch.reviewer_dispatch_plan(
        spark, payloads, output_dir(spark, "reviewer_dispatch"), dispatch.latest_fetch(payloads)
    )


# Label history ------------------------------------------------------------


def label_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.label_history(_t(spark, tables_dir).label_log)


def audit_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.audit_transitions(_t(spark, tables_dir).label_log)


def iteration_ceiling(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return history.iteration_ceiling(t.label_log, t.ticket_terms)


def ticket_timeline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return timeline.ticket_timeline(t.label_log, t.work_steps, t.run_log, t.review_notes, t.evidence_docs)


def claim_overlap_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.claim_overlaps(_t(spark, tables_dir).label_log)


def audit_recorded_iterations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return timeline.recorded_iterations(t.evidence_archive, t.label_log, t.ticket_terms)


def ticket_cycle_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.ticket_cycle_times(_t(spark, tables_dir).label_log)


def label_log_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.label_log_quality(_t(spark, tables_dir).label_log)


# Catalog inventories and changes --------------------------------------------


def build_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.build_inventory(_t(spark, tables_dir).item_definitions)


def inventory_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.inventory_diff(_t(spark, tables_dir).catalog_items)


def undeclared_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return inventory.undeclared_changes(inventory.inventory_diff(t.catalog_items), t.ticket_terms)


def check_allowlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return inventory.check_allowlist(t.work_steps, t.ticket_terms)


def snapshot_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.snapshot_coverage(_t(spark, tables_dir).work_steps).drop("snapshot_path")


def resolve_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return inventory.resolve_targets(t.ticket_terms, t.catalog_items)


def classify_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return inventory.classify_changes(t.catalog_items, t.ticket_terms, t.work_steps)


def reversal_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.reversal_steps(_t(spark, tables_dir).work_steps)


def audit_step_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.audit_step_order(_t(spark, tables_dir).work_steps)


def unticketed_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unticketed.unticketed_changes(_t(spark, tables_dir).catalog_items)


def catalog_drift_by_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return inventory.catalog_drift_by_scope(t.catalog_items, t.ticket_terms)


def inventory_change_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return audits.inventory_change_audit(
        spark, t.catalog_items, t.ticket_terms, t.work_steps, output_dir(spark, "inventory_change_audit")
    )


# Job runs -----------------------------------------------------------------


def job_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.job_outcomes(_t(spark, tables_dir).run_log)


def overlapping_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.overlapping_runs(runs.job_outcomes(_t(spark, tables_dir).run_log))


def run_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.run_duration_quantiles(runs.job_outcomes(_t(spark, tables_dir).run_log))


def run_outcome_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.run_outcome_audit(spark, _t(spark, tables_dir).run_log, output_dir(spark, "run_outcome_audit"))


# Reconciliation -------------------------------------------------------------


def fingerprint_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return captures.fingerprint_diff(t.table_captures, t.ticket_terms)


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reconcile.reconcile_counts(t.load_rows, t.ticket_terms)


def reconcile_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.reconcile_measures(_t(spark, tables_dir).load_rows)


def fingerprint_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.fingerprint_table(_t(spark, tables_dir).load_rows)


def reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return audits.reconciliation_job(spark, t.load_rows, t.ticket_terms, output_dir(spark, "reconciliation_job"))


# Evidence and reviews -------------------------------------------------------


def _definitions_as_docs(t: Tables) -> DataFrame:
    return t.item_definitions.select(F.col("definition_id").alias("doc_id"), F.col("content").alias("body"))


def ingest_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    header = evidence.ingest_evidence(_t(spark, tables_dir).evidence_docs, output_dir(spark, "evidence"))
    return header.select(*evidence.HEADER_COLUMNS)


def typed_evidence_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every typed table and returns the one of recorded jobs."""
    return typed_evidence.write_typed_evidence(_t(spark, tables_dir).evidence_archive, output_dir(spark, "typed_evidence"))["jobs"]


def assemble_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _t(spark, tables_dir).evidence_docs
    base = output_dir(spark, "evidence")
    evidence.ingest_evidence(docs, base)
    header = spark.read.parquet(base + "/header")
    return evidence.assemble_evidence(header, evidence.read_children(spark, base))


def validate_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evidence.validate_contract(_t(spark, tables_dir).evidence_docs)


def scan_json_leaves(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return evidence.scan_json_leaves(
        {"evidence_docs": t.evidence_docs.select("doc_id", "body"), "item_definitions": _definitions_as_docs(t)}
    )


def evidence_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return evidence.evidence_findings(t.evidence_docs, t.ticket_terms)


def check_smoke_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evidence.check_smoke_tests(_t(spark, tables_dir).evidence_docs)


def link_recoveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evidence.link_recoveries(_t(spark, tables_dir).evidence_docs)


def verify_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return evidence.verify_readback(t.evidence_docs, runs.job_outcomes(t.run_log))


def scope_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return evidence.scope_violations(t.evidence_docs, t.ticket_terms)


def trace_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evidence.trace_claims(_t(spark, tables_dir).evidence_docs)


def trace_claim_artifacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return claims.trace_claim_artifacts(t.claim_links, t.evidence_archive)


def omitted_work_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return omissions.omitted_work(t.evidence_archive, t.run_log, t.work_steps)


def extract_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evidence.extract_verdicts(_t(spark, tables_dir).review_notes)


def review_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return evidence.review_verdicts(t.evidence_docs, t.ticket_terms)


def merge_brief_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return merge_brief.merge_brief(
        spark, t.review_notes, t.evidence_docs, t.ticket_terms, t.catalog_items, t.work_steps, t.load_rows, t.run_log, t.label_log,
        output_dir(spark, "merge_brief_job"),
    )


def apply_verdict_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return evidence.apply_verdict_labels(t.review_notes, listings.current_tickets(t.listing_payloads))


def verdict_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return evidence.verdict_disagreement(t.review_notes, evidence.review_verdicts(t.evidence_docs, t.ticket_terms))


def evidence_review_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reviews.evidence_review_job(
        spark, t.evidence_docs, t.ticket_terms, t.review_notes, t.listing_payloads, output_dir(spark, "evidence_review")
    )


def governance_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reviews.governance_scorecard(
        t.repo_files, t.known_values, t.listing_payloads, t.label_log, t.evidence_docs, t.ticket_terms
    )


def label_log_ingest(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the label log into the event tables in ``table_dir``, by default new ones."""
    log = _t(spark, tables_dir).label_log
    return label_events.ingest_label_log(spark, log, table_dir or output_dir(spark, "label_log"))
