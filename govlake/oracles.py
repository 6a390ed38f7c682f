"""Reference SQL of the reports whose result plain SQL can state.

Each statement lives beside its report's code and runs over the governance
tables registered as views under their own names (for example in DuckDB).
"""

from __future__ import annotations

from govlake.operators.captures import FINGERPRINT_DIFF_SQL
from govlake.operators.evidence import (
    APPLY_VERDICT_LABELS_SQL,
    EXTRACT_VERDICTS_SQL,
    INGEST_EVIDENCE_SQL,
    LINK_RECOVERIES_SQL,
    SCOPE_VIOLATIONS_SQL,
    VERIFY_READBACK_SQL,
)
from govlake.operators.privacy import (
    DISTINCT_FINDINGS_SQL,
    LOCATE_EXPOSURE_BY_MONTH_SQL,
    FILTER_PATHS_SQL,
    LOCATE_FINDINGS_SQL,
    READ_CORPUS_SQL,
    PRIVACY_GATE_SQL,
    SCAN_KNOWN_VALUES_SQL,
    SCAN_PATTERNS_SQL,
    SECRET_KINDS_BY_REPO_SQL,
)
from govlake.operators.tickets import (
    AUDIT_BRANCH_NAMES_SQL,
    CLAIM_LOAD_SQL,
    DERIVE_NAMES_SQL,
    ELIGIBLE_TICKETS_SQL,
    LABEL_CONFLICTS_SQL,
    OLDEST_ELIGIBLE_SQL,
    OLDEST_READY_SQL,
    ORPHAN_CLAIMS_SQL,
    REVIEW_READY_SQL,
    STAGE_BACKLOG_SQL,
    TICKET_STAGES_SQL,
)
from govlake.operators.unticketed import UNTICKETED_CHANGES_SQL
from govlake.plans.privacy_gate import PRIVACY_GATE_JOB_SQL
from govlake.plans.sanitize import SANITIZE_PUBLISH_SQL
from govlake.sources.label_events import LABEL_LOG_INGEST_SQL
from govlake.sources.listings import INGEST_LISTINGS_SQL, TICKET_LISTING_UPSERT_SQL

ORACLE_SQL = {
    "scan_known_values": SCAN_KNOWN_VALUES_SQL,
    "ingest_listings": INGEST_LISTINGS_SQL,
    "ticket_listing_upsert": TICKET_LISTING_UPSERT_SQL,
    "label_conflicts": LABEL_CONFLICTS_SQL,
    "eligible_tickets": ELIGIBLE_TICKETS_SQL,
    "review_ready": REVIEW_READY_SQL,
    "ticket_stages": TICKET_STAGES_SQL,
    "claim_load": CLAIM_LOAD_SQL,
    "audit_branch_names": AUDIT_BRANCH_NAMES_SQL,
    "oldest_eligible": OLDEST_ELIGIBLE_SQL,
    "oldest_ready": OLDEST_READY_SQL,
    "orphan_claims": ORPHAN_CLAIMS_SQL,
    "stage_backlog": STAGE_BACKLOG_SQL,
    "derive_names": DERIVE_NAMES_SQL,
    "extract_verdicts": EXTRACT_VERDICTS_SQL,
    "unticketed_changes_job": UNTICKETED_CHANGES_SQL,
    "fingerprint_diff": FINGERPRINT_DIFF_SQL,
    "read_corpus": READ_CORPUS_SQL,
    "filter_paths": FILTER_PATHS_SQL,
    "privacy_gate_job": PRIVACY_GATE_JOB_SQL,
    "sanitize_publish": SANITIZE_PUBLISH_SQL,
    "apply_verdict_labels": APPLY_VERDICT_LABELS_SQL,
    "verify_readback": VERIFY_READBACK_SQL,
    "link_recoveries": LINK_RECOVERIES_SQL,
    "label_log_ingest": LABEL_LOG_INGEST_SQL,
    "scope_violations": SCOPE_VIOLATIONS_SQL,
    "ingest_evidence": INGEST_EVIDENCE_SQL,
    "scan_patterns": SCAN_PATTERNS_SQL,
    "distinct_findings": DISTINCT_FINDINGS_SQL,
    "privacy_gate": PRIVACY_GATE_SQL,
    "secret_kinds_by_repo": SECRET_KINDS_BY_REPO_SQL,
    "locate_exposure_by_month": LOCATE_EXPOSURE_BY_MONTH_SQL,
    "locate_findings": LOCATE_FINDINGS_SQL,
}
