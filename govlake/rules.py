"""Rule values shared by the operators.

These are policy data, stated plainly: the label vocabulary, forbidden label
combinations, workflow transitions, secret and identifier patterns, redaction
placeholders and the reviewer's context globs.  Every operator takes them as
default arguments so a caller can supply its own policy.
"""

from __future__ import annotations

# Workflow labels: eligible, claimed, blocked, ready for review, review agent,
# changes requested, approved by agent, human decision required.
LABEL_ELIGIBLE = "fabric-dev-agent"
LABEL_CLAIMED = "agent-in-progress"
LABEL_BLOCKED = "blocked"
LABEL_READY = "ready-for-review"
LABEL_REVIEW_AGENT = "fabric-review-agent"
LABEL_CHANGES = "changes-requested"
LABEL_APPROVED = "approved-by-agent"
LABEL_HUMAN = "human-decision-required"

WORKFLOW_LABELS = [
    LABEL_ELIGIBLE,
    LABEL_CLAIMED,
    LABEL_BLOCKED,
    LABEL_READY,
    LABEL_REVIEW_AGENT,
    LABEL_CHANGES,
    LABEL_APPROVED,
    LABEL_HUMAN,
]

# Forbidden label combinations, numbered 1..7 in this order.
FORBIDDEN_COMBINATIONS = [
    ["approved-by-agent", "changes-requested"],
    ["approved-by-agent", "blocked"],
    ["ready-for-review", "agent-in-progress"],
    ["blocked", "agent-in-progress"],
    ["blocked", "ready-for-review"],
    ["human-decision-required", "agent-in-progress"],
    ["human-decision-required", "ready-for-review"],
]

# Labels that stop a developer agent from taking an eligible ticket.
BLOCKING_LABELS = [LABEL_CLAIMED, LABEL_BLOCKED, LABEL_READY, LABEL_HUMAN]

# Stage decided by the first label present, in this order.
STAGE_ORDER = [
    (LABEL_HUMAN, "human_decision"),
    (LABEL_BLOCKED, "blocked"),
    (LABEL_CLAIMED, "in_progress"),
    (LABEL_READY, "ready_for_review"),
    (LABEL_APPROVED, "approved"),
    (LABEL_CHANGES, "changes_requested"),
    (LABEL_ELIGIBLE, "new"),
]

# Allowed stage changes and who may make them: an exact actor name,
# "human" (any actor starting with "human:") or "anyone".
ALLOWED_TRANSITIONS = [
    ("new", "in_progress", "dispatcher"),
    ("in_progress", "blocked", "developer-agent"),
    ("in_progress", "ready_for_review", "developer-agent"),
    ("in_progress", "human_decision", "developer-agent"),
    ("blocked", "in_progress", "human"),
    ("blocked", "human_decision", "human"),
    ("ready_for_review", "blocked", "reviewer-agent"),
    ("ready_for_review", "changes_requested", "reviewer-agent"),
    ("ready_for_review", "approved", "reviewer-agent"),
    ("changes_requested", "in_progress", "dispatcher"),
    ("untracked", "new", "anyone"),
]
# A ticket in human decision may move to any stage, by a human.
HUMAN_DECISION_TARGETS = [
    "new",
    "in_progress",
    "blocked",
    "ready_for_review",
    "approved",
    "changes_requested",
    "untracked",
]

DEFAULT_MAX_ITERATIONS = 3

# Secret and identifier patterns of the privacy scan, in report order.
PATTERN_GUID = r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
PATTERN_EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
PATTERN_USER_PATH = r"[A-Za-z]:\\Users\\"
PATTERN_TOKEN = r"(?i)(?:gh[opus]_|github_pat_)[A-Za-z0-9_]{20,}"
PATTERN_CLOUD_KEY = r"AKIA[0-9A-Z]{16}"
PATTERN_PRIVATE_KEY = r"-{5}BEGIN [A-Z ]*PRIVATE KEY-{5}"
PATTERN_JWT = r"(?:eyJ[A-Za-z0-9_-]{10,}\.){2}"
PATTERN_BEARER = r"(?i)bearer\s+[A-Za-z0-9._\-]{20,}"

SCAN_PATTERNS = [
    ("guid", PATTERN_GUID),
    ("email", PATTERN_EMAIL),
    ("user_path", PATTERN_USER_PATH),
    ("token", PATTERN_TOKEN),
    ("cloud_key", PATTERN_CLOUD_KEY),
    ("private_key", PATTERN_PRIVATE_KEY),
    ("jwt", PATTERN_JWT),
]
SECRET_CATEGORIES = ["token", "cloud_key", "private_key", "jwt"]

# The one address the privacy scan lets through (compared ignoring case).
ALLOWED_ADDRESS = "test@example.invalid"

# Redaction placeholders for pattern matches.
PLACEHOLDER_GUID = "<FABRIC_ITEM_ID>"
PLACEHOLDER_EMAIL = "<EMAIL_ADDRESS>"
PLACEHOLDER_USER_PATH = "<LOCAL_PROJECT_PATH>"
# A user path runs until ASCII white space, a quote, a comma or a semicolon.
PATTERN_USER_PATH_REDACT = PATTERN_USER_PATH + "[^ \\t\\n\\r\\f\\x0B\"',;]*"

# Member or parameter names that always hold credentials (compared ignoring case).
CREDENTIAL_KEYS = ["password", "passwd", "secret", "clientSecret", "apiKey", "accessToken", "refreshToken"]
REDACTED = "<redacted>"

# The file no commit may contain (compared ignoring case).
FORBIDDEN_PATH = "config/environment.local.json"

# Reviewer context: include and exclude globs flattened from the named groups.
REVIEWER_INCLUDE_GLOBS = [
    "CLAUDE.md",
    "AGENTS.md",
    "README.md",
    "docs/repository-structure.md",
    "docs/agentic-workflow.md",
    "docs/environment-and-constraints.md",
    "config/dispatcher.json",
    "docs/security-model.md",
    "docs/review-standard.md",
    "docs/review-evidence-standard.md",
    "reviews/REVIEW_TEMPLATE.md",
    ".github/ISSUE_TEMPLATE/fabric-development.yml",
    ".github/pull_request_template.md",
    "tests/**",
    "reviews/{ticket}/evidence.json",
    "docs/agent-toolbox.md",
]
REVIEWER_EXCLUDE_GLOBS = [
    "worktrees/developer/**",
    "**/.agent-manifest.json",
    "**/scratch/**",
    "**/.scratch/**",
    "**/notes.local.md",
    "**/*.scratch.md",
    "**/.local/**",
    "**/*.local.*",
    ".claude/**",
]

# Developer branch rule and name templates.
BRANCH_RULE = r"^feature/issue-[0-9]+-[a-z0-9]+(-[a-z0-9]+)*\z"
PROTECTED_BRANCHES = ["main"]
SLUG_MAX_LENGTH = 40

# Review verdicts, from most to least severe.
VERDICTS = ["BLOCKED", "CHANGES REQUESTED", "APPROVED"]
VERDICT_LABELS = {
    "APPROVED": LABEL_APPROVED,
    "CHANGES REQUESTED": LABEL_CHANGES,
    "BLOCKED": LABEL_BLOCKED,
}

# Job run statuses that end a run, in their output spelling.
TERMINAL_STATUSES = ["Succeeded", "Failed", "Cancelled", "TimedOut"]
