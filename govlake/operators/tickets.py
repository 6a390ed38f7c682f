"""Ticket-state rules over the current tickets table.

Label conflicts, eligibility, review readiness, workflow stages, claim load,
selection reports and derived names.  All rules are column expressions on
one row per ticket; the per-repository reports aggregate with ``min_by``
(partial aggregation, so a repository with many tickets costs one small
record per map task) instead of sorting whole repositories in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from govlake import rules
from govlake.functions.text import is_blank
from govlake.sources.listings import CURRENT_TICKETS_SQL


def has_label(label: str, labels: str | Column = "labels") -> Column:
    labels = F.col(labels) if isinstance(labels, str) else labels
    return F.coalesce(F.array_contains(labels, label.lower()), F.lit(False))


def conflict_numbers(labels: str | Column = "labels", combinations=rules.FORBIDDEN_COMBINATIONS) -> Column:
    """1-based numbers of forbidden combinations wholly present, ascending."""
    hits = []
    for i, combo in enumerate(combinations, start=1):
        cond = F.lit(True)
        for label in combo:
            cond = cond & has_label(label, labels)
        hits.append(F.when(cond, F.lit(i)))
    return F.array_compact(F.array(*hits))


def stage_of(labels: str | Column = "labels") -> Column:
    """Workflow stage of a lower-cased label set: ambiguous, a stage, or untracked."""
    expr = F.when(F.size(conflict_numbers(labels)) > 0, F.lit("ambiguous"))
    for label, stage in rules.STAGE_ORDER:
        expr = expr.when(has_label(label, labels), F.lit(stage))
    return expr.otherwise(F.lit("untracked"))


def label_conflicts(tickets: DataFrame) -> DataFrame:
    return tickets.select(
        "repo", "kind", "number", conflict_numbers().alias("conflicts")
    ).withColumn("valid", F.size("conflicts") == 0)


def is_eligible() -> Column:
    blocked = F.lit(False)
    for label in rules.BLOCKING_LABELS:
        blocked = blocked | has_label(label)
    return has_label(rules.LABEL_ELIGIBLE) & ~blocked


def open_issues(tickets: DataFrame) -> DataFrame:
    return tickets.where((F.col("kind") == "issues") & F.coalesce(F.col("is_open"), F.lit(False)))


def eligible_tickets(tickets: DataFrame) -> DataFrame:
    return open_issues(tickets).where(is_eligible()).select("repo", "number", "created_at", "title")


def review_ready(tickets: DataFrame) -> DataFrame:
    pulls = tickets.where(
        (F.col("kind") == "pulls")
        & F.coalesce(F.col("is_open"), F.lit(False))
        & ~F.coalesce(F.col("is_draft"), F.lit(False))
        & has_label(rules.LABEL_READY)
    )
    return pulls.select("repo", "number", "created_at", "base_ref", "labels")


def ticket_stages(tickets: DataFrame) -> DataFrame:
    return tickets.select("repo", "kind", "number", stage_of().alias("stage"))


def claim_load(tickets: DataFrame, limit: int = 1, resume: tuple[str, int] | None = None) -> DataFrame:
    """Open claimed issues per repository against the concurrency limit."""
    issues = tickets.where(F.col("kind") == "issues")
    claimed = F.coalesce(F.col("is_open"), F.lit(False)) & has_label(rules.LABEL_CLAIMED)
    if resume is not None:
        claimed = claimed & ~((F.col("repo") == resume[0]) & (F.col("number") == resume[1]))
    out = issues.groupBy("repo").agg(F.count(F.when(claimed, 1)).alias("claimed"))
    return out.withColumn("at_capacity", F.col("claimed") >= limit).withColumn("over_limit", F.col("claimed") > limit)


def _age_order() -> Column:
    # Oldest first, null creation times last, ties by number.
    return F.struct(F.col("created_at").isNull().alias("n"), F.col("created_at").alias("c"), F.col("number").alias("k"))


def oldest_eligible(tickets: DataFrame, limit: int = 1) -> DataFrame:
    """Per repository with a listed issue: CONCURRENCY, AMBIGUOUS, SELECTED or NO_WORK."""
    load = claim_load(tickets, limit)
    candidates = open_issues(tickets).where(has_label(rules.LABEL_ELIGIBLE))
    conflicting = F.size(conflict_numbers()) > 0
    deciding = candidates.where(conflicting | is_eligible()).groupBy("repo").agg(
        F.min_by(F.struct(F.col("number"), conflicting.alias("conflicting")), _age_order()).alias("first")
    )
    joined = load.join(deciding, "repo", "left")
    outcome = (
        F.when(F.col("at_capacity"), F.lit("CONCURRENCY"))
        .when(F.col("first").isNull(), F.lit("NO_WORK"))
        .when(F.col("first.conflicting"), F.lit("AMBIGUOUS"))
        .otherwise(F.lit("SELECTED"))
    )
    return joined.select(
        "repo",
        outcome.alias("outcome"),
        F.when(outcome.isin("SELECTED", "AMBIGUOUS"), F.col("first.number")).alias("number"),
    )


def oldest_ready(tickets: DataFrame) -> DataFrame:
    """Per repository: the oldest review-ready pull request, SELECTED or AMBIGUOUS."""
    ready = review_ready(tickets)
    first = ready.groupBy("repo").agg(
        F.min_by(F.struct("number", "base_ref", "labels"), _age_order()).alias("first")
    )
    bad = (F.size(conflict_numbers(F.col("first.labels"))) > 0) | ~F.coalesce(
        F.lower(F.col("first.base_ref")).isin([b.lower() for b in rules.PROTECTED_BRANCHES]), F.lit(False)
    )
    return first.select(
        "repo",
        F.col("first.number").alias("number"),
        F.when(bad, F.lit("AMBIGUOUS")).otherwise(F.lit("SELECTED")).alias("outcome"),
    )


def slug(title: Column, max_length: int = rules.SLUG_MAX_LENGTH) -> Column:
    s = F.regexp_replace(F.lower(F.coalesce(title, F.lit(""))), "[^a-z0-9]+", "-")
    s = F.regexp_replace(s, "^-+|-+$", "")
    s = F.regexp_replace(F.substring(s, 1, max_length), "^-+|-+$", "")
    return F.when(s == "", F.lit("ticket")).otherwise(s)


def derive_names(tickets: DataFrame) -> DataFrame:
    """Slug, branch, work path and manifest path per ticket, with collisions flagged."""
    is_issue = F.col("kind") == "issues"
    num = F.col("number").cast("string")
    s = slug(F.col("title"))
    branch = F.when(is_issue, F.concat(F.lit("feature/issue-"), num, F.lit("-"), s)).otherwise(F.col("head_ref"))
    worktree = F.when(is_issue, F.concat(F.lit("worktrees/developer/issue-"), num)).otherwise(
        F.concat(F.lit("worktrees/reviewer/pr-"), num)
    )
    manifest = F.when(is_issue, F.concat(worktree, F.lit("/.agent-manifest.json"))).otherwise(
        F.concat(worktree, F.lit("/.review-manifest.json"))
    )
    named = tickets.select(
        "repo", "kind", "number", s.alias("slug"), branch.alias("branch"), worktree.alias("worktree"),
        manifest.alias("manifest_path"),
    )
    same_branch = F.count(F.lit(1)).over(Window.partitionBy("repo", "branch"))
    same_tree = F.count(F.lit(1)).over(Window.partitionBy("repo", "worktree"))
    collision = (F.col("branch").isNotNull() & (same_branch > 1)) | (same_tree > 1)
    return named.withColumn("collision", collision)


def audit_branch_names(tickets: DataFrame) -> DataFrame:
    head = F.col("head_ref")
    cls = (
        F.when(head.isNull() | is_blank(head), F.lit("blank"))
        .when(F.lower(head).isin([b.lower() for b in rules.PROTECTED_BRANCHES]), F.lit("protected"))
        .when(~head.rlike(rules.BRANCH_RULE), F.lit("malformed"))
        .otherwise(F.lit("valid"))
    )
    return tickets.where(F.col("kind") == "pulls").select("repo", "number", "head_ref", cls.alias("class"))


def orphan_claims(tickets: DataFrame, terms: DataFrame) -> DataFrame:
    """Claimed issues without a branch, and deploying tickets without a target."""
    claimed = open_issues(tickets).where(has_label(rules.LABEL_CLAIMED)).select(
        "repo", F.col("number").cast("string").alias("num")
    )
    branches = (
        tickets.where(F.col("kind") == "pulls")
        .select("repo", F.regexp_extract("head_ref", r"^feature/issue-([0-9]+)-", 1).alias("num"))
        .where(F.col("num") != "")
        .distinct()
    )
    no_branch = claimed.join(branches, ["repo", "num"], "left_anti").select(
        F.concat("repo", F.lit("#"), "num").alias("ticket_id"), F.lit("no_branch").alias("problem")
    )
    no_target = terms.where(
        F.coalesce(F.col("deploys"), F.lit(False)) & (F.col("target").isNull() | is_blank(F.col("target")))
    ).select("ticket_id", F.lit("no_target").alias("problem"))
    return no_branch.unionByName(no_target).distinct()


def stage_backlog(tickets: DataFrame, as_of: Column) -> DataFrame:
    """Open tickets per repository, kind and stage with the age of the oldest."""
    open_t = tickets.where(F.coalesce(F.col("is_open"), F.lit(False))).select(
        "repo", "kind", stage_of().alias("stage"), "created_at"
    )
    out = open_t.groupBy("repo", "kind", "stage").agg(
        F.count(F.lit(1)).alias("tickets"), F.min("created_at").alias("oldest_created")
    )
    age = F.floor((F.unix_micros(as_of) - F.unix_micros(F.col("oldest_created"))) / F.lit(86_400_000_000)).cast("bigint")
    return out.withColumn("oldest_age_days", F.when(F.col("oldest_created").isNotNull(), age))


# Reference SQL over the tables as views; the tests compare the job with it.
CONFLICT_RULES_SQL = """
    SELECT * FROM (VALUES
        (1, ['approved-by-agent', 'changes-requested']),
        (2, ['approved-by-agent', 'blocked']),
        (3, ['ready-for-review', 'agent-in-progress']),
        (4, ['blocked', 'agent-in-progress']),
        (5, ['blocked', 'ready-for-review']),
        (6, ['human-decision-required', 'agent-in-progress']),
        (7, ['human-decision-required', 'ready-for-review'])
    ) AS r(rule_no, needs)
"""

LABEL_CONFLICTS_SQL = """
WITH t AS (""" + CURRENT_TICKETS_SQL + """ ),
hits AS (
    SELECT t.repo, t.kind, t.number, r.rule_no
    FROM t JOIN (""" + CONFLICT_RULES_SQL + """) r ON list_has_all(t.labels, r.needs)
)
SELECT t.repo, t.kind, t.number,
       coalesce((SELECT list(CAST(h.rule_no AS INTEGER) ORDER BY h.rule_no) FROM hits h
                 WHERE h.repo = t.repo AND h.kind = t.kind AND h.number IS NOT DISTINCT FROM t.number),
                CAST([] AS INTEGER[])) AS conflicts,
       NOT EXISTS (SELECT 1 FROM hits h WHERE h.repo = t.repo AND h.kind = t.kind
                   AND h.number IS NOT DISTINCT FROM t.number) AS valid
FROM t
"""

ELIGIBLE_TICKETS_SQL = """
SELECT repo, number, created_at, title FROM (""" + CURRENT_TICKETS_SQL + """)
WHERE kind = 'issues' AND is_open
  AND list_contains(labels, 'fabric-dev-agent')
  AND NOT list_has_any(labels, ['agent-in-progress', 'blocked', 'ready-for-review', 'human-decision-required'])
"""

REVIEW_READY_SQL = """
SELECT repo, number, created_at, base_ref, labels FROM (""" + CURRENT_TICKETS_SQL + """)
WHERE kind = 'pulls' AND is_open AND NOT coalesce(is_draft, false)
  AND list_contains(labels, 'ready-for-review')
"""

TICKET_STAGES_SQL = """
WITH c AS (""" + LABEL_CONFLICTS_SQL + """), t AS (""" + CURRENT_TICKETS_SQL + """)
SELECT t.repo, t.kind, t.number,
       CASE WHEN NOT c.valid THEN 'ambiguous'
            WHEN list_contains(t.labels, 'human-decision-required') THEN 'human_decision'
            WHEN list_contains(t.labels, 'blocked') THEN 'blocked'
            WHEN list_contains(t.labels, 'agent-in-progress') THEN 'in_progress'
            WHEN list_contains(t.labels, 'ready-for-review') THEN 'ready_for_review'
            WHEN list_contains(t.labels, 'approved-by-agent') THEN 'approved'
            WHEN list_contains(t.labels, 'changes-requested') THEN 'changes_requested'
            WHEN list_contains(t.labels, 'fabric-dev-agent') THEN 'new'
            ELSE 'untracked' END AS stage
FROM t JOIN c ON c.repo = t.repo AND c.kind = t.kind AND c.number IS NOT DISTINCT FROM t.number
"""

CLAIM_LOAD_SQL = """
SELECT repo, claimed, claimed >= 1 AS at_capacity, claimed > 1 AS over_limit FROM (
    SELECT repo, count(*) FILTER (WHERE is_open AND list_contains(labels, 'agent-in-progress')) AS claimed
    FROM (""" + CURRENT_TICKETS_SQL + """) WHERE kind = 'issues' GROUP BY repo
)
"""

AUDIT_BRANCH_NAMES_SQL = """
SELECT repo, number, head_ref,
       CASE WHEN head_ref IS NULL OR trim(head_ref, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN 'blank'
            WHEN lower(head_ref) = 'main' THEN 'protected'
            WHEN NOT regexp_full_match(head_ref, 'feature/issue-[0-9]+-[a-z0-9]+(-[a-z0-9]+)*') THEN 'malformed'
            ELSE 'valid' END AS class
FROM (""" + CURRENT_TICKETS_SQL + """) WHERE kind = 'pulls'
"""

BLOCKING_LABELS_SQL = "['agent-in-progress', 'blocked', 'ready-for-review', 'human-decision-required']"

OLDEST_ELIGIBLE_SQL = """
WITH t AS (""" + CURRENT_TICKETS_SQL + """),
c AS (""" + LABEL_CONFLICTS_SQL + """),
cl AS (""" + CLAIM_LOAD_SQL + """),
cand AS (
    SELECT t.repo, t.number, NOT c.valid AS conflicting,
           row_number() OVER (PARTITION BY t.repo ORDER BY t.created_at NULLS LAST, t.number) AS rn
    FROM t JOIN c ON c.repo = t.repo AND c.kind = t.kind AND c.number IS NOT DISTINCT FROM t.number
    WHERE t.kind = 'issues' AND t.is_open AND list_contains(t.labels, 'fabric-dev-agent')
      AND (NOT c.valid OR NOT list_has_any(t.labels, """ + BLOCKING_LABELS_SQL + """))
)
SELECT cl.repo,
       CASE WHEN cl.at_capacity THEN 'CONCURRENCY'
            WHEN cand.rn IS NULL THEN 'NO_WORK'
            WHEN cand.conflicting THEN 'AMBIGUOUS'
            ELSE 'SELECTED' END AS outcome,
       CASE WHEN NOT cl.at_capacity THEN cand.number END AS number
FROM cl LEFT JOIN cand ON cand.repo = cl.repo AND cand.rn = 1
"""

OLDEST_READY_SQL = """
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY repo ORDER BY created_at NULLS LAST, number) AS rn
    FROM (""" + REVIEW_READY_SQL + """)
),
c AS (""" + LABEL_CONFLICTS_SQL + """)
SELECT r.repo, r.number,
       CASE WHEN NOT c.valid OR lower(coalesce(r.base_ref, '')) <> 'main' THEN 'AMBIGUOUS' ELSE 'SELECTED' END AS outcome
FROM r JOIN c ON c.repo = r.repo AND c.kind = 'pulls' AND c.number IS NOT DISTINCT FROM r.number
WHERE r.rn = 1
"""

ORPHAN_CLAIMS_SQL = """
WITH t AS (""" + CURRENT_TICKETS_SQL + """)
SELECT i.repo || '#' || i.number AS ticket_id, 'no_branch' AS problem
FROM t i
WHERE i.kind = 'issues' AND i.is_open AND list_contains(i.labels, 'agent-in-progress')
  AND NOT EXISTS (SELECT 1 FROM t p WHERE p.kind = 'pulls' AND p.repo = i.repo
                  AND starts_with(p.head_ref, 'feature/issue-' || i.number || '-'))
UNION
SELECT ticket_id, 'no_target' AS problem FROM ticket_terms
WHERE deploys AND (target IS NULL OR trim(target, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '')
"""

# Stage of a label list (placeholder {l}), by the same rules as tickets.stage_of.
STAGE_OF_LABELS_SQL = """
    CASE WHEN list_has_all({l}, ['approved-by-agent', 'changes-requested'])
           OR list_has_all({l}, ['approved-by-agent', 'blocked'])
           OR list_has_all({l}, ['ready-for-review', 'agent-in-progress'])
           OR list_has_all({l}, ['blocked', 'agent-in-progress'])
           OR list_has_all({l}, ['blocked', 'ready-for-review'])
           OR list_has_all({l}, ['human-decision-required', 'agent-in-progress'])
           OR list_has_all({l}, ['human-decision-required', 'ready-for-review']) THEN 'ambiguous'
         WHEN list_contains({l}, 'human-decision-required') THEN 'human_decision'
         WHEN list_contains({l}, 'blocked') THEN 'blocked'
         WHEN list_contains({l}, 'agent-in-progress') THEN 'in_progress'
         WHEN list_contains({l}, 'ready-for-review') THEN 'ready_for_review'
         WHEN list_contains({l}, 'approved-by-agent') THEN 'approved'
         WHEN list_contains({l}, 'changes-requested') THEN 'changes_requested'
         WHEN list_contains({l}, 'fabric-dev-agent') THEN 'new'
         ELSE 'untracked' END"""

STAGE_BACKLOG_SQL = """
WITH t AS (""" + CURRENT_TICKETS_SQL + """)
SELECT repo, kind, stage, count(*) AS tickets, min(created_at) AS oldest_created,
       CAST(floor((epoch_us((SELECT max(fetched_at) FROM listing_payloads)) - epoch_us(min(created_at))) / 86400000000.0) AS BIGINT) AS oldest_age_days
FROM (SELECT *, """ + STAGE_OF_LABELS_SQL.format(l="labels") + """ AS stage FROM t)
WHERE is_open
GROUP BY repo, kind, stage
"""

DERIVE_NAMES_SQL = """
WITH t AS (""" + CURRENT_TICKETS_SQL + """),
s AS (
    SELECT *, coalesce(nullif(trim(left(trim(regexp_replace(lower(coalesce(title, '')), '[^a-z0-9]+', '-', 'g'), '-'), 40), '-'), ''), 'ticket') AS slug
    FROM t
),
n AS (
    SELECT repo, kind, number, slug,
           CASE WHEN kind = 'issues' THEN 'feature/issue-' || number || '-' || slug ELSE head_ref END AS branch,
           CASE WHEN kind = 'issues' THEN 'worktrees/developer/issue-' || number ELSE 'worktrees/reviewer/pr-' || number END AS worktree,
           CASE WHEN kind = 'issues' THEN 'worktrees/developer/issue-' || number || '/.agent-manifest.json'
                ELSE 'worktrees/reviewer/pr-' || number || '/.review-manifest.json' END AS manifest_path
    FROM s
)
SELECT *, count(*) OVER (PARTITION BY repo, branch) > 1 OR count(*) OVER (PARTITION BY repo, worktree) > 1 AS collision
FROM n
"""
