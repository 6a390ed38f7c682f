"""Evidence review job and the per-repository governance scorecard."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlake.operators import evidence, history, privacy, tickets
from govlake.sources import listings


def _stored(spark: SparkSession, df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write an intermediate table and continue from the stored copy."""
    path = os.path.join(out_dir, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def evidence_review_job(
    spark: SparkSession,
    docs: DataFrame,
    terms: DataFrame,
    reviews: DataFrame,
    payloads: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Parse, validate, apply rules, roll up verdicts and compute next labels per ticket."""
    evidence.ingest_evidence(docs, os.path.join(out_dir, "evidence"))
    nodes = _stored(spark, evidence.document_nodes(docs), out_dir, "nodes")
    violations = _stored(spark, evidence.validate_contract(docs, nodes=nodes), out_dir, "violations")
    findings = _stored(spark, evidence.evidence_findings(docs, terms), out_dir, "findings")
    verdicts_path = os.path.join(out_dir, "verdicts")
    evidence.review_verdicts(docs, terms, findings, violations).write.mode("overwrite").parquet(verdicts_path)
    verdicts = spark.read.parquet(verdicts_path)
    written = evidence.latest_written_verdicts(reviews).select("ticket_id", F.col("verdict").alias("written_verdict"))
    issues = (
        listings.current_tickets(payloads)
        .where(F.col("kind") == "issues")
        .select(F.concat("repo", F.lit("#"), F.col("number").cast("string")).alias("ticket_id"), "labels")
    )
    joined = verdicts.join(written, "ticket_id", "left").join(issues, "ticket_id", "left")
    agrees = F.when(
        F.col("verdict").isNotNull() & F.col("written_verdict").isNotNull(), F.col("verdict") == F.col("written_verdict")
    )
    return joined.select(
        "ticket_id",
        "verdict",
        "critical",
        "high",
        "medium",
        "written_verdict",
        agrees.alias("agrees"),
        F.when(F.col("labels").isNotNull(), evidence.next_labels(F.col("labels"), F.col("verdict"))).alias("next_labels"),
    )


def governance_scorecard(
    files: DataFrame,
    known_values: DataFrame,
    payloads: DataFrame,
    label_log: DataFrame,
    docs: DataFrame,
    terms: DataFrame,
) -> DataFrame:
    """One row per repository: privacy gate, ambiguous tickets, illegal transitions, verdict counts."""
    repos = (
        files.select("repo")
        .union(payloads.select("repo"))
        .union(label_log.select("repo"))
        .union(terms.select("repo"))
        .distinct()
    )
    gate = privacy.privacy_gate(files, known_values, with_total=False).select("repo", F.col("passed").alias("privacy_passed"))
    stages = tickets.ticket_stages(listings.current_tickets(payloads))
    ambiguous = stages.groupBy("repo").agg(F.count(F.when(F.col("stage") == "ambiguous", 1)).alias("ambiguous_tickets"))
    transitions = history.audit_transitions(label_log)
    illegal = transitions.groupBy("repo").agg(F.count(F.when(F.col("status") != "allowed", 1)).alias("illegal_transitions"))
    verdicts = evidence.review_verdicts(docs, terms).withColumn("repo", F.substring_index("ticket_id", "#", 1))
    by_verdict = verdicts.groupBy("repo").agg(
        F.count(F.when(F.col("verdict") == "BLOCKED", 1)).alias("blocked"),
        F.count(F.when(F.col("verdict") == "CHANGES REQUESTED", 1)).alias("changes"),
        F.count(F.when(F.col("verdict") == "APPROVED", 1)).alias("approved"),
    )
    out = repos.join(gate, "repo", "left").join(ambiguous, "repo", "left").join(illegal, "repo", "left").join(by_verdict, "repo", "left")
    counts = ["ambiguous_tickets", "illegal_transitions", "blocked", "changes", "approved"]
    return out.select("repo", "privacy_passed", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
