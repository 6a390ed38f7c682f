"""Privacy gate job over repository files.

Reads the files table with its declared schema, classifies forbidden paths,
scans dictionary values and secret patterns, writes the per-file findings
(categories and copy counts, never values) and the per-repository gate.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from govlake.operators.privacy import PRIVACY_GATE_SQL, distinct_findings_with_repo, gate_from_findings
from govlake.sources.tables import read_table


def privacy_gate_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    files = read_table(spark, tables_dir, "repo_files")
    known_values = read_table(spark, tables_dir, "known_values")
    findings_path = os.path.join(out_dir, "findings")
    distinct_findings_with_repo(files, known_values).write.mode("overwrite").parquet(findings_path)
    findings = spark.read.parquet(findings_path)
    gate_path = os.path.join(out_dir, "gate")
    gate_from_findings(files, findings, with_total=False).write.mode("overwrite").parquet(gate_path)
    return spark.read.parquet(gate_path).select("repo", "files_checked", "violations", "distinct_violations", "passed")

# Reference SQL over the tables as views; the tests compare the job with it.
PRIVACY_GATE_JOB_SQL = "SELECT * FROM (" + PRIVACY_GATE_SQL + ") WHERE repo IS NOT NULL"
