"""Credentials that have leaked and must be rotated, without their values.

Each text is searched where it lies. Only hashes of what was found leave the
task, so no value is shuffled, written or returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govlake import rules

#: The value of a bearer credential is what follows the blanks.
BEARER_VALUE = r"(?i)bearer\s+([A-Za-z0-9._\-]{20,})"

#: A private key's header, and what follows it up to the next end line or the end of the text.
PRIVATE_KEY_BLOCK = "(" + rules.PATTERN_PRIVATE_KEY + r")(?=((?s:.*?)(?:-{5}END [A-Z ]*PRIVATE KEY-{5}|\z)))"


def credentials_in(text: Column) -> Column:
    """Every credential in a text as an array of ``kind, value``; a value may occur several times."""

    def found(kind: str, values: Column) -> Column:
        return F.transform(values, lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("value")))

    def matches(pattern: str, group: int = 0) -> Column:
        return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))

    blocks = F.zip_with(matches(PRIVATE_KEY_BLOCK, 1), matches(PRIVATE_KEY_BLOCK, 2), lambda head, rest: F.concat(head, rest))
    return F.concat(
        found("token", matches(rules.PATTERN_TOKEN)),
        found("cloud_key", matches(rules.PATTERN_CLOUD_KEY)),
        found("jwt", matches(rules.PATTERN_JWT)),
        found("bearer", matches(BEARER_VALUE, 1)),
        found("private_key", blocks),
    )


def _places(rows: DataFrame, source: str, seen: str, credentials: Column) -> DataFrame:
    """``kind, secret_hash, source, seen``: one row for each row of ``rows`` and different credential in it."""
    hashed = F.array_distinct(F.transform(credentials, lambda c: F.struct(c["kind"].alias("kind"), F.sha2(c["value"], 256).alias("secret_hash"))))
    return rows.select(F.inline(hashed), F.lit(source).alias("source"), F.col(seen).alias("seen"))


def rotation_list(files: DataFrame, reviews: DataFrame, packages: DataFrame, runs: DataFrame, keys: list[str] = rules.CREDENTIAL_KEYS) -> DataFrame:
    """One row per kind and credential: ``kind, secret_hash, first_seen, places, sources``.

    Texts of files and reviews, bodies of evidence packages (valid or not) and run
    parameters are searched. A parameter whose name is one of ``keys``, in any
    case, is a credential as a whole unless it is blank. ``places`` counts the rows
    that hold the credential, each once.
    """
    lowered = [k.lower() for k in keys]
    entries = F.filter(F.map_entries("parameters"), lambda e: e["value"].isNotNull())
    named = F.filter(entries, lambda e: F.lower(e["key"]).isin(lowered) & e["value"].rlike(r"\S"))
    whole = F.transform(named, lambda e: F.struct(F.lit("parameter").alias("kind"), e["value"].alias("value")))
    in_values = F.flatten(F.transform(entries, lambda e: credentials_in(e["value"])))
    places = (
        _places(files, "repo_files", "committed_at", credentials_in(F.col("text")))
        .unionByName(_places(reviews, "review_notes", "written_at", credentials_in(F.col("text"))))
        .unionByName(_places(packages, "evidence_docs", "received_at", credentials_in(F.col("body"))))
        .unionByName(_places(runs, "run_log", "ts", F.concat(whole, in_values)))
    )
    return places.groupBy("kind", "secret_hash").agg(
        F.min("seen").alias("first_seen"), F.count("*").alias("places"), F.array_sort(F.collect_set("source")).alias("sources")
    )
