"""Claims and acceptance criteria traced to the artifacts that back them.

A claim names artifacts: files, job runs, smoke tests or snapshots. All of them
that a ticket's evidence packages record form one index, and named artifacts are
looked up there by an equi-join, so a ticket with very many claims is spread
over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govlake.functions.jsonwalk import as_array, as_string, member
from govlake.operators.evidence import parsed_packages

#: Where packages name artifacts: array and member.
ARTIFACT_NAMES = [("changedArtifacts", "path"), ("jobs", "runId"), ("jobs", "name"), ("smokeTests", "name"), ("snapshots", "snapshotPath")]


def _plain(text: Column) -> Column:
    """Names are compared without case and outer blanks: run ids and paths are often retyped."""
    return F.lower(F.trim(text))


def _strings(v: Column, array: str, name: str) -> Column:
    found = F.transform(as_array(member(v, array)), lambda e: as_string(member(e, name)))
    return F.coalesce(found, F.array().cast("array<string>"))


def trace_claim_artifacts(links: DataFrame, packages: DataFrame) -> DataFrame:
    """One row per claim or criterion: which named artifacts the ticket's packages hold, and whether that backs it.

    ``status`` is ``backed`` if all named artifacts exist, ``partly_backed`` if
    some do, ``unbacked`` if none does, and ``no_artifacts`` if none is named; null
    and blank names do not count. ``missing`` lists the names that were not found,
    as written. ``self_declared`` tells whether a package of the ticket lists the
    same text as an unsupported claim: what is neither backed nor self-declared
    was claimed without any sign that it is unfounded.
    """
    parsed, v = parsed_packages(packages), F.col("v")
    known = parsed.select("ticket_id", F.explode(F.concat(*(_strings(v, *at) for at in ARTIFACT_NAMES))).alias("name"))
    known = known.select("ticket_id", _plain(F.col("name")).alias("key")).distinct().withColumn("known", F.lit(True))
    named = links.select("claim_id", "ticket_id", F.explode(F.array_distinct("artifacts")).alias("name"))
    named = named.select("claim_id", "ticket_id", "name", _plain(F.col("name")).alias("key")).where("key != ''")
    traced = named.join(known, ["ticket_id", "key"], "left").groupBy("claim_id").agg(
        F.count("*").alias("named"), F.count("known").alias("found"), F.array_sort(F.collect_set(F.when(F.col("known").isNull(), F.col("name")))).alias("missing")
    )
    admitted = parsed.select("ticket_id", F.explode(_strings(v, "unsupportedClaims", "claim")).alias("text"))
    admitted = admitted.select("ticket_id", _plain(F.col("text")).alias("key")).distinct().withColumn("admitted", F.lit(True))
    out = links.withColumn("key", _plain(F.col("text"))).join(traced, "claim_id", "left").join(admitted, ["ticket_id", "key"], "left")
    status = (
        F.when(F.col("named").isNull(), "no_artifacts")
        .when(F.col("found") == F.col("named"), "backed")
        .when(F.col("found") > 0, "partly_backed")
        .otherwise("unbacked")
    )
    missing = F.coalesce("missing", F.array().cast("array<string>"))
    return out.select("claim_id", "ticket_id", "kind", status.alias("status"), missing.alias("missing"), F.col("admitted").isNotNull().alias("self_declared"))
