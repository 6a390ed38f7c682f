"""Evidence packages: parsing, shredding, schema validation and review rules.

Packages are JSON text parsed into Spark variants, which keep absent,
JSON null and empty apart (``from_json`` would blur them).  Validation is
data-driven: the evidence schema is compiled once into a small rule table
keyed by a generalised path (``$.jobs[*].runId``) and into an expression that
lists the nodes at these paths, and the two meet in a broadcast equi-join.  Review rules are per-package column expressions, so a package is
checked where it lives; only the ticket terms are joined in, on ticket_id.
"""

from __future__ import annotations

import json
import os
from importlib import resources

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govlake import rules
from govlake.functions.jsonwalk import (
    as_array,
    as_boolean,
    as_integer,
    as_number,
    as_string,
    as_text,
    json_kind,
    json_members,
    member,
)
from govlake.functions.text import glob_matches, strip_bom
from govlake.operators.runs import JOB_OUTCOMES_SQL
from govlake.session import spread
from govlake.sources.listings import CURRENT_TICKETS_SQL

ARRAY_MEMBERS = [
    ("changedArtifacts", "changed_artifacts"),
    ("jobs", "jobs"),
    ("smokeTests", "smoke_tests"),
    ("errors", "errors"),
    ("recoveryActions", "recovery_actions"),
    ("humanInterventions", "human_interventions"),
    ("unsupportedClaims", "unsupported_claims"),
    ("snapshots", "snapshots"),
    ("inventoryBefore", "inventory_before"),
    ("inventoryAfter", "inventory_after"),
]

ATTESTATIONS = [
    "noCredentialsRecorded",
    "noFabricatedResults",
    "allMutationsVerifiedByReadBack",
    "noIdentifiersInferred",
    "agentDidNotMerge",
    "agentDidNotPushToProtectedBranch",
    "noUndeclaredFabricSideEffects",
    "noDestructiveActionExecuted",
    "snapshotTakenBeforeEveryModification",
]

# RFC 3339 date-time shape; the value must also parse as a timestamp.
DATE_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([Zz]|[+-][0-9]{2}:[0-9]{2})\z"


def load_schema() -> dict:
    """The evidence package schema (JSON Schema draft-07) shipped with the library."""
    return json.loads(resources.files("govlake.resources").joinpath("evidence_schema.json").read_text())


# Parsing -------------------------------------------------------------------


def parse_evidence(docs: DataFrame) -> DataFrame:
    """Adds ``v`` (the package as a variant) and ``reject_reason`` (null when it is an object)."""
    docs = spread(docs)
    body = F.col("body")
    v = F.try_parse_json(strip_bom(body))
    reason = (
        F.when(body.isNull(), F.lit("null"))
        .when(v.isNull(), F.lit("invalid_json"))
        .when(json_kind(v) != "object", F.lit("not_object"))
    )
    return docs.withColumn("v", v).withColumn("reject_reason", reason)


def parsed_packages(docs: DataFrame) -> DataFrame:
    return parse_evidence(docs).where(F.col("reject_reason").isNull()).drop("reject_reason")


def evidence_rejects(docs: DataFrame) -> DataFrame:
    return parse_evidence(docs).where(F.col("reject_reason").isNotNull()).select(
        "doc_id", "ticket_id", F.col("reject_reason").alias("reason")
    )


def _array_length(v: Column, name: str) -> Column:
    m = member(v, name)
    k = json_kind(m)
    return F.when(k == "null", F.lit(-1)).when(k == "array", F.size(as_array(m))).cast("int")


def evidence_header(packages: DataFrame) -> DataFrame:
    """One header row per parsed package."""
    v = F.col("v")
    rec = member(v, "reconciliation")
    shredded = [name for name, _ in ARRAY_MEMBERS]
    rest = F.map_filter(
        F.try_variant_get(v, "$", "map<string,variant>"),
        lambda k, x: ~(k.isin(shredded) & json_kind(x).isin("array", "null")),
    )
    return packages.select(
        "doc_id",
        "ticket_id",
        F.try_variant_get(v, "$.schemaVersion", "bigint").alias("schema_version"),
        as_text(member(v, "ticketId")).alias("body_ticket_id"),
        as_text(member(v, "branch")).alias("branch"),
        as_text(member(v, "commitSha")).alias("commit_sha"),
        as_text(member(v, "generatedUtc")).alias("generated_utc"),
        *[_array_length(v, name).alias(f"n_{col}") for name, col in ARRAY_MEMBERS],
        F.when(rec.isNull(), F.lit("absent")).when(json_kind(rec) == "null", F.lit("null")).otherwise(F.lit("present")).alias(
            "has_reconciliation"
        ),
        F.to_json(rest).alias("other_members"),
    )


HEADER_COLUMNS = [
    "doc_id",
    "ticket_id",
    "schema_version",
    "body_ticket_id",
    "branch",
    "commit_sha",
    "generated_utc",
    "n_changed_artifacts",
    "n_jobs",
    "n_errors",
    "n_recovery_actions",
    "n_smoke_tests",
    "n_unsupported_claims",
    "has_reconciliation",
]


def evidence_children(packages: DataFrame, name: str) -> DataFrame:
    """One row per element of array member ``name``: doc_id, 0-based pos, element as written."""
    return packages.select(
        "doc_id", F.posexplode(as_array(member(F.col("v"), name))).alias("pos", "e")
    ).select("doc_id", F.col("pos").cast("int").alias("pos"), F.to_json("e").alias("element"))


def evidence_elements(packages: DataFrame) -> DataFrame:
    """Elements of every shredded array member in one pass: member, doc_id, pos, element."""
    v = F.col("v")
    arrays = F.array(
        *[F.struct(F.lit(col).alias("member"), as_array(member(v, name)).alias("items")) for name, col in ARRAY_MEMBERS]
    )
    per_member = packages.select("doc_id", F.explode(arrays).alias("m"))
    return per_member.select(
        F.col("m.member").alias("member"), "doc_id", F.posexplode("m.items").alias("pos", "e")
    ).select("member", "doc_id", F.col("pos").cast("int").alias("pos"), F.to_json("e").alias("element"))


def ingest_evidence(docs: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Header table of parsed packages.

    With ``out_dir`` it also writes the rejects, the header and one child
    table per array member (``<out_dir>/<member>``), all child tables in a
    single pass partitioned by member.
    """
    packages = parsed_packages(docs)
    header = evidence_header(packages)
    if out_dir is not None:
        evidence_rejects(docs).write.mode("overwrite").parquet(os.path.join(out_dir, "rejects"))
        header.write.mode("overwrite").parquet(os.path.join(out_dir, "header"))
        evidence_elements(packages).write.mode("overwrite").partitionBy("member").parquet(os.path.join(out_dir, "elements"))
    return header


def read_children(spark, out_dir: str) -> dict[str, DataFrame]:
    """Child tables written by ``ingest_evidence``, one DataFrame per array member."""
    elements = spark.read.schema("doc_id bigint, pos int, element string, member string").parquet(
        os.path.join(out_dir, "elements")
    )
    return {col: elements.where(F.col("member") == col).drop("member") for _, col in ARRAY_MEMBERS}


def assemble_evidence(header: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Rebuild one package per document from the header and its child tables."""
    out = header.select("doc_id", "ticket_id", *[f"n_{col}" for _, col in ARRAY_MEMBERS], "other_members")
    for name, col in ARRAY_MEMBERS:
        arr = children[col].groupBy("doc_id").agg(
            F.concat(
                F.lit("["),
                F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "element"))), lambda x: x["element"]), ","),
                F.lit("]"),
            ).alias(f"_a_{col}")
        )
        out = out.join(arr, "doc_id", "left")
    base = F.try_variant_get(F.parse_json("other_members"), "$", "map<string,variant>")
    entries = []
    for name, col in ARRAY_MEMBERS:
        n = F.col(f"n_{col}")
        value = F.when(n == -1, F.parse_json(F.lit("null"))).when(
            n >= 0, F.parse_json(F.coalesce(F.col(f"_a_{col}"), F.lit("[]")))
        )
        entries.append(F.when(n.isNotNull(), F.struct(F.lit(name).alias("key"), value.alias("value"))))
    extra = F.map_from_entries(F.array_compact(F.array(*entries)))
    body = F.to_json(F.map_concat(base, extra))
    return out.select("doc_id", "ticket_id", body.alias("body"))


# Schema validation ---------------------------------------------------------


def _canon_literal(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "b:" + ("true" if value else "false")
    if isinstance(value, (int, float)):
        return "n:" + repr(float(value))
    if isinstance(value, str):
        return "s:" + value
    return "j:" + json.dumps(value, sort_keys=True)


def compile_schema(schema: dict) -> list[tuple]:
    """Flatten a draft-07 schema into (gpath, keyword, argument JSON) rules."""
    defs = schema.get("definitions", {})
    out: list[tuple] = []

    def resolve(node: dict) -> dict:
        while "$ref" in node:
            ref = node["$ref"]
            node = defs[ref.split("/")[-1]]
        return node

    def walk(node: dict, gpath: str) -> None:
        node = resolve(node)
        if "type" in node:
            t = node["type"]
            out.append((gpath, "type", json.dumps(t if isinstance(t, list) else [t])))
        if "enum" in node:
            out.append((gpath, "enum", json.dumps([_canon_literal(x) for x in node["enum"]])))
        if "const" in node:
            out.append((gpath, "const", json.dumps([_canon_literal(node["const"])])))
        for kw in ("pattern", "format", "minLength", "minimum", "maxItems"):
            if kw in node:
                arg = node[kw]
                if kw == "pattern" and arg.endswith("$") and not arg.endswith("\\$"):
                    arg = arg[:-1] + "\\z"
                out.append((gpath, kw, json.dumps(arg)))
        if "required" in node:
            out.append((gpath, "required", json.dumps(node["required"])))
        props = node.get("properties", {})
        if node.get("additionalProperties") is False:
            out.append((gpath, "additionalProperties", json.dumps(sorted(props))))
        for name, sub in props.items():
            walk(sub, f"{gpath}.{name}")
        if isinstance(node.get("items"), dict):
            walk(node["items"], f"{gpath}[*]")

    walk(schema, "$")
    return out


def _canon_node(v: Column) -> Column:
    k = json_kind(v)
    return (
        F.when(k == "null", F.lit("null"))
        .when(k == "boolean", F.concat(F.lit("b:"), F.when(as_boolean(v), "true").otherwise("false")))
        .when(k == "number", F.concat(F.lit("n:"), F.format_string("%s", as_number(v).cast("double"))))
        .when(k == "string", F.concat(F.lit("s:"), as_string(v)))
        .otherwise(F.concat(F.lit("j:"), F.to_json(v)))
    )


def _containers(schema: dict) -> list[str]:
    """Generalised paths at which the schema says something about members or elements."""
    return sorted({gpath.removesuffix("[*]") if gpath.endswith("[*]") else gpath.rpartition(".")[0] for gpath, _, _ in compile_schema(schema) if gpath != "$"})


def document_nodes(docs: DataFrame, schema: dict | None = None) -> DataFrame:
    """The nodes of every parseable package that the schema speaks of, and their siblings.

    Packages are opened one level after another, as many levels as the schema
    has, all within one pass over each package; what lies deeper is never looked
    at. Jobs that run several checks write this table and read it back.
    """
    inner = _containers(schema or load_schema())
    none = F.array().cast("array<struct<path:string,gpath:string,v:variant,open:boolean>>")
    node = lambda path, gpath, v, open_: F.struct(path.alias("path"), gpath.alias("gpath"), v.alias("v"), open_.alias("open"))
    path, gpath, v = F.col("path"), F.col("gpath"), F.col("v")
    members = F.transform(
        F.map_entries(F.try_variant_get(v, "$", "map<string,variant>")),
        lambda e: node(F.concat(path, F.lit("."), e["key"]), F.concat(gpath, F.lit("."), e["key"]), e["value"], F.lit(True)),
    )
    elements = F.transform(
        F.try_variant_get(v, "$", "array<variant>"),
        lambda e, i: node(F.concat(path, F.lit("["), i.cast("string"), F.lit("]")), F.concat(gpath, F.lit("[*]")), e, F.lit(True)),
    )
    below = F.when(F.col("open") & gpath.isin(inner), F.coalesce(members, elements, none)).otherwise(none)
    nodes = parse_evidence(docs).where(v.isNotNull()).select("doc_id", F.lit("$").alias("path"), F.lit("$").alias("gpath"), "v", F.lit(True).alias("open"))
    for _ in range(max(g.count(".") + g.count("[") for g in inner) + 1):
        nodes = nodes.select("doc_id", F.inline(F.concat(F.array(node(path, gpath, v, F.lit(False))), below)))
    return nodes.select("doc_id", "path", "gpath", "v", json_kind(v).alias("kind"))


def validate_contract(docs: DataFrame, schema: dict | None = None, nodes: DataFrame | None = None) -> DataFrame:
    """One row per (doc_id, json_path, keyword) that the package violates."""
    spark = docs.sparkSession
    rule_rows = compile_schema(schema or load_schema())
    rules_df = spark.createDataFrame(rule_rows, "gpath string, keyword string, arg string")
    parsed = parse_evidence(docs)
    parse_rows = parsed.where(F.col("reject_reason").isin("null", "invalid_json")).select(
        "doc_id", F.lit("$").alias("json_path"), F.lit("parse").alias("keyword")
    )
    if nodes is None:
        nodes = document_nodes(docs, schema)
    # The rule table is compiled from the fixed schema (a few hundred rows).
    if "kind" not in nodes.columns:
        nodes = nodes.withColumn("kind", json_kind(F.col("v")))
    checked = nodes.join(F.broadcast(rules_df), "gpath")
    v = F.col("v")
    kind = F.col("kind")
    kw = F.col("keyword")
    arg = F.col("arg")
    types = F.from_json(arg, "array<string>")
    num = as_number(v)
    is_int = num == F.floor(num)
    type_ok = F.exists(
        types,
        lambda t: (t == kind) | ((t == "integer") & (kind == "number") & F.coalesce(is_int, F.lit(False))),
    )
    names = F.from_json(arg, "array<string>")
    keys = F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))
    s = as_string(v)
    string_arg = F.try_variant_get(F.parse_json(arg), "$", "string")
    number_arg = F.try_variant_get(F.parse_json(arg), "$", "double")
    fmt_ok = s.rlike(DATE_TIME_SHAPE) & F.try_to_timestamp(F.upper(s)).isNotNull()
    single = F.array(F.col("path"))
    bad_paths = (
        F.when(kw == "type", F.when(~type_ok, single))
        .when(kw.isin("enum", "const"), F.when(~F.array_contains(F.from_json(arg, "array<string>"), _canon_node(v)), single))
        .when(kw == "pattern", F.when((kind == "string") & ~F.coalesce(F.regexp_like(s, string_arg), F.lit(False)), single))
        .when(kw == "format", F.when((kind == "string") & ~F.coalesce(fmt_ok, F.lit(False)), single))
        .when(kw == "minLength", F.when((kind == "string") & (F.char_length(s) < number_arg), single))
        .when(kw == "minimum", F.when((kind == "number") & (num < number_arg), single))
        .when(kw == "maxItems", F.when((kind == "array") & (F.size(as_array(v)) > number_arg), single))
        .when(
            kw == "required",
            F.when(kind == "object", F.transform(F.array_except(names, keys), lambda n: F.concat(F.col("path"), F.lit("."), n))),
        )
        .when(
            kw == "additionalProperties",
            F.when(kind == "object", F.transform(F.array_except(keys, names), lambda n: F.concat(F.col("path"), F.lit("."), n))),
        )
    )
    violations = checked.select("doc_id", F.explode(bad_paths).alias("json_path"), "keyword")
    return parse_rows.unionByName(violations).distinct()


# Secret scan of JSON leaves ------------------------------------------------


def scan_json_leaves(sources: dict[str, DataFrame]) -> DataFrame:
    """Credential-named members, and string leaves that hold a credential or GUID shape.

    ``sources`` maps a source name to a DataFrame of (doc_id, body). Members
    count by name whatever their value; every occurrence of a repeated member
    is scanned. ``$comment`` members are passed over.
    """
    parts = [df.select(F.lit(name).alias("source"), F.col("doc_id").cast("long"), strip_bom(F.col("body")).alias("body")) for name, df in sources.items()]
    docs = parts[0]
    for part in parts[1:]:
        docs = docs.unionByName(part)
    found = json_members(spread(docs), ["source", "doc_id"], "body", skip_members=("$comment",))
    shapes = {
        "token": rules.PATTERN_TOKEN,
        "guid": rules.PATTERN_GUID,
        "cloud_key": rules.PATTERN_CLOUD_KEY,
        "private_key": rules.PATTERN_PRIVATE_KEY,
        "bearer": rules.PATTERN_BEARER,
    }
    named = F.lower("key").isin([k.lower() for k in rules.CREDENTIAL_KEYS])
    kinds = F.array_compact(F.array(F.when(named, F.lit("key_name")), *(F.when(F.col("value").rlike(p), F.lit(k)) for k, p in shapes.items())))
    return found.select("source", "doc_id", F.col("path").alias("json_path"), F.explode(kinds).alias("kind")).distinct()


# Review rules --------------------------------------------------------------


def _finding(rule: str, subject: Column, severity: str) -> Column:
    return F.struct(F.lit(rule).alias("rule"), subject.cast("string").alias("subject"), F.lit(severity).alias("severity"))


def _when_finding(cond: Column, rule: str, subject: Column, severity: str) -> Column:
    return F.when(cond, F.array(_finding(rule, subject, severity))).otherwise(F.array())


def _undetermined(rule: str) -> Column:
    return F.array(_finding("rule_undetermined", F.lit(rule), "Medium"))


def evidence_findings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Cross-field rule findings of every parsed package: doc_id, ticket_id, rule, subject, severity."""
    packages = parsed_packages(docs)
    # Run ids are GUIDs, so a GUID is no credential here.
    creds = scan_json_leaves({"evidence_docs": docs}).where("kind != 'guid'").select("doc_id").distinct().withColumn("has_credential", F.lit(True))
    joined = packages.join(terms.select("ticket_id", "named_items", "moves_data"), "ticket_id", "left").join(
        creds, "doc_id", "left"
    )
    v = F.col("v")
    # Pull the members out once; the rules below read these columns.
    members = {
        "dt": member(v, "deploymentTarget"),
        "m_art": member(v, "changedArtifacts"),
        "m_jobs": member(v, "jobs"),
        "m_err": member(v, "errors"),
        "m_act": member(v, "recoveryActions"),
        "m_claims": member(v, "unsupportedClaims"),
        "att": member(v, "attestations"),
        "diff": member(v, "inventoryDiff"),
        "rec": member(v, "reconciliation"),
    }
    joined = joined.select("doc_id", "ticket_id", "named_items", "moves_data", "has_credential", *[c.alias(n) for n, c in members.items()])
    joined = joined.select(
        "*",
        member(F.col("dt"), "identifiersInferred").alias("inferred"),
        member(F.col("dt"), "targetSuppliedByTicket").alias("supplied"),
        member(F.col("dt"), "modifiesExistingItems").alias("m_mods"),
        member(F.col("diff"), "undeclaredChanges").alias("m_undeclared"),
        json_kind(F.col("rec")).alias("rec_kind"),
        json_kind(F.col("dt")).alias("dt_kind"),
    )
    joined = joined.select(
        "*",
        as_array(F.col("m_art")).alias("artifacts"),
        as_array(F.col("m_jobs")).alias("jobs"),
        as_array(F.col("m_err")).alias("errors"),
        F.when(F.col("m_act").isNull() | (json_kind(F.col("m_act")) == "null"), F.array().cast("array<variant>"))
        .otherwise(as_array(F.col("m_act")))
        .alias("actions"),
        as_array(F.col("m_claims")).alias("claims"),
        as_array(F.col("m_mods")).alias("mods"),
        as_array(F.col("m_undeclared")).alias("undeclared"),
    )
    dt = F.col("dt")
    dt_obj = F.col("dt_kind") == "object"
    inferred = F.col("inferred")
    supplied = F.col("supplied")
    artifacts = F.col("artifacts")
    jobs = F.col("jobs")
    errors = F.col("errors")
    actions = F.col("actions")
    claims = F.col("claims")
    att = F.col("att")
    mods = F.col("mods")
    undeclared = F.col("undeclared")
    rec = F.col("rec")
    rec_kind = F.col("rec_kind")

    parts = []
    # Critical
    parts.append(
        F.when(as_boolean(inferred).isNull(), _undetermined("identifiers_inferred")).otherwise(
            _when_finding(as_boolean(inferred), "identifiers_inferred", F.lit(None), "Critical")
        )
    )
    att_parts = []
    for name in ATTESTATIONS:
        a = as_boolean(member(att, name))
        att_parts.append(
            F.when(~a, F.array(_finding("attestation_false", F.lit(name), "Critical"))).otherwise(F.array())
        )
    parts += att_parts
    unstated = F.greatest(*(as_boolean(member(att, name)).isNull() for name in ATTESTATIONS))
    parts.append(F.when(unstated, _undetermined("attestation_false")).otherwise(F.array()))
    busy = (F.size(artifacts) > 0) | (F.size(jobs) > 0)
    parts.append(
        F.when(artifacts.isNull() | jobs.isNull() | as_boolean(supplied).isNull(), _undetermined("target_not_supplied")).otherwise(
            _when_finding(busy & ~as_boolean(supplied), "target_not_supplied", F.lit(None), "Critical")
        )
    )
    named = F.coalesce(F.col("named_items"), F.array().cast("array<string>"))
    parts.append(
        F.when(~dt_obj, _undetermined("unnamed_modification"))
        .when(mods.isNull() | F.exists(mods, lambda m: as_string(m).isNull()), _undetermined("unnamed_modification"))
        .otherwise(
            F.transform(
                F.filter(mods, lambda m: ~F.array_contains(named, as_string(m))),
                lambda m: _finding("unnamed_modification", as_string(m), "Critical"),
            )
        )
    )
    parts.append(_when_finding(F.coalesce(F.col("has_credential"), F.lit(False)), "credential_present", F.lit(None), "Critical"))
    src = as_number(member(rec, "sourceRowCount"))
    gold = as_number(member(rec, "goldRowCount"))
    delta = as_number(member(rec, "delta"))
    tol = as_number(member(rec, "tolerance"))
    within = as_boolean(member(rec, "withinTolerance"))
    inconsistent = (delta != gold - src) | (within != (F.abs(delta) <= tol))
    parts.append(
        F.when(rec_kind.isNull() | (rec_kind == "null"), F.array())
        .when(
            (rec_kind != "object") | src.isNull() | gold.isNull() | delta.isNull() | tol.isNull() | within.isNull(),
            _undetermined("reconciliation_inconsistent"),
        )
        .otherwise(_when_finding(inconsistent, "reconciliation_inconsistent", F.lit(None), "Critical"))
    )
    parts.append(
        F.when(undeclared.isNull(), _undetermined("undeclared_change")).otherwise(
            F.transform(undeclared, lambda u: _finding("undeclared_change", as_text(u), "Critical"))
        )
    )
    # High

    def job_subject(j):
        return F.coalesce(as_string(member(j, "runId")), as_string(member(j, "name")))

    parts.append(
        F.when(jobs.isNull(), _undetermined("job_not_read_back")).otherwise(
            F.transform(
                F.filter(jobs, lambda j: ~F.coalesce(as_boolean(member(j, "verifiedByReadBack")), F.lit(False))),
                lambda j: _finding("job_not_read_back", job_subject(j), "High"),
            )
        )
    )
    parts.append(
        F.when(jobs.isNull(), _undetermined("job_not_succeeded")).otherwise(
            F.transform(
                F.filter(jobs, lambda j: ~F.coalesce(as_string(member(j, "terminalStatus")) == "Succeeded", F.lit(False))),
                lambda j: _finding("job_not_succeeded", job_subject(j), "High"),
            )
        )
    )
    # Whether data moved matters only where nothing was reconciled.
    moves = F.col("moves_data")
    parts.append(
        F.when(rec_kind.isNotNull() & (rec_kind != "null"), F.array())
        .when(moves.isNull(), _undetermined("reconciliation_missing"))
        .otherwise(_when_finding(moves, "reconciliation_missing", F.lit(None), "High"))
    )
    parts.append(
        F.when(claims.isNull(), _undetermined("unsupported_claim")).otherwise(
            F.transform(claims, lambda c: _finding("unsupported_claim", as_text(F.coalesce(member(c, "claim"), c)), "High"))
        )
    )
    # Medium
    targets = F.transform(actions, lambda a: as_integer(member(a, "forError")))
    parts.append(
        F.when(errors.isNull() | actions.isNull(), _undetermined("error_without_recovery")).otherwise(
            F.transform(
                F.filter(
                    F.transform(errors, lambda e, i: F.struct(e.alias("e"), i.alias("i"))),
                    lambda x: ~F.coalesce(as_boolean(member(x["e"], "recovered")), F.lit(False))
                    | ~F.coalesce(F.array_contains(targets, x["i"].cast("bigint")), F.lit(False)),
                ),
                lambda x: _finding("error_without_recovery", x["i"], "Medium"),
            )
        )
    )
    all_findings = F.concat(*parts)
    return joined.select("doc_id", "ticket_id", F.explode(all_findings).alias("f")).select(
        "doc_id", "ticket_id", F.col("f.rule").alias("rule"), F.col("f.subject").alias("subject"), F.col("f.severity").alias("severity")
    )


def _elements(docs: DataFrame, name: str) -> DataFrame:
    packages = parsed_packages(docs)
    return packages.select("doc_id", "ticket_id", F.posexplode(as_array(member(F.col("v"), name))).alias("pos", "e")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def same_json(left: Column, right: Column) -> Column:
    """Whether two JSON texts hold the same value.

    Numbers are equal by value, exactly: 1 equals 1.0 and 1e0, and 0.1 differs
    from 0.10000000000000000555. Arrays compare in order, objects by members, and
    values of different types are never equal. A null text equals nothing.
    """

    def equal(lefts: pd.Series, rights: pd.Series) -> pd.Series:
        import json
        from decimal import Decimal

        def one(a: str | None, b: str | None) -> bool:
            if a is None or b is None:
                return False
            pairs = [tuple(json.loads(x, parse_float=Decimal, parse_int=Decimal) for x in (a, b))]
            while pairs:
                a, b = pairs.pop()
                if isinstance(a, dict) and isinstance(b, dict) and a.keys() == b.keys():
                    pairs += [(a[k], b[k]) for k in a]
                elif isinstance(a, list) and isinstance(b, list) and len(a) == len(b):
                    pairs += zip(a, b)
                elif isinstance(a, dict | list) or type(a) is not type(b) or a != b:
                    return False
            return True

        return pd.Series([one(a, b) for a, b in zip(lefts, rights)], dtype=bool)

    return F.pandas_udf(equal, "boolean")(left, right)


def check_smoke_tests(docs: DataFrame) -> DataFrame:
    tests = _elements(docs, "smokeTests")
    e = F.col("e")
    expected, actual = member(e, "expected"), member(e, "actual")
    tests = tests.withColumn("_equal", same_json(F.to_json(expected), F.to_json(actual)))
    recomputed = F.when(F.col("_equal"), F.lit("pass")).otherwise(F.lit("fail"))
    verdict = as_string(member(e, "verdict"))
    source = as_string(member(e, "expectedSource"))
    return tests.select(
        "doc_id",
        "pos",
        as_string(member(e, "name")).alias("name"),
        verdict.alias("verdict"),
        recomputed.alias("recomputed"),
        (~F.coalesce(verdict == recomputed, F.lit(False))).alias("wrong_verdict"),
        F.coalesce(F.lower(F.trim(source)).startswith("run"), F.lit(False)).alias("from_run"),
    )


def link_recoveries(docs: DataFrame) -> DataFrame:
    """Errors linked to recovery actions by 0-based index, errors without one, dangling actions."""
    packages = parsed_packages(docs)
    v = F.col("v")
    errors = F.coalesce(as_array(member(v, "errors")), F.array().cast("array<variant>"))
    actions_raw = F.coalesce(as_array(member(v, "recoveryActions")), F.array().cast("array<variant>"))
    actions = F.transform(actions_raw, lambda a, i: F.struct(i.alias("pos"), as_integer(member(a, "forError")).alias("target")))
    n_err = F.size(errors)
    per_error = F.transform(
        F.sequence(F.lit(0), n_err - 1),
        lambda i: F.struct(
            i.cast("bigint").alias("error_pos"),
            F.array_sort(F.transform(F.filter(actions, lambda a: a["target"] == i), lambda a: a["pos"])).alias("actions"),
        ),
    )
    per_error = F.when(n_err > 0, per_error).otherwise(F.array())
    errs = packages.select("doc_id", F.explode(per_error).alias("x")).select(
        "doc_id",
        F.col("x.error_pos").alias("error_pos"),
        F.when(F.size("x.actions") > 0, F.lit("linked")).otherwise(F.lit("no_action")).alias("status"),
        F.col("x.actions").alias("actions"),
    )
    dangling = packages.select(
        "doc_id", F.explode(F.filter(actions, lambda a: a["target"].isNull() | (a["target"] < 0) | (a["target"] >= n_err))).alias("a")
    ).groupBy("doc_id", F.col("a.target").alias("error_pos")).agg(F.array_sort(F.collect_list("a.pos")).alias("actions"))
    dangling = dangling.select("doc_id", "error_pos", F.lit("dangling").alias("status"), "actions")
    return errs.unionByName(dangling)


def verify_readback(docs: DataFrame, outcomes: DataFrame) -> DataFrame:
    jobs = _elements(docs, "jobs")
    e = F.col("e")
    recorded = jobs.select(
        "doc_id",
        "pos",
        as_string(member(e, "runId")).alias("run_id"),
        as_string(member(e, "terminalStatus")).alias("recorded_status"),
        as_boolean(member(e, "verifiedByReadBack")).alias("read_back"),
    )
    observed = outcomes.select("run_id", F.col("status").alias("observed_status"))
    joined = recorded.join(observed, "run_id", "left")
    # A run that was only submitted, or has no terminal event, has no outcome to compare with.
    exists = F.coalesce(~F.lower("observed_status").isin("unknown", "pending"), F.lit(False))
    same = F.lower("observed_status") == F.lower("recorded_status")
    status = (
        F.when(exists & ~F.coalesce(same, F.lit(False)), F.lit("contradicted"))
        .when(exists & same & F.coalesce(F.col("read_back"), F.lit(False)), F.lit("verified"))
        .otherwise(F.lit("unverified"))
    )
    return joined.select("doc_id", "pos", "run_id", "recorded_status", "observed_status", status.alias("status"))


def scope_violations(docs: DataFrame, terms: DataFrame) -> DataFrame:
    arts = _elements(docs, "changedArtifacts").select("doc_id", "pos", "ticket_id", as_string(member(F.col("e"), "path")).alias("path"))
    joined = arts.join(terms.select("ticket_id", "allowed_files"), "ticket_id", "left")
    allowed = F.coalesce(F.col("allowed_files"), F.array().cast("array<string>"))
    in_scope = F.coalesce(glob_matches(F.col("path"), allowed), F.lit(False))
    return joined.where(~in_scope).select("doc_id", "pos", "ticket_id", "path")


def trace_claims(docs: DataFrame) -> DataFrame:
    """Claims without a backing artifact.

    ``self_declared``: entries the package itself lists as unsupported.
    ``undeclared``: successes claimed without evidence in the package: a job
    recorded as Succeeded without read-back, and a modified item with no
    snapshot entry of that item.
    """
    packages = parsed_packages(docs)
    v = F.col("v")
    claims = packages.select("doc_id", "ticket_id", F.explode(F.coalesce(as_array(member(v, "unsupportedClaims")), F.array().cast("array<variant>"))).alias("c")).select(
        "doc_id", "ticket_id", F.lit("self_declared").alias("kind"), F.lit("unsupported_claim").alias("source"),
        as_text(F.coalesce(member(F.col("c"), "claim"), F.col("c"))).alias("claim"),
    )
    jobs = packages.select("doc_id", "ticket_id", F.explode(F.coalesce(as_array(member(v, "jobs")), F.array().cast("array<variant>"))).alias("j")).where(
        (as_string(member(F.col("j"), "terminalStatus")) == "Succeeded")
        & ~F.coalesce(as_boolean(member(F.col("j"), "verifiedByReadBack")), F.lit(False))
    ).select(
        "doc_id", "ticket_id", F.lit("undeclared").alias("kind"), F.lit("job_success_without_read_back").alias("source"),
        F.coalesce(as_string(member(F.col("j"), "runId")), as_string(member(F.col("j"), "name"))).alias("claim"),
    )
    snap_names = F.transform(
        F.coalesce(as_array(member(v, "snapshots")), F.array().cast("array<variant>")), lambda s: as_string(member(s, "itemName"))
    )
    modified = packages.select(
        "doc_id", "ticket_id", snap_names.alias("snaps"),
        F.explode(F.coalesce(as_array(member(member(v, "inventoryDiff"), "modified")), F.array().cast("array<variant>"))).alias("m"),
    ).where(~F.coalesce(F.array_contains("snaps", as_string(F.col("m"))), F.lit(False))).select(
        "doc_id", "ticket_id", F.lit("undeclared").alias("kind"), F.lit("modification_without_snapshot").alias("source"),
        as_text(F.col("m")).alias("claim"),
    )
    return claims.unionByName(jobs).unionByName(modified)


def latest_package(docs: DataFrame) -> DataFrame:
    """Each ticket's latest evidence row by received_at, ties by larger doc_id."""
    return docs.groupBy("ticket_id").agg(F.max_by("doc_id", F.struct("received_at", "doc_id")).alias("doc_id"))


def review_verdicts(
    docs: DataFrame,
    terms: DataFrame,
    findings: DataFrame | None = None,
    violations: DataFrame | None = None,
) -> DataFrame:
    """One verdict per ticket of the terms from the findings on its latest package.

    Where findings or violations are not given, only the latest packages are checked.
    """
    latest = latest_package(docs)
    current = docs.join(latest.select("doc_id"), "doc_id", "left_semi")
    findings = evidence_findings(current, terms) if findings is None else findings
    violations = validate_contract(current) if violations is None else violations
    findings = findings.join(latest.select("doc_id"), "doc_id", "left_semi")
    invalid = violations.select("doc_id").distinct().join(latest.select("doc_id"), "doc_id", "left_semi")
    per_doc = findings.groupBy("doc_id").agg(
        *[F.count(F.when(F.col("severity") == s, 1)).alias(s.lower()) for s in ("Critical", "High", "Medium")]
    )
    tickets = terms.select("ticket_id").join(latest, "ticket_id", "left")
    out = (
        tickets.join(per_doc, "doc_id", "left")
        .join(invalid.withColumn("invalid", F.lit(1)), "doc_id", "left")
        .select(
            "ticket_id",
            "doc_id",
            F.coalesce("critical", F.lit(0)).cast("bigint").alias("critical"),
            (
                F.coalesce("high", F.lit(0))
                + F.coalesce("invalid", F.lit(0))
                + F.when(F.col("doc_id").isNull(), F.lit(1)).otherwise(F.lit(0))
            ).cast("bigint").alias("high"),
            F.coalesce("medium", F.lit(0)).cast("bigint").alias("medium"),
        )
    )
    verdict = (
        F.when(F.col("critical") > 0, F.lit("BLOCKED"))
        .when((F.col("high") > 0) | (F.col("medium") > 0), F.lit("CHANGES REQUESTED"))
        .otherwise(F.lit("APPROVED"))
    )
    return out.withColumn("verdict", verdict)


# Written reviews -----------------------------------------------------------

MARKER = r"(?m)^[ *]*Final result\**:(.*)$"


def extract_verdicts(reviews: DataFrame) -> DataFrame:
    values = F.transform(
        F.regexp_extract_all(F.col("text"), F.lit(MARKER), 1), lambda x: F.regexp_replace(x, r"^[ *`]+|[ *`]+$", "")
    )
    distinct = F.array_distinct(values)
    all_valid = F.forall(distinct, lambda x: x.isin(rules.VERDICTS))
    status = (
        F.when(F.size(values) == 0, F.lit("missing"))
        .when(all_valid & (F.size(distinct) == 1), F.lit("ok"))
        .when(all_valid, F.lit("conflicting"))
        .otherwise(F.lit("malformed"))
    )
    return reviews.select(
        "review_id", "ticket_id", F.when(status == "ok", F.get(distinct, 0)).alias("verdict"), status.alias("status")
    )


def latest_written_verdicts(reviews: DataFrame) -> DataFrame:
    """Per ticket, the verdict of its latest review when that review's verdict is valid."""
    verdicts = extract_verdicts(reviews).join(reviews.select("review_id", "written_at"), "review_id")
    latest = verdicts.groupBy("ticket_id").agg(
        F.max_by(F.struct("verdict", "status"), F.struct("written_at", "review_id")).alias("r")
    )
    return latest.where(F.col("r.status") == "ok").select("ticket_id", F.col("r.verdict").alias("verdict"))


def next_labels(labels: Column, verdict: Column) -> Column:
    kept = F.filter(labels, lambda l: F.lower(l) != rules.LABEL_READY)
    add = F.when(verdict == "APPROVED", F.lit(rules.LABEL_APPROVED)).when(
        verdict == "CHANGES REQUESTED", F.lit(rules.LABEL_CHANGES)
    ).when(verdict == "BLOCKED", F.lit(rules.LABEL_BLOCKED))
    return F.when(add.isNull() | F.array_contains(kept, add), kept).otherwise(F.concat(kept, F.array(add)))


def _ticket_key(df: DataFrame) -> DataFrame:
    return df.withColumn("repo", F.substring_index("ticket_id", "#", 1)).withColumn(
        "number", F.expr("try_cast(substring_index(ticket_id, '#', -1) AS BIGINT)")
    )


def apply_verdict_labels(reviews: DataFrame, tickets: DataFrame) -> DataFrame:
    verdicts = _ticket_key(latest_written_verdicts(reviews))
    issues = tickets.where(F.col("kind") == "issues").select("repo", "number", "labels")
    joined = verdicts.join(issues, ["repo", "number"])
    return joined.select("repo", "number", "verdict", "labels", next_labels(F.col("labels"), F.col("verdict")).alias("next_labels"))


def verdict_disagreement(reviews: DataFrame, computed: DataFrame) -> DataFrame:
    def rank_expr(c):
        return F.when(c == "BLOCKED", 3).when(c == "CHANGES REQUESTED", 2).when(c == "APPROVED", 1)

    written = extract_verdicts(reviews).where(F.col("status") == "ok")
    joined = written.join(computed.select("ticket_id", F.col("verdict").alias("computed")), "ticket_id")
    return joined.where(rank_expr(F.col("verdict")) < rank_expr(F.col("computed"))).select(
        "review_id", "ticket_id", F.col("verdict").alias("written"), "computed"
    )


# Reference SQL over the tables as views; the tests compare the job with it.
EXTRACT_VERDICTS_SQL = r"""
WITH lines AS (
    SELECT review_id, ticket_id, unnest(string_split(text, chr(10))) AS line FROM review_notes
),
marks AS (
    SELECT review_id, trim(regexp_extract(line, '^[ *]*Final result\**:(.*)$', 1), ' *`') AS value
    FROM lines WHERE regexp_matches(line, '^[ *]*Final result\**:')
),
per AS (
    SELECT review_id, count(*) AS n, count(DISTINCT value) AS kinds,
           bool_and(value IN ('APPROVED', 'CHANGES REQUESTED', 'BLOCKED')) AS all_valid, min(value) AS one
    FROM marks GROUP BY review_id
)
SELECT r.review_id, r.ticket_id,
       CASE WHEN p.all_valid AND p.kinds = 1 THEN p.one END AS verdict,
       CASE WHEN p.n IS NULL THEN 'missing' WHEN p.all_valid AND p.kinds = 1 THEN 'ok'
            WHEN p.all_valid THEN 'conflicting' ELSE 'malformed' END AS status
FROM review_notes r LEFT JOIN per p USING (review_id)
"""

# Parseable packages: BOM dropped, valid JSON objects with no repeated member name.
EVIDENCE_PACKAGES_SQL = """
    SELECT doc_id, ticket_id, CAST(body AS JSON) AS body
    FROM (SELECT doc_id, ticket_id,
                 CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS body
          FROM evidence_docs) d
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND NOT EXISTS (SELECT 1 FROM json_tree(d.body) GROUP BY fullkey HAVING count(*) > 1)
"""

APPLY_VERDICT_LABELS_SQL = """
WITH v AS (""" + EXTRACT_VERDICTS_SQL + """),
latest AS (
    SELECT v.ticket_id, v.verdict, v.status,
           row_number() OVER (PARTITION BY v.ticket_id ORDER BY r.written_at DESC, r.review_id DESC) AS rn
    FROM v JOIN review_notes r USING (review_id)
),
ok AS (
    SELECT ticket_id, verdict,
           CASE verdict WHEN 'APPROVED' THEN 'approved-by-agent' WHEN 'CHANGES REQUESTED' THEN 'changes-requested'
                        WHEN 'BLOCKED' THEN 'blocked' END AS added
    FROM latest WHERE rn = 1 AND status = 'ok'
),
t AS (SELECT * FROM (""" + CURRENT_TICKETS_SQL + """) WHERE kind = 'issues')
SELECT t.repo, t.number, ok.verdict, t.labels,
       list_concat(list_filter(t.labels, lambda l: lower(l) <> 'ready-for-review'),
                   CASE WHEN list_contains(t.labels, ok.added) THEN CAST([] AS VARCHAR[]) ELSE [ok.added] END) AS next_labels
FROM ok JOIN t ON ok.ticket_id = t.repo || '#' || CAST(t.number AS VARCHAR)
"""

VERIFY_READBACK_SQL = """
WITH docs AS (""" + EVIDENCE_PACKAGES_SQL + """),
jobs AS (
    SELECT doc_id, pos, json_extract(body, '$.jobs[' || pos || ']') AS j
    FROM (SELECT doc_id, body, unnest(range(CAST(json_array_length(body, '$.jobs') AS BIGINT))) AS pos
          FROM docs WHERE json_type(body, '$.jobs') = 'ARRAY')
),
rec AS (
    SELECT doc_id, CAST(pos AS INTEGER) AS pos,
           CASE WHEN json_type(j, '$.runId') = 'VARCHAR' THEN json_extract_string(j, '$.runId') END AS run_id,
           CASE WHEN json_type(j, '$.terminalStatus') = 'VARCHAR' THEN json_extract_string(j, '$.terminalStatus') END AS recorded_status,
           coalesce(json_type(j, '$.verifiedByReadBack') = 'BOOLEAN' AND CAST(json_extract(j, '$.verifiedByReadBack') AS BOOLEAN), false) AS read_back
    FROM jobs
),
o AS (""" + JOB_OUTCOMES_SQL + """)
SELECT rec.doc_id, rec.pos, rec.run_id, rec.recorded_status, o.status AS observed_status,
       CASE WHEN lower(o.status) NOT IN ('unknown', 'pending') AND lower(o.status) IS DISTINCT FROM lower(rec.recorded_status) THEN 'contradicted'
            WHEN lower(o.status) NOT IN ('unknown', 'pending') AND rec.read_back THEN 'verified'
            ELSE 'unverified' END AS status
FROM rec LEFT JOIN o ON o.run_id = rec.run_id
"""

LINK_RECOVERIES_SQL = """
WITH docs AS (""" + EVIDENCE_PACKAGES_SQL + """),
errs AS (
    SELECT doc_id, unnest(range(CAST(json_array_length(body, '$.errors') AS BIGINT))) AS pos
    FROM docs WHERE json_type(body, '$.errors') = 'ARRAY'
),
raw AS (
    SELECT doc_id, apos, json_extract(body, '$.recoveryActions[' || apos || '].forError') AS fe
    FROM (SELECT doc_id, body, unnest(range(CAST(json_array_length(body, '$.recoveryActions') AS BIGINT))) AS apos
          FROM docs WHERE json_type(body, '$.recoveryActions') = 'ARRAY')
),
acts AS (
    SELECT doc_id, CAST(apos AS INTEGER) AS apos,
           CASE WHEN json_type(fe) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                 AND CAST(fe AS DOUBLE) = floor(CAST(fe AS DOUBLE)) THEN CAST(CAST(fe AS DOUBLE) AS BIGINT) END AS target
    FROM raw
)
SELECT e.doc_id, e.pos AS error_pos,
       CASE WHEN count(a.apos) > 0 THEN 'linked' ELSE 'no_action' END AS status,
       coalesce(list(a.apos ORDER BY a.apos) FILTER (WHERE a.apos IS NOT NULL), CAST([] AS INTEGER[])) AS actions
FROM errs e LEFT JOIN acts a ON a.doc_id = e.doc_id AND a.target = e.pos
GROUP BY e.doc_id, e.pos
UNION ALL
SELECT a.doc_id, a.target AS error_pos, 'dangling' AS status, list(a.apos ORDER BY a.apos) AS actions
FROM acts a
WHERE NOT EXISTS (SELECT 1 FROM errs e WHERE e.doc_id = a.doc_id AND e.pos = a.target)
GROUP BY a.doc_id, a.target
"""

# A path glob {g} as a regular expression: ** across segments, * within one.
# The glob is passed with chr(0) appended so that a trailing /** is found only
# at the end; the marker is removed before matching.
GLOB_REGEX_SQL = r"""replace(replace(replace(replace(replace(replace(replace(
    regexp_replace({g}, '([.+?^$(){{}}|\[\]\\])', '\\\1', 'g'),
    '**/', chr(1)), '/**' || chr(0), chr(2)), '**', chr(3)), '*', '[^/]*'),
    chr(1), '(.*/)?'), chr(2), '/.*'), chr(3), '.*')"""
SCOPE_VIOLATIONS_SQL = """
WITH docs AS (""" + EVIDENCE_PACKAGES_SQL + """),
arts AS (
    SELECT doc_id, ticket_id, CAST(pos AS INTEGER) AS pos,
           CASE WHEN json_type(body, '$.changedArtifacts[' || pos || '].path') = 'VARCHAR'
                THEN json_extract_string(body, '$.changedArtifacts[' || pos || '].path') END AS path
    FROM (SELECT doc_id, ticket_id, body, unnest(range(CAST(json_array_length(body, '$.changedArtifacts') AS BIGINT))) AS pos
          FROM docs WHERE json_type(body, '$.changedArtifacts') = 'ARRAY')
),
globs AS (
    SELECT ticket_id, """ + GLOB_REGEX_SQL.format(g="(g || chr(0))") + """ AS regex
    FROM (SELECT ticket_id, unnest(allowed_files) AS g FROM ticket_terms WHERE allowed_files IS NOT NULL)
    WHERE g IS NOT NULL
)
SELECT a.doc_id, a.pos, a.ticket_id, a.path
FROM arts a
WHERE NOT EXISTS (SELECT 1 FROM globs g WHERE g.ticket_id = a.ticket_id
                  AND regexp_full_match(a.path, replace(g.regex, chr(0), '')))
"""

INGEST_EVIDENCE_SQL = """
SELECT doc_id, ticket_id,
       CASE WHEN json_type(body, '$.schemaVersion') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.schemaVersion') AS BIGINT) END AS schema_version,
       CASE WHEN json_type(body, '$.ticketId') = 'VARCHAR' THEN json_extract_string(body, '$.ticketId') END AS body_ticket_id,
       CASE WHEN json_type(body, '$.branch') = 'VARCHAR' THEN json_extract_string(body, '$.branch') END AS branch,
       CASE WHEN json_type(body, '$.commitSha') = 'VARCHAR' THEN json_extract_string(body, '$.commitSha') END AS commit_sha,
       CASE WHEN json_type(body, '$.generatedUtc') = 'VARCHAR' THEN json_extract_string(body, '$.generatedUtc') END AS generated_utc,
       CASE WHEN json_type(body, '$.changedArtifacts') = 'ARRAY' THEN CAST(json_array_length(body, '$.changedArtifacts') AS INTEGER) WHEN json_type(body, '$.changedArtifacts') = 'NULL' THEN -1 END AS n_changed_artifacts,
       CASE WHEN json_type(body, '$.jobs') = 'ARRAY' THEN CAST(json_array_length(body, '$.jobs') AS INTEGER) WHEN json_type(body, '$.jobs') = 'NULL' THEN -1 END AS n_jobs,
       CASE WHEN json_type(body, '$.errors') = 'ARRAY' THEN CAST(json_array_length(body, '$.errors') AS INTEGER) WHEN json_type(body, '$.errors') = 'NULL' THEN -1 END AS n_errors,
       CASE WHEN json_type(body, '$.recoveryActions') = 'ARRAY' THEN CAST(json_array_length(body, '$.recoveryActions') AS INTEGER) WHEN json_type(body, '$.recoveryActions') = 'NULL' THEN -1 END AS n_recovery_actions,
       CASE WHEN json_type(body, '$.smokeTests') = 'ARRAY' THEN CAST(json_array_length(body, '$.smokeTests') AS INTEGER) WHEN json_type(body, '$.smokeTests') = 'NULL' THEN -1 END AS n_smoke_tests,
       CASE WHEN json_type(body, '$.unsupportedClaims') = 'ARRAY' THEN CAST(json_array_length(body, '$.unsupportedClaims') AS INTEGER) WHEN json_type(body, '$.unsupportedClaims') = 'NULL' THEN -1 END AS n_unsupported_claims,
       CASE WHEN json_type(body, '$.reconciliation') IS NULL THEN 'absent'
            WHEN json_type(body, '$.reconciliation') = 'NULL' THEN 'null' ELSE 'present' END AS has_reconciliation
FROM (""" + EVIDENCE_PACKAGES_SQL + """)
"""
