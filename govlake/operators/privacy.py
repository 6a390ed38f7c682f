"""Privacy scan of repository files.

Finds forbidden paths, sensitive dictionary values and secret or identifier
shapes in file text, de-duplicates the findings and rolls them up into a
pass/fail gate per repository.  Matched values never leave these functions
except as hashes: reports name the file, category and position only.

Scale notes: all scans are narrow (per file, no shuffle).  A small dictionary
is broadcast after a check of its size; a large one is searched through an
index over short fragments.  Only findings are shuffled for de-duplication and
roll-ups (and, with a large dictionary, texts that may hold a value), and the
roll-ups aggregate partially before the shuffle, so a repository holding a
large share of the files does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from govlake import rules
from govlake.functions.lookup import MAX_SCANNED_VALUES, is_small, ranked
from govlake.functions.substrings import values_in_texts
from govlake.functions.text import BOM, fast_email, globs_regex, is_blank, strip_bom
from govlake.session import spread


def read_corpus(files: DataFrame) -> DataFrame:
    """One row per stored file with its text as UTF-8, a leading BOM removed.

    Hidden paths (``.env``, ``_private/...``) are kept: they are read from the
    table, not listed from a file system that would skip them.  A file whose
    text is null is reported with status ``missing`` rather than dropped.
    """
    text = F.col("text")
    return files.select(
        "file_id",
        "repo",
        "path",
        strip_bom(text).alias("text"),
        F.coalesce(text.startswith(BOM), F.lit(False)).alias("had_bom"),
        F.char_length(strip_bom(text)).cast("bigint").alias("n_chars"),
        F.when(text.isNull(), F.lit("missing")).otherwise(F.lit("ok")).alias("status"),
    )


def corpus(files: DataFrame) -> DataFrame:
    """Scannable view of the files: BOM-stripped text plus grouping columns."""
    return spread(files).select("file_id", "repo", "path", strip_bom(F.col("text")).alias("text"), "committed_at")


def is_forbidden(path: Column, forbidden: str = rules.FORBIDDEN_PATH) -> Column:
    return F.lower(path) == F.lit(forbidden.lower())


def filter_paths(
    files: DataFrame,
    include_globs: list[str] = rules.REVIEWER_INCLUDE_GLOBS,
    exclude_globs: list[str] = rules.REVIEWER_EXCLUDE_GLOBS,
    forbidden: str = rules.FORBIDDEN_PATH,
) -> DataFrame:
    """Class each path as forbidden, excluded or included; exclusion wins."""
    path = F.col("path")
    inc, exc = globs_regex(include_globs), globs_regex(exclude_globs)
    inc_match = path.rlike(inc) if inc else F.lit(False)
    exc_match = path.rlike(exc) if exc else F.lit(False)
    cls = (
        F.when(is_forbidden(path, forbidden), F.lit("forbidden"))
        .when(F.coalesce(exc_match, F.lit(False)), F.lit("excluded"))
        .when(F.coalesce(inc_match, F.lit(False)), F.lit("included"))
        .otherwise(F.lit("excluded"))
    )
    return files.select("file_id", "path", cls.alias("class"))


def scan_dictionary(known_values: DataFrame) -> DataFrame:
    """The values the scan looks for: ``scan`` set and value not blank, ranked by value."""
    d = known_values.where(F.col("scan") & ~is_blank(F.col("value"))).select("value", "category")
    return ranked(d, [F.col("value")], "value_rank")


def sanitizer_dictionary(known_values: DataFrame) -> DataFrame:
    """Every non-blank value, whatever its scan flag, with its placeholder."""
    return known_values.where(~is_blank(F.col("value"))).select("value", "category", "placeholder")


def _dictionary_join(docs: DataFrame, dictionary: DataFrame) -> DataFrame:
    # A few values are looked for in every text where it lies. Many are found
    # through an index, whose cost does not grow with texts times values.
    if is_small(dictionary, MAX_SCANNED_VALUES):
        return docs.join(F.broadcast(dictionary), docs["text"].contains(dictionary["value"]), "inner")
    return values_in_texts(docs, dictionary, "file_id")


def dictionary_findings(docs: DataFrame, known_values: DataFrame) -> DataFrame:
    """(file, value) pairs where the text contains the value, case-sensitively."""
    d = scan_dictionary(known_values)
    return _dictionary_join(docs.where(F.col("text").isNotNull()), d).select(
        "file_id", "repo", "category", "value", "value_rank"
    )


def scan_known_values(files: DataFrame, known_values: DataFrame) -> DataFrame:
    """One finding per file and dictionary value it contains; the value itself is not output."""
    return dictionary_findings(corpus(files), known_values).select(
        "file_id", "category", F.col("value_rank").cast("int").alias("value_rank")
    )


def scan_regex(category: str, pattern: str) -> str:
    """The pattern actually run for a category (addresses get a fast start anchor)."""
    return fast_email(pattern) if category == "email" else pattern


def pattern_match_arrays(text: Column, patterns=rules.SCAN_PATTERNS, allowed: str = rules.ALLOWED_ADDRESS) -> Column:
    """Array of (category, matches) for every pattern; allowed addresses removed."""
    items = []
    for category, pattern in patterns:
        matches = F.regexp_extract_all(text, F.lit(scan_regex(category, pattern)), 0)
        if category == "email" and allowed:
            matches = F.filter(matches, lambda m: F.lower(m) != F.lit(allowed.lower()))
        items.append(F.struct(F.lit(category).alias("category"), matches.alias("matches")))
    return F.array(*items)


def pattern_findings(docs: DataFrame, patterns=rules.SCAN_PATTERNS) -> DataFrame:
    """One row per non-overlapping match: file, category, 1-based occurrence and the match."""
    exploded = docs.where(F.col("text").isNotNull()).select(
        "file_id", "repo", F.explode(pattern_match_arrays(F.col("text"), patterns)).alias("p")
    )
    return exploded.select(
        "file_id",
        "repo",
        F.col("p.category").alias("category"),
        F.posexplode(F.col("p.matches")).alias("pos", "match"),
    ).select(
        "file_id",
        "repo",
        "category",
        (F.col("pos") + 1).cast("int").alias("occurrence"),
        "match",
    )


def scan_patterns(files: DataFrame) -> DataFrame:
    """Secret and identifier shapes in file text, one row per match, value hashed."""
    return pattern_findings(corpus(files)).select(
        "file_id", "category", "occurrence", F.sha2(F.col("match"), 256).alias("match_hash")
    )


def all_findings(files: DataFrame, known_values: DataFrame) -> DataFrame:
    """Every finding before de-duplication: (file_id, repo, category, value).

    A forbidden file yields one ``forbidden_path`` finding and is not scanned.
    """
    docs = corpus(files)
    forbidden = is_forbidden(F.col("path"))
    path_rows = docs.where(forbidden).select(
        "file_id", "repo", F.lit("forbidden_path").alias("category"), F.col("path").alias("value")
    )
    scanned = docs.where(~forbidden)
    dict_rows = dictionary_findings(scanned, known_values).select("file_id", "repo", "category", "value")
    pattern_rows = pattern_findings(scanned).select("file_id", "repo", "category", F.col("match").alias("value"))
    return path_rows.unionByName(dict_rows).unionByName(pattern_rows)


def distinct_findings_with_repo(files: DataFrame, known_values: DataFrame) -> DataFrame:
    """De-duplicated findings per (file, category, value) with their copies, value dropped."""
    return (
        all_findings(files, known_values)
        .groupBy("file_id", "repo", "category", "value")
        .agg(F.count(F.lit(1)).alias("copies"))
        .drop("value")
    )


def distinct_findings(files: DataFrame, known_values: DataFrame) -> DataFrame:
    return distinct_findings_with_repo(files, known_values).select("file_id", "category", "copies")


def privacy_gate(files: DataFrame, known_values: DataFrame, with_total: bool = True) -> DataFrame:
    """Files checked, violations before and after de-duplication and pass flag per repository.

    With ``with_total`` a row with null repo covers all files.
    """
    return gate_from_findings(files, distinct_findings_with_repo(files, known_values), with_total)


def gate_from_findings(files: DataFrame, findings: DataFrame, with_total: bool = True) -> DataFrame:
    """The gate from already de-duplicated findings (file_id, repo, category, copies)."""
    file_rows = files.select("repo", F.lit(1).alias("f"), F.lit(0).alias("v"), F.lit(0).alias("d"))
    finding_rows = findings.select("repo", F.lit(0).alias("f"), F.col("copies").alias("v"), F.lit(1).alias("d"))
    both = file_rows.unionByName(finding_rows)
    grouped = both.rollup("repo") if with_total else both.groupBy("repo")
    out = grouped.agg(
        F.sum("f").cast("bigint").alias("files_checked"),
        F.sum("v").cast("bigint").alias("violations"),
        F.sum("d").cast("bigint").alias("distinct_violations"),
    )
    if with_total:
        # rollup marks its total row with grouping id; a real null repo never occurs
        out = out.where(F.col("files_checked") > 0)
    return out.withColumn("passed", F.col("violations") == 0)


def locate_findings(files: DataFrame, patterns=rules.SCAN_PATTERNS) -> DataFrame:
    """File, line and category of every pattern match, counted per line; never the value."""
    docs = corpus(files).where(F.col("text").isNotNull())
    any_pattern = "|".join(f"(?:{scan_regex(c, p)})" for c, p in patterns)
    # Only files with a match anywhere are split into lines.
    candidates = docs.where(F.col("text").rlike(any_pattern))
    lines = candidates.select(
        "file_id", "path", F.posexplode(F.split(F.col("text"), "\n", -1)).alias("pos", "line_text")
    )
    counted = lines.select(
        "file_id",
        "path",
        (F.col("pos") + 1).cast("int").alias("line"),
        F.explode(pattern_match_arrays(F.col("line_text"), patterns)).alias("p"),
    )
    return counted.select(
        "file_id", "path", "line", F.col("p.category").alias("category"), F.size("p.matches").cast("int").alias("matches")
    ).where(F.col("matches") > 0)


def exposed_files(files: DataFrame, known_values: DataFrame) -> DataFrame:
    """Files with at least one finding under the gate's rules."""
    return all_findings(files, known_values).select("file_id").distinct()


def locate_exposure_by_month(files: DataFrame, known_values: DataFrame) -> DataFrame:
    """Per repository and commit month: files, files with findings and their share."""
    exposed = exposed_files(files, known_values).withColumn("exposed", F.lit(1))
    monthly = files.select("file_id", "repo", F.trunc(F.to_date("committed_at"), "month").alias("month"))
    joined = monthly.join(exposed, "file_id", "left")
    out = joined.groupBy("repo", "month").agg(
        F.count(F.lit(1)).alias("files"), F.count("exposed").alias("exposed_files")
    )
    return out.withColumn("share", F.col("exposed_files") / F.col("files"))


def secret_kinds_by_repo(files: DataFrame, known_values: DataFrame) -> DataFrame:
    """Categories of findings per repository, ranked by files exposed."""
    f = distinct_findings_with_repo(files, known_values)
    agg = f.groupBy("repo", "category").agg(
        F.countDistinct("file_id").alias("files"), F.count(F.lit(1)).alias("findings")
    )
    w = Window.partitionBy("repo").orderBy(F.col("files").desc(), F.col("category").asc())
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def approx_distinct_secrets(files: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct matched values per repository and category.

    Uses mergeable HLL sketches (exact in their list mode for small counts,
    about 0.8% standard error at ``lg_config_k`` 14), so dashboards can also
    merge per-partition sketches without rescanning text.
    """
    m = pattern_findings(corpus(files)).select("repo", "category", F.sha2("match", 256).alias("match_hash"))
    return m.groupBy("repo", "category").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("match_hash", lg_config_k)).alias("distinct_values"),
        F.count(F.lit(1)).alias("matches"),
    )


# Reference SQL over the tables as views; the tests compare the job with it.
SCAN_KNOWN_VALUES_SQL = """
WITH dict AS (
    SELECT value, category,
           CAST(row_number() OVER (ORDER BY CAST(value AS BLOB)) AS INTEGER) AS value_rank
    FROM known_values
    WHERE scan AND trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
),
files AS (
    SELECT file_id, CASE WHEN starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END AS body
    FROM repo_files
)
SELECT f.file_id, d.category, d.value_rank
FROM files f JOIN dict d ON contains(f.body, d.value)
"""

# The seven scan patterns as SQL rows (the same shapes as rules.SCAN_PATTERNS).
SCAN_PATTERN_ROWS_SQL = r"""
    SELECT * FROM (VALUES
        (1, 'guid', '[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'),
        (2, 'email', '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'),
        (3, 'user_path', '[A-Za-z]:\\Users\\'),
        (4, 'token', '(?i)(?:gh[opus]_|github_pat_)[A-Za-z0-9_]{20,}'),
        (5, 'cloud_key', 'AKIA[0-9A-Z]{16}'),
        (6, 'private_key', '-{5}BEGIN [A-Z ]*PRIVATE KEY-{5}'),
        (7, 'jwt', '(?:eyJ[A-Za-z0-9_-]{10,}\.){2}')
    ) AS p(pattern_no, category, pattern)
"""

FILE_BODIES_SQL = """
    SELECT file_id, repo, path, committed_at,
           CASE WHEN starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END AS body
    FROM repo_files
"""

PATTERN_HITS_SQL = """
    SELECT file_id, category, u.h.hit AS hit, u.h.pos AS pos
    FROM (
        SELECT f.file_id, p.category,
               list_filter(list_transform(regexp_extract_all(f.body, p.pattern), lambda x, i: {hit: x, pos: i}),
                           lambda m: NOT (p.category = 'email' AND lower(m.hit) = 'test@example.invalid')) AS hits
        FROM (""" + FILE_BODIES_SQL + """) f, (""" + SCAN_PATTERN_ROWS_SQL + """) p
        WHERE f.body IS NOT NULL
    ), unnest(hits) AS u(h)
"""

SCAN_PATTERNS_SQL = """
SELECT file_id, category,
       CAST(row_number() OVER (PARTITION BY file_id, category ORDER BY pos) AS INTEGER) AS occurrence,
       sha256(hit) AS match_hash
FROM (""" + PATTERN_HITS_SQL + """)
"""

ALL_FINDINGS_SQL = """
    SELECT file_id, 'forbidden_path' AS category, path AS value FROM repo_files
    WHERE lower(path) = 'config/environment.local.json'
    UNION ALL
    SELECT f.file_id, d.category, d.value
    FROM (""" + FILE_BODIES_SQL + """) f
    JOIN known_values d ON d.scan AND trim(d.value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
                       AND contains(f.body, d.value)
    WHERE lower(f.path) <> 'config/environment.local.json'
    UNION ALL
    SELECT h.file_id, h.category, h.hit AS value
    FROM (""" + PATTERN_HITS_SQL + """) h JOIN repo_files r USING (file_id)
    WHERE lower(r.path) <> 'config/environment.local.json'
"""

DISTINCT_FINDINGS_SQL = """
SELECT file_id, category, count(*) AS copies FROM (""" + ALL_FINDINGS_SQL + """) GROUP BY file_id, category, value
"""

PRIVACY_GATE_SQL = """
WITH f AS (SELECT file_id, repo FROM repo_files),
a AS (SELECT file_id, count(*) AS n FROM (""" + ALL_FINDINGS_SQL + """) GROUP BY file_id),
d AS (SELECT file_id, count(*) AS n FROM (""" + DISTINCT_FINDINGS_SQL + """) GROUP BY file_id),
g AS (
    SELECT f.repo, count(*) AS files_checked, coalesce(sum(a.n), 0) AS violations,
           coalesce(sum(d.n), 0) AS distinct_violations
    FROM f LEFT JOIN a USING (file_id) LEFT JOIN d USING (file_id)
    GROUP BY GROUPING SETS ((f.repo), ())
)
SELECT repo, files_checked, CAST(violations AS BIGINT) AS violations,
       CAST(distinct_violations AS BIGINT) AS distinct_violations, violations = 0 AS passed
FROM g
"""

SECRET_KINDS_BY_REPO_SQL = """
SELECT repo, category, files, findings,
       CAST(row_number() OVER (PARTITION BY repo ORDER BY files DESC, category) AS INTEGER) AS rank
FROM (
    SELECT r.repo, d.category, count(DISTINCT d.file_id) AS files, count(*) AS findings
    FROM (""" + DISTINCT_FINDINGS_SQL + """) d JOIN repo_files r USING (file_id)
    GROUP BY r.repo, d.category
)
"""

LOCATE_EXPOSURE_BY_MONTH_SQL = """
SELECT repo, month, count(*) AS files, count(*) FILTER (WHERE exposed) AS exposed_files,
       count(*) FILTER (WHERE exposed) / count(*) AS share
FROM (
    SELECT r.repo, CAST(date_trunc('month', timezone('UTC', r.committed_at)) AS DATE) AS month,
           r.file_id IN (SELECT file_id FROM (""" + ALL_FINDINGS_SQL + """)) AS exposed
    FROM repo_files r
)
GROUP BY repo, month
"""

LOCATE_FINDINGS_SQL = """
SELECT file_id, path, CAST(l.line.no AS INTEGER) AS line, p.category,
       CAST(len(list_filter(regexp_extract_all(l.line.text, p.pattern),
            lambda x: NOT (p.category = 'email' AND lower(x) = 'test@example.invalid'))) AS INTEGER) AS matches
FROM (
    SELECT file_id, path, unnest(list_transform(string_split(body, chr(10)), lambda t, i: {text: t, no: i})) AS line
    FROM (""" + FILE_BODIES_SQL + """) WHERE body IS NOT NULL
) l, (""" + SCAN_PATTERN_ROWS_SQL + """) p
WHERE matches > 0
"""

READ_CORPUS_SQL = """
SELECT file_id, repo, path,
       CASE WHEN starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END AS text,
       coalesce(starts_with(text, chr(65279)), false) AS had_bom,
       CAST(length(CASE WHEN starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END) AS BIGINT) AS n_chars,
       CASE WHEN text IS NULL THEN 'missing' ELSE 'ok' END AS status
FROM repo_files
"""

# Reviewer context globs written as full-match regular expressions.
FILTER_PATHS_SQL = r"""
WITH globs AS (
    SELECT * FROM (VALUES
        ('include', 'CLAUDE\.md'), ('include', 'AGENTS\.md'), ('include', 'README\.md'),
        ('include', 'docs/repository-structure\.md'), ('include', 'docs/agentic-workflow\.md'),
        ('include', 'docs/environment-and-constraints\.md'), ('include', 'config/dispatcher\.json'),
        ('include', 'docs/security-model\.md'), ('include', 'docs/review-standard\.md'),
        ('include', 'docs/review-evidence-standard\.md'), ('include', 'reviews/REVIEW_TEMPLATE\.md'),
        ('include', '\.github/ISSUE_TEMPLATE/fabric-development\.yml'), ('include', '\.github/pull_request_template\.md'),
        ('include', 'tests/.*'), ('include', 'reviews/\{ticket\}/evidence\.json'), ('include', 'docs/agent-toolbox\.md'),
        ('exclude', 'worktrees/developer/.*'), ('exclude', '(.*/)?\.agent-manifest\.json'),
        ('exclude', '(.*/)?scratch/.*'), ('exclude', '(.*/)?\.scratch/.*'), ('exclude', '(.*/)?notes\.local\.md'),
        ('exclude', '(.*/)?[^/]*\.scratch\.md'), ('exclude', '(.*/)?\.local/.*'), ('exclude', '(.*/)?[^/]*\.local\.[^/]*'),
        ('exclude', '\.claude/.*')
    ) AS g(kind, regex)
)
SELECT f.file_id, f.path,
       CASE WHEN lower(f.path) = 'config/environment.local.json' THEN 'forbidden'
            WHEN EXISTS (SELECT 1 FROM globs g WHERE g.kind = 'exclude' AND regexp_full_match(f.path, g.regex)) THEN 'excluded'
            WHEN EXISTS (SELECT 1 FROM globs g WHERE g.kind = 'include' AND regexp_full_match(f.path, g.regex)) THEN 'included'
            ELSE 'excluded' END AS class
FROM repo_files f
"""
