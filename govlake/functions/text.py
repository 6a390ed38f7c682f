"""Column helpers for text: byte-order marks, blanks, globs and patterns."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"


def strip_bom(col: Column) -> Column:
    """Drop one leading U+FEFF; everything else is kept as stored."""
    return F.when(col.startswith(BOM), F.substring(col, 2, 2147483647)).otherwise(col)


def is_blank(col: Column) -> Column:
    """True for empty or all-white-space strings (Unicode white space)."""
    return col.rlike(r"(?U)^\s*\z")


def fast_email(pattern: str) -> str:
    """Anchor an address pattern to where a leftmost match can start.

    A match can only begin right after the previous match or after a
    character outside the local-part class; other starts are dominated by an
    earlier start.  The prefix keeps the matches identical while avoiding
    quadratic retries inside long runs of letters.
    """
    return r"(?:\G|(?<![A-Za-z0-9._%+-]))" + pattern


def glob_to_regex(glob: str) -> str:
    """Translate a path glob: ``*`` within a segment, ``**`` across segments."""
    out = []
    i = 0
    while i < len(glob):
        if glob.startswith("**/", i):
            out.append("(?:.*/)?")
            i += 3
        elif glob.startswith("/**", i) and i + 3 == len(glob):
            out.append("/.*")
            i += 3
        elif glob.startswith("**", i):
            out.append(".*")
            i += 2
        elif glob[i] == "*":
            out.append("[^/]*")
            i += 1
        else:
            out.append(re.escape(glob[i]))
            i += 1
    return "".join(out)


def globs_regex(globs: list[str]) -> str | None:
    """One anchored alternation over several globs, or None when there are none."""
    if not globs:
        return None
    return "^(?:" + "|".join(glob_to_regex(g) for g in globs) + r")\z"


def glob_matches(path: Column, globs: Column) -> Column:
    """Per-row globs held in an array column (for example a ticket's allowed files).

    The glob is translated to a regex with Spark string functions so the test
    stays inside the JVM; ``regexp_like`` with a per-row pattern compiles once
    per distinct pattern.
    """
    return F.exists(globs, lambda g: F.regexp_like(path, _glob_column_regex(g)))


def _glob_column_regex(g: Column) -> Column:
    # Mark the wildcards with control characters, quote the rest literally,
    # then turn the marks into regex pieces outside the quotes.
    marked = F.replace(F.replace(F.replace(g, F.lit("**/"), F.lit("\u0001")), F.lit("**"), F.lit("\u0002")), F.lit("*"), F.lit("\u0003"))
    quoted = F.concat(F.lit("\\Q"), F.replace(marked, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    text = F.replace(quoted, F.lit("\u0001"), F.lit("\\E(?:.*/)?\\Q"))
    text = F.replace(text, F.lit("\u0002"), F.lit("\\E.*\\Q"))
    text = F.replace(text, F.lit("\u0003"), F.lit("\\E[^/]*\\Q"))
    return F.concat(F.lit("^(?:"), text, F.lit(")\\z"))
