"""Quality rules on repetition: how much of a text lies in repeated word runs and lines.

A text that says the same thing over and over (templates, menus, stuck
generators) teaches a model to do so too. Rolling hashes of runs of five to
ten words find every run that a text holds twice; the characters inside such
runs after their first occurrence, and inside repeated lines, are set against
all characters of its words. A page that merely quotes one of its own lines
stays below the limits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlake.llm import words as W
from govlake.llm.tables import map_batches

#: Largest share of a text's word characters that may lie in repeated runs of so many words.
RUN_LIMITS = {5: 0.20, 6: 0.19, 7: 0.18, 8: 0.17, 9: 0.16, 10: 0.15}
#: The same for lines that equal an earlier line of the text.
LINE_LIMIT = 0.20
MIN_WORDS = 20
SYMBOLS = b"#*$%&|<>"

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "dup_line_share double, dup_run_share double, base_failed boolean, kept boolean"
)


def measure_repetition(docs: DataFrame, text: str = "text", run_limits: dict[int, float] = RUN_LIMITS, line_limit: float = LINE_LIMIT) -> DataFrame:
    """Measure every text and judge it; one row per row of ``docs``, with its ``doc_id``.

    ``base_failed``: fewer than 20 words, or more than 30 % of the words in
    runs of eight words that the text holds twice. ``kept``: neither that, nor
    over any limit on characters in repeated runs or lines. ``dup_run_share``
    is the share for the shortest run length. Null and empty texts have no
    words and fail. Repeated rows are judged one by one; other columns of
    ``docs`` are ignored. One narrow pass, no shuffle.
    """
    rows = docs.select("doc_id", F.col(text).alias("text"))
    measure = partial(_measure, run_limits=dict(sorted(run_limits.items())), line_limit=line_limit)
    return map_batches(rows, measure, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {SCHEMA}")


def _measure(batches: Iterable[pa.RecordBatch], run_limits: dict[int, float], line_limit: float) -> Iterator[pa.RecordBatch]:
    for batch in W.slices(batches):
        data, bounds = W.text_bytes(batch["text"])
        words = W.split_words(data, bounds)
        owner, n_words = words.owner, np.diff(words.bounds)
        chars = _characters(data, words)
        word_chars = W.per_text(chars, words.bounds)
        all_chars = np.maximum(word_chars, 1)
        hashes = W.hash_spans(data, words.start, words.end)

        n_dup_lines, line_chars = _repeated_lines(data, bounds, words, hashes, chars)
        failed = line_chars > line_limit * all_chars
        shares, repeat_words = None, np.zeros(batch.num_rows, np.int64)
        at = None
        for n in sorted({*run_limits, 8}):
            run, first = W.gram_hashes(hashes, owner, n)
            if at is not None:  # only texts that repeat a shorter run can repeat a longer one
                near = at[owner[first]]
                run, first = run[near], first[near]
            run = pd.Series(run + owner[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            again = first[run.duplicated().to_numpy()]
            if n == 8:
                repeat_words = W.per_text(W.covered(first[run.duplicated(keep=False).to_numpy()], n, len(owner)), words.bounds)
            if n in run_limits:
                share = W.per_text(chars * W.covered(again, n, len(owner)), words.bounds) / all_chars
                failed |= share > run_limits[n]
                shares = share if shares is None else shares
            if at is None:
                at = np.zeros(batch.num_rows, bool)
                at[owner[again]] = True
        symbol = np.zeros(256, bool)
        symbol[list(SYMBOLS)] = True
        base = (n_words < MIN_WORDS) | (100 * repeat_words > 30 * n_words)
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                *(pa.array(x) for x in (n_words, word_chars, W.per_text(symbol[data[: bounds[-1]]], bounds), n_dup_lines, repeat_words)),
                *(pa.array(x) for x in (line_chars / all_chars, np.zeros(len(base)) if shares is None else shares, base, ~(base | failed))),
            ],
            ["doc_id", *(x.split()[0] for x in SCHEMA.split(", "))],
        )


def _characters(data: np.ndarray, words: W.Words) -> np.ndarray:
    """Code points of each word: its bytes without UTF-8 continuation bytes."""
    more = np.concatenate([[0], np.cumsum((data & 0xC0) == 0x80, dtype=np.int64)])
    return words.end - words.start - (more[words.end] - more[words.start])


def _repeated_lines(data: np.ndarray, bounds: np.ndarray, words: W.Words, hashes: np.ndarray, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines with a word that equal an earlier line, and the characters in them."""
    breaks = data[: bounds[-1]] == 0x0A
    breaks[bounds[1:] - 1] = True  # the space after each text ends its last line
    end = np.flatnonzero(breaks)
    start = np.concatenate([[1], end[:-1] + 1]) if len(end) else end
    first = np.searchsorted(words.start, start)
    last = np.searchsorted(words.start, end)
    full = last > first
    start, end, first, last = start[full], end[full], first[full], last[full]
    owner = np.searchsorted(bounds, start, "right") - 1
    key = W.hash_spans(data, start, end) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    again = pd.Series(key).duplicated().to_numpy()
    total = np.concatenate([[0], np.cumsum(chars, dtype=np.int64)])
    texts = len(bounds) - 1
    inside = (total[last] - total[first])[again]
    return np.bincount(owner[again], minlength=texts).astype(np.int64), np.bincount(owner[again], inside, texts).astype(np.int64)


def repetition_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures and verdict for every document."""
    return measure_repetition(spark.read.parquet(f"{tables_dir}/documents.parquet"))
