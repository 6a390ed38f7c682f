"""How much the sources of a language differ in their wording, and by which terms.

Only terms that occur in enough documents count. They are found by refining
byte prefixes: a pass over the texts counts the documents of every prefix, and
the next pass extends only prefixes that are frequent enough. Rare terms, most
of any vocabulary, thus fall away before they are ever shuffled as text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from govlake.functions.bitmaps import key_filter, may_hold
from govlake.llm import words as W
from govlake.llm.tables import map_batches, stored
from govlake.llm.tokens import gather

#: Documents of its language in which a term must occur.
LEAST_DOCS = 10

#: Bytes of the prefixes that are counted in each pass before whole terms are.
PREFIXES = (4, 8, 16)

#: Terms reported for each source.
TOP_TERMS = 10

#: Probabilities are whole billionths.
UNIT = 1_000_000_000

#: Cells of the table of terms and sources that a task works on at a time.
CELLS = 1 << 20


class _Terms:
    """All terms of a batch: runs of ASCII letters and of bytes beyond ASCII, with A to Z in lower case."""

    def __init__(self, batch: pa.RecordBatch):
        self.data, bounds = W.text_bytes(batch["text"])
        text = self.data[: bounds[-1]]
        text[(text - np.uint8(0x41)) < 26] += 0x20
        inside = (text >= 0x80) | ((text - np.uint8(0x61)) < 26)
        edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.start, self.end = edge[0::2], edge[1::2]
        self.doc = np.repeat(np.arange(len(bounds) - 1), np.diff(np.searchsorted(self.start, bounds)))
        names, places = W.text_bytes(batch["lang"])
        self.lang = W.hash_spans(names, places[:-1], places[1:] - 1)

    def keep(self, chosen: np.ndarray) -> None:
        self.start, self.end, self.doc = self.start[chosen], self.end[chosen], self.doc[chosen]

    def keys(self, length: int) -> np.ndarray:
        """A hash of each term's language and first ``length`` bytes."""
        return W.mix(W.hash_spans(self.data, self.start, np.minimum(self.end, self.start + length)) + self.lang[self.doc])


def _documents_each(codes: np.ndarray, docs: np.ndarray, count: int) -> np.ndarray:
    """For each code the number of different documents that it stands in."""
    return np.bincount(pd.unique(docs * count + codes) % count, minlength=count)


def _count_prefixes(batches: Iterable[pa.RecordBatch], length: int, before: int, known: Broadcast | None) -> Iterator[pa.RecordBatch]:
    for batch in W.slices(batches):
        terms = _Terms(batch)
        if known:
            terms.keep(may_hold(known, terms.keys(before)))
        codes, keys = pd.factorize(terms.keys(length))
        if len(keys):
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(_documents_each(codes, terms.doc, len(keys)))], ["key", "docs"])


def _count_terms(batches: Iterable[pa.RecordBatch], before: int, known: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in W.slices(batches):
        terms = _Terms(batch)
        terms.keep(may_hold(known, terms.keys(before)))
        if not len(terms.start):
            continue
        groups = pd.MultiIndex.from_arrays([batch["lang"].to_pandas(), batch["source"].to_pandas()])
        group, _ = pd.factorize(groups)
        word, distinct = pd.factorize(W.hash_spans(terms.data, terms.start, terms.end))
        codes, found = pd.factorize(group[terms.doc] * len(distinct) + word)
        first = np.zeros(len(found), np.int64)
        first[codes[::-1]] = np.arange(len(codes))[::-1]
        sizes = (terms.end - terms.start)[first]
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        names = pa.StringArray.from_buffers(len(found), pa.py_buffer(offsets), pa.py_buffer(gather(terms.data, terms.start[first], sizes)))
        home = pa.array(terms.doc[first])
        counts = [pa.array(_documents_each(codes, terms.doc, len(found))), pa.array(np.bincount(codes, minlength=len(found)))]
        yield pa.RecordBatch.from_arrays([batch["lang"].take(home), batch["source"].take(home), names, *counts], ["lang", "source", "term", "docs", "n"])


def frequent_terms(docs: DataFrame, least_docs: int = LEAST_DOCS, prefixes: tuple[int, ...] = PREFIXES) -> DataFrame:
    """``lang, term, n, sources`` for each term in at least ``least_docs`` documents of its language.

    ``docs`` has ``lang``, ``source`` and ``text`` without nulls. ``n`` counts all
    occurrences, ``sources`` lists them by source (``source, n``). Prefixes are
    told apart by hashes and passed on in a filter of fixed size. Both can only
    let too many through, and the last pass counts whole terms exactly.
    """
    known, before = None, 0
    for length in prefixes:
        found = map_batches(docs, partial(_count_prefixes, length=length, before=before, known=known), "key long, docs long")
        known, before = key_filter(found.groupBy("key").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= least_docs), F.col("key")), length
    counted = map_batches(docs, partial(_count_terms, before=before, known=known), "lang string, source string, term string, docs long, n long")
    counted = counted.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    terms = counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("sources"))
    return terms.filter(F.col("docs") >= least_docs).drop("docs")


def _share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed probability of a term that occurs ``n`` times, in whole billionths."""
    return F.lit(1) + F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * (n + 2), (total + 2 * terms).cast("decimal(20,0)"))


def _shares(n: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The same over arrays, three digits at a time so that 64 bits suffice."""
    out, rest = np.zeros(np.broadcast(n, size).shape, np.int64), n + 2
    for _ in range(3):
        rest = rest * 1000
        out, rest = out * 1000 + rest // size, rest % size
    return out + 1


def _compare_sources(batches: Iterable[pa.RecordBatch], sizes: dict[str, dict[str, int]]) -> Iterator[pa.RecordBatch]:
    """Sum the distances of all pairs of sources over the terms of this partition."""
    order = {lang: {source: k for k, source in enumerate(sources)} for lang, sources in sizes.items()}
    sums = {}
    for batch in batches:
        for lang, rows in pd.Series(range(batch.num_rows)).groupby(batch["lang"].to_pandas()):
            size = np.array(list(sizes[lang].values()), np.int64)
            total = sums.setdefault(lang, np.zeros((len(size), len(size)), np.int64))
            step = max(1, CELLS // len(size))
            for at in range(0, len(rows), step):
                lists = batch["sources"].take(pa.array(rows.to_numpy()[at : at + step]))
                each, flat = pc.list_parent_indices(lists).to_numpy(), lists.flatten()
                n = np.zeros((len(lists), len(size)), np.int64)
                n[each, [order[lang][s] for s in flat.field("source").to_pylist()]] = flat.field("n").to_numpy()
                p = _shares(n, size)
                for k in range(len(size)):
                    total[k] += ((p - p[:, k, None]) ** 2 // (p + p[:, k, None])).sum(axis=0)
    for lang, total in sums.items():
        names = pa.array(list(sizes[lang]), pa.string())
        for k, name in enumerate(sizes[lang]):
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(names)), pa.array([name] * len(names)), names, pa.array(total[k])], ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source of a language departs from the others.

    Every source gives each kept term of its language a smoothed probability; two
    probabilities differ by the square of their difference over their sum. Rows
    of part ``pair`` hold the sum over all terms between a source and each other
    source of the language. Rows of part ``term`` hold the ``top`` terms that a
    source uses more than its language does. Ranks go down from the largest
    value, equal ones by name. Null languages, sources and texts count as empty,
    equal rows as documents of their own. The driver holds one number for each
    source of a language; the result has a row for each pair of them.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = stored(frequent_terms(docs, least_docs), "frequent_terms")
    each = terms.select("lang", "term", F.col("n").alias("all_n"), F.inline("sources").alias("source", "n"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_n"))
    groups = docs.select("lang", "source").distinct().join(each.groupBy("lang", "source").agg(F.sum("n").alias("source_n")), ["lang", "source"], "left")
    groups = stored(groups.join(langs, "lang", "left").fillna(0), "sources")

    sizes: dict[str, dict[str, int]] = {}
    for row in groups.filter("terms > 0").orderBy("lang", "source").collect():
        sizes.setdefault(row.lang, {})[row.source] = row.source_n + 2 * row.terms
    sums = map_batches(terms.select("lang", "sources"), partial(_compare_sources, sizes=sizes), "lang string, source string, item string, value long")
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").filter("source != item")
    pairs = others.join(sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), ["lang", "source", "item"], "left").fillna(0, ["value"])

    p, q = _share(F.col("n"), F.col("source_n"), F.col("terms")), _share(F.col("all_n"), F.col("lang_n"), F.col("terms"))
    used = each.join(groups, ["lang", "source"]).withColumns({"p": p, "q": q}).filter("p > q")
    used = used.select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    out = [
        pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank")),
        used.withColumn("rank", rank).filter(F.col("rank") <= top).select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"),
    ]
    return out[0].unionByName(out[1])


def divergence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of every language, and the terms that mark each source."""
    return source_divergence(spark.read.parquet(f"{tables_dir}/documents.parquet"))
