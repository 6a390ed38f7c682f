"""Near-copies of documents, found with HyperMinHash sketches and confirmed on full shingle sets.

A sketch has 64 registers. Each holds the leading zeros of a minimum hash and
the ten bits after them, 16 bits in place of 64. Documents whose sketches agree
in a band of four registers are candidates. Candidates that hang together are
compared in one place: first by the estimate from their registers, corrected
for registers that agree by chance, then exactly.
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
from govlake.llm.components import connected_components
from govlake.llm.tables import map_batches, stored, whole_groups

SHINGLE_WORDS = 5
#: Least similarity of linked documents, in percent of their shingles' union.
PERCENT = 85
REGISTERS, BAND, MANTISSA = 64, 4, 10
#: Links are sought among estimates down to this many standard errors below the threshold.
ERRORS = 6
#: Shingles of the candidates that one task compares with as many others.
BLOCK_SHINGLES = 400_000

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
_OWNER_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as hashes, and each text's bounds among them.

    ASCII capitals count as small letters. A text with fewer than ``n`` words is one shingle.
    """
    data, bounds = W.text_bytes(column)
    data[(data >= 0x41) & (data <= 0x5A)] |= 0x20
    words = W.split_words(data, bounds)
    owner, count = words.owner, np.diff(words.bounds)
    hashes = W.hash_spans(data, words.start, words.end)
    shingle, first = W.gram_hashes(hashes, owner, n)
    of = owner[first]
    for short in range(1, n):
        own = count[owner] == short
        if own.any():
            whole, first = W.gram_hashes(hashes[own], owner[own], short)
            shingle, of = np.concatenate([shingle, whole + np.uint64(short)]), np.concatenate([of, owner[own][first]])
    new = ~pd.Series(shingle + of.astype(np.uint64) * _OWNER_STEP).duplicated().to_numpy()
    shingle, of = shingle[new], of[new]
    if len(of) and (np.diff(of) < 0).any():
        order = np.argsort(of, kind="stable")
        shingle, of = shingle[order], of[order]
    return shingle, np.searchsorted(of, np.arange(len(column) + 1))


def registers(shingle: np.ndarray, first: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of non-empty sets that begin at ``first``."""
    out = np.zeros((len(first), REGISTERS), "<u2")
    for k, factor in enumerate(_FACTORS if len(first) else []):
        part, exponent = np.frexp(np.minimum.reduceat(shingle * factor, first).astype(np.float64))
        bits = ((part - 0.5) * (2 << MANTISSA)).astype(np.int64).clip(0, (1 << MANTISSA) - 1)
        out[:, k] = ((64 - exponent).clip(0, 63) << MANTISSA) | bits
    return out


def similarity(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of one sketch with others.

    Minima of unrelated sets of n and m shingles share a register with
    probability nm / (n + m)^2 * 2^-10 / (2 ln 2), the mean width of a
    register's range of values relative to the values in it.
    """
    chance = size * sizes / (size + sizes) ** 2 / (2 * np.log(2) * (1 << MANTISSA))
    return ((others == one).mean(axis=1) - chance) / (1 - chance)


SKETCH = "doc_id long, n_shingles long, low long, high long, sketch binary"


def _sketch(batches: Iterable[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in W.slices(batches):
        shingle, bounds = shingle_sets(batch["text"], n)
        count = np.diff(bounds)
        full = count > 0
        low, high = np.zeros(len(count), np.uint64), np.zeros(len(count), np.uint64)
        sketches = np.full(len(count), None, object)
        if full.any():
            first = bounds[:-1][full]
            low[full], high[full] = np.add.reduceat(shingle, first), np.add.reduceat(W.mix(shingle + _OWNER_STEP), first)
            sketches[full] = [x.tobytes() for x in registers(shingle, first)]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(count), pa.array(low.view(np.int64)), pa.array(high.view(np.int64)), pa.array(sketches, pa.binary())],
            [x.split()[0] for x in SKETCH.split(", ")],
        )


def near_copies(docs: DataFrame, percent: int = PERCENT, shingle_words: int = SHINGLE_WORDS, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for ``doc_id, text`` rows with distinct ids.

    Documents are linked if ``percent`` of the union of their shingles is
    shared. A component is all that links connect; its smallest id names it and
    is kept. Texts without words are linked with nothing. Documents with equal
    sets are one candidate, whatever their number, and large groups of
    candidates are cut into blocks that are compared pair by pair.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(map_batches(docs, partial(_sketch, n=shingle_words), SKETCH), "sketches")
    same = ["n_shingles", "low", "high"]
    classes = stored(sketches.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.min("sketch").alias("sketch")), "equal_sets")

    band = F.posexplode(F.array(*(F.substring("sketch", 1 + 2 * BAND * k, 2 * BAND) for k in range(REGISTERS // BAND)))).alias("band", "value")
    banded = classes.select("first_id", band)
    shared = banded.groupBy("band", "value").agg(F.min("first_id").alias("b"), F.count("*").alias("n")).filter("n > 1").drop("n")
    candidates = connected_components(banded.join(shared, ["band", "value"]).select(F.col("first_id").alias("a"), "b").distinct())

    members = classes.join(candidates, F.col("first_id") == F.col("id")).select(F.col("id").alias("doc_id"), F.col("component").alias("cluster"), "n_shingles", "sketch")
    members = stored(members, "candidates")
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_except(F.sequence(F.lit(0), F.col("blocks") - 1), F.array("own")))
    placed = members.join(blocks, "cluster").withColumn("own", own).withColumn("other", F.explode(other))
    placed = placed.select("doc_id", "cluster", "sketch", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    group = ["cluster", "one", "two"]
    texts = placed.join(docs, "doc_id").repartition(*group).sortWithinPartitions(*group, "doc_id")
    links = map_batches(texts, partial(_confirm, percent=percent, n=shingle_words), "a long, b long")
    linked = connected_components(links).withColumnRenamed("id", "first_id")

    classes = classes.drop("sketch").join(linked, "first_id", "left").select(*same, F.coalesce("component", "first_id").alias("component"))
    found = sketches.drop("sketch").join(classes, same, "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _confirm(batches: Iterable[pa.RecordBatch], percent: int, n: int) -> Iterator[pa.RecordBatch]:
    """Links of each document with the first of those that it hangs together with, within its group."""
    group = ["cluster", "one", "two"]
    limit = percent / 100
    limit -= ERRORS * np.sqrt(limit * (1 - limit) / REGISTERS)
    for table in whole_groups(W.slices(batches), group):
        batch = table.combine_chunks().to_batches()[0]
        ids = batch["doc_id"].to_numpy()
        sketch = np.frombuffer(b"".join(batch["sketch"].to_pylist()), "<u2").reshape(-1, REGISTERS)
        shingle, bounds = shingle_sets(batch["text"], n)
        changed = np.zeros(len(ids), bool)
        for c in group:
            value = batch[c].to_numpy()
            changed[1:] |= value[1:] != value[:-1]
        cuts = [0, *np.flatnonzero(changed).tolist(), len(ids)]
        parent = np.concatenate([a + _connected(shingle[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a], sketch[a:b], percent, limit) for a, b in zip(cuts, cuts[1:])])
        linked = parent != np.arange(len(ids))
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[parent[linked]])], ["a", "b"])


def _connected(shingle: np.ndarray, bounds: np.ndarray, sketch: np.ndarray, percent: int, limit: float) -> np.ndarray:
    """For each set, the first set that it reaches by links.

    Walks from set to set and compares each with those not reached so far. An
    index from shingles to sets counts the intersections with all of them at once.
    """
    size = np.diff(bounds)
    code, distinct = pd.factorize(shingle)
    order = np.argsort(code, kind="stable")
    holder = np.repeat(np.arange(len(size)), size)[order]
    begin = np.searchsorted(code[order], np.arange(len(distinct) + 1))
    out = np.full(len(size), -1)
    for first in range(len(size)):
        if out[first] >= 0:
            continue
        out[first], reached = first, [first]
        while reached:
            one = reached.pop()
            rest = np.flatnonzero(out < 0)
            rest = rest[similarity(sketch[one], sketch[rest], size[one], size[rest]) >= limit]
            if not len(rest):
                continue
            own = code[bounds[one] : bounds[one + 1]]
            length = begin[own + 1] - begin[own]
            to = np.cumsum(length)
            common = np.bincount(holder[np.repeat(begin[own] - (to - length), length) + np.arange(to[-1])], minlength=len(size))[rest]
            new = rest[100 * common >= percent * (size[one] + size[rest] - common)]
            out[new] = first
            reached += new.tolist()
    return out


def near_copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-copies that each document belongs to."""
    return near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
