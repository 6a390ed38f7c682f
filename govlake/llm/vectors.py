"""Near-copies among embeddings: iterative quantisation, multi-index Hamming tables, exact rerank.

Rotations are learned so that the signs of the rotated vectors make balanced
codes that keep neighbours together. Codes are cut into short keys, one for each
table. Vectors of one label that share a key in any table are candidates, and
the cosine of their original values decides. How many tables it takes is measured:
sample vectors are paired with others right at the least cosine, and tables are
added until the wanted share of these pairs meets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlake.llm import words as W
from govlake.llm.components import connected_components
from govlake.llm.tables import map_batches, stored, whole_groups

LEAST_COSINE = 0.93
#: Share of pairs at the least cosine that must share a key; closer pairs do so more often.
RECALL = 0.98
#: Bits of a table's key, the widest first; shorter ones are used where these would take over ``MOST_TABLES``.
KEY_BITS, MOST_TABLES = (12, 10, 8, 6, 4), 48
#: Tables that one rotation gives at most.
TABLES = 5
#: Vectors that the rotations are learned from, chosen by a hash of their id.
SAMPLE = 10_000
#: Candidates of one key that are compared at once; more are cut into blocks.
BLOCK = 2048


class Coder(NamedTuple):
    """How vectors become keys: the sample's mean, the rotations, and the bits and number of their keys."""

    mean: np.ndarray
    rotations: list[np.ndarray]
    bits: int
    tables: int

    def keys(self, unit: np.ndarray) -> np.ndarray:
        """One key for each vector and table."""
        each = _keys_per_rotation(len(self.mean), self.bits)
        out = []
        for turn in self.rotations:
            signs = ((fitted(unit, len(self.mean)) - self.mean) @ turn >= 0)[:, : self.bits * each]
            signs = np.pad(signs, ((0, 0), (0, self.bits * each - signs.shape[1])))
            out.append(signs.reshape(len(unit), each, self.bits) @ (1 << np.arange(self.bits)))
        return np.concatenate(out, axis=1)[:, : self.tables].astype("<u2")


def fitted(unit: np.ndarray, width: int) -> np.ndarray:
    """Vectors brought to ``width`` components for coding: short ones get zeros, long ones are folded with random signs."""
    have = unit.shape[1]
    if have == width:
        return unit
    signs = np.random.default_rng(have).choice([-1.0, 1.0], have) if have > width else np.ones(have)
    padded = np.pad(unit * signs, ((0, 0), (0, -have % width)))
    return padded.reshape(len(unit), -1, width).sum(axis=1)


def learned_rotations(centred: np.ndarray, steps: int = 30, seed: int = 3) -> Iterator[np.ndarray]:
    """Rotations of the principal directions of centred vectors, one after another.

    Each alternates between the signs of the rotated vectors and the rotation
    that brings the vectors closest to those signs.
    """
    _, axes = np.linalg.eigh(centred.T @ centred)
    projected, chance = centred @ axes, np.random.default_rng(seed)
    while True:
        turn = np.linalg.qr(chance.standard_normal((centred.shape[1],) * 2))[0]
        for _ in range(steps):
            left, _, right = np.linalg.svd(projected.T @ np.where(projected @ turn >= 0, 1.0, -1.0))
            turn = left @ right
        yield axes @ turn


def learn_coder(sample: np.ndarray, least: float, recall: float = RECALL, seed: int = 4) -> Coder:
    """A coder with as many tables as it takes to bring together ``recall`` of the pairs with a cosine of ``least``."""
    mean = sample.mean(axis=0)
    aside = np.random.default_rng(seed).standard_normal(sample.shape)
    aside -= (aside * sample).sum(axis=1, keepdims=True) * sample
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    partners = least * sample + max(0.0, 1 - least**2) ** 0.5 * aside
    more, known = learned_rotations(sample - mean), []
    for bits in KEY_BITS:
        met, tables, used = np.zeros(len(sample), bool), 0, 0
        while met.mean() < recall and tables < MOST_TABLES:
            if used == len(known):
                known.append(next(more))
            used += 1
            one = Coder(mean, known[used - 1 : used], bits, TABLES)
            for same in (one.keys(sample) == one.keys(partners)).T:
                met |= same
                tables += 1
                if met.mean() >= recall:
                    break
        if met.mean() >= recall:
            break
    return Coder(mean, known[:used], bits, tables)


def _matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The usable vectors as unit rows, and which rows they are, for each width of vector.

    Null vectors, null or non-finite components and zero vectors are not usable.
    """
    rows = column.to_pylist()
    widths: dict[int, list[int]] = {}
    for i, x in enumerate(rows):
        if x and None not in x:
            widths.setdefault(len(x), []).append(i)
    for at in widths.values():
        values = np.array([rows[i] for i in at], np.float64)
        with np.errstate(over="ignore", invalid="ignore"):
            norm = np.linalg.norm(values, axis=1)
        good = np.isfinite(norm) & (norm > 0)
        if good.any():
            yield values[good] / norm[good, None], np.array(at, np.int64)[good]


def _keys_per_rotation(width: int, bits: int) -> int:
    """Narrow vectors have fewer bits to cut into keys, so they take more rotations."""
    return min(TABLES, max(1, width // bits))


CODED = "vec_id long, label long, width int, low long, high long, codes binary, unit binary"


def _code(batches: Iterable[pa.RecordBatch], coder: Coder) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for unit, at in _matrices(batch["embedding"]):
            raw = (unit + 0.0).view(np.uint64)
            place = np.arange(raw.shape[1], dtype=np.uint64)
            low, high = (W.mix(raw + W.mix(place + np.uint64(k))).sum(axis=1, dtype=np.uint64).view(np.int64) for k in (1, 1 << 40))
            taken, width = batch.take(pa.array(at)), pa.array(np.full(len(at), unit.shape[1], np.int32))
            codes = pa.array([x.tobytes() for x in coder.keys(unit)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [taken["vec_id"], taken["label"], width, pa.array(low), pa.array(high), codes, pa.array([x.tobytes() for x in unit], pa.binary())],
                [x.split()[0] for x in CODED.split(", ")],
            )


FOUND = "id long, links long, first long"


def _compare(batches: Iterable[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links within each group, counted in the first table that has the pair; ``first`` is the smallest id reached."""
    group = ["label", "width", "table", "key", "one", "two"]
    tables = (t.filter(pc.equal(t["width"], w)) for t in whole_groups(batches, group) for w in t["width"].unique())
    for table in tables:
        ids, copies, own, which = (table[c].to_numpy() for c in ("first_id", "copies", "own", "table"))
        cross = table["one"].to_numpy() != table["two"].to_numpy()
        codes = np.frombuffer(b"".join(table["codes"].to_pylist()), "<u2").reshape(len(ids), -1)
        unit = np.frombuffer(b"".join(table["unit"].to_pylist()), np.float64).reshape(len(ids), -1)
        number = np.zeros(len(ids), np.int64)
        for c in group:
            value = table[c].to_numpy()
            number[1:] |= value[1:] != value[:-1]
        number = np.cumsum(number)
        links, pairs = np.zeros(len(ids), np.int64), []
        left, shift = np.arange(len(ids)), 1
        while len(left := left[left + shift < len(ids)]):
            left = left[number[left] == number[left + shift]]
            right = left + shift
            ask = ~cross[left] | (own[left] != own[right])
            a, b = left[ask], right[ask]
            new = (codes[a] == codes[b]).argmax(axis=1) == which[a]
            a, b = a[new], b[new]
            near = np.einsum("ij,ij->i", unit[a], unit[b]) >= least
            a, b = a[near], b[near]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            pairs.append((a, b))
            shift += 1
        a, b = (np.concatenate([p[k] for p in pairs]) if pairs else np.zeros(0, np.int64) for k in (0, 1))
        first = ids.copy()
        while len(a):
            before = first.copy()
            np.minimum.at(first, a, before[b])
            np.minimum.at(first, b, before[a])
            if (first == before).all():
                break
        some = links > 0
        yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(first[some])], ["id", "links", "first"])


def near_vectors(vectors: DataFrame, least: float = LEAST_COSINE, block: int = BLOCK) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for rows with distinct ``vec_id``, an ``embedding`` and a ``label``.

    Vectors are linked if they have the same label and a cosine of at least
    ``least``. Null, zero, incomplete and non-finite vectors and null labels are
    linked with nothing, and so are vectors of different width. Equal vectors are
    compared once for all copies. A component's smallest id is the one that is kept.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding", F.col("label").cast("long"))
    usable = vectors.filter("vec_id is not null and label is not null and size(embedding) > 0")
    sample = pa.array([r[0] for r in usable.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").collect()], pa.list_(pa.float64()))
    usual = max((unit for unit, _ in _matrices(sample)), key=len, default=None)
    if usual is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    coder = learn_coder(usual, least)
    coded = stored(map_batches(usable, partial(_code, coder=coder), CODED), "codes")

    same = ["label", "width", "low", "high"]
    classes = coded.groupBy(*same).agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.min("codes").alias("codes"), F.min("unit").alias("unit"))
    classes = stored(classes, "distinct_vectors")
    keys = F.posexplode(F.array(*(F.substring("codes", 1 + 2 * k, 2) for k in range(coder.tables)))).alias("table", "key")
    keyed = classes.select("label", "width", "first_id", "copies", "codes", "unit", keys)
    shared = keyed.groupBy("label", "width", "table", "key").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("n")).filter("n > 1").drop("n")
    own = F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int")
    placed = keyed.join(shared, ["label", "width", "table", "key"]).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumns({"one": F.least("own", "other"), "two": F.greatest("own", "other")}).drop("other", "blocks")
    group = ["label", "width", "table", "key", "one", "two"]
    found = stored(map_batches(placed.repartition(*group).sortWithinPartitions(*group), partial(_compare, least=least), FOUND), "vector_links")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    linked = connected_components(found.select(F.col("id").alias("a"), F.col("first").alias("b")))
    classes = classes.select(*same, "first_id", "copies").join(links, F.col("first_id") == F.col("id"), "left").drop("id").join(linked, F.col("first_id") == F.col("id"), "left")
    classes = classes.select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component"))
    known = coded.join(classes, same).select(F.col("vec_id").alias("_id"), "n_links", "component")
    out = vectors.select("vec_id").join(known, F.col("vec_id") == F.col("_id"), "left")
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_vector_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding."""
    return near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
