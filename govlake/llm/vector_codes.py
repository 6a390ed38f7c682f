"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are learned by Lloyd's iterations in whole numbers, so the result
is the same however Spark deals out the rows. The nearest entry is found in a
geometric near-neighbour access tree over the codebook. Its split points store
how near and how far the entries under every other split point are. A query's
distance to a split point then rules out whole subtrees, with no need to look
at their entries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from govlake.llm.tables import map_batches, stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256

#: Split points of each tree node.
SPLITS = 8

#: Vectors handled at a time.
ROWS = 8192

#: Whole components up to this size keep all sums of squares exact in 64 bits, for vectors of up to 2048 components.
MOST = 1 << 25

#: Relative error allowed for square roots; far more than doubles have.
_SLACK = 1e-12


def _squared(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Exact squared distances of every point to every one of ``to``."""
    return sum((points[:, k, None] - to[None, :, k]) ** 2 for k in range(points.shape[1])) + np.zeros((len(points), len(to)), np.int64)


@dataclass
class Node:
    """Split points, and below each of them the entries that are nearer to it than to the others.

    ``near[i, j]`` and ``far[i, j]`` bound the distances from split point ``i`` to
    the entries below split point ``j``; both are rounded outwards.
    """

    splits: np.ndarray
    below: list[Node | None]
    near: np.ndarray
    far: np.ndarray


def build_tree(entries: np.ndarray, members: np.ndarray | None = None) -> Node:
    """The tree over ``entries`` (or those numbered ``members``), which must not be empty."""
    members = np.arange(len(entries)) if members is None else members
    apart = _squared(entries[members], entries[members])
    chosen = [0]
    while len(chosen) < min(SPLITS, len(members)):
        reach = apart[chosen].min(axis=0)
        reach[chosen] = -1
        chosen.append(int(reach.argmax()))
    rest = np.setdiff1d(np.arange(len(members)), chosen)
    owner = apart[np.ix_(rest, chosen)].argmin(axis=1)
    near, far = np.full((len(chosen), len(chosen)), np.inf), np.full((len(chosen), len(chosen)), -np.inf)
    below: list[Node | None] = []
    for j in range(len(chosen)):
        group = rest[owner == j]
        if len(group):
            reach = np.sqrt(apart[np.ix_(chosen, group)].astype(np.float64))
            near[:, j], far[:, j] = reach.min(axis=1) * (1 - _SLACK), reach.max(axis=1) * (1 + _SLACK)
        below.append(build_tree(entries, members[group]) if len(group) else None)
    return Node(members[chosen], below, near, far)


def nearest(tree: Node, entries: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every point the number of the nearest entry, the lowest among equals, and its squared distance."""
    best = np.full(len(points), np.iinfo(np.int64).max)
    which = np.full(len(points), len(entries))
    _search(tree, entries, points, np.arange(len(points)), best, which)
    return which, best


def _search(node: Node, entries: np.ndarray, points: np.ndarray, rows: np.ndarray, best: np.ndarray, which: np.ndarray) -> None:
    exact = _squared(points[rows], entries[node.splits])
    for j, entry in enumerate(node.splits):
        better = (exact[:, j] < best[rows]) | ((exact[:, j] == best[rows]) & (entry < which[rows]))
        best[rows[better]], which[rows[better]] = exact[better, j], entry
    reach = np.sqrt(exact.astype(np.float64))
    low, high = reach * (1 - _SLACK), reach * (1 + _SLACK)
    for j in np.flatnonzero([x is not None for x in node.below]):
        # Only what is surely farther than the best so far is left out; equally near entries are looked at.
        limit = np.sqrt(best[rows].astype(np.float64))[:, None] * (1 + _SLACK)
        out = ((low - limit > node.far[:, j]) | (high + limit < node.near[:, j])).any(axis=1)
        if not out.all():
            _search(node.below[j], entries, points, rows[~out], best, which)


def _whole_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Batches of vectors of one width, with their components as whole numbers, cut into parts."""
    for batch in batches:
        widths = pc.list_value_length(batch["vector"]).to_numpy(zero_copy_only=False)
        for width in np.unique(widths).tolist():
            same = batch.filter(pa.array(widths == width))
            for at in range(0, same.num_rows, ROWS):
                some = same.slice(at, ROWS)
                values = np.floor(SCALE * some["vector"].flatten().to_numpy(zero_copy_only=False)).reshape(some.num_rows, width)
                if width and np.abs(values).max() > MOST:
                    raise ValueError(f"vector components must lie within {MOST // SCALE} of zero to be coded exactly")
                yield some, np.array_split(values.astype(np.int64), PARTS, axis=1)


def _sums(batches: Iterable[pa.RecordBatch], books: dict[int, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """For every entry: how many parts chose it, and the sum of each of their components."""
    trees = {width: [build_tree(book) for book in parts] for width, parts in books.items()}
    counts = {width: [np.zeros(len(book), np.int64) for book in parts] for width, parts in books.items()}
    sums = {width: [np.zeros_like(book) for book in parts] for width, parts in books.items()}
    for _, parts in _whole_parts(batches):
        width = sum(x.shape[1] for x in parts)
        for k, part in enumerate(parts):
            which, _ = nearest(trees[width][k], books[width][k], part)
            counts[width][k] += np.bincount(which, minlength=len(counts[width][k]))
            np.add.at(sums[width][k], which, part)
    for width, parts in sums.items():
        for k, part in enumerate(parts):
            used = np.flatnonzero(counts[width][k])
            for at in range(part.shape[1]):
                columns = [np.full(len(used), x, np.int32) for x in (width, k)] + [used.astype(np.int32), np.full(len(used), at, np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*columns, counts[width][k][used], part[used, at])], ["width", "part", "entry", "at", "n", "total"])


def _codes(batches: Iterable[pa.RecordBatch], books: dict[int, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    trees = {width: [build_tree(book) for book in parts] for width, parts in books.items()}
    for batch, parts in _whole_parts(batches):
        width = sum(x.shape[1] for x in parts)
        found = [nearest(tree, book, part) for tree, book, part in zip(trees[width], books[width], parts)]
        codes = np.stack([which for which, _ in found], axis=1).astype(np.uint8)
        error = np.sum([far for _, far in found], axis=0)
        rows = [pa.array([x.tobytes().hex() for x in codes]), pa.array(error.astype(np.int64)), pa.array(np.full(batch.num_rows, width, np.int32))]
        yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], *rows], ["vec_id", "label", "code", "error", "width"])


def _cut(rows: list[list[int]]) -> list[np.ndarray]:
    return np.array_split(np.array(rows, np.int64).reshape(len(rows), -1), PARTS, axis=1)


def learn_codebooks(vectors: DataFrame) -> dict[int, list[np.ndarray]]:
    """Codebooks for each width of ``vec_id, vector``: one array of entries for each part.

    A codebook starts as the parts of the vectors with the smallest ids. In each
    round every entry moves to the rounded-down mean of the parts that are nearest
    to it. The driver holds the codebooks alone, ``ENTRIES`` vectors in all.
    """
    first = Window.partitionBy(F.size("vector")).orderBy(F.col("vec_id").asc_nulls_last(), "vector")
    start: dict[int, list] = {}
    for row in vectors.withColumn("at", F.row_number().over(first)).filter(F.col("at") <= ENTRIES).orderBy("at").collect():
        start.setdefault(len(row.vector), []).append([int(np.floor(SCALE * x)) for x in row.vector])
    books = {width: _cut(rows) for width, rows in start.items()}
    for _ in range(ROUNDS if books else 0):
        found = map_batches(vectors, partial(_sums, books=books), "width int, part int, entry int, at int, n long, total long")
        means = found.groupBy("width", "part", "entry", "at").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        for row in means.collect():
            books[row.width][row.part][row.entry, row.at] = int(row.total) // row.n
    return books


def encode_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` for rows with ``vec_id``, an ``embedding`` and a ``label``.

    Vectors that are null or hold null or non-finite components are left out;
    zero vectors stay. ``error`` is the squared distance between the scaled vector
    and what its code stands for, ``label_error`` its sum over the same label,
    null labels together. Vectors of another width have codebooks of their own,
    widths that do not divide evenly get parts that differ by one component, and
    a repeated id gives a row each time. Components beyond ``MOST / SCALE``
    raise an error.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = vectors.filter(finite).select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    books = learn_codebooks(usable.drop("label"))
    prints = {width: sha256(",".join(str(x) for book in parts for x in book.ravel().tolist()).encode()).hexdigest() for width, parts in books.items()}
    kinds = dict(usable.dtypes)
    coded = stored(map_batches(usable, partial(_codes, books=books), f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long, width int"), "vector_codes")
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    mark = F.create_map(*(F.lit(x) for pair in prints.items() for x in pair))[F.col("width")] if prints else F.lit(None).cast("string")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select("vec_id", "code", "error", "label_error", mark.alias("codebooks_sha256"))


def vector_code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every usable embedding."""
    return encode_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
