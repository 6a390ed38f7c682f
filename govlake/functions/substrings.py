"""Which of many values occur in which texts, by an inverted index over short fragments.

Looking for every value in every text costs their product. Here each value is
filed under the one fragment of four bytes that is rarest in the texts. Texts
report which filed fragments they hold, the two sides meet in an equi-join, and
only these candidates are looked for. A fixed-size filter and a fixed-size table
of counts are all that is sent to the tasks, however many values there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.functions.bitmaps import key_filter, may_hold
from govlake.session import map_batches

#: Bytes of a fragment; shorter values are their own fragments.
FRAGMENT = 4

#: Counters of the frequency table: 8 MB.
COUNTERS = 1 << 20

#: Bytes of text that one pass works on.
SLICE_BYTES = 4 << 20


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array with eight zero bytes at its end, and where each text begins and ends."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.zeros(bounds[-1] - bounds[0] + 8, np.uint8)
    if bounds[-1] > bounds[0]:
        data[:-8] = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def _keys(data: np.ndarray, length: int) -> np.ndarray:
    """A scrambled 64-bit key for the ``length`` bytes that start at each place."""
    window = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)) & np.uint64((1 << 8 * length) - 1)
    window = (window + np.uint64(length << 40)) * np.uint64(0x9E3779B97F4A7C15)
    return window ^ (window >> np.uint64(29))


def _slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)) + 1).tolist(), batch.num_rows]
            yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in _slices(batches, "text"):
        data, _ = _bytes(batch["text"])
        counts += np.bincount((_keys(data, FRAGMENT) & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["at", "n"])


def _file(batches: Iterable[pa.RecordBatch], counts: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = _bytes(batch["value"])
        keys = {length: _keys(data, length) for length in range(1, FRAGMENT + 1)}
        out = np.zeros(batch.num_rows, np.uint64)
        for k, (start, end) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
            if end - start < FRAGMENT:
                out[k] = keys[max(1, end - start)][start]
            else:
                own = keys[FRAGMENT][start : end - FRAGMENT + 1]
                out[k] = own[counts.value[own & np.uint64(COUNTERS - 1)].argmin()]
        yield pa.RecordBatch.from_arrays([batch["value"], pa.array(out.view(np.int64))], ["value", "fragment"])


def _hold(batches: Iterable[pa.RecordBatch], known: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches, "text"):
        data, bounds = _bytes(batch["text"])
        for length in range(1, FRAGMENT + 1):
            # A fragment across two texts is a candidate too many at worst.
            keys = _keys(data, length)[: bounds[-1]]
            at = np.flatnonzero(may_hold(known, keys))
            pairs = np.unique(np.stack([(np.searchsorted(bounds, at, "right") - 1).astype(np.uint64), keys[at]]), axis=1)
            if pairs.shape[1]:
                yield pa.RecordBatch.from_arrays([batch["key"].take(pa.array(pairs[0].astype(np.int64))), pa.array(pairs[1].view(np.int64))], ["key", "fragment"])


def values_in_texts(docs: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Join ``docs`` (with ``key`` and ``text``) to the rows of ``values`` whose ``value`` occurs in the text, case-sensitively.

    Null texts and empty values match nothing. ``key`` should be nearly unique;
    rows that share it are told apart by their own texts.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.filter("text is not null").select(F.col(key).alias("key"), "text")
    wanted = values.filter("value != ''").select("value").distinct()
    counts = np.zeros(COUNTERS, np.int64)
    for row in map_batches(texts.select("text"), _count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row["at"]] = row["n"]
    filed = map_batches(wanted, partial(_file, counts=sc.broadcast(counts)), "value string, fragment long")
    known = key_filter(filed, F.col("fragment"))
    held = map_batches(texts, partial(_hold, known=known), f"key {dict(texts.dtypes)['key']}, fragment long")
    likely = held.join(filed, "fragment").groupBy("key").agg(F.collect_set("value").alias("_likely"))
    found = docs.join(likely, F.col(key) == F.col("key")).drop("key")
    found = found.withColumn("_value", F.explode(F.filter("_likely", lambda v: F.contains(F.col("text"), v)))).drop("_likely")
    return found.join(values, F.col("_value") == F.col("value")).drop("_value")
