"""Removal of passages that an earlier document holds already: seed and extend.

Any run of 13 words has an anchor, the five-word run in it with the smallest
hash (winnowing). Equal passages have equal anchors, so documents are joined on
these few seeds first. Only around shared seeds are matches extended to the
left and right to full runs of 13 words, and compared. Overlapping runs make up
the maximal repeats, which are taken out of all documents but the first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlake.functions.bitmaps import key_filter, may_hold
from govlake.llm import words as W
from govlake.llm.tables import map_batches, stored, whole_groups

RUN_WORDS = 13
SEED_WORDS = 5

PACKED = "bucket int, known boolean, keys binary, docs binary, places binary"


def _anchors(hashes: np.ndarray, owner: np.ndarray, run: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every run of ``run`` words, and the number of the run's first word."""
    last = len(hashes) - run + 1
    if last <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    grams = hashes[: len(hashes) - seed + 1].copy()
    for k in range(1, seed):
        grams *= np.uint64(0xD1342543DE82EF95)
        grams += hashes[k : k + len(grams)]
    grams = W.mix(grams)
    least, width, full = grams, 1, run - seed + 1
    while width < full:  # minima of ever wider stretches
        step = min(width, full - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = np.flatnonzero(owner[:last] == owner[run - 1 :])
    return least[at], at


def _packed(keys: np.ndarray, docs: np.ndarray, places: np.ndarray, known: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row per bucket of keys; what is known to be shared already is marked and needs no partner."""
    bucket = ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64) * 2 + known
    order = np.argsort(bucket.astype(np.int32), kind="stable")
    bucket, keys, docs, places = bucket[order], keys[order], docs[order], places[order]
    cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)] if len(bucket) else [0]
    pairs = list(zip(cuts, cuts[1:]))
    heads = bucket[cuts[:-1]] if pairs else bucket
    part = lambda x: pa.array([x[a:b].tobytes() for a, b in pairs], pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array((heads // 2).astype(np.int32)), pa.array(heads % 2 == 1), part(keys), part(docs), part(places.astype("<i4"))],
        [x.split()[0] for x in PACKED.split(", ")],
    )


def _seeds(batches: Iterable[pa.RecordBatch], run: int, seed: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """The distinct anchors of each document. Of documents in one batch that share an anchor, one alone seeks partners elsewhere."""
    for batch in W.slices(batches):
        data, bounds = W.text_bytes(batch["text"])
        words = W.split_words(data, bounds)
        anchor, at = _anchors(W.hash_spans(data, words.start, words.end), words.owner, run, seed)
        owner = words.owner[at]
        change = np.ones(len(anchor), bool)
        change[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
        anchor, owner = anchor[change], owner[change]
        new = ~pd.Series(anchor + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).duplicated().to_numpy()
        anchor, docs = anchor[new], batch["doc_id"].to_numpy()[owner[new]]
        shared = pd.Series(anchor)
        later, twice = shared.duplicated().to_numpy(), shared.duplicated(keep=False).to_numpy()
        first = twice & ~later  # is shared, and also stands for the others in the search
        keys, docs = np.concatenate([anchor, anchor[first]]), np.concatenate([docs, docs[first]])
        yield _packed(keys, docs, np.zeros(len(keys), np.int32), np.concatenate([twice & ~first, np.ones(first.sum(), bool)]), buckets)


def _runs(batches: Iterable[pa.RecordBatch], run: int, seed: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Extend shared anchors to runs. Within a batch, runs that an earlier document holds are settled at once."""
    for batch in W.slices(batches):
        data, bounds = W.text_bytes(batch["text"])
        words = W.split_words(data, bounds)
        hashes, owner = W.hash_spans(data, words.start, words.end), words.owner
        anchor, at = _anchors(hashes, owner, run, seed)
        known = [np.frombuffer(x, "<u8") for x in batch["shared"].to_pylist()]
        salt = np.arange(batch.num_rows, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        own = np.concatenate([k + s for k, s in zip(known, salt)]) if known else np.zeros(0, np.uint64)
        near = pd.Series(anchor + salt[owner[at]]).isin(own).to_numpy() if len(at) else np.zeros(0, bool)
        runs, first = W.gram_hashes(hashes, owner, run)
        runs, first = runs[near], first[near]
        docs = batch["doc_id"].to_numpy()[owner[first]]
        least = pd.Series(docs).groupby(runs).transform("min").to_numpy() if len(runs) else docs
        yield _packed(runs, docs, first - words.bounds[owner[first]], docs > least, buckets)


def _matches(batches: Iterable[pa.RecordBatch], settle: Callable[[np.ndarray, np.ndarray], np.ndarray], places: bool, buckets: int) -> Iterator[pa.RecordBatch]:
    """Bring equal keys of a bucket together, and send those that are known or that ``settle`` picks back to their documents."""
    for table in whole_groups(batches, ["bucket"]):
        for part in _by_bucket(table):
            keys, docs, at = (np.frombuffer(b"".join(part[c].to_pylist()), t) for c, t in (("keys", "<u8"), ("docs", "<i8"), ("places", "<i4")))
            known = np.repeat(part["known"].to_numpy(), pa.compute.binary_length(part["keys"]).to_numpy() // 8)
            open_ = np.flatnonzero(~known)
            hit = known.copy()
            if len(open_):
                hit[open_] = settle(keys[open_], docs[open_])
            docs, value = docs[hit], (at if places else keys)[hit]
            home = (W.mix(docs.astype(np.uint64)) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(home, kind="stable")
            home, docs, value = home[order], docs[order], value[order]
            cuts = [0, *(np.flatnonzero(np.diff(home)) + 1).tolist(), len(home)] if len(home) else [0]
            columns = [pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for x in (docs, value)]
            yield pa.RecordBatch.from_arrays([pa.array(home[cuts[:-1]]), *columns], ["bucket", "docs", "found"])


def _by_document(batches: Iterable[pa.RecordBatch], places: bool) -> Iterator[pa.RecordBatch]:
    """One row per document with all that was found for it."""
    for table in whole_groups(batches, ["bucket"]):
        for part in _by_bucket(table):
            docs, value = (np.frombuffer(b"".join(part[c].to_pylist()), t) for c, t in (("docs", "<i8"), ("found", "<i4" if places else "<u8")))
            order = np.argsort(docs, kind="stable")
            docs, value = docs[order], value[order]
            cuts = [0, *(np.flatnonzero(np.diff(docs)) + 1).tolist(), len(docs)] if len(docs) else [0]
            yield pa.RecordBatch.from_arrays([pa.array(docs[cuts[:-1]]), pa.array([value[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())], ["id", "found"])


def _by_bucket(table: pa.Table) -> Iterator[pa.Table]:
    bucket = table["bucket"].to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)]
    return (table.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


def _shared(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    return pd.Series(keys).duplicated(keep=False).to_numpy()


def _has_earlier(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    return docs > pd.Series(docs).groupby(keys).transform("min").to_numpy()


KEPT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


def _cut(batches: Iterable[pa.RecordBatch], run: int, with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in W.slices(batches):
        rows = []
        for doc, text, found in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), batch["found"].to_pylist()):
            words = (text or b"").split()  # bytes split at space and 0x09 to 0x0D
            kept = words
            if found:
                kept = list(compress(words, ~W.covered(np.unique(np.frombuffer(found, "<i4")), run, len(words))))
            joined = b" ".join(kept)
            rows.append((doc, len(words), len(words) - len(kept), sha256(joined).hexdigest(), joined.decode() if with_text else None))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [x.split()[0] for x in KEPT.split(", ")])


def _named(batches: Iterable[pa.RecordBatch], known: Broadcast, named: bool = True) -> Iterator[pa.RecordBatch]:
    """Documents that the filter may know, or those that it surely does not."""
    for batch in batches:
        ids = batch["doc_id"]
        yield batch.filter(pa.array((may_hold(known, ids.fill_null(0).to_numpy(zero_copy_only=False)) & ids.is_valid().to_numpy(zero_copy_only=False)) == named))


def _cut_rest(batches: Iterable[pa.RecordBatch], known: Broadcast, run: int, with_text: bool) -> Iterator[pa.RecordBatch]:
    """Documents in which nothing repeats, as they are."""
    rest = (batch.append_column("found", pa.nulls(batch.num_rows, pa.binary())) for batch in _named(batches, known, named=False))
    return _cut(rest, run, with_text)


def remove_repeats(docs: DataFrame, run: int = RUN_WORDS, seed: int = SEED_WORDS, with_text: bool = False) -> DataFrame:
    """Take out every word in a run of ``run`` words that also starts in a document with a smaller id.

    Returns ``doc_id, n_words, n_removed, kept_sha256`` and, if asked for,
    ``kept_text``: the words left, joined by one space. Runs are judged on the
    texts as given, not on what is left. Repeats within one document stay.
    Null texts have no words, documents with a null id stay whole, and equal rows
    give equal results. A passage in very many documents costs one entry for each
    batch of texts, not for each document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def joined(rows: DataFrame, settle: Callable, places: bool) -> DataFrame:
        dealt = rows.repartition(buckets, "bucket").sortWithinPartitions("bucket")
        found = map_batches(dealt, partial(_matches, settle=settle, places=places, buckets=buckets), "bucket int, docs binary, found binary")
        return map_batches(found.repartition(buckets, "bucket").sortWithinPartitions("bucket"), partial(_by_document, places=places), "id long, found binary")

    def with_found(docs: DataFrame, rows: DataFrame, known: Broadcast | None = None) -> DataFrame:
        """Documents that ``rows`` may name, with what it has ``found`` for them; only their texts are shuffled."""
        some = map_batches(docs, partial(_named, known=known or key_filter(rows, F.col("id"))), "doc_id long, text string")
        return some.join(rows, F.col("doc_id") == F.col("id"), "left").drop("id")

    seeds = stored(joined(map_batches(docs.filter("doc_id is not null"), partial(_seeds, run=run, seed=seed, buckets=buckets), PACKED), _shared, False), "shared_seeds")
    near = with_found(docs, seeds).filter("found is not null").select("doc_id", "text", F.col("found").alias("shared"))
    repeats = stored(joined(map_batches(near, partial(_runs, run=run, seed=seed, buckets=buckets), PACKED), _has_earlier, True), "repeats")
    known = key_filter(repeats, F.col("id"))
    whole = map_batches(docs, partial(_cut_rest, known=known, run=run, with_text=with_text), KEPT)
    cut = map_batches(with_found(docs, repeats, known), partial(_cut, run=run, with_text=with_text), KEPT).unionByName(whole)
    return cut if with_text else cut.drop("kept_text")


def passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document after removing passages of earlier ones."""
    return remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
