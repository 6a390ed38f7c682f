"""Token ids on disk, addressed by document key.

Documents are sorted by key and their ids packed into shards. A shard is one
row of a Parquet table: the raw little-endian ids, and a minimal perfect hash
index that maps each key to its slot. A slot holds a fingerprint of its key,
which tells foreign keys apart, and where the document's ids begin and end. A
key's ids are thus found in constant time, without a list of keys to search.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from govlake.llm import words as W
from govlake.llm.tables import map_batches, stored
from govlake.llm.tokens import byte_bpe_file, encoder

SHARD_IDS = 1 << 21
END_ID = 0
NULL_KEY = np.int64(-(1 << 63))

_STEP = np.uint64(0x9E3779B97F4A7C15)


class PerfectHash:
    """A minimal perfect hash over distinct 64-bit keys: n keys get the slots 0 to n - 1.

    Each level is a bit array in which the keys that fall on a place of their
    own set a bit; the others go on to the next, smaller level. A key's slot is
    the number of set bits before its own.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.rank = np.concatenate([[0], np.cumsum(bits, dtype=np.int64)])

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (W.mix(keys ^ W.mix(np.array([level + 1], np.uint64))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = max(8, 2 * len(keys))
            place = cls._place(keys, len(sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            keys = keys[~alone[place]]
        return cls(np.array(sizes, np.int64), np.concatenate(levels) if levels else np.zeros(0, bool))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 for keys that surely are not in the set."""
        out = np.full(len(keys), -1, np.int64)
        left, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            place = base + self._place(keys[left], level, size)
            found = self.bits[place]
            out[left[found]] = self.rank[place[found]]
            left, base = left[~found], base + size
        return out


def _hashed(keys: np.ndarray, copy: np.ndarray) -> np.ndarray:
    """One 64-bit key for each document key and copy number."""
    return W.mix(keys.astype(np.uint64) ^ W.mix(copy.astype(np.uint64) + _STEP))


def _copies(keys: np.ndarray) -> np.ndarray:
    """How many equal keys come before each in a sorted array."""
    first = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
    at = np.arange(len(keys))
    return at - np.maximum.accumulate(np.where(first, at, 0)) if len(keys) else at


SHARD_SCHEMA = (
    "part int, number int, first_key long, last_key long, n_docs long, n_ids long, width int, ids binary, "
    "keys binary, level_sizes binary, level_bits binary, fingerprints binary, slot_start binary, slot_length binary"
)


def write_ids(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID, shard_ids: int = SHARD_IDS) -> DataFrame:
    """Encode ``doc_id, text`` rows and write them in ascending ``doc_id`` order; returns the written shards.

    Every document ends with ``end_id``; null and empty texts consist of it
    alone. A repeated ``doc_id`` keeps all its documents, told apart by copy
    number in the shard; null ids come first. Shards end after ``shard_ids`` ids, and
    a longer document has a shard of its own.
    """
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    pack = partial(_shards, tokenizer_file=tokenizer_file, end_id=end_id, shard_ids=shard_ids)
    return stored(map_batches(ordered, pack, SHARD_SCHEMA), "token_shards")


def _shards(batches: Iterable[pa.RecordBatch], tokenizer_file: str, end_id: int, shard_ids: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(tokenizer_file)
    kind = np.dtype("<u2" if encode.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
    part, number = TaskContext.get().partitionId(), 0
    keys, lengths, ids, held = [], [], [], 0
    for batch in W.slices(batches, most=W.SLICE_BYTES // 2):
        found = encode.encode_batch(batch["text"], end_id)
        if held and held + len(found.ids) > shard_ids:
            yield _shard(part, number, keys, lengths, ids, kind)
            keys, lengths, ids, held, number = [], [], [], 0, number + 1
        keys.append(batch["doc_id"].fill_null(int(NULL_KEY)).to_numpy(zero_copy_only=False))
        lengths.append(np.diff(found.bounds))
        ids.append(found.ids.astype(kind))
        held += len(found.ids)
    if held:
        yield _shard(part, number, keys, lengths, ids, kind)


def _shard(part: int, number: int, keys: list, lengths: list, ids: list, kind: np.dtype) -> pa.RecordBatch:
    keys, lengths, ids = np.concatenate(keys), np.concatenate(lengths).astype(np.int64), np.concatenate(ids)
    hashed = _hashed(keys, _copies(keys))
    index = PerfectHash.build(hashed)
    slot = index.slots(hashed)
    prints, start, length = np.zeros(len(keys), "<u4"), np.zeros(len(keys), "<i8"), np.zeros(len(keys), "<i8")
    prints[slot], start[slot], length[slot] = hashed >> np.uint64(32), np.cumsum(lengths) - lengths, lengths
    row = [part, number, int(keys[0]), int(keys[-1]), len(keys), len(ids), kind.itemsize]
    row += [x.tobytes() for x in (ids, keys.astype("<i8"), index.sizes, np.packbits(index.bits), prints, start, length)]
    schema = pa.schema([(name, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[t]) for name, t in (x.split() for x in SHARD_SCHEMA.split(", "))])
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)


class Shard:
    """One shard as read back."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["ids"], f"<u{row['width']}")
        self.keys = np.frombuffer(row["keys"], "<i8")
        sizes = np.frombuffer(row["level_sizes"], np.int64)
        self.index = PerfectHash(sizes, np.unpackbits(np.frombuffer(row["level_bits"], np.uint8), count=int(sizes.sum())).astype(bool))
        self.prints = np.frombuffer(row["fingerprints"], "<u4")
        self.start, self.length = np.frombuffer(row["slot_start"], "<i8"), np.frombuffer(row["slot_length"], "<i8")

    def find(self, keys: np.ndarray, copies: np.ndarray) -> np.ndarray:
        """The slot of each document, or -1 if its key is not in this shard."""
        hashed = _hashed(keys, copies)
        slot = self.index.slots(hashed)
        known = slot >= 0
        known[known] = self.prints[slot[known]] == hashed[known] >> np.uint64(32)
        return np.where(known, slot, -1)


def read_documents(shards: DataFrame) -> DataFrame:
    """Look every document up in the written shards: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, over all shards.
    """
    order = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    before = shards.select("part", "number", F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("before"))
    found = map_batches(shards.drop("first_key", "last_key", "n_docs", "n_ids"), _documents, "part int, number int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(before, ["part", "number"]).select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            shard = Shard(row)
            slot = shard.find(shard.keys, _copies(shard.keys))
            start, length = shard.start[slot], shard.length[slot]
            sums = [crc32(shard.ids[a : a + n].astype("<u4")) for a, n in zip(start.tolist(), length.tolist())]
            n = len(slot)
            keys = pa.array(shard.keys, pa.int64(), mask=shard.keys == NULL_KEY)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, row["part"], np.int32)), pa.array(np.full(n, row["number"], np.int32)), keys, pa.array(start), pa.array(length), pa.array(sums, pa.int64())],
                ["part", "number", "doc_id", "start", "n_tokens", "ids_crc32"],
            )


def fetch_ids(shards: DataFrame, keys: list[int]) -> DataFrame:
    """The ids of the named documents: ``doc_id, ids``; unknown keys give no row.

    Only shards whose key range holds one of the keys are read.
    """
    near = F.lit(False)
    for key in keys:
        near |= F.lit(key).between(F.col("first_key"), F.col("last_key"))
    return map_batches(shards.filter(near), partial(_fetch, keys=np.array(keys, np.int64)), "doc_id long, ids array<int>")


def _fetch(batches: Iterable[pa.RecordBatch], keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            shard = Shard(row)
            copy, left = 0, keys
            while len(left):
                slot = shard.find(left, np.full(len(left), copy))
                left, slot = left[slot >= 0], slot[slot >= 0]
                ids = [shard.ids[a : a + n].tolist() for a, n in zip(shard.start[slot].tolist(), shard.length[slot].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])
                copy += 1


def token_store_report(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the ids of all documents and report every document as read back."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return read_documents(write_ids(docs, tokenizer_file or byte_bpe_file()))
