"""Words, lines and n-grams of whole Arrow batches of text, as numpy arrays.

A batch is handled as one block of UTF-8 bytes. Words are runs of bytes other
than space and the controls 0x09 to 0x0D, so no text is decoded and no Python
loop runs per word. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one numpy pass works on; a longer single text stays whole.
SLICE_BYTES = 8 << 20

_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
_WORD_STEP = np.uint64(0x9E3779B97F4A7C15)
_GRAM_STEP = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``most`` bytes of ``column``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one writable array, with a space before the first and after each.

    Text ``i`` is ``data[bounds[i] : bounds[i + 1] - 1]``; eight zero bytes end the array.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    column = pc.binary_join_element_wise(column, pa.scalar(b"", pa.large_binary()), pa.scalar(b" ", pa.large_binary()))
    sizes = pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    bounds = np.concatenate([[1], 1 + np.cumsum(sizes)])
    data = np.zeros(bounds[-1] + 8, np.uint8)
    data[0] = 0x20
    if len(column):
        first = np.frombuffer(column.buffers()[1], np.int64)[column.offset]
        data[1 : bounds[-1]] = np.frombuffer(column.buffers()[2], np.uint8, bounds[-1] - 1, first)
    return data, bounds


@dataclass
class Words:
    """All words of a batch in order; those of text ``i`` are ``bounds[i]`` up to ``bounds[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1, dtype=np.int32), np.diff(self.bounds))


def is_space(text: np.ndarray) -> np.ndarray:
    """Which bytes part words."""
    return ((text - np.uint8(9)) <= 4) | (text == 0x20)


def split_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Find the words of the texts laid out by ``text_bytes``."""
    text = data[: bounds[-1]]
    inside = ~is_space(text)
    edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start = edge[0::2]
    return Words(start, edge[1::2], np.searchsorted(start, bounds))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, read eight bytes at a time."""
    if not len(start):
        return np.zeros(0, np.uint64)
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    left = end - start
    out = mix((eight[start] & _LOW_BYTES[np.minimum(left, 8)]) ^ (left.astype(np.uint64) * _WORD_STEP))
    at, rest = np.flatnonzero(left > 8), 8
    while len(at):
        chunk = eight[start[at] + rest] & _LOW_BYTES[np.minimum(left[at] - rest, 8)]
        out[at] = mix(out[at] * _WORD_STEP + chunk)
        rest += 8
        at = at[left[at] > rest]
    return out


def gram_hashes(word: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within one text, and the number of each run's first word."""
    if len(word) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = len(word) - n + 1
    out = word[:last].copy()
    for k in range(1, n):
        out *= _GRAM_STEP
        out += word[k : k + last]
    at = np.flatnonzero(owner[:last] == owner[n - 1 :])
    return mix(out[at]), at


def covered(first: np.ndarray, n: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a run of ``n`` words that starts at one of ``first`` (distinct)."""
    change = np.zeros(total + 1, np.int32)
    change[first] += 1
    change[first + n] -= 1
    return np.cumsum(change[:-1]) > 0


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum ``values`` (one for each word, line or byte) over each text."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]
