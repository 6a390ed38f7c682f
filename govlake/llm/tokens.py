"""Token ids of whole batches of text.

Byte-level BPE never merges across the pieces that its split pattern makes, so
a piece has the same ids wherever it stands. Each distinct piece is encoded
once and its ids are copied to all places where it occurs; a table of known
pieces lives as long as the Python worker. When it is full, the pieces that
came up again since the last time stay. Texts where pieces can't be told by
their ASCII white space alone go to the tokenizer whole.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

from govlake.llm import words as W

#: Known pieces that a worker keeps, at about 40 bytes each: some 50 MB.
MOST_PIECES = 1_200_000

#: Words that the tokenizer gets as one text.
MANY_PIECES = 50

#: UTF-8 bytes of white space beyond ASCII, and the controls that some patterns count as such.
_RARE_SPACE = [bytes([c]) for c in range(0x1C, 0x20)] + [
    chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
]


@dataclass
class Ids:
    """Ids of a batch in order; those of text ``i`` are ``ids[bounds[i] : bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray


def gather(flat: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Concatenate ``flat[start : start + length]`` for all pairs."""
    to = np.cumsum(length)
    if not len(to) or not to[-1]:
        return flat[:0]
    return flat[np.repeat(start - (to - length), length) + np.arange(to[-1])]


class Encoder:
    """Encodes batches with one tokenizer file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        byte_level = self.tokenizer.normalizer is None and type(self.tokenizer.pre_tokenizer).__name__ == "ByteLevel"
        #: The id of a line feed, where no other text has it.
        self.line_feed = self.encode(["\n"])[0][0] if byte_level and not any(b"\n" in t for t in self.special) else None
        #: The known pieces by ascending hash: where their ids are in ``flat``, how many, and whether they came up again.
        self.known, self.again = np.zeros(0, np.uint64), np.zeros(0, bool)
        self.start, self.length = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.flat = np.zeros(0, np.int32)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_pieces(self, data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pieces' ids one after another, and how many each has.

        Words are encoded as long texts with a line feed after each. A line feed is
        always a piece and an id of its own there, so its ids end the words.
        """
        if not len(start):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        if self.line_feed is None or W.is_space(data[stop - 1]).any():
            rows = self.encode([data[a:b].tobytes().decode() for a, b in zip(start.tolist(), stop.tolist())])
            return np.array([x for row in rows for x in row], np.int32), np.fromiter(map(len, rows), np.int64, len(rows))
        length = stop - start + 1
        text = gather(data, start, length)
        text[np.cumsum(length) - 1] = 0x0A
        cuts = np.cumsum(length)[MANY_PIECES - 1 :: MANY_PIECES].tolist()
        texts = [text[a:b].tobytes().decode() for a, b in zip([0, *cuts], [*cuts, len(text)])]
        ids = np.array([x for part in self.encode(texts) for x in part], np.int32)
        ends = ids == self.line_feed
        return ids[~ends], np.diff(np.flatnonzero(ends), prepend=-1) - 1

    def encode_batch(self, column: pa.Array, end: int) -> Ids:
        """Ids of every text, each followed by the id ``end``; null is empty."""
        data, bounds = W.text_bytes(column)
        whole = self._unusual(data, bounds)
        start, stop, owner = self._pieces(data, bounds)
        plain = ~whole[owner]
        start, stop, owner = start[plain], stop[plain], owner[plain]
        piece = self._look_up(data, start, stop)
        size = self.length[piece].astype(np.int64)
        lengths = np.bincount(owner, size, len(column)).astype(np.int64) + 1
        odd = np.flatnonzero(whole)
        others = self.encode([column[i].as_py() for i in odd.tolist()])
        lengths[odd] = [len(x) + 1 for x in others]
        to = np.concatenate([[0], np.cumsum(lengths)])
        out = np.full(to[-1], end, np.int32)
        place = np.ones(to[-1], bool)
        place[to[1:] - 1] = False
        for i, ids in zip(odd.tolist(), others):
            out[to[i] : to[i] + len(ids)] = ids
            place[to[i] : to[i + 1]] = False
        out[place] = gather(self.flat, self.start[piece], size)
        return Ids(out, to)

    def _unusual(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Texts that hold rare white space or a special token."""
        out = np.zeros(len(bounds) - 1, bool)
        heads = np.zeros(256, bool)
        marks = _RARE_SPACE + self.special
        heads[[m[0] for m in marks if len(m) > 1]] = True
        control = (data[: bounds[-1]] - np.uint8(0x1C)) < 4
        at = np.flatnonzero(heads[data[: bounds[-1]]] | control)
        for mark in marks:
            hit = at[data[at] == mark[0]]
            for k, byte in enumerate(mark[1:], 1):
                hit = hit[data[np.minimum(hit + k, len(data) - 1)] == byte]
            out[np.searchsorted(bounds, hit, "right") - 1] = True
        return out

    def _pieces(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cut texts at white space as the split pattern does.

        A word takes the one space before it. Of longer white space the last
        character stands alone unless a word took it, and at a text's end all
        of it is one piece.
        """
        words = W.split_words(data, bounds)
        owner = words.owner
        first = np.zeros(len(owner), bool)
        first[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
        gap = np.concatenate([[0], words.end[:-1]])[: len(owner)]
        gap[first] = bounds[owner[first]]
        takes = (words.start > gap) & (data[words.start - 1] == 0x20)
        start = words.start - takes
        # White space between a word's piece and the one before: all but its last character, then that one.
        left = start - gap
        single = ~takes & (left > 0)
        body = left - single > 0
        tail_from = np.where(np.diff(words.bounds) > 0, words.end[np.maximum(words.bounds[1:] - 1, 0)] if len(owner) else 0, bounds[:-1])
        tail_to = bounds[1:] - 1
        tail = tail_to > tail_from
        texts = np.arange(len(bounds) - 1, dtype=np.int32)
        starts = np.concatenate([start, gap[body], start[single] - 1, tail_from[tail]])
        stops = np.concatenate([words.end, (start - single)[body], start[single], tail_to[tail]])
        owners = np.concatenate([owner, owner[body], owner[single], texts[tail]])
        if len(starts) > len(start):
            order = np.argsort(starts, kind="stable")
            starts, stops, owners = starts[order], stops[order], owners[order]
        return starts, stops, owners

    def _look_up(self, data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The place of each piece in the table, after encoding the new ones."""
        codes, distinct = pd.factorize(W.hash_spans(data, start, stop), sort=True)
        place = self._places(distinct)
        new = np.flatnonzero(place < 0)
        self.again[place[place >= 0]] = True
        if len(new):
            if len(self.known) + len(new) > MOST_PIECES:
                new = self._make_room(distinct, new)
            first = np.zeros(len(distinct), np.int64)  # where each piece stands first
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            space = W.is_space(data[stop[first[new]] - 1])
            for kind in (new[~space], new[space]):
                self._add(distinct[kind], *self.encode_pieces(data, start[first[kind]], stop[first[kind]]))
            place = self._places(distinct)
        return place[codes]

    def _places(self, keys: np.ndarray) -> np.ndarray:
        """Where the pieces with these ascending hashes are in the table; -1 if they are not."""
        if not len(self.known):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.known, keys), len(self.known) - 1)
        return np.where(self.known[at] == keys, at, -1)

    def _make_room(self, distinct: np.ndarray, new: np.ndarray) -> np.ndarray:
        """Keep only pieces that came up again, or none if those are too many; returns which of ``distinct`` are new then."""
        stay = np.flatnonzero(self.again)
        if len(stay) + len(new) > MOST_PIECES:
            stay = stay[:0]
        self.flat = gather(self.flat, self.start[stay], self.length[stay].astype(np.int64)).copy()
        self.known, self.length = self.known[stay], self.length[stay]
        self.start = np.cumsum(self.length, dtype=np.int64) - self.length
        self.again = np.zeros(len(stay), bool)
        return np.flatnonzero(self._places(distinct) < 0)

    def _add(self, keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Put pieces with these ascending hashes into the table."""
        at = np.searchsorted(self.known, keys)
        start = len(self.flat) + np.cumsum(sizes) - sizes
        self.flat = np.concatenate([self.flat, ids])
        self.known, self.again = np.insert(self.known, at, keys), np.insert(self.again, at, False)
        self.start, self.length = np.insert(self.start, at, start), np.insert(self.length, at, sizes)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return Encoder(path)


def byte_bpe_file() -> str:
    """The default tokenizer file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
