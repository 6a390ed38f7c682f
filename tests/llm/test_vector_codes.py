"""Vector codes against a plain version that looks at every codebook entry."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from govlake.llm import vector_codes

ROWS = "vec_id long, embedding array<float>, label int, code string, width string"


def plain_codes(rows: list[tuple]) -> dict[int, tuple]:
    """The same rule, one entry at a time."""
    kept = sorted((r[0], [math.floor(256 * float(np.float32(x))) for x in r[1]], r[2]) for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1]))
    if not kept:
        return {}
    size = len(kept[0][1]) // 16
    cut = lambda v: [v[k * size : (k + 1) * size] for k in range(16)]
    books = [[cut(v)[k] for _, v, _ in kept[:64]] for k in range(16)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    pick = lambda k, part: min((far(part, e), i) for i, e in enumerate(books[k]))
    for _ in range(2):
        groups = defaultdict(list)
        for _, v, _ in kept:
            for k, part in enumerate(cut(v)):
                groups[k, pick(k, part)[1]].append(part)
        for (k, i), parts in groups.items():
            books[k][i] = [sum(c) // len(parts) for c in zip(*parts)]
    found = {i: [pick(k, part) for k, part in enumerate(cut(v))] for i, v, _ in kept}
    labels = defaultdict(int)
    for i, _, label in kept:
        labels[label] += sum(d for d, _ in found[i])
    mark = sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return {i: ("".join(f"{e:02x}" for _, e in found[i]), sum(d for d, _ in found[i]), labels[label], mark) for i, _, label in kept}


@pytest.mark.parametrize("count", [0, 20, 700])
def test_codes_equal_plain_version(spark, count):
    chance = random.Random(count)
    rows = [(k, [round(chance.gauss(0, 0.2), 1 + k % 3) for _ in range(32)], chance.choice([None, 1, 2]), "x", None) for k in range(count)]
    copies = [(count + k, r[1], None, "x", None) for k, r in enumerate(rows[:15])]
    bad = [(9000, None, 1), (9001, [None] * 32, 1), (9002, [float("nan")] * 32, 1), (9003, [float("inf")] + [0.0] * 31, None)]
    rows += copies + [(*r, "x", None) for r in bad] + ([(9004, [0.0] * 32, 2, "x", None)] if count else [])
    found = vector_codes.encode_vectors(spark.createDataFrame(rows, ROWS).repartition(3)).collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == plain_codes(rows)


def test_tree_finds_lowest_of_equally_near_entries():
    chance = np.random.default_rng(1)
    for spread in (2, 5, 10**6):
        entries, points = chance.integers(-spread, spread, (64, 3)), chance.integers(-spread, spread, (3000, 3))
        every = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
        which, best = vector_codes.nearest(vector_codes.build_tree(entries), entries, points)
        assert (which == every.argmin(axis=1)).all() and (best == every.min(axis=1)).all()


def test_other_widths_have_codebooks_of_their_own(spark):
    rows = [(k, [0.1 * k] * (32 if k % 2 else 5), 1, None, None) for k in range(40)] + [(99, [], 1, None, None)]
    found = {r.vec_id: r for r in vector_codes.encode_vectors(spark.createDataFrame(rows, ROWS)).collect()}
    assert len(found) == 41 and found[99].error == 0
    assert {r.error for r in found.values()} == {0} and len({r.codebooks_sha256 for r in found.values()}) == 3
