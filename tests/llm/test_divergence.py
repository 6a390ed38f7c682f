"""Distances between sources against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from govlake.llm import divergence
from govlake.functions.bitmaps import key_filter, may_hold

ROWS = "text string, lang string, source string, value long, rank string"


def plain_divergence(rows: list[tuple], least: int, top: int) -> set[tuple]:
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    docs = [(lang or "", source or "", [t.translate(low) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]) for text, lang, source, *_ in rows]
    held, used = defaultdict(Counter), defaultdict(Counter)
    for lang, source, terms in docs:
        held[lang].update(set(terms))
        used[lang, source].update(terms)
    out = set()
    for lang in held.keys() | {lang for lang, _ in used}:
        kept = [t for t, n in held[lang].items() if n >= least]
        groups = {s: {t: c[t] for t in kept} for (name, s), c in used.items() if name == lang}
        whole = {t: sum(g[t] for g in groups.values()) for t in kept}
        share = lambda counts: {t: 1 + 1_000_000_000 * (n + 2) // (sum(counts.values()) + 2 * len(kept)) for t, n in counts.items()}
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        p, q = {s: share(g) for s, g in groups.items()}, share(whole)
        for s in groups:
            pairs = [(-sum(apart(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in groups if o != s]
            terms = [(-apart(p[s][t], q[t]), t.encode(), t) for t in kept if groups[s][t] and p[s][t] > q[t]]
            out |= {(lang, s, "pair", item, -v, k) for k, (v, _, item) in enumerate(sorted(pairs), 1)}
            out |= {(lang, s, "term", item, -v, k) for k, (v, _, item) in enumerate(sorted(terms)[:top], 1)}
    return out


@pytest.mark.parametrize("count", [0, 5, 400])
def test_divergence_equals_plain_version(spark, count):
    chance = random.Random(count)
    vocabulary = ["".join(chance.choice("abcABÉéż語") for _ in range(chance.choice([1, 2, 5, 12, 30]))) for _ in range(300)]
    prose = lambda: "".join(chance.choice(vocabulary[: chance.choice([20, 300])]) + chance.choice(" \n,.7_") for _ in range(chance.randint(0, 60)))
    rows = [(prose(), chance.choice(["en", "de", None]), chance.choice(["a", "b", "Ż", None, ""]), 1, "x") for _ in range(count)]
    rows += [r for r in rows[:20] for _ in range(3)] + ([(None, "xx", "a", 1, None), ("rare", "xx", "b", 1, None), ("w" * 50_000, "en", "a", 1, None)] if count else [])
    found = divergence.source_divergence(spark.createDataFrame(rows, ROWS).repartition(4), top=4)
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) and set(found) == plain_divergence(rows, 10, 4)


def test_shares_stay_exact_for_large_counts():
    n, size = np.array([0, 7, 10**14]), np.array([3 * 10**14 + 7] * 3)
    assert divergence._shares(n, size).tolist() == [1 + 1_000_000_000 * (k + 2) // s for k, s in zip(n.tolist(), size.tolist())]


def test_filter_never_misses_a_key(spark):
    keys = [(1 << 62) + 97 * k * k - (1 << 63) * (k % 2) for k in range(5000)]
    frame = spark.createDataFrame([(k,) for k in keys], "key long")
    known = key_filter(frame, frame.key, bits=1 << 20)
    assert may_hold(known, np.array(keys)).all()
    assert may_hold(known, np.random.default_rng(3).integers(-(1 << 63), (1 << 63) - 1, 20_000)).mean() < 0.02
