"""Search for many values in texts that were made up for these tests, against Python's own search."""

from __future__ import annotations

import random

import pytest

from govlake.functions.substrings import values_in_texts
from govlake.operators import privacy
from govlake.sources.tables import Tables


@pytest.mark.parametrize("alphabet, count", [("ab", 400), ("abcdefghijé語 \n", 200_000)])
def test_values_are_found_as_python_finds_them(spark, alphabet, count):
    chance = random.Random(count)
    word = lambda low, high: "".join(chance.choice(alphabet) for _ in range(chance.randint(low, high)))
    values = sorted({word(1, 12) for _ in range(count)} | {"", "common", "mmon"})
    texts = [None, "", "a", "common" * 50, "x" * 100_000 + values[-1]] + [word(0, 200) + chance.choice(["", "common", chance.choice(values)]) for _ in range(100)]
    docs = spark.createDataFrame([(k % 90, k, t) for k, t in enumerate(texts)], "file_id long, row long, text string").repartition(4)
    listed = spark.createDataFrame([(v, k) for k, v in enumerate(values)], "value string, rank long").repartition(4)
    found = [(r.row, r["rank"]) for r in values_in_texts(docs, listed, "file_id").collect()]
    known = set(values)
    texts[4] = texts[4].replace("x", "") if texts[4] else None  # no value has an x
    expected = {(k, v) for k, t in enumerate(texts) if t for at in range(len(t)) for n in range(1, 13) if (v := t[at : at + n]) in known}
    rank = {v: k for k, v in enumerate(values)}
    assert len(found) == len(set(found)) and set(found) == {(k, rank[v]) for k, v in expected if v}


def test_both_ways_agree(spark, tables_dir, monkeypatch):
    t = Tables(spark, tables_dir)
    direct = sorted(map(tuple, privacy.scan_known_values(t.repo_files, t.known_values).collect()))
    monkeypatch.setattr(privacy, "MAX_SCANNED_VALUES", 0)
    assert direct == sorted(map(tuple, privacy.scan_known_values(t.repo_files, t.known_values).collect()))
