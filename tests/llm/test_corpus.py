"""The corpus operators against plain Python on small tables with nulls, copies, ties and odd white space."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from govlake.llm import archives, lines, mixing, near_copies, packing, passages, repetition, sharding, token_store, tokens, vectors
from govlake.llm.components import connected_components
from govlake.llm.tokens import byte_bpe_file, encoder

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id long, key long, words string"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented prose with exact copies, near-copies, shared passages and degenerate texts."""
    chance = random.Random(4)
    word = lambda: "".join(chance.choice("abcdeéI") for _ in range(chance.randint(1, 6)))
    prose = lambda n: " ".join(word() + ("\n" if chance.random() < 0.05 else "") for _ in range(n))
    passage, base = prose(40), prose(200)
    out = [None, "", " \n\t ", "one", "One", "a b c d", "x " * 60, "  lead space \x1c <|endoftext|> ", base, base, prose(5000)]
    for k in range(30):
        changed = base.split(" ")
        changed[chance.randrange(len(changed))] = word()
        out += [" ".join(changed), prose(60) + "\n" + passage + "\n" + prose(chance.randint(1, 80))]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None if k % 7 == 0 else "en", None if k % 11 == 0 else f"s{k % 3}", 0, k, k, "clash") for k, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_token_store_round_trip(docs, texts):
    shards = token_store.write_ids(docs, byte_bpe_file(), shard_ids=2000)
    found, at, plain = {r.doc_id: r for r in token_store.read_documents(shards).collect()}, 0, encoder(byte_bpe_file()).tokenizer
    for k in sorted(texts):
        ids = [*plain.encode(texts[k] or "", add_special_tokens=False).ids, 0]
        assert (found[k].start, found[k].n_tokens, found[k].ids_crc32) == (at, len(ids), crc32(np.array(ids, "<u4")))
        at += len(ids)
    assert {r.doc_id for r in token_store.fetch_ids(shards, [3, 8, 10**9]).collect()} == {3, 8}


def test_full_piece_table_keeps_recurring_pieces(monkeypatch):
    monkeypatch.setattr(tokens, "MOST_PIECES", 60)
    known, asked = tokens.Encoder(byte_bpe_file()), []
    encode = known.encode_pieces
    monkeypatch.setattr(known, "encode_pieces", lambda data, start, stop: asked.extend(data[a:b].tobytes() for a, b in zip(start, stop)) or encode(data, start, stop))
    for k in range(9):
        # Made-up texts: 20 words that all of them hold, and 20 of their own.
        text = " ".join([f"common{i}" for i in range(20)] + [f"own{k}x{i}" for i in range(20)]) + "\n \n"
        found = known.encode_batch(pa.array([text, None]), 0)
        assert found.ids.tolist() == [*known.tokenizer.encode(text, add_special_tokens=False).ids, 0, 0]
        assert len(known.known) <= 60
    assert max(Counter(asked).values()) == 1


def test_packing_fills_sequences_without_gap(docs, texts):
    sequences, total = defaultdict(list), 0
    for r in packing.pack(packing.cut_documents(docs, byte_bpe_file())).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        total += r.length
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= -(-total // 1024) + 2


def test_packing_needs_fewer_sequences_than_best_fit(spark):
    chance = np.random.default_rng(2)
    # Made-up pieces that fill 120 sequences exactly, less one piece.
    lengths = np.concatenate([np.diff([0, *np.sort(chance.choice(np.arange(1, 1024), 2, replace=False)), 1024]) for _ in range(120)])[1:]
    assert len(packing.best_fit(lengths, [], 1024)[1]) == 121
    pieces = spark.createDataFrame([(k, 0, n) for k, n in enumerate(lengths.tolist())], "doc_id long, piece int, length long").coalesce(1)
    assert packing.pack(pieces).select("sequence_id").distinct().count() == 120


def test_repetition_measures(docs, texts):
    for r in repetition.measure_repetition(docs).collect():
        own = words(texts[r.doc_id])
        runs = [tuple(own[i : i + 8]) for i in range(len(own) - 7)]
        count = Counter(runs)
        inside = {i + k for i, x in enumerate(runs) if count[x] > 1 for k in range(8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(own), sum(map(len, own)), len(inside))
        assert r.base_failed == (len(own) < 20 or 100 * len(inside) > 30 * len(own)) and not (r.kept and r.base_failed)


def test_passages_against_all_runs(docs, texts):
    found, first = {r.doc_id: r for r in passages.remove_repeats(docs).collect()}, {}
    for k in sorted(texts):
        own, gone = words(texts[k]), set()
        for i in range(len(own) - 12):
            if first.setdefault(tuple(own[i : i + 13]), k) < k:
                gone.update(range(i, i + 13))
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        assert (found[k].n_words, found[k].n_removed, found[k].kept_sha256) == (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())


def grouped(links: list[tuple[int, int]], ids) -> dict[int, int]:
    out = {k: k for k in ids}
    for _ in out:
        before = dict(out)
        for a, b in links:
            out[a] = out[b] = min(out[a], out[b])
        if out == before:
            break
    return out


@pytest.mark.parametrize("block", [near_copies.BLOCK_SHINGLES, 1500])
def test_near_copies_against_all_pairs(docs, texts, block):
    sets = {}
    for k, t in texts.items():
        own = words(re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        sets[k] = {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs, block_shingles=block).collect()}
    component = grouped(links, sets)
    assert found == {k: (len(s), component[k]) for k, s in sets.items()}


@pytest.mark.parametrize("block", [lines.BLOCK_WORDS, 300])
def test_lines_against_all_pairs(docs, texts, block):
    earlier, short, expected, count = [], set(), {}, Counter()
    for k in sorted(texts):
        for n, line in enumerate((texts[k] or "").split("\n")):
            own = set(words(line))
            if len(own) >= 5:
                expected.setdefault(k, []).extend([n] if any(100 * len(own & s) >= 80 * len(own | s) for s in earlier) else [])
                earlier.append(own)
            elif own:
                expected.setdefault(k, []).extend([n] if line in short else [])
                short.add(line)
            count[k] += bool(own)
    found = lines.repeated_lines(docs, block_words=block).collect()
    assert {r.doc_id: r.removed for r in found} == expected and all(r.n_lines == count[r.doc_id] for r in found)
    assert lines.without_repeated_lines(docs).count() == len(texts)


def test_short_lines_go_only_if_repeated_exactly(spark):
    # Invented documents; the last line of the first is long, but has no spaces.
    long = "長い行" * 50
    texts = {1: f"All rights reserved.\n\nno no\n{long}", 2: f"reserved. All rights\n\nAll rights reserved.\nno\n{long}", 3: "no no\nAll rights reserved. "}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    left = {r.doc_id: r.text for r in lines.without_repeated_lines(docs).collect()}
    assert left == {1: texts[1], 2: "reserved. All rights\n\nno", 3: "All rights reserved. "}


def test_mixing_meets_budgets(docs, texts):
    rows = mixing.mix(mixing.document_sizes(docs)).collect()
    assert len(rows) == len(texts) and rows and all(r.taken <= 3 * r["size"] for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) < 1 for s in target)
    assert abs(sum(target.values()) - sum(len(words(t)) for t in texts.values())) < 1e-6


def test_shards_have_gapless_slots(docs, texts):
    sized = docs.selectExpr("doc_id", "source", "lang", "coalesce(octet_length(text), 0) + 16L as size")
    slots = defaultdict(list)
    for r in sharding.assign_shards(sized, shards=5).collect():
        slots[r.shard].append(r.slot)
    assert sum(map(len, slots.values())) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_archives_keep_equal_payloads_once(spark, scratch_dir):
    # Invented pages; three of them have the same large payload.
    html = {1: "x" * 1500, 2: "x" * 1500, 3: "é" * 10, 4: None, 5: "x" * 1500, 6: "é" * 10}
    pages = spark.createDataFrame([(k, None if k == 3 else f"http://Site{k % 2}.example/a b?q={k}", h) for k, h in html.items()], "page_id long, url string, html string")
    captures = archives.write_archives(archives.mark_revisits(pages), os.path.join(scratch_dir, "warc"))
    rows = {r.page_id: r for r in archives.read_records(archives.merge_runs(captures)).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items()} == {k: ("revisit", 5) if k in (1, 2) else ("response", None) for k in html}
    for k, h in html.items():
        data = (h or "").encode()
        assert (rows[k].payload_bytes, rows[k].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())


def test_loser_tree_merges():
    chance = random.Random(1)
    for n in range(8):
        runs = [sorted(chance.randint(0, 30) for _ in range(chance.randint(0, 9))) for _ in range(n)]
        assert list(archives.LoserTree(runs, lambda x: x)) == sorted(x for r in runs for x in r)


@pytest.mark.parametrize("block", [vectors.BLOCK, 7])
def test_vectors_against_all_pairs(spark, block):
    chance = np.random.default_rng(2)
    centres = chance.standard_normal((12, 32))
    rows = [(k, (centres[k % 12] + 0.05 * chance.standard_normal(32)).tolist(), k % 2) for k in range(120)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], None), (202, None, 0), (203, [0.0] * 32, 0), (204, [float("nan")] * 32, 0), (205, [None] * 32, 0)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), block=block).collect()}
    good = {k: (np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float)), label) for k, v, label in rows if k <= 200}
    links = [(a, b) for a in good for b in good if a < b and good[a][1] == good[b][1] and good[a][0] @ good[b][0] >= 0.93]
    count, component = Counter(x for p in links for x in p), grouped(links, [r[0] for r in rows])
    assert found == {k: (count[k], component[k]) for k in component}


@pytest.mark.parametrize("shared", [0.0, 0.83])
def test_vector_links_at_the_threshold(spark, shared):
    """Pairs just above and below the least cosine, of two widths, whose vectors may share a direction."""
    chance = np.random.default_rng(5)
    rows, linked = [], set()
    for k in range(3000):
        width = 64 if k % 10 else 48
        one = chance.standard_normal(width) * ((1 - shared**2) / width) ** 0.5 + shared * np.eye(width)[0]
        one /= np.linalg.norm(one)
        aside = chance.standard_normal(width)
        aside -= (aside @ one) * one
        cosine = 0.932 if k % 2 else 0.928
        rows += [(2 * k, one.tolist(), 0), (2 * k + 1, (cosine * one + (1 - cosine**2) ** 0.5 * aside / np.linalg.norm(aside)).tolist(), 0)]
        linked |= {2 * k, 2 * k + 1} if k % 2 else set()
    found = {r.vec_id for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect() if r.n_links}
    assert len(found & linked) >= 0.95 * len(linked) and found <= linked
    for width in (0, 1):
        part = {x for x in linked if (x // 2 % 10 == 0) == bool(width)}
        assert len(found & part) >= 0.9 * len(part)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert not near_copies.near_copies(none).count()
    assert not vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count()
    assert not passages.remove_repeats(none).count()
    assert not lines.repeated_lines(none).count()
    assert not mixing.mix(mixing.document_sizes(none)).count()
    assert not packing.pack(packing.cut_documents(none, byte_bpe_file())).count()
    assert not token_store.read_documents(token_store.write_ids(none, byte_bpe_file())).count()
    assert not connected_components(spark.createDataFrame([], "a long, b long")).count()
