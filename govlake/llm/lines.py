"""Removal of lines that repeat or nearly repeat an earlier line of the corpus: an exact set-similarity join.

Lines are compared as sets of words. The words of each line are put in order of
rarity over the whole corpus; two sets that are similar enough share a word
among their rarest few (prefix filter). Pairs that meet there are ruled out if
their sizes differ too much, or by the words still to come, or by the differing
bits of two small signatures. Sets that the other pairs hold together form a
cluster. The true similarities are computed inside clusters, and only the sets
that resemble an earlier one come out, so no list of pairs ever arises.

Lines of few words are repeats only if their whole text equals an earlier line's.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlake.llm import words as W
from govlake.llm.components import connected_components
from govlake.llm.tables import map_batches, stored, whole_groups

#: Least Jaccard similarity, in percent.
PERCENT = 80
#: Lines with fewer distinct words (headings, closings) are alike by chance, so only exact repeats of them go.
LEAST_WORDS = 5
#: Counters for word frequencies. Rare words may share one, which costs speed, never a match.
COUNTERS, PARTS = 1 << 20, 64
#: Words of the candidate lines that one task compares with as many others.
BLOCK_WORDS = 2_000_000


def _split_lines(column: pa.Array) -> tuple[np.ndarray, ...]:
    """All texts as bytes, where texts and lines start, and distinct words of each line: hashes, number of their line."""
    data, bounds = W.text_bytes(column)
    words = W.split_words(data, bounds)
    breaks = np.flatnonzero(data[: bounds[-1]] == 0x0A)
    edges = np.unique(np.concatenate([bounds, breaks + 1]))
    line = np.searchsorted(edges, words.start, "right") - 1
    hashes = W.hash_spans(data, words.start, words.end)
    new = ~pd.Series(hashes + line.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).duplicated().to_numpy()
    return data, bounds, edges, hashes[new], line[new]


def _places(chosen: np.ndarray, bounds: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text of each chosen line, and its place there."""
    text = np.searchsorted(bounds, edges[chosen], "right") - 1
    return text, chosen - np.searchsorted(edges, bounds[text])


def _longer_lines(bounds: np.ndarray, edges: np.ndarray, hashes: np.ndarray, line: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Words of the lines that have at least ``least``: hashes, number of their line; and per line its text and place there."""
    large = np.bincount(line, minlength=len(edges)) >= least
    keep = large[line]
    chosen = np.flatnonzero(large)
    return hashes[keep], np.searchsorted(chosen, line[keep]), *_places(chosen, bounds, edges)


def _line_words(column: pa.Array, least: int) -> tuple[np.ndarray, ...]:
    """Distinct words of each line of at least ``least``: hashes, number of their line; and per line its text and place there."""
    return _longer_lines(*_split_lines(column)[1:], least)


def _shorter_lines(data: np.ndarray, bounds: np.ndarray, edges: np.ndarray, line: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Lines that have words, but fewer than ``least``: a hash of the line as it stands, its text and its place there."""
    size = np.bincount(line, minlength=len(edges))
    chosen = np.flatnonzero((size > 0) & (size < least))
    return W.hash_spans(data, edges[chosen], edges[chosen + 1] - 1), *_places(chosen, bounds, edges)


def _set_hashes(hashes: np.ndarray, line: np.ndarray) -> np.ndarray:
    first = np.searchsorted(line, np.arange(line[-1] + 1)) if len(line) else line
    return W.mix(np.add.reduceat(W.mix(hashes), first)) if len(line) else np.zeros(0, np.uint64)


LISTED = "doc_id long, line int, line_set long, part int, counts binary"


def _list(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Each line with the hash of its word set, or of its text if it is short; at the end, how often the task saw each word of longer lines."""
    names, counts = [x.split()[0] for x in LISTED.split(", ")], np.zeros(COUNTERS, np.int64)
    for batch in W.slices(batches):
        data, bounds, edges, hashes, line = _split_lines(batch["text"])
        short = _shorter_lines(data, bounds, edges, line, least)
        hashes, line, text, place = _longer_lines(bounds, edges, hashes, line, least)
        counts += np.bincount((hashes & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        sets, text, place = (np.concatenate(both) for both in zip((_set_hashes(hashes, line), text, place), short))
        none = lambda t: pa.nulls(len(text), t)
        yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(text)), pa.array(place.astype(np.int32)), pa.array(sets.view(np.int64)), none(pa.int32()), none(pa.binary())], names)
    blocks = [x.astype("<i8").tobytes() for x in np.split(counts, PARTS)]
    none = lambda t: pa.nulls(PARTS, t)
    yield pa.RecordBatch.from_arrays([none(pa.int64()), none(pa.int32()), none(pa.int64()), pa.array(np.arange(PARTS, dtype=np.int32)), pa.array(blocks)], names)


def _sum(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
            total[part] = total.get(part, 0) + np.frombuffer(counts, "<i8")
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["part", "counts"])


def _frequencies(listed: DataFrame) -> np.ndarray:
    """Word frequencies over all lines, in a fixed number of counters."""
    parts = listed.filter("part is not null").select("part", "counts")
    summed = map_batches(map_batches(parts, _sum, "part int, counts binary").repartition(8, "part"), _sum, "part int, counts binary").collect()
    out = np.zeros((PARTS, COUNTERS // PARTS), np.int64)
    for part, counts in summed:
        out[part] = np.frombuffer(counts, "<i8")
    return np.minimum(out.ravel(), (1 << 32) - 1).astype(np.uint32)


POSTING = np.dtype([("word", "<u4"), ("set", "<u8"), ("low", "<u8"), ("high", "<u8"), ("size", "<u4"), ("place", "<u4")])


def _post(batches: Iterable[pa.RecordBatch], counts: Broadcast, percent: int, least: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """The rarest words of each distinct set, dealt to buckets by word."""
    for batch in W.slices(batches):
        hashes, line, _, _ = _line_words(batch["text"], least)
        if not len(hashes):
            continue
        sets = _set_hashes(hashes, line)
        once = ~pd.Series(sets).duplicated().to_numpy()
        keep = once[line]
        hashes, line = hashes[keep], line[keep]
        rarity = counts.value[(hashes & np.uint64(COUNTERS - 1)).astype(np.int64)]
        order = np.lexsort((hashes, rarity, line))
        hashes, line = hashes[order], line[order]
        first = np.searchsorted(line, line)
        place, size = np.arange(len(line)) - first, np.bincount(line)[line]
        bit, half = np.uint64(1) << (hashes >> np.uint64(58)), (hashes >> np.uint64(57)) & np.uint64(1)
        starts = np.flatnonzero(place == 0)
        low, high = (np.repeat(np.bitwise_xor.reduceat(bit * own, starts), size[starts]) for own in (half, half ^ np.uint64(1)))
        rare = place <= size - -(-percent * size // 100)
        rows = np.zeros(int(rare.sum()), POSTING)
        for name, values in (("word", hashes & np.uint64(0xFFFFFFFF)), ("set", sets[line]), ("low", low), ("high", high), ("size", size), ("place", place)):
            rows[name] = values[rare]
        bucket = (hashes[rare] >> np.uint64(32)) % np.uint64(buckets)
        order = np.argsort(bucket.astype(np.int32), kind="stable")
        rows, bucket = rows[order], bucket[order]
        cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(rows)]
        # One column after the other packs better than row after row.
        packed = [b"".join(rows[name][a:b].tobytes() for name in POSTING.names) for a, b in zip(cuts, cuts[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(bucket[cuts[:-1]].astype(np.int32)), pa.array(packed, pa.binary())], ["bucket", "postings"])


def _unpack(packed: list[bytes]) -> np.ndarray:
    out = np.zeros(sum(map(len, packed)) // POSTING.itemsize, POSTING)
    at = 0
    for data in packed:
        n, begin = len(data) // POSTING.itemsize, 0
        for name in POSTING.names:
            kind = POSTING[name]
            out[name][at : at + n] = np.frombuffer(data, kind, n, begin)
            begin += n * kind.itemsize
        at += n
    return out


def _meet(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links that hold together all sets that share a rare word and that no filter rules out."""
    for table in whole_groups(batches, ["bucket"]):
        bucket = table["bucket"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)]
        for start, end in zip(cuts, cuts[1:]):
            rows = _unpack(table["postings"].slice(start, end - start).to_pylist())
            rows = rows[pd.Series(rows["word"].copy()).duplicated(keep=False).to_numpy()]
            rows = rows[~pd.Series(rows["set"] + rows["word"].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).duplicated().to_numpy()]
            rows = rows[np.lexsort((rows["set"], rows["size"], rows["word"]))]
            if len(rows):
                sets = rows["set"].copy().view(np.int64)
                one, other = _held_together(rows, sets, percent)
                yield pa.RecordBatch.from_arrays([pa.array(sets[one]), pa.array(sets[other])], ["a", "b"])


def _held_together(rows: np.ndarray, sets: np.ndarray, percent: int) -> tuple[list[int], list[int]]:
    """Pairs of rows that span every group of possibly similar sets; at most one pair for each set.

    Compares each row with the next, then the next but one, and so on within
    its word. Sets that hang together already need no comparison, and a row
    drops out once only such sets are left after it.
    """
    word, size, place, low, high = (rows[name].copy() for name in ("word", "size", "place", "low", "high"))
    size, place = size.astype(np.int64), place.astype(np.int64)
    last = np.searchsorted(word, word, "right") - 1
    node, distinct = pd.factorize(sets)
    root = np.arange(len(distinct))
    one, other = [], []

    def top(k: int) -> int:
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    group = node
    left, shift = np.flatnonzero(last > np.arange(len(rows))), 1
    while len(left):
        right = left + shift
        # Sizes grow within a word, so a pair that is too uneven ends the search for its smaller set.
        near = (right <= last[left]) & (100 * size[left] >= percent * size[np.minimum(right, len(rows) - 1)])
        left, right = left[near], right[near]
        apart = group[left] != group[right]
        a, b = left[apart], right[apart]
        both = size[a] + size[b]
        common = -(-percent * both // (100 + percent))
        most = np.minimum(place[a], place[b]) + np.minimum(size[a] - place[a], size[b] - place[b])
        differ = np.bitwise_count(low[a] ^ low[b]).astype(np.int64) + np.bitwise_count(high[a] ^ high[b])
        good = (most >= common) & (differ <= both - 2 * common)
        for x, y in zip(a[good].tolist(), b[good].tolist()):
            p, q = top(node[x]), top(node[y])
            if p != q:
                root[max(p, q)] = min(p, q)
                one.append(x)
                other.append(y)
        if shift & (shift - 1) == 0 or shift % 64 == 0:
            while (root[root] != root).any():
                root = root[root]
            group = root[node]
            final = group[last]
            strange = np.where(group != final, np.arange(len(rows)), -1)
            strange = np.maximum.accumulate(strange)[last]
            left = left[(group[left] != final[left]) | (strange[left] > left + shift)]
        shift += 1
    return one, other


def _sets(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The words of the lines that are asked for."""
    for batch in W.slices(batches):
        hashes, line, text, place = _line_words(batch["text"], least)
        sets = _set_hashes(hashes, line).view(np.int64)
        asked = [(i, n) for i, lines in enumerate(batch["lines"].to_pylist()) for n in lines]
        found = pd.Series(text * (1 << 32) + place).isin([i * (1 << 32) + n for i, n in asked]).to_numpy() if len(text) else np.zeros(0, bool)
        bounds = np.searchsorted(line, np.arange(len(text) + 1))
        at = np.flatnonzero(found).tolist()
        yield pa.RecordBatch.from_arrays([pa.array(sets[at]), pa.array([np.sort(hashes[bounds[k] : bounds[k + 1]]).tobytes() for k in at], pa.binary())], ["line_set", "words"])


def _resemble_earlier(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The sets that are similar to an earlier one of their group; rows come in order of first appearance."""
    group = ["cluster", "one", "two"]
    for table in whole_groups(batches, group):
        batch = table.combine_chunks().to_batches()[0]
        changed = np.zeros(batch.num_rows, bool)
        for c in group:
            value = batch[c].to_numpy()
            changed[1:] |= value[1:] != value[:-1]
        cuts = [0, *np.flatnonzero(changed).tolist(), batch.num_rows]
        found = np.concatenate([_similar_before(batch["words"].slice(a, b - a).to_pylist(), percent) for a, b in zip(cuts, cuts[1:])])
        yield pa.RecordBatch.from_arrays([batch["line_set"].filter(pa.array(found))], ["line_set"])


def _similar_before(sets: list[bytes], percent: int) -> np.ndarray:
    """For each set of word hashes, whether an earlier one is similar to it.

    An index from words to sets counts the words that one set shares with all
    others at once. A set that an earlier look-up has found needs none itself.
    """
    size = np.array([len(x) // 8 for x in sets])
    bounds = np.concatenate([[0], np.cumsum(size)])
    code, distinct = pd.factorize(np.frombuffer(b"".join(sets), "<u8"))
    order = np.argsort(code, kind="stable")
    holder = np.repeat(np.arange(len(size)), size)[order]
    begin = np.searchsorted(code[order], np.arange(len(distinct) + 1))
    found = np.zeros(len(size), bool)
    for k in range(len(size)):
        if found[k]:
            continue
        common = np.bincount(np.concatenate([holder[begin[c] : begin[c + 1]] for c in code[bounds[k] : bounds[k + 1]]]), minlength=len(size))
        similar = np.flatnonzero(100 * common >= percent * (size[k] + size - common))
        found[similar[similar > k]] = True
        found[k] = similar[0] < k
    return found


def repeated_lines(docs: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``doc_id, n_lines, removed``: for each document with words, how many lines have any, and which lines to remove.

    A line is removed if an earlier one, by document id and then by place,
    shares ``percent`` of the union of their words; earlier lines count even if
    they are removed themselves. Lines of fewer than ``least_words`` distinct
    words are removed only if an earlier line is exactly the same. Lines without
    words part paragraphs; they are not counted and stay. Lines are numbered
    from 0. Null texts and rows without an id have no lines. Equal lines are
    compared once for all copies, and large clusters are cut into blocks that
    are compared pair by pair.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null and text is not null")
    spark = docs.sparkSession
    listed = stored(map_batches(docs, partial(_list, least=least_words), LISTED), "lines")
    counts = spark.sparkContext.broadcast(_frequencies(listed))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    posted = map_batches(docs, partial(_post, counts=counts, percent=percent, least=least_words, buckets=buckets), "bucket int, postings binary")
    links = map_batches(posted.repartition(buckets, "bucket").sortWithinPartitions("bucket"), partial(_meet, percent=percent), "a long, b long")
    clusters = connected_components(links).select(F.col("id").alias("line_set"), F.col("component").alias("cluster"))

    lines = listed.filter("doc_id is not null").select("doc_id", "line", "line_set")
    firsts = stored(lines.groupBy("line_set").agg(F.min(F.struct("doc_id", "line")).alias("first")).join(clusters, "line_set", "left"), "line_sets")
    asked = firsts.filter("cluster is not null").groupBy(F.col("first.doc_id").alias("_id")).agg(F.collect_list("first.line").alias("lines"))
    words = map_batches(docs.join(asked, F.col("doc_id") == F.col("_id")).select("text", "lines"), partial(_sets, least=least_words), "line_set long, words binary")
    members = stored(words.join(firsts, "line_set").dropDuplicates(["line_set"]), "line_words")
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum(F.length("words")) / (8 * block_words)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("line_set"), F.col("blocks")).cast("int")
    other = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_except(F.sequence(F.lit(0), F.col("blocks") - 1), F.array("own")))
    placed = members.join(blocks, "cluster").withColumn("own", own).withColumn("other", F.explode(other))
    placed = placed.select("line_set", "first", "words", "cluster", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    group = ["cluster", "one", "two"]
    placed = placed.repartition(*group).sortWithinPartitions(*group, "first").drop("first")
    near = map_batches(placed, partial(_resemble_earlier, percent=percent), "line_set long").distinct().withColumn("near", F.lit(True))

    repeat = F.col("near").isNotNull() | (F.struct("doc_id", "line") > F.col("first"))
    judged = lines.join(firsts.join(near, "line_set", "left"), "line_set").select("doc_id", F.when(repeat, F.col("line")).alias("repeat"))
    return judged.groupBy("doc_id").agg(F.count("*").alias("n_lines"), F.array_sort(F.collect_list("repeat")).alias("removed"))


def without_repeated_lines(docs: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with repeated lines taken out of their texts; all rows and other columns stay."""
    removed = repeated_lines(docs, percent, least_words).filter("size(removed) > 0").select(F.col("doc_id").alias("_id"), F.col("removed").alias("_removed"))
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line, k: ~F.array_contains("_removed", k)), "\n")
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(left)
    return docs.join(removed, F.col("doc_id") == F.col("_id"), "left").withColumn("text", text).select(*docs.columns)


def line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document how many lines have words, and which of them repeat an earlier one."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = repeated_lines(docs).withColumnRenamed("doc_id", "_id")
    out = docs.select("doc_id").join(found, F.col("doc_id") == F.col("_id"), "left").drop("_id")
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return out.select("doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.size(removed).cast("long").alias("n_removed"), removed.alias("removed_lines"))
