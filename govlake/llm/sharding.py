"""Sharding by a k-d tree over document metadata, with DataFrame operations only.

Each node of the tree is split along its widest metadata dimension at the
weighted median of bytes, until every leaf is one shard. Shards hold nearly
equal bytes, and documents of similar source, language and length share one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from govlake.llm.prefix import shuffle_key, total_before
from govlake.llm.tables import stored

SHARDS = 40
SEED = 29
#: Bytes that each document takes beside its text.
HEADER_BYTES = 16
#: A cut is the edge of one of so many bins; the bin that holds the median is divided again, ``ROUNDS`` times in all.
BINS, ROUNDS = 4096, 2
DIMENSIONS = ("source", "lang", "size")


def assign_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``shard`` (0 up to ``shards``) and ``slot`` (a place in it, gapless from 0) to rows with ``doc_id, source, lang, size``.

    Source and language are scaled to 0..1 by their share of rows, size by its
    logarithm. A hash of the id spreads documents with equal values, so that a
    cut can pass through any of them. Nulls are values of their own, repeated
    rows keep a slot each, and shards without documents stay empty. The driver
    holds the tree alone, a few numbers per shard.
    """
    rows = docs
    for column in DIMENSIONS[:2]:
        places = _places(docs, column)
        value = F.col("_from") + _noise(seed, column) * F.col("_share")
        rows = rows.join(places, F.col(column).eqNullSafe(F.col("_value"))).withColumn(f"_at_{column}", value).drop(*places.columns)
    rows = rows.withColumn("_at_size", F.log2(F.col("size") + _noise(seed, "size")) / 64)
    rows = stored(rows.withColumn("_key", shuffle_key(seed, "doc_id")), "shard_points")

    splits: dict[int, tuple] = {}  # node: dimension, cut, left node, right node
    open_nodes, leaves = {0: (0, shards)}, {}  # node: its first shard and its number of shards
    while open_nodes:
        leaves |= {node: first for node, (first, n) in open_nodes.items() if n == 1}
        open_nodes = {node: x for node, x in open_nodes.items() if x[1] > 1}
        cuts = _medians(rows, splits, {node: (n // 2) / n for node, (_, n) in open_nodes.items()}) if open_nodes else {}
        below = {}
        for node, (first, n) in open_nodes.items():
            left = 2 * len(splits) + 1
            splits[node] = (*cuts[node], left, left + 1)
            below |= {left: (first, n // 2), left + 1: (first + n // 2, n - n // 2)}
        open_nodes = below
    placed = rows.withColumn("shard", _place(splits, leaves)).drop(*(f"_at_{d}" for d in DIMENSIONS))
    return total_before(placed, "shard", "_key", ["doc_id", "size"], F.lit(1).cast("long"), "slot").drop("_key")


def _noise(seed: int, column: str) -> Column:
    """A number from 0 up to 1 for each document, another for each dimension."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(column), "doc_id"), 11) / F.lit(float(1 << 53))


def _places(docs: DataFrame, column: str) -> DataFrame:
    """Each distinct value's stretch of 0..1, as long as its share of rows."""
    counts = docs.groupBy(F.col(column).alias("_value")).agg(F.count("*").alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())
    up_to = F.sum("_n").over(Window.orderBy(F.col("_value").asc_nulls_last()))
    return counts.select("_value", ((up_to - F.col("_n")) / total).alias("_from"), (F.col("_n") / total).alias("_share"))


def _place(splits: dict[int, tuple], number: dict[int, int], node: int = 0) -> Column:
    """Follow the cuts from ``node`` down, and give the number of the node where a row ends."""
    if node not in splits:
        return F.lit(number.get(node, -1))
    dimension, cut, left, right = splits[node]
    return F.when(F.col(f"_at_{DIMENSIONS[dimension]}") < cut, _place(splits, number, left)).otherwise(_place(splits, number, right))


def _medians(rows: DataFrame, splits: dict[int, tuple], share: dict[int, float]) -> dict[int, tuple[int, float]]:
    """For each node in ``share`` its widest dimension, and the value below which that share of its bytes lies."""
    nodes = list(share)
    rows = rows.withColumn("_node", _place(splits, {node: k for k, node in enumerate(nodes)})).filter("_node >= 0")
    ends = [f(f"_at_{d}") for d in DIMENSIONS for f in (F.min, F.max)]
    search = [[0, 0.0, 1.0, 0.0] for _ in nodes]  # dimension, lower end, width of a bin, bytes below the cut from there
    for k, total, *edges in rows.groupBy("_node").agg(F.sum("size"), *ends).collect():
        width, dimension = max((edges[2 * d + 1] - edges[2 * d], -d) for d in range(len(DIMENSIONS)))
        search[k] = [-dimension, edges[-2 * dimension], max(width, 1e-12) * (1 + 1e-9) / BINS, total * share[nodes[k]]]
    for _ in range(ROUNDS):
        dimension, low, step, want = (F.element_at(F.array(*map(F.lit, x)), F.col("_node") + 1) for x in zip(*search))
        value = F.element_at(F.array(*(f"_at_{d}" for d in DIMENSIONS)), dimension + 1)
        sums = rows.withColumn("_bin", F.floor((value - low) / step)).filter(F.col("_bin").between(0, BINS - 1)).groupBy("_node", "_bin").agg(F.sum("size").alias("_bytes"))
        up_to = F.sum("_bytes").over(Window.partitionBy("_node").orderBy("_bin"))
        reached = sums.withColumn("_up_to", up_to).filter(F.col("_up_to") >= want)
        first = F.min(F.struct("_bin", (F.col("_up_to") - F.col("_bytes")).alias("below"))).alias("first")
        for k, (place, below) in reached.groupBy("_node").agg(first).collect():
            dim, start, width, left = search[k]
            search[k] = [dim, start + place * width, width / BINS, left - below]
    return {node: (dim, start + width * BINS / 2) for node, (dim, start, width, _) in zip(nodes, search)}


def sharding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, with a checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    docs = docs.select("doc_id", "source", "lang", (F.octet_length(text) + HEADER_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
