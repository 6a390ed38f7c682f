"""Mixing sources to target weights.

Every source gets a share of the corpus size by weight, at most ``max_epochs``
times its own size. Documents of a source are put in random order, and whole
passes over it are repeated until its budget is used up exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from govlake.llm.prefix import shuffle_key, total_before
from govlake.llm.tables import stored

WEIGHTS = (1.0, 2.0, 3.0)
MAX_EPOCHS = 3
SEED = 17
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The budget of each source: ``source, source_size, target``.

    Sources in code-point order, null last, take the weights in turn. Budgets
    are in proportion to weight, except that a source stops at ``max_epochs``
    times its size and leaves the rest to the others. With sources ordered by
    size per weight, the full ones come first, so running sums find the common
    level of the others. One row per source, so this table is small.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("most", F.col("source_size").cast("double") * max_epochs)
    all_rows = Window.partitionBy()
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(all_rows) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # The level if this source and all later ones stay below their limits; the first for which that holds sets it.
    sources = sources.withColumn("level", rest / weight_left).withColumn("open", F.col("level") * F.col("weight") <= F.col("most"))
    level = F.min(F.when(F.col("open"), F.struct(F.col("most") / F.col("weight"), "level"))).over(all_rows)["level"]
    return sources.select("source", "source_size", F.least("most", F.coalesce(level * F.col("weight"), F.col("most"))).alias("target"))


def mix(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """How much of each document the mix takes, for a table of ``doc_id, source, size``.

    Adds ``source_size, target`` and ``taken``: the document's words in the
    mix, repeats counted. Each source gives its target rounded down to a whole
    word: full passes, then documents in random order until the budget is
    used up, the last of them in part. Reruns agree. Null is a source of its
    own; sizes of zero take nothing; repeated rows count one by one.
    """
    targets = source_targets(sizes, weights, max_epochs).withColumnRenamed("source", "_source")
    ordered = total_before(sizes.withColumn("_key", shuffle_key(seed, "doc_id")), "source", "_key", ["doc_id", "size"], F.col("size"), "_before")
    budget = F.floor("target")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    last = F.greatest(F.lit(0), F.least(F.col("size"), budget - passes * F.col("source_size") - F.col("_before")))
    return (
        ordered.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("taken", (passes * F.col("size") + last).cast("long"))
        .drop("_source", "_key", "_before")
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns of ``docs``.

    A document is never cut: where the budget ends inside one, that copy is
    whole. Documents that the mix does not reach are left out.
    """
    sizes = stored(document_sizes(docs), "mix_sizes")
    plan = mix(sizes, weights, max_epochs, seed)
    copies = F.when(F.col("size") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    # Rows that repeat a doc_id may differ in text, so each takes its share of the copies of all of them.
    plan = plan.groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size")).agg(F.max(copies).alias("_copies"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source")) & (word_count(F.col("text")) == F.col("_size"))
    taken = docs.join(plan.filter("_copies > 0"), same)
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*(docs[c] for c in docs.columns))


def mixing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document."""
    sizes = stored(document_sizes(spark.read.parquet(f"{tables_dir}/documents.parquet")), "mix_sizes")
    return mix(sizes).select("doc_id", "size", "source_size", "target", "taken")
