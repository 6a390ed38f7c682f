"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. All stages but the
last return the columns of ``documents``; the last says where each piece of
every document stands in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlake.llm.lines import without_repeated_lines
from govlake.llm.mixing import mixed_documents
from govlake.llm.near_copies import near_copies
from govlake.llm.packing import cut_documents, pack
from govlake.llm.repetition import measure_repetition
from govlake.llm.tables import stored
from govlake.llm.tokens import byte_bpe_file


def _chosen(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    kept = verdicts.filter("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, F.col("doc_id") == F.col("_kept"), "left_semi")


def drop_repetitive(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _chosen(docs, measure_repetition(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that an earlier document or line holds already."""
    return without_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return _chosen(docs, near_copies(docs, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all documents' pieces in training sequences."""
    return pack(cut_documents(docs, byte_bpe_file()))


STAGES = [
    ("quality rules", drop_repetitive),
    ("line dedup", drop_repeated_lines),
    ("near-copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next one reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
