"""Running aggregates in ordered slices equal the plain per-key window."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from govlake.functions.scan import number_within, prefix_before


def _rows():
    # Made-up rows: one key holds about half of them, some keys and values are null.
    rng = random.Random(7)
    rows = []
    for i in range(2500):
        key = "hot" if rng.random() < 0.5 else rng.choice(["a", "b", "c", None])
        value = rng.choice([None, rng.randint(0, 1000)])
        rows.append((i, key, rng.randint(0, 40), value))
    return rows


@pytest.mark.parametrize("max_key_rows", [0, 10**9], ids=["sliced", "plain"])
def test_prefix_before_equals_window(spark, max_key_rows):
    df = spark.createDataFrame(_rows(), "id long, k string, t int, v int")
    for order in (["t", "id"], ["t", F.col("id").desc()]):
        got = prefix_before(
            df,
            ["k"],
            order,
            [("c", "count", F.col("v")), ("lo", "min", F.col("v")), ("s", "sum", F.col("v")), ("hi", "max", F.col("v"))],
            slices=6,
            max_key_rows=max_key_rows,
        )
        w = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        want = df.select(
            "*",
            F.count("v").over(w).alias("c"),
            F.min("v").over(w).alias("lo"),
            F.sum("v").over(w).alias("s"),
            F.max("v").over(w).alias("hi"),
        )
        assert sorted(got.collect()) == sorted(want.collect())


def test_hot_key_spans_several_slices(spark):
    df = spark.createDataFrame(_rows(), "id long, k string, t int, v int")
    slices = df.repartitionByRange(6, "k", "t", "id").where(F.col("k") == "hot").select(F.spark_partition_id()).distinct()
    assert slices.count() > 1


def test_number_within_equals_row_number(spark):
    df = spark.createDataFrame(_rows(), "id long, k string, t int, v int")
    got = number_within(df, ["k"], [F.col("t").desc(), "id"], "n", slices=5, max_key_rows=0)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy(F.col("t").desc(), "id")))
    assert sorted(got.collect()) == sorted(want.collect())
