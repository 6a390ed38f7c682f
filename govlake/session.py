"""Spark session settings and shared output folders.

Jobs that write side outputs (findings, quarantines, manifests) place them
under the folder named by ``spark.checkpoint.dir``; on a cluster that is a
shared file system every executor can reach.  Only where the setting is
absent (a laptop, a unit test) does this module pick a private folder.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_ROOT = str(Path(__file__).resolve().parents[1])

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "govlake") -> SparkSession:
    """Create (or reuse) a session with the settings the operators rely on."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings that change results (time zone) on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@lru_cache
def _private_dir(application: str) -> str:
    """One folder for each Spark application; the setting itself can't be changed once a session runs."""
    return tempfile.mkdtemp(prefix="govlake-")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and side outputs.

    Read from ``spark.checkpoint.dir``. Where that is unset, a session on one
    machine gets a private folder; on a cluster, whose executors could not see
    that folder, this is an error.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = _private_dir(spark.sparkContext.applicationId)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(current, "rdd-checkpoints"))
    return current


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "outputs", job, uuid.uuid4().hex[:12])


def spread(df):
    """Give CPU-heavy per-row work every core when the input comes in too few splits.

    A small table stored as one Parquet row group arrives as one partition, so
    a text scan over it would run in a single task.  When the scan has fewer
    partitions than the session's parallelism, rows are spread round-robin;
    large inputs already have many splits and are left as they are, so no
    bulk data is shuffled at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def map_batches(df: DataFrame, function: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` whose Python workers can import this package.

    The folder that holds the package goes on the workers' PYTHONPATH, so a
    driver that found the package through ``sys.path`` needs no further setup
    where workers see the same folder; elsewhere install it or use --py-files.
    """
    paths = df.sparkSession.sparkContext.environment
    known = [p for p in paths.get("PYTHONPATH", "").split(os.pathsep) if p]
    if _ROOT not in known:
        paths["PYTHONPATH"] = os.pathsep.join([*known, _ROOT])
    return df.mapInArrow(function, schema)
