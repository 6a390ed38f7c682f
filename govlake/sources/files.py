"""Files read straight from storage by a list of paths, whatever their names.

Spark's own file sources skip names that start with a dot or an underscore and
read patterns into brackets and braces. Here the tasks open the files
themselves: the folder is listed first, joined with the list of paths, and each
task reads its share. Neither names nor contents pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlake.session import map_batches

#: Bytes of text that are handed to Spark at a time.
BATCH_BYTES = 32 << 20

#: Names that are handed to Spark at a time.
BATCH_NAMES = 10_000

#: Larger files do not fit into one value of a row; they are reported as ``too_large``.
MOST_BYTES = (1 << 31) - (1 << 20)


def open_storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it. Names below it are never parsed as addresses."""
    if "://" not in folder and not folder.startswith("file:"):
        return fs.LocalFileSystem(), folder.rstrip("/")
    store, path = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    return store, path.rstrip("/")


def _list_top(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, root = open_storage(folder)
    for batch in batches:
        if batch.num_rows:
            names = [x.base_name for x in store.get_file_info(fs.FileSelector(root)) if x.type == fs.FileType.Directory]
            for at in range(0, len(names), BATCH_NAMES):
                yield pa.RecordBatch.from_arrays([pa.array(names[at : at + BATCH_NAMES], pa.string())], ["file_id"])


def _list_below(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, root = open_storage(folder)
    for batch in batches:
        for name in batch["file_id"].to_pylist():
            top = f"{root}/{name}"
            found = [x for x in store.get_file_info(fs.FileSelector(top, recursive=True)) if x.type == fs.FileType.File]
            columns = [pa.array([name] * len(found), pa.string()), pa.array([x.path[len(top) + 1 :] for x in found], pa.string()), pa.array([x.size for x in found], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["file_id", "path", "n_bytes"])


def stored_paths(spark: SparkSession, folder: str) -> DataFrame:
    """``file_id, path, n_bytes`` of every file below ``folder/<file_id>/``, hidden ones included."""
    tops = map_batches(spark.range(0, 1, 1, 1), partial(_list_top, folder=folder), "file_id string")
    spread = tops.repartition(spark.sparkContext.defaultParallelism * 4, "file_id")
    return map_batches(spread, partial(_list_below, folder=folder), "file_id string, path string, n_bytes long")


def decode_text(content: bytes) -> tuple[str, str]:
    """Status and text of a file's bytes: without one leading byte-order mark, and with U+FFFD for each ill-formed piece."""
    try:
        status, text = "ok", content.decode()
    except UnicodeDecodeError:
        status, text = "damaged", content.decode(errors="replace")
    return status, text.removeprefix("\ufeff")


def _read(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, root = open_storage(folder)
    names = ["file_id", "path", "listed", "status", "n_bytes", "text"]
    types = [pa.int64(), pa.string(), pa.bool_(), pa.string(), pa.int64(), pa.string()]
    rows, held = [], 0

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        for row in batch.to_pylist():
            status, text, size = "missing", None, row["n_bytes"]
            if size is not None and size > MOST_BYTES:
                status = "too_large"
            elif size is not None:
                try:
                    with store.open_input_stream(f"{root}/{row['file_id']}/{row['path']}") as file:
                        content = file.read()
                    status, text = decode_text(content)
                    size = len(content)
                except FileNotFoundError:
                    size = None
                except OSError:
                    status = "unreadable"
            rows.append((row["file_id"], row["path"], row["listed"], status, size, text))
            held += size or 0 if text is not None else 0
            if held >= BATCH_BYTES or len(rows) >= BATCH_NAMES:
                yield packed()
                rows, held = [], 0
    if rows:
        yield packed()


def read_files(listing: DataFrame, folder: str) -> DataFrame:
    """Load files from ``folder/<file_id>/<path>``: ``file_id, path, listed, hidden, status, n_bytes, text``.

    ``listing`` names the files to load (``file_id bigint, path string``). The
    result has one row for each file that is listed or stored. ``status`` is ``ok``,
    ``missing`` (listed but not stored), ``damaged`` (not UTF-8; the text then has
    U+FFFD in place of ill-formed bytes), or for files that storage will not give
    out, ``unreadable`` or ``too_large``. A file is ``hidden`` if a segment of its
    path starts with a dot or an underscore. No file stops the job.
    """
    wanted = listing.select(F.col("file_id").cast("bigint"), "path").distinct().withColumn("listed", F.lit(True))
    stored = stored_paths(listing.sparkSession, folder).withColumn("file_id", F.expr("try_cast(file_id as bigint)")).filter("file_id is not null")
    files = stored.join(wanted, ["file_id", "path"], "full").withColumn("listed", F.coalesce("listed", F.lit(False)))
    read = map_batches(files.select("file_id", "path", "listed", "n_bytes"), partial(_read, folder=folder), "file_id long, path string, listed boolean, status string, n_bytes long, text string")
    return read.select("file_id", "path", "listed", F.col("path").rlike("(^|/)[._]").alias("hidden"), "status", "n_bytes", "text")
