"""Web archives (WARC) with a globally ordered capture index.

Pages are written as gzipped WARC records. A payload that was stored before is
not stored again: such a page becomes a revisit record that refers to the page
with the payload. Each archive comes with its captures sorted by URL key and
time; these runs are merged with a loser tree into one ordered history, by which
any capture can be found and read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlake.llm.tables import map_batches, stored
from govlake.session import output_dir

#: Smaller payloads are always stored: a revisit record would take as much space.
LEAST_SHARED_BYTES = 1000
#: A new archive, and with it a new sorted run, begins beyond this size.
ARCHIVE_BYTES = 1 << 30
#: Capture time of pages that come without one.
CRAWL_TIME = "2025-01-01T00:00:00Z"

CAPTURES = "url_key string, captured_at string, page_id long, run string, file string, offset long, length long"


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels from right to left, then path and query, so that a site's pages lie together."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return (url or "").lower()
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def mark_revisits(pages: DataFrame, least: int = LEAST_SHARED_BYTES) -> DataFrame:
    """Add ``digest`` and ``refers_to`` to ``page_id, url, html``: the page that keeps an equal payload, or null.

    Of pages with equal payloads of at least ``least`` bytes, the one with the
    largest id keeps it. Null html is an empty payload.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    large = F.octet_length("payload") >= least
    keepers = pages.filter(large).groupBy(F.col("digest").alias("_digest")).agg(F.max("page_id").alias("_keeper"), F.count("*").alias("_n")).filter("_n > 1")
    joined = pages.join(keepers, large & (F.col("digest") == F.col("_digest")), "left")
    return joined.withColumn("refers_to", F.when(F.col("_keeper") != F.col("page_id"), F.col("_keeper"))).drop("_digest", "_keeper", "_n")


def write_archives(pages: DataFrame, folder: str, crawl_time: str = CRAWL_TIME) -> DataFrame:
    """Write one record per row of ``mark_revisits`` to WARC files in ``folder``; returns their captures.

    Every task writes files of its own name. Only files of tasks that
    succeeded are named in the returned table, so lost or repeated tasks do no harm.
    """
    return stored(map_batches(pages, partial(_write, folder=folder, crawl_time=crawl_time), CAPTURES), "captures")


def _record(row: dict, crawl_time: str) -> bytes:
    payload, revisit = row["payload"], row["refers_to"] is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:x-page:{row['page_id']}>",
        f"WARC-Target-URI: {quote(row['url'] or 'about:blank', safe=';/?:@&=+$,#%[]!*()~')}",
        f"WARC-Date: {crawl_time}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(row['digest'])).decode()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:x-page:{row['refers_to']}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _write(batches: Iterable[pa.RecordBatch], folder: str, crawl_time: str) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    names = [x.split()[0] for x in CAPTURES.split(", ")]
    out, run, captures, at = None, "", [], 0

    def ended() -> pa.RecordBatch:
        out.close()
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*sorted(captures))], names)

    for batch in batches:
        for row in (r for k in range(0, batch.num_rows, 256) for r in batch.slice(k, 256).to_pylist()):
            if out is None:
                store.create_dir(root, recursive=True)
                run, captures, at = f"{uuid.uuid4().hex}.warc.gz", [], 0
                out = store.open_output_stream(f"{root}/{run}", compression=None)
            packer = zlib.compressobj(3, wbits=31)
            data = packer.compress(_record(row, crawl_time)) + packer.flush()
            out.write(data)
            captures.append((url_key(row["url"]), crawl_time, row["page_id"], run, f"{folder}/{run}", at, len(data)))
            at += len(data)
            if at >= ARCHIVE_BYTES:
                yield ended()
                out = None
    if out is not None:
        yield ended()


class LoserTree:
    """Merges sorted lists: each inner node keeps the loser of its match, so the next smallest takes one path to find."""

    def __init__(self, runs: list[list], key: Callable):
        self.runs, self.key = runs, key
        self.at = [0] * len(runs)
        self.losers = [-1] * max(1, len(runs))
        for k in range(len(runs)):
            self._play(k)

    def _head(self, k: int) -> tuple:
        """Sorts ended runs last."""
        return (0, self.key(self.runs[k][self.at[k]]), k) if self.at[k] < len(self.runs[k]) else (1, (), k)

    def _play(self, k: int) -> None:
        node = (k + len(self.runs)) // 2
        while node > 0:
            other = self.losers[node]
            if other < 0:  # the first to arrive waits here for its opponent
                self.losers[node] = k
                return
            if self._head(other) < self._head(k):
                self.losers[node], k = k, other
            node //= 2
        self.losers[0] = k

    def __iter__(self) -> Iterator:
        while self.runs and self.at[k := self.losers[0]] < len(self.runs[k]):
            yield self.runs[k][self.at[k]]
            self.at[k] += 1
            self._play(k)


ORDER = ("url_key", "captured_at", "page_id")


def merge_runs(captures: DataFrame) -> DataFrame:
    """All captures in one order by URL key, time and page id.

    Ranges of that order are dealt to tasks, however many captures one URL
    has. Each task gets the matching stretch of every run, still sorted, and merges them.
    """
    return map_batches(captures.repartitionByRange(*ORDER), _merge, CAPTURES)


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key = lambda row: tuple((row[c] is not None, row[c]) for c in ORDER)
    runs: dict[str, list[dict]] = {}
    schema = None
    for batch in batches:
        schema = batch.schema
        for row in batch.to_pylist():
            runs.setdefault(row["run"], []).append(row)
    for rows in runs.values():  # a run's stretches may arrive out of turn if it was read in several splits
        if any(key(a) > key(b) for a, b in zip(rows, rows[1:])):
            rows.sort(key=key)
    merged: list[dict] = []
    for row in LoserTree(list(runs.values()), key):
        merged.append(row)
        if len(merged) == 4096:
            yield pa.RecordBatch.from_pylist(merged, schema)
            merged = []
    if merged:
        yield pa.RecordBatch.from_pylist(merged, schema)


RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def read_records(captures: DataFrame) -> DataFrame:
    """Read the record of every capture: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    Size and digest of a response are taken from its payload, those of a
    revisit from its headers, which describe the payload it refers to.
    """
    return map_batches(captures, _read, RECORDS)


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = sorted(batch.select(["file", "offset", "length"]).to_pylist(), key=lambda r: (r["file"], r["offset"]))
        found = []
        for file, records in groupby(rows, lambda r: r["file"]):
            store, path = fs.FileSystem.from_uri(file)
            with store.open_input_file(path) as source:
                for r in records:
                    source.seek(r["offset"])
                    found.append(_parse(zlib.decompress(source.read(r["length"]), 31)))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))], [x.split()[0] for x in RECORDS.split(", ")])


def _headers(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])


def _parse(record: bytes) -> tuple:
    head, rest = record.split(b"\r\n\r\n", 1)
    warc = _headers(head)
    http, payload = rest[: int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    number = lambda name: None if (text := warc[name].strip("<>").rpartition(":")[2]) == "None" else int(text)
    if warc["WARC-Type"] == "revisit":
        digest = base64.b32decode(warc["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        return number("WARC-Record-ID"), int(_headers(http)["Content-Length"]), digest, "revisit", number("WARC-Refers-To")
    return number("WARC-Record-ID"), len(payload), hashlib.sha1(payload).hexdigest(), "response", None


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then read every record back in the order of the merged index."""
    pages = mark_revisits(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return read_records(merge_runs(write_archives(pages, output_dir(spark, "archives"))))
