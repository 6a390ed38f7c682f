"""How the corpus operators keep intermediate tables and groups of rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from govlake.session import map_batches, output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared folder and return what was written.

    Later steps then start from files that outlive any executor, and what
    comes before is computed once.
    """
    path = f"{output_dir(df.sparkSession, name)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by ``keys`` so that no group of equal keys is cut in two."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = {k: batch[k][-1] for k in keys}
        same = batch.num_rows
        while same and all(batch[k][same - 1] == last[k] for k in keys):
            same -= 1
        if same:
            yield pa.Table.from_batches([*rest, batch.slice(0, same)])
            rest = [batch.slice(same)]
        elif rest and any(rest[-1][k][-1] != last[k] for k in keys):
            yield pa.Table.from_batches(rest)
            rest = [batch]
        else:
            rest.append(batch)
    if rest:
        yield pa.Table.from_batches(rest)
