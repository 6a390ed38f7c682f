"""JSON documents: every member as a row, and typed access to members of Spark variants."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

if TYPE_CHECKING:
    import pyarrow as pa


def json_members(docs: DataFrame, key_cols: list[str], text_col: str, skip_members: tuple[str, ...] = ()) -> DataFrame:
    """All members and string elements of JSON texts, in one pass over each text.

    Output: the key columns, ``path``, ``key`` (null for elements and the
    root) and ``value`` (the string, null for other kinds of value). Spark's
    own JSON types keep one of several members with the same name or reject
    the document; here every occurrence is a row, at any depth. Texts that are
    null or not JSON give no rows.
    Members named in ``skip_members`` are not visited, nor anything below them.
    """

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import json
        import sys
        from itertools import islice
        from json.scanner import py_make_scanner

        import pyarrow as pa

        def refuse(name: str) -> None:
            raise ValueError(f"{name} is not JSON")

        # Objects become tuples of their members, arrays lists; the values of numbers are not needed.
        decoder, deep = (json.JSONDecoder(object_pairs_hook=tuple, parse_constant=refuse, parse_int=len, parse_float=len) for _ in range(2))
        deep.scan_once = py_make_scanner(deep)

        def parsed(text: str) -> object:
            try:
                return decoder.decode(text)
            except RecursionError:
                # The scanner in Python needs two calls a level, but no machine stack.
                limit = sys.getrecursionlimit()
                sys.setrecursionlimit(limit + 4 * (text.count("{") + text.count("[")))
                try:
                    return deep.decode(text)
                finally:
                    sys.setrecursionlimit(limit)

        def rows(text: str) -> Iterator[tuple[str, str | None, str | None]]:
            try:
                left = [("$", None, parsed(text))]
            except ValueError:
                return
            while left:
                path, key, value = left.pop()
                if key is not None or isinstance(value, str):
                    yield path, key, value if isinstance(value, str) else None
                if isinstance(value, tuple):
                    left += [(f"{path}.{name}", name, below) for name, below in value if name not in skip_members]
                elif isinstance(value, list):
                    left += [(f"{path}[{n}]", None, below) for n, below in enumerate(value)]

        def strings(values: Iterable[str | None]) -> pa.Array:
            # A lone surrogate, which JSON can escape, has no UTF-8 form.
            return pa.array([None if v is None else v.encode("utf-8", "replace") for v in values], pa.binary()).cast(pa.string())

        for batch in batches:
            for n, text in enumerate(batch["_text"]):
                found_rows = rows(text.as_py()) if text.is_valid else iter(())
                while found := list(islice(found_rows, 1000)):
                    keys = [batch[k].take(pa.array([n] * len(found))) for k in key_cols]
                    yield pa.RecordBatch.from_arrays([*keys, *map(strings, zip(*found))], [*key_cols, "path", "key", "value"])

    texts = docs.select(*key_cols, F.col(text_col).alias("_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name != "_text")
    return texts.mapInArrow(walk, f"{fields}, path string, key string, value string")


def json_kind(v: Column) -> Column:
    """JSON type of a variant node: object, array, string, number, boolean or null."""
    t = F.schema_of_variant(v)
    return (
        F.when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .when(t.isNotNull(), F.lit("number"))
    )


def member(v: Column, name: str) -> Column:
    """A member of a variant object as a variant (null when absent)."""
    return F.try_variant_get(v, "$." + name if _plain(name) else f"$['{name}']", "variant")


def _plain(name: str) -> bool:
    return name.replace("_", "a").isalnum()


def kind_of_member(v: Column, name: str) -> Column:
    return json_kind(member(v, name))


def as_string(v: Column) -> Column:
    """String value when the node is a JSON string, else null."""
    return F.when(json_kind(v) == "string", F.try_variant_get(v, "$", "string"))


def as_boolean(v: Column) -> Column:
    return F.when(json_kind(v) == "boolean", F.try_variant_get(v, "$", "boolean"))


def as_number(v: Column) -> Column:
    return F.when(json_kind(v) == "number", F.try_variant_get(v, "$", "double"))


def as_integer(v: Column) -> Column:
    """Integer value of a JSON number with no fractional part (1.0 counts), else null."""
    d = as_number(v)
    return F.when(d == F.floor(d), F.try_variant_get(v, "$", "decimal(38,0)").cast("bigint"))


def as_array(v: Column) -> Column:
    return F.when(json_kind(v) == "array", F.try_variant_get(v, "$", "array<variant>"))


def as_text(v: Column) -> Column:
    """A node as written: the string itself for strings, JSON text otherwise."""
    return F.when(json_kind(v) == "string", F.try_variant_get(v, "$", "string")).otherwise(F.to_json(v))
