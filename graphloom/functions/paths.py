"""Reading values at nested paths of a record."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def path_parts(path: str) -> list[str]:
    """Split ``/a/b`` or ``a.b`` into its names. An empty or malformed path is an error."""
    text = path.strip()
    parts = [p for p in (text.strip("/").split("/") if text.startswith("/") else text.split("."))]
    if not text or any(not p or p.strip() != p for p in parts):
        raise ValueError(f"invalid record path {path!r}")
    return parts


def select_path(path: str, base: Column | None = None) -> Column:
    """The value at ``path``, from the record root or from ``base`` (an array element)."""
    parts = path_parts(path)
    col = F.col(f"`{parts[0]}`") if base is None else base.getField(parts[0])
    for p in parts[1:]:
        col = col.getField(p)
    return col


def type_at(schema: DataType, path: str) -> DataType | None:
    """The type at ``path`` in a record of type ``schema``; None where there is no such path."""
    for part in path_parts(path):
        if not isinstance(schema, StructType) or part not in schema.fieldNames():
            return None
        schema = schema[part].dataType
    return schema


def first_match(array: Column, predicate: Callable[[Column], Column], field: str | None = None) -> Column:
    """The first element of ``array`` that satisfies ``predicate`` (or its ``field``); null when
    none does or the array is null. Later matches are ignored."""
    hit = F.get(F.filter(array, predicate), 0)
    return hit if field is None else hit.getField(field)


def count_matches(array: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.coalesce(F.size(F.filter(array, predicate)), F.lit(0))
