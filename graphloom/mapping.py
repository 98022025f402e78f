"""Declarative mappings from records to property-graph elements.

A mapping is plain, immutable data. It names, for one record, the vertex *slots* to build (a
person, the sender's address, one vertex per element of an array, ...), the property rules that fill
each vertex from the record, and the edge rules that link two slots of the same record. The engine in
:mod:`graphloom.operators.subgraph` turns a mapping into Spark column expressions once, on the
driver; Catalyst then runs the whole record-to-subgraph step as one narrow projection.

Target schemas are ordinary ``StructType`` values. Field metadata carries what Spark types cannot:
``default`` (used when a field has no rule) and ``symbols`` (the allowed values of an enumeration).
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from graphloom.functions.paths import type_at

# A property source: a column name or path ("a.b" or "/a/b"), a Column over the record, or a
# function of the array element, or of the element and its position (for array slots).
Source = str | Column | Callable[..., Column] | None


def target_field(
    name: str,
    dtype: DataType | None = None,
    nullable: bool = False,
    default: Any = None,
    symbols: list[str] | None = None,
) -> StructField:
    """A field of a target vertex or edge schema, with its schema default and enum symbols."""
    meta: dict[str, Any] = {}
    if default is not None:
        meta["default"] = default
    if symbols is not None:
        meta["symbols"] = list(symbols)
    return StructField(name, dtype or StringType(), nullable, meta)


def target_schema(*fields: StructField) -> StructType:
    return StructType(list(fields))


@dataclass(frozen=True)
class Prop:
    """Fill target field ``target`` from ``source``.

    ``default`` replaces a missing, null or empty source value. ``identity=False`` keeps the value
    on the element but out of its content identity (for volatile values such as UUIDs or clocks).
    ``keep_empty=True`` keeps the empty string as a value instead of treating it as missing.
    """

    target: str
    source: Source = None
    default: Any = None
    identity: bool = True
    keep_empty: bool = False


@dataclass(frozen=True)
class VertexSlot:
    """A named role of one record that yields zero, one or many vertices of ``label``.

    Exactly one of the shapes applies:

    * flat (default): one vertex from root-level ``props``;
    * ``struct``: the nested record at that path, as it stands when ``props`` is empty; a null
      record yields no vertex;
    * ``array``: one vertex per element, numbered from 0; without ``props`` a record element is
      taken as it stands and a primitive element fills the schema's first field.

    A slot with neither props nor a schema is an *anchor*: a property-less vertex per record.
    ``required`` fails the record when a vertex of the slot is invalid; an optional invalid vertex is
    dropped. ``always_create`` exempts the slot from merging by content identity.
    """

    slot: str
    label: str
    props: tuple[Prop, ...] = ()
    schema: StructType | None = None
    required: bool = False
    always_create: bool = False
    struct: str | None = None
    array: str | None = None

    @property
    def is_array(self) -> bool:
        return self.array is not None


@dataclass(frozen=True)
class EdgeRule:
    """A directed, labelled edge from slot ``src`` to slot ``dst`` of the same record.

    Properties come from the root record. An edge with an array slot at either end is repeated per
    element; between two array slots it links all pairs. A required edge whose end is missing or
    invalid, or whose properties are invalid, fails the record; an optional one is dropped.
    """

    label: str
    src: str
    dst: str
    props: tuple[Prop, ...] = ()
    schema: StructType | None = None
    required: bool = True


@dataclass(frozen=True)
class Mapping:
    """A whole mapping: the source it reads, its vertex slots and its edge rules."""

    name: str
    vertices: tuple[VertexSlot, ...]
    edges: tuple[EdgeRule, ...] = ()
    description: str = ""
    version: int = 1
    meta: dict = field(default_factory=dict, compare=False, hash=False)

    def __post_init__(self) -> None:
        seen: set[str] = set()
        for v in self.vertices:
            if v.slot in seen:
                raise ValueError(f"mapping {self.name}: slot {v.slot!r} is declared twice")
            seen.add(v.slot)
            if v.struct is not None and v.array is not None:
                raise ValueError(f"mapping {self.name}: slot {v.slot!r} is both struct and array")
        for e in self.edges:
            for end in (e.src, e.dst):
                if end not in seen:
                    raise ValueError(f"mapping {self.name}: edge {e.label!r} names unknown slot {end!r}")
            if e.src == e.dst and self.slot(e.src).is_array:
                raise ValueError(f"mapping {self.name}: edge {e.label!r} links array slot {e.src!r} to itself")

    def slot(self, name: str) -> VertexSlot:
        for v in self.vertices:
            if v.slot == name:
                return v
        raise KeyError(name)

    @staticmethod
    def from_document(text: str, source: StructType, schemas: dict[str, StructType]) -> "Mapping":
        """Build a mapping from a JSON mapping document, as it stands.

        ``schemas`` resolves ``vertexSchemaName`` and ``edgeSchemaName`` to target schemas. The document doesn't say what
        a ``sourceRecordPath`` leads to; the ``source`` schema does: an array gives one vertex per element, a record one
        vertex, and a path that is absent or leads to a plain value none. Properties may name fields inside nested
        target records (``/address/country``)."""
        doc = json.loads(text)

        def props(items: list[dict] | None) -> tuple[Prop, ...]:
            return tuple(Prop(p["graphPropertyName"], p.get("sourcePropertyName"), p.get("defaultValue"), identity=not p.get("excludeFromCache", False)) for p in items or [])

        vertices = []
        for v in doc["vertices"]:
            path = v.get("sourceRecordPath") or None
            is_array = path is not None and isinstance(type_at(source, path), ArrayType)
            vertices.append(VertexSlot(
                v["vertexMappingId"], v.get("label") or v["vertexSchemaName"], props(v.get("properties")), schemas.get(v["vertexSchemaName"]),
                required=bool(v.get("required", False)), always_create=bool(v.get("alwaysCreate", False)),
                array=path if is_array else None, struct=None if is_array else path))
        edges = tuple(EdgeRule(e["label"], e["fromVertexId"], e["toVertexId"], props(e.get("properties")), schemas.get(e["edgeSchemaName"]),
                               required=bool(e.get("required", True))) for e in doc.get("edges") or [])
        return Mapping(doc.get("subject") or doc["sourceSubject"], tuple(vertices), edges, doc.get("description", ""), int(doc.get("sourceSchemaVersion", 1)))
