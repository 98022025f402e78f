"""Apply a mapping to a DataFrame of records: one narrow projection, no shuffle.

For every record the result row holds

* one column per vertex slot: ``array<struct<pos, present, valid, props, errors, identity>>``.
  A flat, anchor or struct slot has exactly one element (``present`` is false for a null struct);
  an array slot has one element per array element, with its original position;
* ``_edges``: every candidate edge of every rule, fanned out over array slots, with ``ok`` telling
  whether both ends survived and the edge's properties are valid;
* ``_field_errors``: every field violation of every element and edge, in source-column order;
* ``_failures``: why the record fails as a whole (required slot or edge, or caller reasons);
* ``_accepted``: the record's verdict, reached before anything is exploded.

Explode with :func:`vertices_of` and :func:`edges_of`. Because the verdict is known per row, the
accepted and rejected branches are two complementary filters of the same rows.
"""

from __future__ import annotations

import inspect
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from graphloom.functions.identity import content_hash
from graphloom.functions.paths import path_parts, select_path, type_at
from graphloom.functions.properties import coerce, empty_as_null
from graphloom.mapping import EdgeRule, Mapping, Prop, VertexSlot

UNORDERED = 1 << 20

ERROR_TYPE = StructType(
    [
        StructField("src_pos", IntegerType()),
        StructField("element", StringType()),
        StructField("field", StringType()),
        StructField("code", StringType()),
        StructField("value", StringType()),
        StructField("source", StringType()),
    ]
)


@dataclass(frozen=True)
class _Scope:
    """Where property sources resolve: the record root, or an array element."""

    df: DataFrame
    elem: Column | None = None
    elem_type: DataType | None = None
    pos: Column | None = None

    def column_type(self, col: Column) -> DataType:
        return self.df.select(col).schema[0].dataType


def _path_type(df: DataFrame, path: str) -> DataType:
    dtype = type_at(df.schema, path)
    if dtype is None:
        raise ValueError(f"record path {path!r} does not exist in the source schema")
    return dtype


def _nested(schema: StructType, targets: set[str], prefix: str = "") -> Iterator[tuple[str, StructField]]:
    """The fields that rules can fill, by path: those of a nested record one by one where a rule targets one of them."""
    for f in schema.fields:
        name = prefix + f.name
        if isinstance(f.dataType, StructType) and any(t.startswith(f"{name}.") for t in targets):
            yield from _nested(f.dataType, targets, f"{name}.")
        else:
            yield name, f


def _assembled(schema: StructType, values: dict[str, Column], prefix: str = "") -> Column:
    """The values by path, put together into the record that ``schema`` describes."""
    return F.struct(*[(values[prefix + f.name] if prefix + f.name in values else _assembled(f.dataType, values, f"{prefix}{f.name}.")).alias(f.name)
                      for f in schema.fields])


def _source(scope: _Scope, rule: Prop) -> tuple[Column, DataType | None, int, str | None]:
    """The raw source value of ``rule``, its type, its source-column position and source name."""
    src = rule.source
    if src is None:
        return F.lit(None).cast("string"), StringType(), UNORDERED, None
    if isinstance(src, Column):
        return src, scope.column_type(src), UNORDERED, None
    if callable(src):
        if scope.elem is None:
            raise ValueError(f"property {rule.target!r}: a function source needs an array slot")
        takes_pos = len(inspect.signature(src).parameters) > 1
        col = src(scope.elem, scope.pos) if takes_pos else src(scope.elem)
        return col, None, UNORDERED, None
    if scope.elem is not None and not isinstance(scope.elem_type, StructType):
        return scope.elem, scope.elem_type, UNORDERED, src
    dtype = type_at(scope.df.schema if scope.elem is None else scope.elem_type, src)
    if dtype is None:
        if rule.default is None:
            raise ValueError(f"property {rule.target!r}: source {src!r} does not exist and has no default")
        return F.lit(None).cast("string"), StringType(), UNORDERED, src
    if scope.elem is not None:
        return select_path(src, scope.elem), dtype, UNORDERED, src
    top = path_parts(src)[0]
    return select_path(src), dtype, scope.df.columns.index(top), src


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def _only_if(cond: Column, items: Column | None, dtype: ArrayType) -> Column:
    """``items``, made only where ``cond`` holds, else an empty array. Spark evaluates the functions that filter and
    sort arrays, and all that they are given, outside generated code; few records have anything to report."""
    empty = F.array().cast(dtype)
    return empty if items is None else F.when(cond, items).otherwise(empty)


def _is_time(dtype: DataType) -> bool:
    return isinstance(dtype, (TimestampType, TimestampNTZType))


def _element(scope: _Scope, element: str, props: tuple[Prop, ...], schema: StructType, mode: str, label: str,
             with_identity: bool, pos: Column, present: Column) -> Column:
    """One element struct: typed props, field errors and identity."""
    rules = {".".join(path_parts(rule.target)): rule for rule in props}  # rules run in order: the last one for a field wins
    fields = dict(_nested(schema, set(rules)))
    for target in rules:
        if target not in fields:
            raise ValueError(f"{element}: target field {target!r} is not in the target schema")
    values: dict[str, Column] = {}
    errors: list[tuple[Column, Column]] = []  # when a violation holds, and what it says
    identity_fields: dict[str, Column] = {}
    for name, f in fields.items():
        rule = rules.get(name)
        if rule is None:
            default = f.metadata.get("default")
            value = F.lit(default).try_cast(f.dataType) if default is not None else F.lit(None).cast(f.dataType)
            values[name] = value
            continue
        raw, raw_type, src_pos, src_name = _source(scope, rule)
        given = raw if rule.keep_empty else empty_as_null(raw, raw_type)
        converted = coerce(given, raw_type, f.dataType)
        if rule.default is not None:
            fallback = coerce(F.lit(rule.default), StringType(), f.dataType)
            value = F.when(given.isNull(), fallback).otherwise(converted)
        else:
            value = converted
        if f.metadata.get("default") is not None:
            # A missing value also takes the schema default, after the rule's own default.
            value = F.coalesce(value, F.lit(f.metadata["default"]).try_cast(f.dataType))
        if _is_time(f.dataType):
            value = F.date_trunc("millisecond", value).cast(f.dataType)
        values[name] = value
        if rule.identity:
            identity_fields[name] = value
        raw_text = raw.cast("string")

        def err(code: str, _name=name, _pos=src_pos, _src=src_name, _raw=raw_text) -> Column:
            return F.struct(
                F.lit(_pos).alias("src_pos"), F.lit(element).alias("element"), F.lit(_name).alias("field"),
                F.lit(code).alias("code"), _raw.alias("value"), F.lit(_src).cast("string").alias("source"),
            )

        cast_failed = given.isNotNull() & converted.isNull()
        errors.append((cast_failed, err("cast")))
        if not f.nullable:
            errors.append((value.isNull() & ~cast_failed, err("missing")))
        symbols = f.metadata.get("symbols")
        if symbols:
            errors.append((value.isNotNull() & ~value.isin(*symbols), err("enum")))
    for name, f in fields.items():
        if name not in rules and not f.nullable and f.metadata.get("default") is None:
            errors.append((F.lit(True), F.struct(F.lit(UNORDERED).alias("src_pos"), F.lit(element).alias("element"),
                                                 F.lit(name).alias("field"), F.lit("missing").alias("code"),
                                                 F.lit(None).cast("string").alias("value"), F.lit(None).cast("string").alias("source"))))
    wrong = present & _any([cond for cond, _ in errors])
    error_arr = _only_if(wrong, F.array_compact(F.array(*[F.when(cond, e) for cond, e in errors])) if errors else None, ArrayType(ERROR_TYPE))
    props_struct = _assembled(schema, values)
    identity = content_hash(identity_fields, mode, label) if with_identity else F.lit(None).cast("string")
    return F.struct(
        pos.cast("int").alias("pos"),
        present.alias("present"),
        (present & ~wrong).alias("valid"),
        props_struct.alias("props"),
        error_arr.alias("errors"),
        identity.alias("identity"),
    )


def _as_is_schema(dtype: DataType) -> StructType:
    if isinstance(dtype, StructType):
        return StructType([StructField(f.name, f.dataType, True) for f in dtype.fields])
    raise ValueError("a nested-record slot must point at a struct")


def _as_is_props(schema: StructType) -> tuple[Prop, ...]:
    return tuple(Prop(f.name, f.name, keep_empty=True) for f in schema.fields)


def slot_column(df: DataFrame, slot: VertexSlot, mode: str = "plain") -> Column:
    """The array of elements of one slot, for every record of ``df``."""
    with_identity = not slot.always_create
    if slot.is_array:
        arr_type = _path_type(df, slot.array)
        if not isinstance(arr_type, ArrayType):
            raise ValueError(f"slot {slot.slot!r}: {slot.array!r} is not an array")
        etype = arr_type.elementType
        if slot.props:
            schema = slot.schema or StructType([StructField(p.target, StringType(), True) for p in slot.props])
            props = slot.props
        elif isinstance(etype, StructType):
            schema = slot.schema or _as_is_schema(etype)
            props = _as_is_props(_as_is_schema(etype))
        else:
            if slot.schema is None or not slot.schema.fields:
                raise ValueError(f"slot {slot.slot!r}: an array of primitives needs a target schema")
            schema = slot.schema
            props = (Prop(schema.fields[0].name, "."),)
        source = F.coalesce(select_path(slot.array), F.array().cast(arr_type))
        return F.transform(
            source,
            lambda x, i: _element(_Scope(df, x, etype, i), slot.slot, props, schema, mode, slot.label,
                                  with_identity, i, F.lit(True)),
        )
    if slot.struct is not None and slot.schema is not None and type_at(df.schema, slot.struct) is None:
        # An absent record gives no vertex, like a null one.
        return F.array(_element(_Scope(df), slot.slot, (), slot.schema, mode, slot.label, with_identity, F.lit(0), F.lit(False)))
    if slot.struct is not None:
        stype = _path_type(df, slot.struct)
        nested = select_path(slot.struct)
        schema = slot.schema or _as_is_schema(stype)
        props = slot.props or _as_is_props(_as_is_schema(stype))
        present = nested.isNotNull()
        # Paths of a nested-record slot are relative to that record.
        return F.array(_element(_Scope(df, nested, stype), slot.slot, props, schema, mode, slot.label,
                                with_identity, F.lit(0), present))
    schema = slot.schema or StructType([StructField(p.target, StringType(), True) for p in slot.props])
    return F.array(_element(_Scope(df), slot.slot, slot.props, schema, mode, slot.label, with_identity,
                            F.lit(0), F.lit(True)))


def _edge_props(df: DataFrame, rule: EdgeRule, mode: str) -> Column:
    schema = rule.schema or StructType([StructField(p.target, StringType(), True) for p in rule.props])
    return _element(_Scope(df), f"edge:{rule.label}", rule.props, schema, mode, rule.label, False,
                    F.lit(0), F.lit(True))


def _ok(e: Column) -> Column:
    return e["present"] & e["valid"]


def _single(slot: str) -> Column:
    """The one element of a non-array slot; plain column access, inside generated code."""
    return F.col(slot)[0]


def keep_if(cond: Column, arr: Column) -> Column:
    """``arr`` when ``cond`` holds, else an empty array of the same type; no lambda needed."""
    return F.when(cond, arr).otherwise(F.slice(arr, 1, 0))


def _pair(rule: EdgeRule, i: int, ep: Column, a: Column, b: Column) -> Column:
    return F.struct(
        F.lit(i).alias("rule"), F.lit(rule.label).alias("label"),
        F.lit(rule.src).alias("src_slot"), a["pos"].alias("src_pos"), a["identity"].alias("src_identity"),
        F.lit(rule.dst).alias("dst_slot"), b["pos"].alias("dst_pos"), b["identity"].alias("dst_identity"),
        (_ok(a) & _ok(b)).alias("ends_ok"),
        (_ok(a) & _ok(b) & ep["valid"]).alias("ok"),
    )


def _edge_pairs(mapping: Mapping, rule: EdgeRule, i: int, ep: Column) -> Column:
    """Every (src element, dst element) pair of one rule: 1 x 1, 1 x n, n x 1 or m x n.

    Only array ends use higher-order functions, which Spark evaluates outside generated code;
    a rule between two single slots is one struct."""
    src_array, dst_array = mapping.slot(rule.src).is_array, mapping.slot(rule.dst).is_array
    if not src_array and not dst_array:
        return F.array(_pair(rule, i, ep, _single(rule.src), _single(rule.dst)))
    if not src_array:
        return F.transform(F.col(rule.dst), lambda b: _pair(rule, i, ep, _single(rule.src), b))
    if not dst_array:
        return F.transform(F.col(rule.src), lambda a: _pair(rule, i, ep, a, _single(rule.dst)))
    return F.flatten(F.transform(F.col(rule.src), lambda a: F.transform(F.col(rule.dst), lambda b: _pair(rule, i, ep, a, b))))


def _kept_count(mapping: Mapping, slot: str) -> Column:
    if mapping.slot(slot).is_array:
        return F.size(F.filter(F.col(slot), _ok))
    return F.when(_ok(_single(slot)), F.lit(1)).otherwise(F.lit(0))


def build_subgraphs(df: DataFrame, mapping: Mapping, keep: list[str] | None = None,
                    reasons: Column | None = None, mode: str = "plain") -> DataFrame:
    """Apply ``mapping`` to every record of ``df``.

    ``keep`` names record columns to carry through (keys, batch context). ``reasons`` is an
    optional ``array<string>`` of caller-level failures (a bad batch, say); a non-empty one fails
    the record. ``mode`` selects the identity hash (see :mod:`graphloom.functions.identity`).
    """
    keep = list(keep if keep is not None else df.columns)
    clash = {s.slot for s in mapping.vertices} & set(keep)
    if clash:
        raise ValueError(f"mapping {mapping.name}: slot names {sorted(clash)} collide with record columns")
    slot_cols = [slot_column(df, s, mode).alias(s.slot) for s in mapping.vertices]
    edge_prop_cols = [_edge_props(df, r, mode).alias(f"_ep{i}") for i, r in enumerate(mapping.edges)]
    caller = (reasons if reasons is not None else F.array().cast("array<string>")).alias("_reasons")
    # Stage 1: evaluate every slot and every edge's properties once.
    staged = df.select(*[F.col(f"`{k}`") for k in keep], *slot_cols, *edge_prop_cols, caller)

    edge_arrays = []
    edge_counts = []
    failures = []
    for i, rule in enumerate(mapping.edges):
        ep = F.col(f"_ep{i}")
        pairs = _edge_pairs(mapping, rule, i, ep)
        edge_arrays.append(pairs)
        single = not mapping.slot(rule.src).is_array and not mapping.slot(rule.dst).is_array
        if single:
            a, b = _single(rule.src), _single(rule.dst)
            edge_counts.append(F.when(_ok(a) & _ok(b) & ep["valid"], F.lit(1)).otherwise(F.lit(0)))
        else:
            edge_counts.append(F.size(F.filter(pairs, lambda p: p["ok"])))
        if rule.required:
            label = F.lit(f"edge_end:{rule.label}:{rule.src}->{rule.dst}")
            if single:
                failures.append((~(_ok(_single(rule.src)) & _ok(_single(rule.dst))), label))
                failures.append((~ep["valid"], F.lit(f"edge_props:{rule.label}")))
            else:
                failures.append((F.exists(pairs, lambda p: ~p["ends_ok"]), label))
                failures.append(((F.size(pairs) > 0) & ~ep["valid"], F.lit(f"edge_props:{rule.label}")))
    for s in mapping.vertices:
        if s.required:
            if s.is_array:
                failures.append((F.exists(F.col(s.slot), lambda e: e["present"] & ~e["valid"]), F.lit(f"vertex:{s.slot}")))
            else:
                failures.append((~_ok(_single(s.slot)), F.lit(f"vertex:{s.slot}")))

    error_parts = [F.flatten(F.transform(F.col(s.slot), lambda e: e["errors"])) if s.is_array else _single(s.slot)["errors"]
                   for s in mapping.vertices]
    error_parts += [F.col(f"_ep{i}")["errors"] for i in range(len(mapping.edges))]
    wrong = _any([F.size(e) > 0 for e in error_parts])
    field_errors = _only_if(wrong, F.array_sort(F.array_distinct(F.flatten(F.array(*error_parts)))) if error_parts else None, ArrayType(ERROR_TYPE))
    failed = _only_if(_any([cond for cond, _ in failures]), F.array_compact(F.array(*[F.when(cond, label) for cond, label in failures])) if failures else None, ArrayType(StringType()))
    failure_arr = F.concat(F.col("_reasons"), failed)
    edges = F.flatten(F.array(*edge_arrays)) if edge_arrays else F.array()
    kept_edges = sum(edge_counts, F.lit(0)) if edge_counts else F.lit(0)
    kept_vertices = sum((_kept_count(mapping, s.slot) for s in mapping.vertices), F.lit(0))

    stage2 = staged.select(
        *[F.col(f"`{k}`") for k in keep],
        *[F.col(s.slot) for s in mapping.vertices],
        *[F.col(f"_ep{i}") for i in range(len(mapping.edges))],
        edges.alias("_edges"),
        kept_vertices.cast("int").alias("_kept_vertices"),
        kept_edges.cast("int").alias("_kept_edges"),
        field_errors.alias("_field_errors"),
        failure_arr.alias("_failures"),
    )
    return stage2.withColumn("_accepted", F.size("_failures") == 0)


def props_as_map(props: Column, schema_fields: list[str]) -> Column:
    """Typed element properties as ``map<string,string>``, one shape for every label."""
    return _props_map(props, schema_fields)


def slot_fields(df: DataFrame, slot: str) -> list[str]:
    """The target field names of a slot column of a subgraph frame."""
    return _slot_fields(df, slot)


def _props_map(props: Column, schema_fields: list[str]) -> Column:
    if not schema_fields:
        return F.create_map().cast("map<string,string>")
    return F.map_from_arrays(
        F.array(*[F.lit(n) for n in schema_fields]),
        F.array(*[props[n].cast("string") for n in schema_fields]),
    )


def _slot_fields(df: DataFrame, slot: str) -> list[str]:
    return df.schema[slot].dataType.elementType["props"].dataType.fieldNames()


def label_types(sub: DataFrame, mapping: Mapping) -> dict[str, DataType]:
    """Per vertex label with properties, the type of its properties as one struct."""
    types: dict[str, DataType] = {}
    for s in mapping.vertices:
        props = sub.schema[s.slot].dataType.elementType["props"].dataType
        if props.fields and types.setdefault(s.label, props).simpleString() != props.simpleString():
            raise ValueError(f"mapping {mapping.name}: slots of label {s.label!r} have different properties")
    return types


def _vertex_struct(s: VertexSlot, fields: list[str], types: dict[str, DataType] | None = None):
    def make(e: Column) -> Column:
        if types is None:
            props = [_props_map(e["props"], fields).alias("properties")]
        else:
            props = [(e["props"] if label == s.label else F.lit(None)).cast(t).alias(label) for label, t in types.items()]
        return F.struct(
            F.lit(s.slot).alias("slot"), F.lit(s.label).alias("label"), e["pos"].alias("pos"),
            e["identity"].alias("identity"), F.lit(s.always_create).alias("always_create"),
            e["valid"].alias("valid"), *props)
    return make


def vertices_of(sub: DataFrame, mapping: Mapping, keep: list[str], only_valid: bool = True, typed: bool = False) -> DataFrame:
    """One row per surviving vertex: ``keep`` columns, slot, label, pos, identity, always_create and its
    properties as ``map<string,string>``, or when ``typed`` as one struct column per label, null but for its
    own. One explode over all slots, so the source is read once."""
    parts, types = [], label_types(sub, mapping) if typed else None
    for s in mapping.vertices:
        fields = _slot_fields(sub, s.slot)
        if s.is_array:
            arr = F.filter(F.col(s.slot), _ok) if only_valid else F.col(s.slot)
            parts.append(F.transform(arr, _vertex_struct(s, fields, types)))
        else:
            e = _single(s.slot)
            one = F.array(_vertex_struct(s, fields, types)(e))
            parts.append(keep_if(_ok(e), one) if only_valid else one)
    return sub.select(*[F.col(f"`{k}`") for k in keep], F.inline(F.concat(*parts)))


def typed_vertices(sub: DataFrame, slot: str, keep: list[str], only_valid: bool = True) -> DataFrame:
    """The vertices of one slot with typed property columns, ready for a per-label table."""
    arr = F.filter(F.col(slot), _ok) if only_valid else F.col(slot)
    return (sub.select(*[F.col(f"`{k}`") for k in keep], F.posexplode(arr).alias("_i", "_e"))
            .select(*keep, F.col("_e.pos").alias("pos"), F.col("_e.identity").alias("identity"),
                    F.col("_e.valid").alias("valid"), "_e.props.*"))


def edges_of(sub: DataFrame, mapping: Mapping, keep: list[str], only_ok: bool = True) -> DataFrame:
    """One row per kept edge: ``keep`` columns, rule, label, both ends (slot, pos) and props."""
    ep_fields = {i: sub.schema[f"_ep{i}"].dataType["props"].dataType.fieldNames() for i in range(len(mapping.edges))}
    props_by_rule = F.array(*[_props_map(F.col(f"_ep{i}")["props"], ep_fields[i]) for i in range(len(mapping.edges))])
    out = sub.select(*[F.col(f"`{k}`") for k in keep], props_by_rule.alias("_eprops"), F.inline("_edges"))
    if only_ok:
        out = out.where(F.col("ok"))
    return (out.withColumn("properties", F.element_at("_eprops", F.col("rule") + 1))
            .drop("_eprops", "ends_ok"))


def count_vertices(mapping: Mapping | None = None) -> Column:
    """Surviving vertices per record, computed without exploding."""
    return F.col("_kept_vertices")


def count_edges() -> Column:
    """Kept edges per record, computed without exploding."""
    return F.col("_kept_edges")


def reasons_of(errors: Column | None = None) -> Column:
    """Field errors as ``code:source`` texts (``code:element.field`` without a plain source)."""
    errors = F.col("_field_errors") if errors is None else errors
    return F.transform(errors, lambda e: F.concat(e["code"], F.lit(":"), F.coalesce(e["source"], F.concat(e["element"], F.lit("."), e["field"]))))
