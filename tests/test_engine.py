"""The mapping engine on small records built here, odd ones included (all values made up for the test)."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType

from graphloom.functions.identity import identity_text, plain_identity
from graphloom.mapping import EdgeRule, Mapping, Prop, VertexSlot, target_field, target_schema
from graphloom.operators.subgraph import build_subgraphs, edges_of, vertices_of

PERSON = target_schema(target_field("firstName"), target_field("lastName"))


def test_plain_identity_matches_known_vectors(spark):
    row = spark.range(1).select(
        plain_identity({"firstName": F.lit("Jane"), "lastName": F.lit("Doe")}).alias("a"),
        plain_identity({"lastName": F.lit("Smith"), "firstName": F.lit("John")}).alias("b"),
        plain_identity({"PersonFullName": F.lit("John Brown Smith")}).alias("c"),
        plain_identity({}).alias("d"),
        identity_text({"b": F.lit(None).cast("string"), "a": F.lit("x")}).alias("t"),
    ).first()
    assert row.a == "31fb1c47195f2fe9143b2fa416105e44245e1a4d"
    assert row.b == "e02a38a3847caf569d34f20ef6b658ebc21b0b06"
    assert row.c == "8474358bc34a82c5c3db05e2db7e046817c1d82e"
    assert row.d == "da39a3ee5e6b4b0d3255bfef95601890afd80709"
    assert row.t == "a:x;b:null;"


def _people(spark):
    # Made up for the test: a clean row, a row with an empty last name, a row with blanks.
    return spark.createDataFrame(
        [(1, "Jane", "Doe", "Ann", "Lee"), (2, "John", "", "Bo", "Wu"), (3, " ", "Roe", None, "Kim")],
        "id long, f1 string, l1 string, f2 string, l2 string")


def _pair_mapping(required_edge: bool, required_vertex: bool = False) -> Mapping:
    return Mapping("pair", vertices=(
        VertexSlot("a", "person", schema=PERSON, required=required_vertex, props=(Prop("firstName", "f1"), Prop("lastName", "l1"))),
        VertexSlot("b", "person", schema=PERSON, props=(Prop("firstName", "f2"), Prop("lastName", "l2")))),
        edges=(EdgeRule("knows", "a", "b", required=required_edge),))


def test_optional_edge_with_missing_end_is_dropped(spark):
    sub = build_subgraphs(_people(spark), _pair_mapping(required_edge=False), keep=["id"])
    got = {r.id: (r._accepted, r._kept_vertices, r._kept_edges) for r in sub.collect()}
    assert got == {1: (True, 2, 1), 2: (True, 1, 0), 3: (True, 1, 0)}


def test_required_edge_with_missing_end_fails_record(spark):
    sub = build_subgraphs(_people(spark), _pair_mapping(required_edge=True), keep=["id"])
    got = {r.id: r._accepted for r in sub.collect()}
    assert got == {1: True, 2: False, 3: False}
    errors = {r.id: [(e.element, e.field, e.code, e.value) for e in r._field_errors] for r in sub.collect()}
    assert errors[2] == [("a", "lastName", "missing", "")]
    assert errors[3] == [("b", "firstName", "missing", None)]


def test_blank_text_is_a_value(spark):
    sub = build_subgraphs(_people(spark), _pair_mapping(required_edge=False), keep=["id"])
    vs = vertices_of(sub, _pair_mapping(required_edge=False), ["id"]).where("id = 3").collect()
    assert [(v.slot, v.properties["firstName"]) for v in vs] == [("a", " ")]


def test_required_vertex_fails_record(spark):
    sub = build_subgraphs(_people(spark), _pair_mapping(required_edge=False, required_vertex=True), keep=["id"])
    assert {r.id: r._accepted for r in sub.collect()} == {1: True, 2: False, 3: True}


def test_defaults_casts_and_last_rule_wins(spark):
    # Made up for the test: a count given as text, one unparsable, one empty.
    df = spark.createDataFrame([(1, "7", "x"), (2, "seven", "y"), (3, "", "")], "id long, n string, s string")
    schema = target_schema(target_field("count", LongType()), target_field("label"), target_field("kind", default="plain"),
                           target_field("tags", ArrayType(StringType())))
    mapping = Mapping("casts", vertices=(VertexSlot("v", "thing", schema=schema, props=(
        Prop("count", "n", default="-1"), Prop("label", "s"), Prop("label", "s", default="fallback"), Prop("tags", "s", default="none"))),))
    sub = build_subgraphs(df, mapping, keep=["id"])
    rows = {r.id: r for r in sub.collect()}
    p1, p2, p3 = (rows[i].v[0].props for i in (1, 2, 3))
    assert (p1["count"], p1["label"], p1["kind"], p1["tags"]) == (7, "x", "plain", ["x"])
    assert p2["count"] is None and [e.code for e in rows[2]._field_errors] == ["cast"]
    assert (p3["count"], p3["label"], p3["tags"]) == (-1, "fallback", ["none"])


def test_arrays_keep_positions_and_empty_arrays_give_nothing(spark):
    # Made up for the test: ragged, empty and null arrays, with empty elements.
    df = spark.createDataFrame([(1, ["a", "", "c"], ["p", "q"]), (2, [], ["p"]), (3, None, None), (4, ["", None], ["x"])],
                               "id long, nicks array<string>, phones array<string>")
    nick = target_schema(target_field("nick"))
    phone = target_schema(target_field("phone"))
    optional = Mapping("cross", vertices=(
        VertexSlot("n", "nick", schema=nick, array="nicks"), VertexSlot("p", "phone", schema=phone, array="phones")),
        edges=(EdgeRule("alias_of", "n", "p", required=False),))
    sub = build_subgraphs(df, optional, keep=["id"])
    es = edges_of(sub, optional, ["id"]).collect()
    assert sorted((e.id, e.src_pos, e.dst_pos) for e in es) == [(1, 0, 0), (1, 0, 1), (1, 2, 0), (1, 2, 1)]
    assert {r.id: r._accepted for r in sub.collect()} == {1: True, 2: True, 3: True, 4: True}
    required = Mapping("cross", vertices=optional.vertices, edges=(EdgeRule("alias_of", "n", "p", required=True),))
    sub = build_subgraphs(df, required, keep=["id"])
    assert {r.id: r._accepted for r in sub.collect()} == {1: False, 2: True, 3: True, 4: False}


def test_struct_slot_as_it_stands_and_null_struct(spark):
    df = spark.createDataFrame([(1, ("x", "")), (2, None)], "id long, addr struct<street:string, city:string>")
    mapping = Mapping("nested", vertices=(VertexSlot("a", "address", struct="addr"),))
    sub = build_subgraphs(df, mapping, keep=["id"])
    vs = vertices_of(sub, mapping, ["id"]).collect()
    assert [(v.id, v.properties["street"], v.properties["city"]) for v in vs] == [(1, "x", "")]


def test_mapping_errors_are_raised_when_built(spark):
    df = _people(spark)
    with pytest.raises(ValueError, match="not in the target schema"):
        build_subgraphs(df, Mapping("bad", vertices=(VertexSlot("a", "person", schema=PERSON, props=(Prop("age", "f1"),)),)))
    with pytest.raises(ValueError, match="does not exist"):
        build_subgraphs(df, Mapping("bad", vertices=(VertexSlot("a", "person", schema=PERSON, props=(Prop("firstName", "nope"),)),)))
    with pytest.raises(ValueError, match="invalid record path"):
        build_subgraphs(df, Mapping("bad", vertices=(VertexSlot("a", "person", schema=PERSON, props=(Prop("firstName", "a..b"),)),)))
    with pytest.raises(ValueError, match="collide"):
        build_subgraphs(df, Mapping("bad", vertices=(VertexSlot("f1", "person", schema=PERSON),)))
    with pytest.raises(ValueError, match="unknown slot"):
        Mapping("bad", vertices=(VertexSlot("a", "person"),), edges=(EdgeRule("x", "a", "b"),))


def test_amount_text_and_doubles(spark):
    df = spark.createDataFrame([(1, 3000.0), (2, None)], "id long, amount double")
    schema = target_schema(target_field("AmountSent", DoubleType()))
    mapping = Mapping("tx", vertices=(VertexSlot("t", "transaction", schema=schema, always_create=True,
                                                 props=(Prop("AmountSent", "amount"),)),))
    rows = {r.id: r for r in build_subgraphs(df, mapping, keep=["id"]).collect()}
    assert rows[1].t[0].valid and rows[1].t[0].identity is None
    assert not rows[2].t[0].valid
