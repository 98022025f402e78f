"""Graph repair, parties, store comparison and strict properties on small rows made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from graphloom.mapping import Mapping, target_field, target_schema
from graphloom.operators.repair import repair, undo_batch
from graphloom.operators.subgraph import build_subgraphs
from graphloom.plans import declarations, parties, stored_graph, transfer_reports

VERTEX = "vertex_id long, label string, graph_name string, identity string, batch_id long"
EDGE = "edge_id long, src_id long, dst_id long, label string, graph_name string, batch_id long"


def _graph(spark):
    vertices = [(1, "p", "g", "x", 1), (2, "p", "g", "x", 2), (3, "q", "g", "x", 1), (4, "p", "h", "x", 1), (5, "p", "g", None, 2), (6, "p", "g", None, 2)]
    edges = [(1, 2, 5, "e", "g", 1), (2, 1, 2, "e", "g", 2), (3, 4, 5, "e", "g", 1), (4, 5, 99, "e", "g", 1), (5, 2, 5, "e", "g", 2)]
    return spark.createDataFrame(vertices, VERTEX), spark.createDataFrame(edges, EDGE)


def test_repair_merges_equal_vertices_and_changes_nothing_the_second_time(spark):
    fixed = repair(*_graph(spark))
    assert {(r.vertex_id, r.absorbed) for r in fixed.vertices.collect()} == {(1, 1), (3, 0), (4, 0), (5, 0), (6, 0)}
    edges = {(r.edge_id, r.src_id, r.dst_id) for r in fixed.edges.collect()}
    assert edges == {(1, 1, 5), (2, 1, 1), (5, 1, 5)} and {r.edge_id for r in fixed.dropped.collect()} == {3, 4}
    assert {r.vertex_id for r in fixed.index.collect()} == {1, 3, 4}
    again = repair(fixed.vertices.drop("absorbed"), fixed.edges)
    assert {(r.edge_id, r.src_id, r.dst_id) for r in again.edges.collect()} == edges
    assert again.dropped.count() == 0 and again.vertices.where("absorbed > 0").count() == 0 and again.vertices.count() == 5


def test_undoing_a_batch_keeps_what_others_use(spark):
    vertices, edges = _graph(spark)
    index = spark.createDataFrame([("x", 2, "g", 2), ("y", 6, "g", 1)], "identity string, vertex_id long, graph_name string, batch_id long")
    left = undo_batch(vertices, edges, index, 2)
    assert [{r[0] for r in t.collect()} for t in (left[0], left[1])] == [{1, 2, 3, 4, 5}, {1, 3, 4}]  # batch 1 has edges at 2 and 5
    assert {r.vertex_id for r in left[2].collect()} == {2}


def test_parties_are_joined_through_others(spark):
    rows = [(1, "g", "a", "n1", "p1"), (2, "g", "b", "n1", "p1"), (3, "g", "b", "n2", "p2"), (4, "g", "c", "n3", "p2"), (5, "g", "d", "n1", "p4"), (6, "h", "a", "n1", "p2")]
    sides = spark.createDataFrame([(r, g, i * 40, n, p) for r, g, i, n, p in rows], "record_id long, graph_name string, identifier string, person string, place string")
    assert {r.record_id: r.party[0] for r in parties.resolve_parties(sides).collect()} == {1: "a", 2: "a", 3: "a", 4: "a", 5: "d", 6: "a"}


def test_only_exact_forms_are_read(spark):
    texts = ["5000", "-1.5", "5000d", " 5", "5\n", "1e3", ".5", "٣", "2147483648", "2026-02-28 23:59:59", "2026-02-29 00:00:00", "2026-3-01 00:00:00", "2026-01-01 24:00:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", declarations.strict_number(F.col("t")), declarations.strict_int(F.col("t")), declarations.strict_time(F.col("t")).cast("long")).collect()
    got = {r[0]: tuple(r[1:]) for r in rows if any(x is not None for x in r[1:])}
    last = int(dt.datetime(2026, 2, 28, 23, 59, 59, tzinfo=dt.timezone.utc).timestamp())
    assert got == {"5000": (5000.0, 5000, None), "-1.5": (-1.5, None, None), "2147483648": (2147483648.0, None, None), "2026-02-28 23:59:59": (None, None, last)}


def test_a_document_finds_arrays_records_and_absent_paths_by_itself(spark):
    schemas = {"Tag": target_schema(target_field("tag", nullable=True)), "Box": target_schema(target_field("in", target_schema(target_field("size", nullable=True)), nullable=True))}
    vertex = lambda slot, schema, path, props=(): {"vertexMappingId": slot, "vertexSchemaName": schema, "sourceRecordPath": path,
                                                   "properties": [{"graphPropertyName": t, "sourcePropertyName": s, "defaultValue": d} for t, s, d in props]}
    text = json.dumps({"subject": "t", "vertices": [vertex("tags", "Tag", "/tags"), vertex("box", "Box", "/box", [("/in/size", "/s", "none")]),
                                                    vertex("gone", "Tag", "/gone"), vertex("each", "Tag", "/boxes", [("/tag", "/absent/path", "fixed")])], "edges": []})
    rows = spark.createDataFrame([(1, ["a", "b"], ("",), [("1",), None])], "id long, tags array<string>, box struct<s:string>, boxes array<struct<s:string>>")
    got = build_subgraphs(rows, Mapping.from_document(text, rows.schema, schemas), keep=["id"]).first()
    assert [e.props.tag for e in got.tags] == ["a", "b"] and [e.props["in"].size for e in got.box] == ["none"]
    assert [e.present for e in got.gone] == [False] and [e.props.tag for e in got.each] == ["fixed", "fixed"]


def test_amounts_that_are_not_finite_are_left_out(spark, tmp_path):
    rows = [(k, "transaction", "g", {"AmountSent": a}) for k, a in enumerate(("NaN", "Infinity", "1000", "999", "x"))]
    spark.createDataFrame(rows, "vertex_id long, label string, graph_name string, properties map<string,string>").write.parquet(f"{tmp_path}/graph_vertices.parquet")
    spark.createDataFrame([], EDGE).write.parquet(f"{tmp_path}/graph_edges.parquet")
    assert [r.vertex_id for r in stored_graph.edge_filter_by_property(spark, str(tmp_path)).collect()] == [2]


def test_expressions_read_the_record_and_its_batch(spark, tmp_path):
    spark.createDataFrame([(1, 7, "A", "B", 50.0), (2, 7, "A", None, None)], "record_id long, batch_id long, SenderCountry string, ReceiverCountry string, AmountSent double").write.parquet(f"{tmp_path}/transfers.parquet")
    batch = [(7, "g", "transfer", dt.datetime(2026, 1, 1), {"filename": "f"})]
    spark.createDataFrame(batch, "batch_id long, graph_name string, transition_name string, arrived_at timestamp, attributes map<string,string>").write.parquet(f"{tmp_path}/batches.parquet")
    rows = {r.record_id: (r.corridor, r.amount_band, r.channel, r.source_file) for r in transfer_reports.computed_property(spark, str(tmp_path)).collect()}
    assert rows == {1: ("A->B", "small", None, "f"), 2: ("A", None, None, "f")}
    anchors = transfer_reports.anchor_vertices(spark, str(tmp_path)).collect()
    assert len({r.anchor_id for r in anchors}) == 6 and {r.label for r in anchors} == {"IngestEntity", "SystemEntity"}
