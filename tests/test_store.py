"""Loads read their present input, and what they set aside can be loaded again."""

from pathlib import Path

import pytest
from helpers import sf_dir
from pyspark.sql import functions as F

from graphloom.mapping import Mapping, Prop, VertexSlot, target_field, target_schema
from graphloom.operators.subgraph import build_subgraphs, vertices_of
from graphloom.plans import transfer as T
from graphloom.plans.transfer_reports import transfer_graph_load, transfer_subgraph_dump
from graphloom.sources.feeds import owned_records, read_table
from graphloom.sources.sinks import GraphStore
from graphloom.streaming.transfers import transfer_stream_dump


def _tables(spark, folder):
    for name in ("transfers", "batches", "identity_index"):
        read_table(spark, sf_dir(), name).write.parquet(f"{folder}/{name}.parquet")


def test_a_second_load_sees_rows_added_under_the_same_path(spark, tmp_path):
    _tables(spark, tmp_path)
    before = transfer_graph_load(spark, str(tmp_path)).count()
    read_table(spark, sf_dir(), "transfers").limit(1).withColumn("record_id", F.lit(10**12)).write.mode("append").parquet(f"{tmp_path}/transfers.parquet")
    assert transfer_graph_load(spark, str(tmp_path)).count() == before + 1


def test_rejected_transfers_load_once_mended(spark, tmp_path):
    _tables(spark, tmp_path)
    store = T.load_store(spark, str(tmp_path))
    source = read_table(spark, str(tmp_path), "transfers")
    rejects = store.read(spark, "rejects")
    assert set(rejects.columns) == {*source.columns, "reasons", "epoch"}
    broken = rejects.where("size(reasons) = 1 and reasons[0] = 'missing:AmountSent'")
    assert broken.count() > 0
    mended = owned_records(broken.select(source.columns).fillna(5.0, ["AmountSent"]), read_table(spark, str(tmp_path), "batches"))
    plan = T.load_transfers(spark, mended, store.read(spark, "identity_index"), GraphStore(str(tmp_path / "again")))
    assert {r.status for r in plan.summary.collect()} == {"loaded"}


def test_graph_names_stay_text(spark, tmp_path):
    store = GraphStore(str(tmp_path / "graph"))
    store.update_identity_index(spark.createDataFrame([("a", 1, "007", 5), ("b", 2, "8", 5)], "identity string, vertex_id long, graph_name string, batch_id long"))
    assert store.read(spark, "identity_index") is None
    store.commit(spark)
    assert {r.graph_name for r in store.read(spark, "identity_index").collect()} == {"007", "8"}


def test_a_default_stands_in_for_an_absent_path(spark):
    mapping = Mapping("tag", vertices=(VertexSlot("tag", "tag", schema=target_schema(target_field("kind")), props=(Prop("kind", "/kind", default="plain"),)),))
    rows = vertices_of(build_subgraphs(spark.range(1), mapping, keep=["id"]), mapping, ["id"]).collect()
    assert [r.properties["kind"] for r in rows] == ["plain"]


def test_a_repeated_load_replaces_the_earlier_attempt_whole(spark, tmp_path):
    entry = "identity string, vertex_id long, graph_name string, batch_id long"
    for graph, finished in (("a", True), ("b", True), ("c", False)):
        store = GraphStore(str(tmp_path / "graph"))
        store.update_identity_index(spark.createDataFrame([(graph, 1, graph, 5)], entry))
        if finished:
            store.commit(spark)
    later = GraphStore(store.root, epoch=1)
    later.update_identity_index(spark.createDataFrame([("d", 2, "d", 5)], entry))
    later.commit(spark)
    assert {r.graph_name for r in store.read(spark, "identity_index").collect()} == {"b", "d"}
    assert {r.graph_name for r in store.read(spark, "identity_index", before=1).collect()} == {"b"}


def test_each_label_has_a_typed_table(spark, tmp_path):
    _tables(spark, tmp_path)
    store = T.load_store(spark, str(tmp_path))
    payments = store.read_label(spark, "transaction")
    assert dict(payments.dtypes)["AmountSent"] == "double" and dict(payments.dtypes)["graph_name"] == "string"
    loaded = read_table(spark, sf_dir(), "transfers").join(payments.select("record_id", F.col("AmountSent").alias("amount")), "record_id")
    assert loaded.where("amount = AmountSent").count() == loaded.count() >= payments.count() > 0
    assert store.read_label(spark, "person").where("FirstName is null").count() == 0
    assert "FirstName" not in store.read_label(spark, "location").columns


def test_a_load_takes_little_room(spark, tmp_path):
    """Receipts are compressed, and so are the rows kept between steps."""
    kept = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    before = set(kept.rglob("*"))
    store = T.load_store(spark, sf_dir("sf0.01"))
    new = [p for p in set(kept.rglob("*")) - before if p.is_file()]
    assert sum(p.stat().st_size for p in new) < 1000 * store.read(spark, "summary").where("counted is null").count()
    assert {"".join(p.suffixes[-2:]) for p in new if "receipts" in str(p) and p.name.startswith("part-")} == {".json.gz"}


@pytest.mark.parametrize("dump", [transfer_subgraph_dump, transfer_stream_dump])
def test_dumped_documents_are_compressed(spark, dump):
    kept = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    before = set(kept.rglob("*"))
    documents = dump(spark, sf_dir("sf0.001")).count()
    written = [p for p in set(kept.rglob("documents/part-*")) - before if p.stat().st_size]
    assert {"".join(p.suffixes[-2:]) for p in written} == {".json.gz"}
    assert sum(p.stat().st_size for p in written) < 1000 * documents
