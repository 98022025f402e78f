"""What jobs write beside the report they return."""

import glob
import os

from pyspark.sql import functions as F

from graphloom.plans import  transfer, transfer_reports
from graphloom.plans.documents import subgraph_documents
from graphloom.session import work_dir
from graphloom.sources.feeds import read_table
from graphloom.sources.sinks import GraphStore
from helpers import sf_dir


def written(spark, job, table):
    """A table of the job's latest run."""
    latest = max(glob.glob(f"{work_dir(spark)}/graphloom/{job}/*"), key=os.path.getmtime)
    return spark.read.parquet(f"{latest}/{table}")


def store_of(spark, job, ids="long"):
    return GraphStore(max(glob.glob(f"{work_dir(spark)}/graphloom/{job}/*"), key=os.path.getmtime), ids=ids)


def test_each_graph_has_its_own_partition(spark):
    routed = transfer_reports.route_by_graph(spark, sf_dir())
    assert not any("/receipts/" in f for f in routed.inputFiles())  # six rows per record, which would all be shuffled
    report = {(r.graph_name, r.label): r.vertices for r in routed.collect()}
    store = store_of(spark, "route_by_graph")
    held = store.read(spark, "vertices").where("identity is not null").groupBy("graph_name", "label").count().collect()
    assert {(r.graph_name, r.label): r["count"] for r in held} == report and report
    graphs = {name for name, _ in report}
    for table in ("edges", "vertices/label=person"):
        assert {os.path.basename(f) for f in glob.glob(f"{store.root}/{table}/*/*/graph_name=*")} == {f"graph_name={g}" for g in graphs}


def test_increment_inserts_only_absent_vertices_and_appends_edges(spark):
    merged = transfer_reports.transfer_incremental_merge(spark, sf_dir())
    store = store_of(spark, "transfer_merge")
    inserted = store.read(spark, "vertices").where("identity is not null")
    assert inserted.count() == merged.where("not stored").count()
    assert store.read(spark, "vertices").join(read_table(spark, sf_dir(), "graph_vertices").select("vertex_id"), "vertex_id").count() == 0
    assert store.read(spark, "identity_index").count() == inserted.count()
    edges = store.read(spark, "edges").select("edge_id")
    assert edges.distinct().count() == edges.count() > 0
    assert edges.join(read_table(spark, sf_dir(), "graph_edges"), "edge_id").count() == 0


def test_writer_results_extend_the_identity_index(spark):
    responses = transfer_reports.custom_writer_hook(spark, sf_dir())
    index = written(spark, "custom_writer", "identity_index")
    assert responses.where("ok").count() and index.count() == index.select("graph_name", "identity").distinct().count() > 0


def test_subgraph_documents_of_single_slots_need_no_lambdas(spark):
    """Spark evaluates lambdas, and whatever they are given, outside generated code, so a record without arrays must not
    meet any on its way into a document."""
    records = transfer.any_copy_transfers(spark, sf_dir())
    documents = subgraph_documents(transfer.transfer_subgraphs(records, with_batches=False), transfer.TRANSFER)
    before = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", "10000")
    try:
        built = documents._jdf.queryExecution().analyzed().toString().splitlines()[0]
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", before)
    assert "transaction" in built and "lambda" not in built
    made = documents.select(F.size("newVertices"), F.size("edges")).distinct().collect()
    assert [tuple(r) for r in made] == [(10, 17)]
