"""Whole transfer loads: a rerun adds nothing, and two increments equal one load."""

import tempfile

from pyspark.sql import functions as F

from helpers import sf_dir
from graphloom.plans import transfer as T
from graphloom.sources.feeds import owned_records, owned_records_in_place, read_table, with_delivery
from graphloom.sources.sinks import GraphStore
from graphloom.streaming.transfers import ingest_epoch, read_epoch_metrics, read_ingest_summary


def _counts(spark, store):
    v = store.read(spark, "vertices")
    return {
        "vertices": sorted((r.label, r["count"]) for r in v.groupBy("label").count().collect()),
        "edges": store.read(spark, "edges").count(),
        "index": store.read(spark, "identity_index").count(),
        "distinct_vertex_ids": v.select("vertex_id").distinct().count(),
        "vertex_rows": v.count(),
    }


def test_rerun_adds_nothing_and_edges_have_both_ends(spark):
    root = sf_dir("sf0.001")
    store = GraphStore(tempfile.mkdtemp(prefix="store-"))
    records = T.transfer_records(spark, root)
    index = read_table(spark, root, "identity_index")
    T.load_transfers(spark, records, index, store, run_at="2026-03-01T00:00:00")
    first = _counts(spark, store)
    T.load_transfers(spark, records, index, store, run_at="2026-03-01T00:00:00")
    assert _counts(spark, store) == first
    assert first["distinct_vertex_ids"] == first["vertex_rows"]
    v = store.read(spark, "vertices").select("vertex_id")
    stored = index.select("vertex_id")
    ends = store.read(spark, "edges").select(F.explode(F.array("src_id", "dst_id")).alias("vertex_id"))
    assert ends.join(v.unionByName(stored), "vertex_id", "left_anti").count() == 0
    assert v.join(stored, "vertex_id").count() == 0  # new ids never collide with stored ones


def test_split_batches_and_a_retry_equal_one_load(spark, tmp_path):
    root = sf_dir("sf0.001")
    rows = with_delivery(read_table(spark, root, "transfers"), read_table(spark, root, "batches"))
    index = read_table(spark, root, "identity_index")
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    ingest_epoch(spark, rows, 0, index, once)
    # Every delivered batch is split between the two micro-batches, later records first.
    ingest_epoch(spark, rows.where("record_id % 2 = 1"), 0, index, twice)
    for _ in range(2):
        ingest_epoch(spark, rows.where("record_id % 2 = 0"), 1, index, twice)
    assert _counts(spark, GraphStore(once)) == _counts(spark, GraphStore(twice))
    a, b = (sorted(map(tuple, read_ingest_summary(spark, x).collect())) for x in (once, twice))
    assert a == b
    per_batch = read_epoch_metrics(spark, twice).orderBy("micro_batch").collect()
    assert [r.micro_batch for r in per_batch] == [0, 1] and sum(r.records for r in per_batch) == len(a)
    assert sum(r.new_vertices for r in per_batch) == sum(r[2] for r in a) and sum(r.edges for r in per_batch) == sum(r[4] for r in a)


def test_only_repeated_records_leave_the_task_that_reads_them(spark, tmp_path):
    rows = [(i % 90 if i < 100 else None, i % 7, f"text {i % 90} {i % 7}") for i in range(103)]
    path = str(tmp_path / "records.parquet")
    spark.createDataFrame(rows, "record_id long, batch_id long, text string").repartition(8).write.parquet(path)
    batches = spark.range(5).selectExpr("id AS batch_id", "'g' AS graph_name", "'transfer' AS transition_name", "timestamp_seconds(100 - id) AS arrived_at", "map() AS attributes")
    records = spark.read.parquet(path)
    assert sorted(map(str, owned_records_in_place(records, batches).collect())) == sorted(map(str, owned_records(records, batches).collect()))
    found = owned_records_in_place(records.withColumn("read_by", F.spark_partition_id()), batches).select("record_id", "read_by", F.spark_partition_id().alias("held_by"))
    assert {r.record_id for r in found.collect() if r.read_by == r.held_by} == set(range(10, 90))
