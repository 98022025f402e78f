"""Upkeep of the graph stored by earlier loads (``graph_vertices``, ``graph_edges``, ``identity_index``): repair after
racing loads, undoing a batch, export for a graph database, and who paid whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators.graph import numeric_property
from graphloom.operators.repair import batches_at, degrees, repair, undo_batch, with_ends
from graphloom.session import job_dir
from graphloom.sources.feeds import read_table


def _zero(name: str):
    return F.coalesce(name, F.lit(0)).cast("long").alias(name)


def stored_graph_repair(spark: SparkSession, root: str) -> DataFrame:
    """Write the repaired graph, the edges left out and a new identity index. One row per surviving vertex: how
    many it absorbed and how many edges it now has."""
    folder = job_dir(spark, "stored_graph_repair")
    fixed = repair(read_table(spark, root, "graph_vertices"), read_table(spark, root, "graph_edges"))
    for name, table in (("graph_vertices", fixed.vertices), ("graph_edges", fixed.edges), ("dropped_edges", fixed.dropped), ("identity_index", fixed.index)):
        table.write.parquet(f"{folder}/{name}.parquet")
    vertices, edges = read_table(spark, folder, "graph_vertices"), read_table(spark, folder, "graph_edges")
    return vertices.join(degrees(edges), "vertex_id", "left").select("vertex_id", "graph_name", "label", "absorbed", _zero("out_edges"), _zero("in_edges"))


STORED_GRAPH_REPAIR_SQL = """
WITH s AS (SELECT *, CASE WHEN identity IS NULL THEN vertex_id ELSE min(vertex_id) OVER (PARTITION BY graph_name, label, identity) END AS survivor FROM graph_vertices),
e AS (SELECT a.survivor AS src, b.survivor AS dst FROM graph_edges x JOIN s a ON a.vertex_id = x.src_id AND a.graph_name = x.graph_name
      JOIN s b ON b.vertex_id = x.dst_id AND b.graph_name = x.graph_name)
SELECT vertex_id, graph_name, label, (SELECT count(*) - 1 FROM s o WHERE o.survivor = s.vertex_id) AS absorbed,
       (SELECT count(*) FROM e WHERE src = s.vertex_id) AS out_edges, (SELECT count(*) FROM e WHERE dst = s.vertex_id) AS in_edges
FROM s WHERE vertex_id = survivor
"""


def batch_undo(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """Write the graph as it is without one batch (``batch_id``, or the latest by id). One row per batch: what undoing it
    alone would remove and keep."""
    vertices, edges, index = (read_table(spark, root, t) for t in ("graph_vertices", "graph_edges", "identity_index"))
    undone = vertices.agg(F.max("batch_id")).first()[0] if batch_id is None else batch_id
    if undone is not None:
        folder = job_dir(spark, "batch_undo")
        for name, table in zip(("graph_vertices", "graph_edges", "identity_index"), undo_batch(vertices, edges, index, undone)):
            table.write.parquet(f"{folder}/{name}.parquet")
    entries = index.groupBy("vertex_id").agg(F.count(F.lit(1)).alias("entries"))
    own = vertices.select("vertex_id", "batch_id").join(batches_at(edges), "vertex_id", "left").join(entries, "vertex_id", "left")
    kept = F.coalesce((F.col("first_batch") != F.col("batch_id")) | (F.col("last_batch") != F.col("batch_id")), F.lit(False))
    per_vertex = own.groupBy("batch_id").agg(F.count_if(~kept).alias("vertices_removed"), F.count_if(kept).alias("vertices_kept"),
                                             F.sum(F.when(~kept, F.col("entries"))).alias("entries_removed"))
    per_edge = edges.groupBy("batch_id").agg(F.count(F.lit(1)).alias("edges_removed"))
    return per_edge.join(per_vertex, "batch_id", "full").select("batch_id", *map(_zero, ("edges_removed", "vertices_removed", "vertices_kept", "entries_removed")))


BATCH_UNDO_SQL = """
WITH ends AS (SELECT src_id AS vertex_id, batch_id FROM graph_edges UNION SELECT dst_id, batch_id FROM graph_edges),
v AS (SELECT *, EXISTS (SELECT 1 FROM ends e WHERE e.vertex_id = g.vertex_id AND e.batch_id <> g.batch_id) AS kept,
             (SELECT count(*) FROM identity_index i WHERE i.vertex_id = g.vertex_id) AS n FROM graph_vertices g),
b AS (SELECT batch_id FROM graph_vertices UNION SELECT batch_id FROM graph_edges)
SELECT batch_id, (SELECT count(*) FROM graph_edges e WHERE e.batch_id = b.batch_id) AS edges_removed,
       (SELECT count(*) FROM v WHERE v.batch_id = b.batch_id AND NOT kept) AS vertices_removed,
       (SELECT count(*) FROM v WHERE v.batch_id = b.batch_id AND kept) AS vertices_kept,
       coalesce((SELECT CAST(sum(n) AS BIGINT) FROM v WHERE v.batch_id = b.batch_id AND NOT kept), 0) AS entries_removed
FROM b
"""


def graph_adjacency_export(spark: SparkSession, root: str) -> DataFrame:
    """Write one JSON document per stored vertex, with its properties and its edges in both directions, into a folder per
    graph; edges without both ends go to ``left_out``. Returns the vertices with the ids of their edges."""
    folder = job_dir(spark, "graph_adjacency_export")
    vertices, edges = read_table(spark, root, "graph_vertices"), read_table(spark, root, "graph_edges")
    whole, left_out = with_ends(edges, vertices.select("vertex_id", "graph_name", F.col("vertex_id").alias("survivor")).checkpoint())
    left_out.write.parquet(f"{folder}/left_out")

    def end(vertex: str, other: str, way: str):
        return F.struct(F.col(vertex).alias("vertex_id"), F.struct("edge_id", "label", "properties", F.col(other).alias("other_id"), F.lit(way).alias("way")).alias("edge"))

    def going(way: str):
        # Properties are maps, which have no order: sort by edge id, which is unique, alone.
        return F.array_sort(F.filter(F.coalesce("edges", none), lambda e: e["way"] == way), lambda a, b: F.when(a["edge_id"] < b["edge_id"], -1).otherwise(1))

    around = (whole.select(F.inline(F.array(end("src_id", "dst_id", "out"), end("dst_id", "src_id", "in"))))
              .groupBy("vertex_id").agg(F.collect_list("edge").alias("edges")))
    none = F.array().cast("array<struct<edge_id:bigint,label:string,properties:map<string,string>,other_id:bigint,way:string>>")
    documents = vertices.join(around, "vertex_id", "left").select(
        "vertex_id", "graph_name", "label", "properties", going("out").alias("out_edges"), going("in").alias("in_edges")).checkpoint()
    trimmed = {name: F.transform(name, lambda e: e.dropFields("way")) for name in ("out_edges", "in_edges")}
    documents.withColumns(trimmed).write.partitionBy("graph_name").json(f"{folder}/documents")
    return documents.withColumns({name: F.transform(name, lambda e: e["edge_id"]) for name in trimmed})


GRAPH_ADJACENCY_EXPORT_SQL = """
WITH e AS (SELECT x.* FROM graph_edges x JOIN graph_vertices a ON a.vertex_id = x.src_id AND a.graph_name = x.graph_name
           JOIN graph_vertices b ON b.vertex_id = x.dst_id AND b.graph_name = x.graph_name),
o AS (SELECT src_id AS vertex_id, list(edge_id ORDER BY edge_id) AS ids FROM e GROUP BY 1),
i AS (SELECT dst_id AS vertex_id, list(edge_id ORDER BY edge_id) AS ids FROM e GROUP BY 1)
SELECT vertex_id, graph_name, label, properties, coalesce(o.ids, []) AS out_edges, coalesce(i.ids, []) AS in_edges
FROM graph_vertices LEFT JOIN o USING (vertex_id) LEFT JOIN i USING (vertex_id)
"""


def party_payment_flows(spark: SparkSession, root: str) -> DataFrame:
    """Who paid whom over stored transactions, how often, how much, and how much came back. Parallel edges
    don't repeat a payment."""
    vertices, edges = read_table(spark, root, "graph_vertices"), read_table(spark, root, "graph_edges")
    amount = numeric_property(F.col("properties"), "AmountSent")
    paid = vertices.where("label = 'transaction'").select(F.col("vertex_id").alias("payment"), "graph_name", amount.alias("amount")).where("amount is not null")
    parties = vertices.where("label = 'SystemEntity'").select("vertex_id", "graph_name")

    def side(label: str, payment: str, party: str, name: str) -> DataFrame:
        hops = edges.where(F.col("label") == label).select("graph_name", F.col(payment).alias("payment"), F.col(party).alias(name)).distinct()
        return hops.join(parties.withColumnRenamed("vertex_id", name), [name, "graph_name"], "left_semi")

    hops = paid.join(side("sent", "dst_id", "src_id", "sender_id"), ["payment", "graph_name"]).join(side("received", "src_id", "dst_id", "receiver_id"), ["payment", "graph_name"])
    flows = hops.groupBy("graph_name", "sender_id", "receiver_id").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("total")).checkpoint()
    back = flows.select("graph_name", F.col("sender_id").alias("receiver_id"), F.col("receiver_id").alias("sender_id"), F.col("total").alias("returned"))
    return flows.join(back, ["graph_name", "sender_id", "receiver_id"], "left").select(
        "sender_id", "receiver_id", "graph_name", "payments", "total", F.coalesce("returned", F.lit(0.0)).alias("returned"))


PARTY_PAYMENT_FLOWS_SQL = """
WITH p AS (SELECT vertex_id, graph_name, TRY_CAST(properties['AmountSent'] AS DOUBLE) AS amount FROM graph_vertices WHERE label = 'transaction'),
hop AS (SELECT DISTINCT p.vertex_id, p.graph_name, p.amount, s.src_id AS sender_id, r.dst_id AS receiver_id FROM p
  JOIN graph_edges s ON s.dst_id = p.vertex_id AND s.label = 'sent' AND s.graph_name = p.graph_name
  JOIN graph_edges r ON r.src_id = p.vertex_id AND r.label = 'received' AND r.graph_name = p.graph_name
  JOIN graph_vertices a ON a.vertex_id = s.src_id AND a.label = 'SystemEntity' AND a.graph_name = p.graph_name
  JOIN graph_vertices b ON b.vertex_id = r.dst_id AND b.label = 'SystemEntity' AND b.graph_name = p.graph_name
  WHERE isfinite(amount)),
f AS (SELECT sender_id, receiver_id, graph_name, count(*) AS payments, sum(amount) AS total FROM hop GROUP BY ALL)
SELECT f.*, coalesce(b.total, 0) AS returned FROM f LEFT JOIN f b ON b.sender_id = f.receiver_id AND b.receiver_id = f.sender_id AND b.graph_name = f.graph_name
"""
