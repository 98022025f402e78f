"""Changing a stored graph as a whole: merging equal vertices, leaving out dangling edges, undoing a batch.

The graph is the tables of :mod:`graphloom.operators.graph`. Nothing is changed in place: every function returns
the tables as they should be.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.identity import lookup_split_hot

SAME = ["graph_name", "label", "identity"]


@dataclass(frozen=True)
class Repaired:
    vertices: DataFrame   # the surviving ones, with ``absorbed``: how many others were merged into each
    edges: DataFrame      # those with both ends, moved to the survivors
    dropped: DataFrame    # the other edges, as they were
    index: DataFrame      # identity, vertex_id, graph_name and batch_id of the survivors


def survivors(vertices: DataFrame) -> DataFrame:
    """Each vertex with the ``survivor`` it merges into, which may be itself: the smallest id of its graph, label and
    identity. Vertices without an identity stay as they are. Identities with very many copies are looked up by
    broadcast, never gathered in one task."""
    named = vertices.where("identity is not null").select("vertex_id", *SAME)
    groups = named.groupBy(*SAME).agg(F.min("vertex_id").alias("survivor"), F.count(F.lit(1)).alias("copies")).checkpoint()
    merged = lookup_split_hot(named, groups.where("copies > 1"), SAME, "copies").select("vertex_id", "survivor")
    return vertices.select("vertex_id", "graph_name").join(merged, "vertex_id", "left").withColumn("survivor", F.coalesce("survivor", "vertex_id"))


def with_ends(edges: DataFrame, ends: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(edges whose ends are both in ``ends`` under the edge's own graph, moved to the ends' ``survivor``; the others)."""
    found = edges
    for side in ("src", "dst"):
        found = found.join(ends.select(F.col("vertex_id").alias(f"{side}_id"), "graph_name", F.col("survivor").alias(f"_{side}")), [f"{side}_id", "graph_name"], "left")
    found = found.checkpoint()
    whole = F.col("_src").isNotNull() & F.col("_dst").isNotNull()
    moved = found.where(whole).withColumns({"src_id": F.col("_src"), "dst_id": F.col("_dst")})
    return moved.select(*edges.columns), found.where(~whole).select(*edges.columns)


def repair(vertices: DataFrame, edges: DataFrame) -> Repaired:
    """Merge vertices of equal identity and drop edges that lack an end. Repairing again changes nothing."""
    ends = survivors(vertices).checkpoint()
    absorbed = ends.where("vertex_id <> survivor").groupBy(F.col("survivor").alias("vertex_id")).agg(F.count(F.lit(1)).alias("absorbed"))
    kept = (vertices.join(ends.where("vertex_id = survivor").select("vertex_id"), "vertex_id", "left_semi")
            .join(absorbed, "vertex_id", "left").withColumn("absorbed", F.coalesce("absorbed", F.lit(0))))
    moved, dropped = with_ends(edges, ends)
    return Repaired(kept, moved, dropped, kept.where("identity is not null").select("identity", "vertex_id", "graph_name", "batch_id"))


def degrees(edges: DataFrame) -> DataFrame:
    """Per vertex with edges: ``out_edges`` and ``in_edges``; a self-loop counts in both."""
    ends = F.array(F.struct(F.col("src_id").alias("vertex_id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                   F.struct(F.col("dst_id").alias("vertex_id"), F.lit(0).alias("o"), F.lit(1).alias("i")))
    return edges.select(F.inline(ends)).groupBy("vertex_id").agg(F.sum("o").alias("out_edges"), F.sum("i").alias("in_edges"))


def batches_at(edges: DataFrame) -> DataFrame:
    """Per vertex with edges, the first and last id among the batches that wrote them."""
    return (edges.select("batch_id", F.explode(F.array("src_id", "dst_id")).alias("vertex_id"))
            .groupBy("vertex_id").agg(F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch")))


def undo_batch(vertices: DataFrame, edges: DataFrame, index: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The vertices, edges and index entries that remain without a batch: its edges go, and those of its vertices that no
    other batch's edge has as an end, with every entry that names them."""
    kept = edges.where(F.col("batch_id") != batch_id)
    own = vertices.where(F.col("batch_id") == batch_id).select("vertex_id")
    gone = own.join(kept.select(F.explode(F.array("src_id", "dst_id")).alias("vertex_id")), "vertex_id", "left_anti").checkpoint()
    return vertices.join(gone, "vertex_id", "left_anti"), kept, index.join(gone, "vertex_id", "left_anti")
