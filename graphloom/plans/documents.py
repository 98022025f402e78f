"""A record's subgraph as one JSON document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.mapping import Mapping, VertexSlot
from graphloom.operators.subgraph import keep_if, props_as_map, slot_fields

EDGES = "array<struct<label:string,from:string,from_pos:int,to:string,to_pos:int>>"
DOCUMENT = f"newVertices array<struct<slot:string,pos:int,label:string,identity:string,properties:map<string,string>>>, edges {EDGES}"


def subgraph_documents(sub: DataFrame, mapping: Mapping, keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """One document per accepted record: its new vertices, anchors included, and its edges by slot and position.

    Only array slots are walked with lambdas, which Spark evaluates outside generated code."""

    def kept(e: Column) -> Column:
        return e["present"] & e["valid"]

    def vertices(slot: VertexSlot) -> Column:
        fields = slot_fields(sub, slot.slot)

        def vertex(e: Column) -> Column:
            return F.struct(F.lit(slot.slot).alias("slot"), e["pos"].alias("pos"), F.lit(slot.label).alias("label"), e["identity"].alias("identity"),
                            props_as_map(e["props"], fields).alias("properties"))

        if slot.is_array:
            return F.transform(F.filter(F.col(slot.slot), kept), vertex)
        return keep_if(kept(F.col(slot.slot)[0]), F.array(vertex(F.col(slot.slot)[0])))

    def edge(label: Column, source: Column, source_pos: Column, target: Column, target_pos: Column) -> Column:
        return F.struct(label.alias("label"), source.alias("from"), source_pos.alias("from_pos"), target.alias("to"), target_pos.alias("to_pos"))

    if any(s.is_array for s in mapping.vertices):
        edges = F.transform(F.filter("_edges", lambda e: e["ok"]), lambda e: edge(e["label"], e["src_slot"], e["src_pos"], e["dst_slot"], e["dst_pos"]))
    else:
        edges = F.concat(F.array().cast(EDGES), *[
            keep_if(kept(F.col(e.src)[0]) & kept(F.col(e.dst)[0]) & F.col(f"_ep{i}")["valid"],
                    F.array(edge(F.lit(e.label), F.lit(e.src), F.col(e.src)[0]["pos"], F.lit(e.dst), F.col(e.dst)[0]["pos"])))
            for i, e in enumerate(mapping.edges)])
    return sub.where("_accepted").select(*keep, F.concat(*[vertices(s) for s in mapping.vertices]).alias("newVertices"), edges.alias("edges"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents written as JSON lines, by record."""
    return spark.read.schema(f"record_id long, {DOCUMENT}").json(path)
