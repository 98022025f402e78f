"""The real parties behind transfers.

Every record brings new sender and receiver entities. Two of them in one graph are the same party if they share their
identifier, or both person and location, and so on through others. The parties are the connected components of a small
graph: identifiers, linked through the (person, location) pairs they were seen with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.identity import plain_identity
from graphloom.operators.graph import connected_components
from graphloom.operators.identity import lookup_split_hot
from graphloom.plans import transfer as T
from graphloom.session import job_dir, stored


def party_sides(accepted: DataFrame) -> DataFrame:
    """One row per accepted record and side, with the identities of its identifier, person and person-and-location."""
    sides = []
    for side, prefix in T.SIDES.items():
        identifier, person, location = (plain_identity({f: F.col(prefix + f) for f in schema.fieldNames()}) for schema in (T.IDENTIFIER, T.PERSON, T.LOCATION))
        sides.append(F.struct(F.lit(side).alias("side"), identifier.alias("identifier"), person.alias("person"), F.concat(person, location).alias("place")))
    return accepted.select("record_id", "graph_name", "AmountSent", F.inline(F.array(*sides)))


def resolve_parties(sides: DataFrame) -> DataFrame:
    """Add ``party`` to each side: the smallest identifier that can be reached from its own.

    Nodes are texts that sort identifiers first, so the smallest node of a component is its smallest identifier."""
    # Graph names come last, as they are the same throughout a component.
    sides = stored(sides.withColumn("_node", F.concat(F.lit("i"), "identifier", "graph_name")), "party_sides")
    links = sides.select(F.col("_node").alias("src"), F.concat(F.lit("p"), "place", "graph_name").alias("dst")).distinct()
    nodes = stored(sides.groupBy("_node").agg(F.count(F.lit(1)).alias("sides")), "party_nodes")
    found = connected_components(nodes.select(F.col("_node").alias("vertex_id")), links).withColumnRenamed("vertex_id", "_node")
    known = stored(nodes.join(found, "_node").select("_node", "sides", F.substring("component", 2, 40).alias("party")), "parties")
    return lookup_split_hot(sides, known, ["_node"], "sides").drop("_node")


def party_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Write the party of each record's sender and receiver. One row per party: its identifiers and persons, and how often and
    how much it sent and received."""
    folder = f"{job_dir(spark, 'party_resolution')}/record_parties"
    source = [f"{prefix}{f}" for prefix in T.SIDES.values() for schema in (T.IDENTIFIER, T.PERSON, T.LOCATION) for f in schema.fieldNames()]
    judged = stored(T.transfer_subgraphs(T.transfer_records(spark, root)).select("record_id", "graph_name", "AmountSent", *source, "_accepted"), "judged_records")
    sides = party_sides(judged.where("_accepted"))
    resolve_parties(sides).write.parquet(folder)
    sent, received = F.col("side") == "sender", F.col("side") == "receiver"
    return spark.read.schema("record_id long, graph_name string, AmountSent double, side string, identifier string, person string, place string, party string").parquet(folder).groupBy("graph_name", "party").agg(
        F.count_distinct("identifier").alias("identifiers"), F.count_distinct("person").alias("persons"),
        F.count_if(sent).alias("sent"), F.count_if(received).alias("received"),
        F.coalesce(F.sum(F.when(sent, F.col("AmountSent"))), F.lit(0.0)).alias("total_sent"),
        F.coalesce(F.sum(F.when(received, F.col("AmountSent"))), F.lit(0.0)).alias("total_received"))
