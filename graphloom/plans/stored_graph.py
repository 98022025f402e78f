"""Questions asked of the graph stored by an earlier load (``graph_vertices``, ``graph_edges``,
``identity_index``). Each job is a function of ``(spark, root)``; the SQL beside it states the same
result for the test suite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators.graph import (
    connected_components,
    count_by_label,
    integrity_report,
    neighbors,
    numeric_property,
    out_degree,
    present_ends,
    top_k_per_group,
)
from graphloom.sources.feeds import read_table

EDGE_LABELS = ["names", "identifies", "locates", "sent", "received"]


def _graph(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "graph_vertices"), read_table(spark, root, "graph_edges")


def vertex_count_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Stored vertices per graph and label."""
    return count_by_label(read_table(spark, root, "graph_vertices"))


VERTEX_COUNT_BY_LABEL_SQL = """
SELECT graph_name, label, count(*) AS vertices, count(identity) AS with_identity FROM graph_vertices GROUP BY ALL
"""


def edge_filter_by_property(spark: SparkSession, root: str, min_amount: float = 1000.0) -> DataFrame:
    """Stored transactions of at least ``min_amount``, with their sent and received edge counts."""
    v, e = _graph(spark, root)
    tx = (v.where(F.col("label") == "transaction")
          .select("vertex_id", numeric_property(F.col("properties"), "AmountSent").alias("amount"))
          .where(F.col("amount") >= F.lit(min_amount)))
    ends = e.where(F.col("label").isin("sent", "received")).select(
        F.when(F.col("label") == "sent", F.col("dst_id")).otherwise(F.col("src_id")).alias("vertex_id"),
        (F.col("label") == "sent").cast("int").alias("s"), (F.col("label") == "received").cast("int").alias("r"))
    counts = ends.groupBy("vertex_id").agg(F.sum("s").alias("sent_edges"), F.sum("r").alias("received_edges"))
    return (tx.join(counts, "vertex_id", "left")
            .select("vertex_id", "amount", F.coalesce("sent_edges", F.lit(0)).cast("long").alias("sent_edges"),
                    F.coalesce("received_edges", F.lit(0)).cast("long").alias("received_edges")))


EDGE_FILTER_BY_PROPERTY_SQL = """
WITH tx AS (SELECT vertex_id, TRY_CAST(properties['AmountSent'] AS DOUBLE) AS amount FROM graph_vertices WHERE label = 'transaction')
SELECT vertex_id, amount,
       (SELECT count(*) FROM graph_edges e WHERE e.label = 'sent' AND e.dst_id = tx.vertex_id) AS sent_edges,
       (SELECT count(*) FROM graph_edges e WHERE e.label = 'received' AND e.src_id = tx.vertex_id) AS received_edges
FROM tx WHERE amount >= 1000.0
"""


def out_degree_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Outgoing edges per stored vertex and edge label, zeros included."""
    v, e = _graph(spark, root)
    return out_degree(v, e, EDGE_LABELS)


OUT_DEGREE_BY_LABEL_SQL = """
WITH labels(edge_label) AS (VALUES ('names'), ('identifies'), ('locates'), ('sent'), ('received')),
deg AS (SELECT src_id, label, count(*) AS n FROM graph_edges GROUP BY ALL)
SELECT v.vertex_id, l.edge_label, v.label AS vertex_label, coalesce(d.n, 0) AS out_degree
FROM graph_vertices v CROSS JOIN labels l LEFT JOIN deg d ON d.src_id = v.vertex_id AND d.label = l.edge_label
"""


def entity_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """One hop inbound from each SystemEntity to its persons over ``names`` edges."""
    v, e = _graph(spark, root)
    hop = neighbors(v, e, "names", "in", "SystemEntity", "person")
    return hop.select("edge_id", F.col("dst_id").alias("entity_id"), F.col("src_id").alias("person_id"),
                      F.try_element_at("far_properties", F.lit("FirstName")).alias("first_name"),
                      F.try_element_at("far_properties", F.lit("LastName")).alias("last_name"))


ENTITY_NEIGHBORS_SQL = """
SELECT e.edge_id, e.dst_id AS entity_id, e.src_id AS person_id, p.properties['FirstName'] AS first_name,
       p.properties['LastName'] AS last_name
FROM graph_edges e JOIN graph_vertices s ON s.vertex_id = e.dst_id AND s.label = 'SystemEntity'
JOIN graph_vertices p ON p.vertex_id = e.src_id AND p.label = 'person'
WHERE e.label = 'names'
"""


def shared_identifier_parties(spark: SparkSession, root: str) -> DataFrame:
    """Identifiers (phone, email) that identify two or more distinct party entities."""
    v, e = _graph(spark, root)
    ids = v.where(F.col("label") == "identifier").select(F.col("vertex_id").alias("src_id"), "properties")
    ents = v.where(F.col("label") == "SystemEntity").select(F.col("vertex_id").alias("dst_id"))
    links = e.where(F.col("label") == "identifies").select("src_id", "dst_id").join(ents, "dst_id", "left_semi")
    per = links.groupBy("src_id").agg(F.count_distinct("dst_id").alias("entities")).where(F.col("entities") >= 2)
    return (per.join(ids, "src_id")
            .select(F.col("src_id").alias("vertex_id"),
                    F.try_element_at("properties", F.lit("PhoneNumber")).alias("phone"),
                    F.try_element_at("properties", F.lit("Email")).alias("email"), "entities"))


SHARED_IDENTIFIER_PARTIES_SQL = """
SELECT i.vertex_id, i.properties['PhoneNumber'] AS phone, i.properties['Email'] AS email, count(DISTINCT e.dst_id) AS entities
FROM graph_vertices i JOIN graph_edges e ON e.src_id = i.vertex_id AND e.label = 'identifies'
JOIN graph_vertices s ON s.vertex_id = e.dst_id AND s.label = 'SystemEntity'
WHERE i.label = 'identifier'
GROUP BY ALL HAVING count(DISTINCT e.dst_id) >= 2
"""


def graph_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Per graph and edge label: how many edges have a missing end."""
    v, e = _graph(spark, root)
    return integrity_report(e, v)


GRAPH_INTEGRITY_REPORT_SQL = """
SELECT e.graph_name, e.label, count(*) AS edges,
       count(*) FILTER (WHERE s.vertex_id IS NULL) AS missing_src,
       count(*) FILTER (WHERE d.vertex_id IS NULL) AS missing_dst,
       count(*) FILTER (WHERE s.vertex_id IS NULL OR d.vertex_id IS NULL) AS dangling
FROM graph_edges e
LEFT JOIN (SELECT DISTINCT vertex_id, graph_name FROM graph_vertices) s ON s.vertex_id = e.src_id AND s.graph_name = e.graph_name
LEFT JOIN (SELECT DISTINCT vertex_id, graph_name FROM graph_vertices) d ON d.vertex_id = e.dst_id AND d.graph_name = e.graph_name
GROUP BY ALL
"""


def party_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the stored graph, edge direction ignored; edges with a missing end
    or joining two graphs are ignored."""
    v, e = _graph(spark, root)
    ok = present_ends(e, v).where("src_present AND dst_present").select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))
    comp = connected_components(v.select("vertex_id"), ok)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("vertex_id", "component", "size")


PARTY_COMPONENTS_SQL = """
WITH RECURSIVE ok AS (
  SELECT e.src_id AS a, e.dst_id AS b FROM graph_edges e
  JOIN graph_vertices s ON s.vertex_id = e.src_id AND s.graph_name = e.graph_name
  JOIN graph_vertices d ON d.vertex_id = e.dst_id AND d.graph_name = e.graph_name),
und AS (SELECT a, b FROM ok UNION SELECT b, a FROM ok),
reach(v, r) AS (
  SELECT vertex_id, vertex_id FROM graph_vertices
  UNION
  SELECT reach.v, und.b FROM reach JOIN und ON und.a = reach.r),
comp AS (SELECT v AS vertex_id, min(r) AS component FROM reach GROUP BY v)
SELECT vertex_id, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""


def top_senders_by_amount(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` parties of each graph that sent the largest total amounts."""
    v, e = _graph(spark, root)
    ents = v.where(F.col("label") == "SystemEntity").select(F.col("vertex_id").alias("src_id"), F.col("graph_name").alias("g"))
    tx = (v.where(F.col("label") == "transaction")
          .select(F.col("vertex_id").alias("dst_id"), numeric_property(F.col("properties"), "AmountSent").alias("amount"))
          .where(F.col("amount").isNotNull()))
    sends = e.where(F.col("label") == "sent").select("src_id", "dst_id").join(ents, "src_id").join(tx, "dst_id")
    per = sends.groupBy(F.col("g").alias("graph_name"), F.col("src_id").alias("entity_id")).agg(
        F.count(F.lit(1)).alias("sends"), F.sum("amount").alias("total"))
    top = top_k_per_group(per, ["graph_name"], [F.col("total").desc(), F.col("entity_id").asc()], k, "entity_id")
    return top.select("graph_name", "entity_id", "sends", "total", F.col("rank").cast("int").alias("rank"))


TOP_SENDERS_BY_AMOUNT_SQL = """
WITH tx AS (SELECT vertex_id, TRY_CAST(properties['AmountSent'] AS DOUBLE) AS amount FROM graph_vertices WHERE label = 'transaction'),
per AS (
  SELECT s.graph_name, s.vertex_id AS entity_id, count(*) AS sends, sum(tx.amount) AS total
  FROM graph_edges e JOIN graph_vertices s ON s.vertex_id = e.src_id AND s.label = 'SystemEntity'
  JOIN tx ON tx.vertex_id = e.dst_id AND tx.amount IS NOT NULL
  WHERE e.label = 'sent' GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY graph_name ORDER BY total DESC, entity_id) AS INT) AS rank FROM per)
SELECT graph_name, entity_id, sends, total, rank FROM ranked WHERE rank <= 20
"""


def stored_property_coercion(spark: SparkSession, root: str) -> DataFrame:
    """Text-valued transaction properties converted to their target types; failures flagged."""
    v = read_table(spark, root, "graph_vertices").where(F.col("label") == "transaction")
    raw = F.try_element_at("properties", F.lit("AmountSent"))
    amount = raw.try_cast("double")
    return v.select("vertex_id", amount.alias("amount"),
                    F.try_element_at("properties", F.lit("SenderLocalCurrency")).alias("currency"),
                    F.try_element_at("properties", F.lit("SenderService")).alias("service"),
                    (raw.isNotNull() & amount.isNull()).alias("cast_error"))


STORED_PROPERTY_COERCION_SQL = """
SELECT vertex_id, TRY_CAST(properties['AmountSent'] AS DOUBLE) AS amount, properties['SenderLocalCurrency'] AS currency,
       properties['SenderService'] AS service,
       properties['AmountSent'] IS NOT NULL AND TRY_CAST(properties['AmountSent'] AS DOUBLE) IS NULL AS cast_error
FROM graph_vertices WHERE label = 'transaction'
"""
