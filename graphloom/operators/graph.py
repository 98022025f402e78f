"""Questions asked of a stored graph: counts, degrees, neighbours, integrity, components, top-k.

The graph is two tables, ``vertices(vertex_id, label, graph_name, properties, ...)`` and
``edges(edge_id, src_id, dst_id, label, graph_name, properties, ...)``. Every operator is joins and
aggregations on vertex ids; degree counts are combined map-side, so a hub vertex costs one partial
row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphloom.operators.identity import lookup_split_hot
from graphloom.session import stored


def count_by_label(vertices: DataFrame) -> DataFrame:
    """Vertices per graph and label, and how many carry a content identity."""
    return vertices.groupBy("graph_name", "label").agg(
        F.count(F.lit(1)).alias("vertices"), F.count("identity").alias("with_identity"))


def filter_edges(edges: DataFrame, predicate: Column | str) -> DataFrame:
    return edges.where(predicate)


def numeric_property(props: Column, key: str) -> Column:
    """A text property read as a double; null when absent or not a finite number. Never fails the job."""
    value = F.try_element_at(props, F.lit(key)).try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)  # NaN counts as the largest number


def out_degree(vertices: DataFrame, edges: DataFrame, labels: list[str]) -> DataFrame:
    """Outgoing edges per vertex and edge label, 0 where there are none. Parallel edges count."""
    counts = (edges.where(F.col("label").isin(*labels))
              .groupBy(F.col("src_id").alias("vertex_id"), F.col("label").alias("edge_label"))
              .agg(F.count(F.lit(1)).alias("out_degree")))
    grid = vertices.select("vertex_id", F.col("label").alias("vertex_label"),
                           F.explode(F.array(*[F.lit(l) for l in labels])).alias("edge_label"))
    return (grid.join(counts, ["vertex_id", "edge_label"], "left")
            .select("vertex_id", "edge_label", "vertex_label", F.coalesce("out_degree", F.lit(0)).alias("out_degree")))


def neighbors(vertices: DataFrame, edges: DataFrame, edge_label: str, direction: str,
              from_label: str, to_label: str) -> DataFrame:
    """One hop from vertices of ``from_label`` over ``edge_label`` edges to ``to_label`` vertices,
    one row per edge. ``direction='in'`` follows edges backwards (dst -> src)."""
    near, far = ("dst_id", "src_id") if direction == "in" else ("src_id", "dst_id")
    a = vertices.where(F.col("label") == from_label).select(F.col("vertex_id").alias(near))
    b = vertices.where(F.col("label") == to_label).select(F.col("vertex_id").alias(far), F.col("properties").alias("far_properties"))
    return edges.where(F.col("label") == edge_label).join(a, near).join(b, far)


def present_ends(edges: DataFrame, vertices: DataFrame, same_graph: bool = True) -> DataFrame:
    """Edges with flags telling whether each end exists (in the same graph, by default).

    The vertices are written out before the joins: adaptive execution splits the edges of a hot vertex
    beside a plain table, but not beside an aggregation on the same key."""
    keys = ["graph_name"] if same_graph else []
    v = vertices.select("vertex_id", *keys).distinct().checkpoint()
    src = v.select(F.col("vertex_id").alias("src_id"), *keys, F.lit(True).alias("src_present"))
    dst = v.select(F.col("vertex_id").alias("dst_id"), *keys, F.lit(True).alias("dst_present"))
    return (edges.join(src, ["src_id", *keys], "left").join(dst, ["dst_id", *keys], "left")
            .withColumn("src_present", F.coalesce("src_present", F.lit(False)))
            .withColumn("dst_present", F.coalesce("dst_present", F.lit(False))))


def integrity_report(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Per graph and edge label: edges, and those whose source, target or either end is missing."""
    flagged = present_ends(edges, vertices)
    return flagged.groupBy("graph_name", "label").agg(
        F.count(F.lit(1)).alias("edges"),
        F.count_if(~F.col("src_present")).alias("missing_src"),
        F.count_if(~F.col("dst_present")).alias("missing_dst"),
        F.count_if(~F.col("src_present") | ~F.col("dst_present")).alias("dangling"))


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Undirected connected components: ``(vertex_id, component)`` where the component is the
    smallest vertex id reachable. ``links`` holds ``(src, dst)`` pairs.

    Alternates the large-star and small-star rounds of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (SoCC 2014), which converge in O(log^2 n) rounds whatever the diameter,
    until a round changes nothing. The root of a large component soon has most edges; such hot
    vertices are looked up by broadcast, never shuffled to one task. Lineage is cut with
    :func:`~graphloom.session.stored` after every round, so a lost executor recomputes one round, not the whole loop.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    def star(pairs: DataFrame, smallest: Column) -> DataFrame:
        """Point the other end of each pair at the smallest vertex next to ``u``."""
        least = stored(pairs.groupBy("u").agg(smallest.alias("m"), F.count(F.lit(1)).alias("n")), "least_neighbours")
        return lookup_split_hot(pairs, least, ["u"], "n")

    e = stored(links.select(F.least("src", "dst").alias("v"), F.greatest("src", "dst").alias("u"))
               .where(F.col("u") != F.col("v")).distinct(), "component_links")
    before = None
    while (now := state(e)) != before and now[0]:
        before = now
        both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = stored(star(both, F.least(F.min("v"), F.min("u"))).where(F.col("v") > F.col("u"))
                       .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "large_stars")
        small = star(large, F.min("v"))
        e = stored(small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(small.select("u", F.col("m").alias("v")))
                   .where(F.col("u") != F.col("v")).distinct(), "component_links")
    # Converged: every edge (u, v) points from a vertex to its component's smallest id.
    roots = e.groupBy("u").agg(F.min("v").alias("component"))
    return (nodes.select("vertex_id").distinct()
            .join(roots.withColumnRenamed("u", "vertex_id"), "vertex_id", "left")
            .select("vertex_id", F.coalesce("component", "vertex_id").alias("component")))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, key: str,
                    buckets: int = 64) -> DataFrame:
    """The ``k`` first rows of each group by ``order``, with ``rank`` from 1.

    Two windows: first per (group, hash bucket of ``key``), keeping k rows of each bucket, then per
    group over at most ``k * buckets`` survivors. No task ever sorts a whole large group."""
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    local = (df.withColumn("_b", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_b").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_b", "_r"))
    return (local.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
            .where(F.col("rank") <= k))
