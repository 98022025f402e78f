"""Vertex identity across records and against stored state.

Shared vertices are keyed by ``(graph, identity)``. Every step here is an aggregation or an
equi-join on that key:

* :func:`first_occurrences` picks, per key, the first record that uses it. ``min_by`` is combined
  map-side, so a party that appears in a third of all records still ships one partial row per
  task into the shuffle, not one row per record.
* :func:`resolve_existing` looks keys up in an identity index reduced to one row per key.
* :func:`assign_dense_ids` numbers new vertices 0..n-1 in key order, exactly and without a
  single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphloom.session import stored


def index_by_key(index: DataFrame, keys: list[str], id_col: str = "vertex_id") -> DataFrame:
    """The identity index reduced to one row per key: the smallest stored id. An identity may be
    listed more than once (another graph, concurrent writers)."""
    return index.groupBy(*keys).agg(F.min(id_col).alias("stored_id"))


def resolve_existing(vertices: DataFrame, index: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Split vertices into existing (``stored_id`` set) and new (null), by key. With no index all
    are new. The index side is distinct per key, so the join never multiplies rows."""
    keys = keys or ["graph_name", "identity"]
    if index is None:
        return vertices.withColumn("stored_id", F.lit(None).cast("long"))
    return vertices.join(index_by_key(index, keys), keys, "left")


def first_occurrences(uses: DataFrame, keys: list[str], order: Column, payload: list[str],
                      count_col: str | None = "records") -> DataFrame:
    """Per key: the ``payload`` of its first use by ``order``, and how many uses it has.

    This is first-wins deduplication: the first occurrence supplies all properties."""
    aggs = [F.min_by(F.struct(*payload), order).alias("_first")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = uses.groupBy(*keys).agg(*aggs)
    return out.select(*keys, "_first.*", *([count_col] if count_col else []))


def assign_dense_ids(df: DataFrame, order_cols: list[str], id_col: str, base: Column | int = 0) -> DataFrame:
    """Number the rows of ``df`` ``base``, ``base+1``, ... in the total order of ``order_cols``.

    Range-partition on the order, number rows inside each partition, then add the row count of all
    earlier partitions. The per-partition counts are one row per partition, a bound fixed by the
    partition count, so broadcasting them is safe at any data size. The input is stored first
    so that both uses see the same partitions. ``order_cols`` must be unique per row.
    """
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    pid = F.spark_partition_id()
    local = ordered.withColumn("_pid", pid).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33))
    local = stored(local, "numbered")
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    base_col = base if isinstance(base, Column) else F.lit(base)
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(id_col, (base_col + F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local")).cast("long"))
            .drop("_pid", "_local", "_off"))


def dedup_vertices(vertices: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """One vertex per key; the first occurrence by ``order`` supplies every property."""
    payload = [c for c in vertices.columns if c not in keys]
    return first_occurrences(vertices, keys, order, payload, count_col="occurrences")


def lookup_split_hot(rows: DataFrame, lookup: DataFrame, keys: list[str], weight: str) -> DataFrame:
    """Inner-join ``rows`` to ``lookup`` (one row per key), splitting off hot keys.

    ``weight`` on ``lookup`` counts the rows each key has in ``rows``. A key heavier than one
    shuffle partition's fair share is hot; by construction there are fewer hot keys than shuffle
    partitions, so they are joined by broadcast (a bound proven by the arithmetic, not hoped for),
    and only the remaining keys go through a shuffle join, where no partition can hold more than
    its share of any one key."""
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = lookup.agg(F.sum(weight)).first()[0] or 0
    threshold = max(1, total // max(parts, 1))
    hot = lookup.where(F.col(weight) > threshold).drop(weight)
    cold = lookup.where(F.col(weight) <= threshold).drop(weight)
    hot_keys = F.broadcast(hot.select(*keys))
    hot_rows = rows.join(F.broadcast(hot), keys)
    cold_rows = rows.join(hot_keys, keys, "left_anti").join(cold, keys)
    return hot_rows.unionByName(cold_rows)


def rank_within(df: DataFrame, group: str, order: str, rank_col: str) -> DataFrame:
    """0-based rank of ``order`` within each ``group`` (values of ``order`` unique per group),
    without sending a whole group to one task.

    Range-partition on (group, order), number rows inside each partition, then add the rows of
    the same group in all earlier partitions. The offsets table has one row per (partition,
    group) pair present, and joins back on that pair."""
    ordered = df.repartitionByRange(group, order).sortWithinPartitions(group, order)
    pid = F.spark_partition_id()
    local = (ordered.withColumn("_pid", pid)
             .withColumn("_mono", F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)))
    local = stored(local, "ranked")
    first = local.groupBy("_pid", group).agg(F.min("_mono").alias("_start"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = first.select("_pid", group, "_start", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    return (local.join(offsets, ["_pid", group])
            .withColumn(rank_col, (F.col("_before") + F.col("_mono") - F.col("_start")).cast("int"))
            .drop("_pid", "_mono", "_start", "_before"))
