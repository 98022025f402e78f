"""A Merkle manifest of a dataset: one digest that vouches for every row, and a short proof for each.

Rows become leaves, and runs of ``arity`` neighbouring nodes become the digest of their digests until
one node is left. Every level is an equijoin of the nodes with the computed places of their siblings;
the first node of each run then emits the parent. Each source has a tree of its own, so that a source can be
checked alone, and the roots of the sources are the leaves of the last tree.

A proof lists, level by level, the digests beside a row's own node. Whoever holds the root can check
a row with its proof alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.llm.ordering import running_totals
from graphloom.llm.tables import stored, table

ARITY = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<slot:int,others:array<string>>>"


def digest(*parts: Column) -> Column:
    """Hex sha256 of the parts' text, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(**changed: Column) -> Column:
    """The digest of a row's :data:`FIELDS`, each with its length before it, so that no two rows read alike."""

    def field(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(*map(field, FIELDS))


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add to each node its ``slot`` in its run and the digests of the ``others`` there, from left to right."""
    slot = F.col("place") % arity
    found = nodes
    for step in range(1, arity):
        beside = nodes.select("tree", F.col("place").alias(f"_at{step}"), F.col("digest").alias(f"_digest{step}"))
        found = found.withColumn(f"_at{step}", F.col("place") - slot + (slot + step) % arity).join(beside, ["tree", f"_at{step}"], "left")
    beside = [F.when(F.col(f"_digest{k}").isNotNull(), F.struct(F.col(f"_at{k}").alias("at"), F.col(f"_digest{k}").alias("digest"))) for k in range(1, arity)]
    others = F.transform(F.array_sort(F.array_compact(F.array(*beside))), lambda s: s["digest"])
    return found.select(*nodes.columns, slot.cast("int").alias("slot"), others.alias("others"))


def merkle_trees(leaves: DataFrame, arity: int = ARITY) -> tuple[list[DataFrame], DataFrame]:
    """Build a tree over the leaves of each ``tree``, placed from 0 on by ``place``.

    ``leaves`` has ``tree`` (never null), ``place``, ``nodes`` (how many leaves its tree has) and ``digest``;
    other columns stay on the leaves. Returns the levels from the leaves up, each node with its siblings, and
    the root of each tree with the ``level`` it is found on."""
    levels, tops, nodes = [], [], leaves
    left = leaves.agg(F.max("nodes")).first()[0] or 0
    while left:
        tops.append(nodes.where("nodes = 1").select("tree", "digest", F.lit(len(levels)).alias("level")))
        if left == 1:
            break
        level = stored(_with_siblings(nodes.where("nodes > 1"), arity), "tree_level")
        levels.append(level)
        nodes = level.where("slot = 0").select("tree", F.expr(f"place div {arity}").alias("place"), F.ceil(F.col("nodes") / arity).alias("nodes"),
                                               digest(F.col("digest"), F.array_join("others", "")).alias("digest"))
        left = -(-left // arity)
    roots = leaves.select("tree", "digest", F.lit(0).alias("level")).limit(0)
    for top in tops:
        roots = roots.unionByName(top)
    return levels, stored(roots, "tree_roots")


def _proofs(leaves: DataFrame, levels: list[DataFrame], roots: DataFrame, arity: int) -> DataFrame:
    """The leaves with their ``proof``. ``roots`` has the ``proof`` that follows the root of each tree."""

    def ended(level: int) -> DataFrame:
        return roots.where(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("place"), "proof")

    above = ended(len(levels))
    for k in range(len(levels) - 1, -1, -1):
        up = above.withColumnRenamed("place", "_up").withColumnRenamed("proof", "_above")
        own = F.array(F.struct("slot", "others")).cast(PROOF)
        level = levels[k].withColumn("_up", F.expr(f"place div {arity}")).join(up, ["tree", "_up"]).withColumn("proof", F.concat(own, "_above"))
        if k == 0:
            alone = leaves.where("nodes = 1").join(ended(0).drop("place"), "tree")
            return level.select(*leaves.columns, "proof").unionByName(alone.select(*leaves.columns, "proof"))
        above = level.select("tree", "place", "proof").unionByName(ended(k))
    return leaves.join(above.drop("place"), "tree")


def build_manifest(rows: DataFrame, arity: int = ARITY) -> DataFrame:
    """Add ``subroot`` (of the row's source), ``root`` (of all) and ``proof`` to rows with ``source``,
    ``doc_id`` and their ``leaf``. Each entry of a proof gives the node's slot in its run and the ``others``.

    Leaves come in order of their ids, those without an id first and rows of one id by leaf, so repeated rows
    are leaves of their own. Null is a source of its own and the first one. An empty table has no root."""
    rows = stored(rows.withColumn("tree", F.coalesce(F.concat(F.lit("+"), "source"), F.lit(""))).withColumn("_one", F.lit(1)), "manifest_leaves")
    sources = Window.orderBy("tree")
    trees = rows.groupBy("tree").agg(F.count(F.lit(1)).alias("nodes"))
    trees = stored(trees.select("tree", "nodes", (F.sum("nodes").over(sources) - F.col("nodes")).alias("_begin"),
                                (F.row_number().over(sources) - 1).cast("long").alias("_source"), F.count(F.lit(1)).over(Window.partitionBy()).alias("_sources")), "manifest_trees")
    placed = running_totals(rows, ["tree", "doc_id", "leaf"], "_one", "place").join(trees.select("tree", "nodes", "_begin"), "tree")
    leaves = stored(placed.withColumn("place", F.col("place") - F.col("_begin")).withColumnRenamed("leaf", "digest").drop("_begin", "_one"), "placed_leaves")
    levels, subroots = merkle_trees(leaves, arity)

    tops = subroots.withColumnRenamed("tree", "_tree").join(trees.withColumnRenamed("tree", "_tree"), "_tree")
    tops = stored(tops.select(F.lit("").alias("tree"), F.col("_source").alias("place"), F.col("_sources").alias("nodes"), "digest", "_tree", F.col("level").alias("_level")), "source_roots")
    upper, root = merkle_trees(tops, arity)
    whole = root.withColumn("proof", F.array().cast(PROOF))
    tops = _proofs(tops, upper, whole, arity).join(root.select("tree", F.col("digest").alias("root")), "tree")
    tops = stored(tops.select(F.col("_tree").alias("tree"), F.col("_level").alias("level"), "proof", F.col("digest").alias("subroot"), "root"), "source_proofs")
    return (_proofs(leaves, levels, tops, arity).join(tops.select("tree", "subroot", "root"), "tree")
            .withColumnRenamed("digest", "leaf").drop("tree", "place", "nodes"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""

    def up(node: Column, level: Column) -> Column:
        left, right = F.slice(level["others"], 1, level["slot"]), F.slice(level["others"], level["slot"] + 1, F.size(level["others"]))
        return digest(F.array_join(left, ""), node, F.array_join(right, ""))

    return F.aggregate(proof, leaf, up)


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Build the manifest of all documents, then check a copy in which every other document (by the
    checksum of its id) has lost its line ends."""
    docs = table(spark, folder, "documents")
    joined_lines = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    rows = docs.select("doc_id", "source", leaf_digest().alias("leaf"), leaf_digest(text=joined_lines).alias("found"))
    checked = build_manifest(rows).withColumn("folded_root", folded(F.col("found"), F.col("proof")))
    siblings = F.array_join(F.flatten(F.transform("proof", lambda level: level["others"])), "")
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                          (F.col("folded_root") == F.col("root")).alias("verified"))
