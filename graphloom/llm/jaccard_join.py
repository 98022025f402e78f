"""Linking documents that share most of their five-word shingles, by a grouped prefix join.

Sort every document's shingles from rare to common. Two documents with a Jaccard similarity of 0.8 then
share one of their first fifth (plus one) at least: their prefixes meet. Documents with the same prefix
and size are one group, and only groups are met on prefix shingles.

Only connected components are wanted, so not every pair of a large group of near copies is compared.
First each group is compared with one hub per shingle, and each member with its group's leader. What these
links join needs no further comparison. Then every pair that meets in a prefix and still lies in two
components is compared, which leaves no link between different components unseen. Texts that share much but
less than the threshold stay apart, so this last step still grows with the square of such a group; it compares
small bitmaps first, and whole sets only where these allow a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.tables import per_batch, stored, table
from graphloom.llm.text import mixed, run_hashes, slices, span_hashes, word_spans
from graphloom.operators.graph import connected_components

SHINGLE = 5
#: Shingles are counted in this many slots. The counts only order them, from rare to common.
SLOT_BITS = 17
#: Bitmaps of sets have two to this power bits at most. Longer texts are told apart less often before they are compared.
BITMAP_BITS = 11


def shingle_sets(data: np.ndarray, offsets: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a slice's rows, row after row, and how many each row has. Each row's are
    sorted by hash, or by the counts of their slots first. A row of fewer words has one, of all its words."""
    starts, ends, before = word_spans(data, offsets)
    words, sizes = span_hashes(data, starts, ends), np.diff(before)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    whole = np.flatnonzero(rows[: 1 - SHINGLE] == rows[SHINGLE - 1 :]) if len(rows) >= SHINGLE else np.empty(0, np.int64)
    hashes, owners = [run_hashes(words, SHINGLE)[whole]], [rows[whole]]
    for row in np.flatnonzero((sizes > 0) & (sizes < SHINGLE)):
        hashes.append(mixed(run_hashes(words[before[row] : before[row + 1]], int(sizes[row])) + np.uint64(sizes[row])))
        owners.append(np.array([row]))
    h, owner = np.concatenate(hashes), np.concatenate(owners)
    order = np.lexsort((h, owner) if counts is None else (h, counts[h >> np.uint64(64 - SLOT_BITS)], owner))
    h, owner = h[order], owner[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])
    return h[new], np.bincount(owner[new], minlength=len(sizes))


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How many documents' shingles fall in each slot. One number per slot reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                total += np.bincount((shingle_sets(data, offsets)[0] >> np.uint64(64 - SLOT_BITS)).astype(np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["slot", "n"])

    found = docs.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    counts[found["slot"].to_numpy(int)] = found["n"]
    return counts


def parity_bits(hashes: np.ndarray) -> np.ndarray:
    """For a set of hashes, a bitmap of one to two bits each, in 64-bit words: whether an odd number of them
    falls in a slot. Two bitmaps differ in no more places than the sets do, which rules out most pairs."""
    width = 1 << min(max(6, len(hashes).bit_length()), BITMAP_BITS)
    return np.packbits(np.bincount((hashes & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1).view(np.uint64)


def may_be_alike(one: str, other: str) -> str:
    """SQL that is false if the sets of two rows, by their columns ``n`` and ``bits``, can't have a similarity of 0.8."""
    sizes = f"least({one}.n, {other}.n)", f"greatest({one}.n, {other}.n)", f"{one}.n + {other}.n"

    def folded(a: str, b: str) -> str:
        return f"if(size({a}) > size({b}), zip_with(slice({a}, 1, size({b})), slice({a}, size({b}) + 1, size({b})), (x, y) -> x ^ y), {a})"

    a, b = folded(f"{one}.bits", f"{other}.bits"), folded(f"{other}.bits", f"{one}.bits")
    return f"5 * {sizes[0]} >= 4 * {sizes[1]} and 9 * aggregate(zip_with({a}, {b}, (x, y) -> bit_count(x ^ y)), 0, (sum, k) -> sum + k) <= {sizes[2]}"


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def signatures(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """Per document: the size of its shingle set, 128 bits that name the set, its group, its prefix and its bitmap."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts, bits = [], []
        for _, _, data, offsets in slices(batch.column(1)):
            h, sizes = shingle_sets(data, offsets, shared.value)
            first = np.cumsum(sizes) - sizes
            filled, length = sizes > 0, np.where(sizes > 0, sizes // SHINGLE + 1, 0)
            prefix = h[np.arange(len(h)) - np.repeat(first, sizes) < np.repeat(length, sizes)]
            a, b, group = np.zeros((3, len(sizes)), np.uint64)
            if len(h):
                a[filled], b[filled] = np.add.reduceat(mixed(h), first[filled]), np.add.reduceat(mixed(~h), first[filled])
                group[filled] = np.add.reduceat(mixed(prefix ^ np.uint64(SHINGLE)), (np.cumsum(length) - length)[filled])
            bits.extend(parity_bits(own) for own in np.split(h, first[1:]))
            parts.append((sizes, a, b, mixed(group + sizes.astype(np.uint64)), length, prefix))
        sizes, a, b, group, length, prefix = map(np.concatenate, zip(*parts))
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(length))), pa.int32()), _signed(prefix))
        bitmaps = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, bits)]), pa.int32()), _signed(np.concatenate(bits)))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), _signed(a), _signed(b), _signed(group), lists, bitmaps], ["doc_id", "n", "a", "b", "grp", "prefix", "bits"])

    return per_batch(docs.select(F.col("doc_id").cast("long"), "text"), sign, "doc_id long, n long, a long, b long, grp long, prefix array<long>, bits array<long>")


def _alike(pairs: DataFrame, signed: DataFrame, docs: DataFrame) -> DataFrame:
    """Those ``pairs`` (``x``, ``hub``) whose shingle sets have a similarity of 0.8 or more."""

    sized = signed.select("doc_id", "n", "bits")
    met = pairs.join(sized.alias("one"), F.col("x") == F.col("one.doc_id")).join(sized.alias("other"), F.col("hub") == F.col("other.doc_id"))
    pairs = stored(met.where(may_be_alike("one", "other")).select("x", "hub").distinct(), "possible_pairs")
    wanted = pairs.union(pairs.select("hub", "hub").distinct()).groupBy("x").agg(F.collect_set("hub").alias("hubs"))
    texts = docs.select(F.col("doc_id").cast("long").alias("x"), "text").join(stored(wanted, "texts_to_compare"), "x")

    def sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = [shingle_sets(data, offsets) for _, _, data, offsets in slices(batch.column(1))]
        h, sizes = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), _signed(h))
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), lists], ["x", "hubs", "own"])

    found = stored(per_batch(texts.select("x", "text", "hubs"), sets, "x long, hubs array<long>, own array<long>"), "sets_to_compare")
    members = found.select("x", "own", F.explode("hubs").alias("hub")).where("x != hub")
    both = members.join(found.where(F.array_contains("hubs", F.col("x"))).select(F.col("x").alias("hub"), F.col("own").alias("hubs_own")), "hub")

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        one, other = batch.column(2), batch.column(3)
        keep = []
        for k in range(batch.num_rows):
            a, b = one[k].values.to_numpy(), other[k].values.to_numpy()
            if 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)):
                both = len(np.intersect1d(a, b, assume_unique=True))
                if 100 * both >= 80 * (len(a) + len(b) - both):
                    keep.append(k)
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["src", "dst"]).take(pa.array(keep, pa.int64()))

    return per_batch(both.select("x", "hub", "own", "hubs_own"), compare, "src long, dst long")


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links of
    similarity 0.8 or more lead to, its own included.

    A document of fewer than five words has one shingle, of all of them. A null or empty text has none and
    links to nothing. A row without an id takes part in no link and has no component, except with equal texts.
    Rows that repeat an id must repeat its text. Other columns are not read.
    """
    signed = stored(signatures(docs, shingle_counts(docs)), "shingle_signatures")
    sets = stored(signed.where("n > 0 and doc_id is not null").groupBy("a", "b").agg(F.min("doc_id").alias("rep"), F.first("grp").alias("grp"), F.first("n").alias("n")), "shingle_sets")
    leaders = stored(sets.groupBy("grp").agg(F.min("rep").alias("leader")), "prefix_groups")

    shingles = signed.where("n > 0 and doc_id is not null").select("grp", F.posexplode("prefix").alias("place", "shingle"))
    # The hub is the group with the fewest rarer shingles before this one: edits add rare shingles, so it is closest to what was copied.
    hubs = shingles.groupBy("shingle").agg(F.min(F.struct("place", "grp"))["grp"].alias("hub"), F.min("grp").alias("one"), F.max("grp").alias("last")).where("one != last").drop("one", "last")
    met = stored(shingles.join(stored(hubs, "shared_shingles"), "shingle").distinct(), "shingle_meetings")
    between = met.where("grp != hub").select("grp", "hub").distinct()
    between = between.join(leaders.withColumnRenamed("leader", "x"), "grp").join(leaders.select(F.col("grp").alias("hub"), F.col("leader").alias("other")), "hub")
    within = sets.join(leaders, "grp").where("rep != leader")
    tried = stored(between.select("x", F.col("other").alias("hub")).union(within.select("rep", "leader")), "hub_pairs")
    links = stored(_alike(tried, signed, docs), "hub_links")
    nodes = sets.select(F.col("rep").alias("vertex_id"))
    parts = stored(connected_components(nodes, links), "hub_components")

    placed = sets.join(parts, sets["rep"] == parts["vertex_id"]).select("grp", "rep", "n", "component")
    # Members of one group meet on its name, as their prefix may hold no shingle that another group has.
    alone = placed.select(F.col("grp").alias("shingle"), F.lit(0).alias("place"), "rep", "n", "component")
    members = stored(met.select("shingle", "grp", "place").join(placed, "grp").drop("grp").union(alone), "shingle_members")
    split = members.groupBy("shingle").agg(F.min("component").alias("main"), F.max("component").alias("last")).where("main != last").drop("last")
    open_members = members.join(stored(split, "split_shingles"), "shingle").join(signed.select(F.col("doc_id").alias("rep"), "bits"), "rep")
    open_members = stored(open_members, "open_members")
    one, other = open_members.where("component != main").alias("one"), open_members.alias("other")
    apart = (F.col("one.component") != F.col("other.component")) & ((F.col("other.component") == F.col("other.main")) | (F.col("one.rep") < F.col("other.rep")))
    # Similar sets share at least 4/9 of their summed sizes, so in both this many must be left from their first shared shingle on.
    early = 9 * F.least(F.col("one.n") - F.col("one.place"), F.col("other.n") - F.col("other.place")) >= 4 * (F.col("one.n") + F.col("other.n"))
    rest = one.join(other, (F.col("one.shingle") == F.col("other.shingle")) & apart & early & F.expr(may_be_alike("one", "other"))).select(F.least("one.rep", "other.rep").alias("x"), F.greatest("one.rep", "other.rep").alias("hub")).distinct()
    rest = stored(rest.join(tried.select(F.least("x", "hub").alias("x"), F.greatest("x", "hub").alias("hub")), ["x", "hub"], "left_anti"), "pairs_left")
    if not rest.isEmpty():
        joins = _alike(rest, signed, docs)
        merged = joins.join(parts.select(F.col("vertex_id").alias("src"), F.col("component").alias("u")), "src").join(parts.select(F.col("vertex_id").alias("dst"), F.col("component").alias("v")), "dst")
        whole = connected_components(parts.select(F.col("component").alias("vertex_id")).distinct(), merged.select(F.col("u").alias("src"), F.col("v").alias("dst")))
        parts = parts.join(whole.select(F.col("vertex_id").alias("component"), F.col("component").alias("root")), "component").select("vertex_id", F.col("root").alias("component"))
    named = stored(sets.join(parts, sets["rep"] == parts["vertex_id"]).select("a", "b", "component"), "set_components")
    found = signed.select("doc_id", "n", "a", "b").join(named, ["a", "b"], "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, directly or through others."""
    return similar_documents(table(spark, folder, "documents"))
