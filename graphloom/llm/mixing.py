"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, served again from the start when it runs
out, up to a number of turns. Documents are served in packets of at most ``quantum`` words. A packet's
virtual finish time is the number of words its source has then delivered, divided by the weight of the
source. All packets are sorted by that time and the mix is cut where the budget ends. Sources with a
large weight so deliver more in the same time, and what an exhausted source leaves goes to the others by
weight, without any step of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.llm.ordering import running_totals
from graphloom.llm.tables import stored, table

WORD = r"[^\x20\x09-\x0D]+"
#: Words per packet: no source ends further than this from its share.
QUANTUM = 250
MAX_TURNS = 3


def source_targets(sizes: DataFrame, max_turns: int = MAX_TURNS) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``: the source's share of
    the size of all sources by weight. No target exceeds ``max_turns`` times its source, and the excess is
    shared among the others by weight.

    The level ``x`` at which ``least(limit, x * weight)`` adds up to the whole is the largest one that
    follows from taking the first sources, by limit per weight, as full."""
    limit = max_turns * F.col("source_size")
    filling = Window.orderBy(limit / F.col("weight"), "source")
    full = F.coalesce(F.sum(limit).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sharing = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = sizes.withColumn("_all", F.sum("source_size").over(everything)).withColumn("_level", (F.col("_all") - full) / sharing)
    level = F.max("_level").over(everything)
    return levels.withColumn("target", F.least(limit.cast("double"), level * F.col("weight"))).drop("_all", "_level")


def _finish(words: Column) -> Column:
    """The virtual time at which a source has delivered so many words."""
    return words / F.col("weight")


def _packet_ends(quantum: int) -> Column:
    """How many words of the document each of its packets completes."""
    return F.transform(F.sequence(F.lit(1), F.ceil(F.col("size") / quantum).cast("int")), lambda k: F.least(k * quantum, F.col("size")))


def mix_sources(docs: DataFrame, weights: DataFrame, max_turns: int = MAX_TURNS, quantum: int = QUANTUM, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes; the mix is as large as all documents together.

    ``weights`` holds ``source`` and a positive ``weight``, one row per source; null is a source of its own.
    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``,
    ``taken`` (repeats counted, so up to ``max_turns`` times the size) and ``first_finish``, the virtual time by
    which to sort the documents for training. The document being served when the budget ends is taken in part.

    A null or empty text has no words and is never taken. Repeated rows and rows without an id are documents
    like others. The order depends on id and text only, so reruns agree. Other columns are not read.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sized = stored(docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", "text", F.lit(seed)).alias("_shuffled")), "document_sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")).alias("s")
                             .join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")))
                             .select("s.source", "source_size", F.col("weight").cast("double").alias("weight")), max_turns)
    begins = F.coalesce(F.sum("source_size").over(Window.orderBy("source").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sources = stored(sources.withColumn("_begin", begins), "source_targets")

    queued = running_totals(sized, ["source", "_shuffled", "doc_id", "size"], "size", "_before")
    queued = stored(queued.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
                    .select("doc_id", "d.source", "size", "source_size", "weight", "target", (F.col("_before") - F.col("_begin")).alias("_before")), "queued_documents")

    turns = [F.col("_before") + turn * F.col("source_size") for turn in range(max_turns)]
    packets = (queued.where("size > 0").select("size", "weight", F.explode(F.array(*turns)).alias("_start"))
               .select("weight", "_start", F.explode(_packet_ends(quantum)).alias("_end"))
               .select(_finish(F.col("_start") + F.col("_end")).alias("finish"), ((F.col("_end") - 1) % quantum + 1).alias("words")))
    served = running_totals(packets, ["finish", "words"], "words", "_served")
    budget = sources.agg(F.sum("source_size")).first()[0] or 0
    cut = served.where(F.col("_served") + F.col("words") > budget).agg(F.min("finish")).first()[0]
    cut = F.lit(float("inf") if cut is None else cut)

    def taken(start: Column) -> Column:
        in_part = F.coalesce(F.array_max(F.filter(_packet_ends(quantum), lambda end: _finish(start + end) < cut)), F.lit(0))
        return (F.when((F.col("size") == 0) | (_finish(start) >= cut), F.lit(0))
                .when(_finish(start + F.col("size")) < cut, F.col("size")).otherwise(in_part))

    return queued.select("doc_id", "source", "size", "source_size", "target", sum((taken(t) for t in turns), F.lit(0)).cast("long").alias("taken"),
                         _finish(F.col("_before") + F.col("size")).alias("first_finish"))


def repeating_weights(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, by code point and null last, these weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents with weights 1, 2 and 3 over their sources."""
    docs = table(spark, folder, "documents")
    return mix_sources(docs, repeating_weights(docs)).select("doc_id", "size", "source_size", "target", "taken")
