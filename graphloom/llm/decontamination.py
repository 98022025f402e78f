"""Finding benchmark passages in documents by winnowing.

Both sides are cut into words and their five-word runs are hashed. Of every ten-word window only the
run with the smallest hash is kept, which leaves about two runs in seven, and yet any ten words that
two texts share keep the same run on both sides. Documents meet the benchmark on these hashes; each
meeting is then extended to the ten-word windows around it and compared word by word.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.tables import stored, table

WINDOW, GRAM = 10, 5
REACH = WINDOW - GRAM
#: The benchmark meets the documents in blocks of at most this many fingerprints, each with its 15 nearest words.
BLOCK_ROWS = 200_000
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _with_words(df: DataFrame) -> DataFrame:
    return df.withColumn("words", F.array_remove(F.split(F.translate(F.coalesce("text", F.lit("")), _CAPITALS, _SMALL), _BETWEEN), "")).withColumn("n_words", F.size("words"))


def _run(start: Column, length: int) -> list[Column]:
    words = F.col("words")
    return [words[start + k] if k else words[start] for k in range(length)]


def _keyed(length: int, *seed: Column) -> Column:
    """The hash of every run of ``length`` words in the upper half of a long, its position in the lower."""
    each = F.transform(F.sequence(F.lit(0), F.col("n_words") - length), lambda i: F.shiftleft(F.hash(*seed, *_run(i, length)).cast("long"), 32) + i)
    return F.when(F.col("n_words") >= length, each).otherwise(F.array().cast("array<bigint>"))


def _with_fingerprints(df: DataFrame) -> DataFrame:
    """``picked``: the leftmost smallest run of every full window."""
    runs = F.col("runs")
    smallest = F.transform(F.sequence(F.lit(0), F.col("n_words") - WINDOW), lambda i: F.least(runs[i], *(runs[i + k] for k in range(1, REACH + 1))))
    return df.withColumn("runs", _keyed(GRAM)).withColumn("picked", F.when(F.col("n_words") >= WINDOW, F.array_distinct(smallest)).otherwise(F.array().cast("array<bigint>")))


def _benchmark_fingerprints(benchmark: DataFrame) -> DataFrame:
    """``key``, the words ``near`` the run, where it starts ``at`` in them, the window's ``length`` and
    how far a window may begin before the run, with the ids of all items that hold this."""
    items = _with_words(benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")).where("n_words > 0")
    at = F.col("picked").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")
    # An explode that drops empty arrays would have Spark work out the array a second time, in a filter, inside the lambdas.
    full = _with_fingerprints(items.where(F.col("n_words") >= WINDOW)).select("item_id", "words", F.explode_outer("picked").alias("picked")).select(
        "item_id", F.shiftright("picked", 32).cast("int").alias("key"), F.slice("words", F.greatest(F.lit(1), at - (REACH - 1)), F.least(at, F.lit(REACH)) + WINDOW).alias("near"),
        F.least(at, F.lit(REACH)).alias("at"), F.lit(WINDOW).alias("length"), F.lit(REACH).alias("reach"))
    short = items.where(F.col("n_words") < WINDOW).select("item_id", F.lit(None).cast("int").alias("key"), F.col("words").alias("near"), F.lit(0).alias("at"), F.col("n_words").alias("length"), F.lit(0).alias("reach"))
    keys = F.coalesce(F.col("key"), *(F.when(F.col("length") == n, F.hash(F.lit(n), *(F.get("near", F.lit(k)) for k in range(n)))) for n in range(1, WINDOW)))
    return full.union(short).withColumn("key", keys).groupBy("key", "near", "at", "length", "reach").agg(F.collect_set("item_id").alias("items"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``spans`` (start and length of each shared window, in
    words) and ``items`` (ids of the benchmark items with a shared window, sorted as text).

    A window is ten consecutive words of an item, or a whole item of fewer. Null texts have no words,
    and items without words match nothing. Rows that are equal in id and text count as one document.
    Other columns are not read.
    """
    prints = stored(_benchmark_fingerprints(benchmark), "benchmark_fingerprints")
    total = prints.count()
    lengths = sorted(r[0] for r in prints.where(F.col("length") < WINDOW).select("length").distinct().collect())
    texts = _with_fingerprints(_with_words(docs.select("doc_id", "text").withColumn("text_key", F.xxhash64("text"))))
    picked = F.concat("picked", *(_keyed(n, F.lit(n)) for n in lengths)) if lengths else F.col("picked")
    each = texts.select("doc_id", "text_key", "n_words", "words", F.posexplode_outer(picked).alias("nth", "picked")).select(
        "doc_id", "text_key", "n_words", "words", "nth", F.shiftright("picked", 32).cast("int").alias("key"), F.col("picked").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("p"))
    low = "greatest(p - reach, p - at, 0)"
    high = "least(p, n_words - length, p - at + size(near) - length)"
    shared = F.expr(f"""case when {high} >= {low} then transform(filter(sequence({low}, {high}),
        s -> slice(words, s + 1, length) = slice(near, s - p + at + 1, length)), s -> struct(s as start, length as length)) end""")
    blocks, found = max(1, math.ceil(total / block_rows)), None
    for block in range(blocks):
        some = prints.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block) if blocks > 1 else prints
        met = each.join(F.broadcast(some), "key", "left").where(F.col("at").isNotNull() | (F.coalesce("nth", F.lit(0)) == 0))
        met = met.select("doc_id", "text_key", "n_words", shared.alias("spans"), "items")
        found = met if found is None else found.union(met)
    hit = F.size("spans") > 0
    merged = found.groupBy("doc_id", "text_key").agg(
        F.max("n_words").alias("n_words"), F.collect_set(F.when(hit, F.col("spans"))).alias("spans"), F.collect_set(F.when(hit, F.col("items"))).alias("items"))
    return merged.select("doc_id", "n_words", F.array_sort(F.array_distinct(F.flatten("spans"))).alias("spans"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    found = find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    n_hit = F.size(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))).cast("long")
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
