"""What each filter of a cascade really removes, whatever the order.

The order of filters decides which one gets the credit for a document that several would remove. The
audit counts, for every set of filters, how many documents that set removes. All the rest follows from
these coalition removals: differences of two sets give what a filter removes at its step of any order, and
the Shapley value gives its fair share over all orders.

The Shapley values are the exact solution of a constrained least-squares problem: shares whose sums come
closest to the removals of all sets, weighted by the Shapley kernel, and add up to the removals of all filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.llm.tables import table

BLANKS = r"[\x20\x09-\x0D]+"


def text_filters(text: Column) -> dict[str, Column]:
    """The filters that look at a text alone, each true where it removes the text."""
    words = F.array_remove(F.split(text, BLANKS), "")
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, copies: str = "E") -> tuple[DataFrame, str]:
    """Documents per ``part`` (source; null counts as the empty name) and ``mask`` of the filters they fail,
    with those of label ``quality`` 1 as ``good`` and ``toxic`` 1 as ``toxic``; and the filters' names, from the
    lowest bit up. The last filter, ``copies``, removes texts that a document with a smaller id holds.

    Copies of a text are counted together before they meet, so a large group of copies is no large task. A null
    text is empty. Rows of one id and text are no copies of each other; a row without an id neither is a copy
    nor makes one. A document is good or toxic if any of its labels says so."""
    text = F.coalesce("text", F.lit(""))
    checks = text_filters(text)
    mask = sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(checks.values())), F.lit(0))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.when(F.col("doc_id").isNotNull(), F.unhex(F.md5(text))).alias("key"), mask.alias("mask"))
    marks = labels.groupBy("doc_id").agg(*[F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(m) for c, m in (("quality", "good"), ("toxic", "toxic"))])
    same = ["key", "part", "mask", "good", "toxic"]
    rows = rows.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"]).groupBy("doc_id", *same).agg(F.count(F.lit(1)).alias("n"))
    alike = rows.groupBy(*same).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    # Per text there is now one row per part and label at most.
    first = F.col("first.doc_id") == F.min("first.doc_id").over(Window.partitionBy("key"))
    originals = F.when(F.col("key").isNull(), F.col("n")).when(first, F.col("first.n")).otherwise(0)
    split = alike.select("part", "mask", "good", "toxic", "n", originals.alias("_originals"))
    split = split.select("part", "good", "toxic", F.inline(F.array(
        F.struct("mask", F.col("_originals").alias("n")), F.struct((F.col("mask") + (1 << len(checks))).alias("mask"), (F.col("n") - F.col("_originals")).alias("n")))))
    counts = split.groupBy("part", "mask").agg(F.sum("n").alias("n"), *[F.sum(F.col(m) * F.col("n")).alias(m) for m in ("good", "toxic")])
    return counts, "".join(checks) + copies


def shapley_values(removed: list[int]) -> list[Fraction]:
    """The fair share of each player in ``removed[all]``, where ``removed[s]`` is what the set with the
    bits of ``s`` removes. Solves the normal equations with the constraint as last row, in fractions."""
    n = len(removed).bit_length() - 1
    full = (1 << n) - 1
    rows = [[Fraction(0)] * (n + 2) for _ in range(n + 1)]
    for s in range(1, full):
        size = s.bit_count()
        kernel = Fraction(n - 1, comb(n, size) * size * (n - size))
        inside = [i for i in range(n) if s >> i & 1]
        for i in inside:
            for j in inside:
                rows[i][j] += kernel
            rows[i][-1] += kernel * removed[s]
    for i in range(n):
        rows[i][n] = rows[n][i] = Fraction(1)
    rows[n][-1] = Fraction(removed[full])
    for k in range(n + 1):
        pivot = next(r for r in range(k, n + 1) if rows[r][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for r in range(n + 1):
            if r != k and rows[r][k]:
                rows[r] = [x - rows[r][k] * y for x, y in zip(rows[r], rows[k])]
    return [rows[i][-1] for i in range(n)]


AUDIT = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def audit_filters(counts: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of the filters and step, from the documents per part and failure mask.

    ``removed``, ``good_lost`` and ``toxic_lost`` count what the step's filter removes there, ``redundant`` what it
    would remove but for an earlier filter, ``unique_fails`` what no other filter removes, and ``shapley``
    what it removes in all orders together. No parts give no rows."""
    full = (1 << len(filters)) - 1
    kinds = ("n", "good", "toxic")
    removals = [F.array(*[F.sum(F.when(F.col("mask").bitwiseAND(s) != 0, F.col(kind)).otherwise(0)) for s in range(full + 1)]).alias(kind) for kind in kinds]
    coalitions = counts.groupBy("part").agg(*removals, F.sum("n").alias("documents"))

    def orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                gone, rows = part["n"], []
                shares = [int(x * factorial(len(filters))) for x in shapley_values(gone)]
                for order in permutations(range(len(filters))):
                    before = 0
                    for step, f in enumerate(order, 1):
                        after = before | 1 << f
                        removed, good, toxic = (part[kind][after] - part[kind][before] for kind in kinds)
                        rows.append((part["part"], "".join(filters[i] for i in order), step, part["documents"] - gone[after], removed, gone[1 << f] - removed,
                                     gone[full] - gone[full & ~(1 << f)], good, toxic, shares[f]))
                        before = after
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string() if k < 2 else pa.int32() if k == 2 else pa.int64()) for k, c in enumerate(zip(*rows))], AUDIT.replace(",", "").split()[::2])

    return coalitions.mapInArrow(orders, AUDIT)


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit five filters over all documents: few words (A), few different words (B), many capitals (C),
    symbols (D) and copies (E)."""
    return audit_filters(*failure_counts(table(spark, folder, "documents"), table(spark, folder, "labels")))
