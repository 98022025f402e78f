"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns those it keeps, with the same
columns; the last returns the packed pieces. Between stages the documents are written to the shared
checkpoint folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.decontamination import find_contamination
from graphloom.llm.jaccard_join import similar_documents
from graphloom.llm.language import UNDETERMINED, fit_languages, identify_languages
from graphloom.llm.line_dedup import drop_repeated_lines
from graphloom.llm.packing import pack_documents
from graphloom.llm.tables import stored, table


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number of their own per row as ``_row``. That is their id, unless an id is missing or
    repeated: then the rows are numbered and written out, so that every later read sees the same numbers."""
    ids = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"))
    if dict(docs.dtypes)["doc_id"] == "bigint" and ids.where("rows > 1 or doc_id is null").isEmpty():
        return docs.withColumn("_row", F.col("doc_id"))
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")


def _by_row(rows: DataFrame) -> DataFrame:
    """The numbered rows with their number as id."""
    return rows.withColumn("doc_id", F.col("_row"))


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The numbered rows but for those whose number is in ``rejected``. Few are, so the texts rarely need a shuffle."""
    return rows.join(stored(rejected.select("_row"), "rejected_documents"), "_row", "left_anti").select([c for c in rows.columns if c != "_row"])


def in_a_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language: those that are empty or have no letter."""
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = _numbered(docs)
    found = identify_languages(_by_row(rows), model)
    return _without(rows, found.where(F.col("lang_pred") == UNDETERMINED).select(F.col("doc_id").alias("_row")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop long lines that five or more documents hold, except in one of them."""
    kept = drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest id. Rows without an id come last."""
    rows = _numbered(docs)
    found = similar_documents(_by_row(rows)).select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    found = stored(found, "near_copies_found")
    first = found.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))["_row"].alias("_row"))
    return _without(rows, found.join(first, "_row", "left_anti"))


def without_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    rows = _numbered(docs)
    found = find_contamination(_by_row(rows), table(spark, folder, "benchmark"))
    return _without(rows, found.where(F.size("spans") > 0).select(F.col("doc_id").alias("_row")))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language_id", in_a_known_language),
    ("line_dedup", without_repeated_lines),
    ("near_copies", without_near_copies),
    ("decontamination", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order, starting from the ``documents`` table in ``folder``."""
    docs = table(spark, folder, "documents")
    for k, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, folder)
        if k < len(STAGES) - 1:
            docs = stored(docs, name)
    return docs
