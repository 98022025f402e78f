"""Dropping lines that many documents repeat, with a sharded minimal perfect hash.

A line's key is the line without blanks at its ends and with A-Z in lower case. Spark counts the
documents of every long key; the keys found often enough go into an index: per shard, a minimal perfect
hash gives each key its own slot, without gaps, in arrays of fingerprints, counts and keepers. The
documents look their lines up in these arrays and are never joined or shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphloom.llm.tables import few_rows, stored, table
from graphloom.llm.text import mixed

MIN_CHARS, MIN_DOCUMENTS = 40, 5
SHARD_KEYS = 1 << 20
#: Tasks hold at most this much of the index at once; a larger one is applied part by part.
INDEX_BYTES = 64 << 20
NO_ID = -(1 << 63)


class PerfectHash:
    """Slots 0 to n-1 for n distinct 128-bit keys, each given as two 64-bit halves.

    On every level the remaining keys hash into a bit array twice their number; those that land alone
    set their bit. A key's slot is the number of bits set before its own.
    """

    def __init__(self, words: np.ndarray, sizes: np.ndarray) -> None:
        self.words, self.sizes = words, sizes
        self.before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)

    @staticmethod
    def _place(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(a + np.uint64(level + 1) * (b | np.uint64(1))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, a: np.ndarray, b: np.ndarray) -> PerfectHash:
        parts, sizes = [], []
        while len(a):
            size = 64 * math.ceil(2 * len(a) / 64)
            place = cls._place(a, b, len(sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            parts.append(np.packbits(alone, bitorder="little").view(np.uint64))
            sizes.append(size)
            a, b = a[~alone[place]], b[~alone[place]]
        return cls(np.concatenate(parts) if parts else np.empty(0, np.uint64), np.array(sizes, np.int64))

    def slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each key; for keys that were not built in, any slot or -1."""
        found, base = np.full(len(a), -1, np.int64), 0
        for level, size in enumerate(self.sizes):
            at = base + self._place(a, b, level, int(size))
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (found < 0) & ((word >> bit) & np.uint64(1) == 1)
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[hit] = (self.before[at >> 6] + lower)[hit]
            base += int(size)
        return found


def line_keys(lines: list[bytes], min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """The positions of the lines whose keys are long enough, and their 128-bit hashes, one row each."""
    at, hashes = [], []
    for k, line in enumerate(lines):
        if len(line) >= min_chars:
            key = line.strip().lower()
            if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                at.append(k)
                hashes.append(xxhash.xxh3_128_digest(key))
    return np.array(at, np.int64), np.frombuffer(b"".join(hashes), np.uint64).reshape(-1, 2)


def _lines(text: str | None) -> list[bytes]:
    return (text or "").encode().split(b"\n")


def repeated_lines(docs: DataFrame, min_chars: int, min_documents: int) -> DataFrame:
    """Both halves of each key found in at least ``min_documents`` documents, their number and the largest id."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            ids, found = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                hashes = np.unique(line_keys(_lines(text), min_chars)[1].view(np.int64), axis=0)
                ids += [NO_ID if doc is None else doc] * len(hashes)
                found.append(hashes)
            a, b = np.concatenate(found).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(ids, pa.int64())], ["a", "b", "doc"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(keys, "a long, b long, doc long")
    # Rows that repeat an id are one document; those without an id are documents of their own.
    held = rows.groupBy("a", "b", "doc").agg(F.count("*").alias("rows"))
    documents = F.sum(F.when(F.col("doc") == NO_ID, F.col("rows")).otherwise(1))
    return held.groupBy("a", "b").agg(documents.alias("n"), F.max("doc").alias("keeper")).where(F.col("n") >= min_documents)


def build_index(repeated: DataFrame, shards: int) -> DataFrame:
    """One row per shard: its hash and the arrays that the hash indexes, as bytes."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = (np.ascontiguousarray(rows[c].to_numpy(np.int64)).view(np.uint64) for c in "ab")
        slots = (made := PerfectHash.build(a, b)).slots(a, b)
        arrays = [np.empty(len(a), kind) for kind in (np.uint64, np.uint32, np.int64)]
        for array, values in zip(arrays, (b, np.minimum(rows["n"].to_numpy(), 2**32 - 1), rows["keeper"].to_numpy())):
            array[slots] = values
        return pd.DataFrame([[int(rows["shard"].iloc[0]), made.words.tobytes(), made.sizes.tobytes(), *(x.tobytes() for x in arrays)]])

    keyed = repeated.withColumn("shard", F.pmod("a", F.lit(shards)).cast("int"))
    return keyed.groupBy("shard").applyInPandas(build, "shard int, words binary, sizes binary, fingerprints binary, counts binary, keepers binary")


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS, counts: bool = False, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """``docs`` with every repeated line dropped except in the document with the largest id that holds it.

    Only keys of at least ``min_chars`` characters found in at least ``min_documents`` documents count
    as repeated. Rows that repeat an id are one document. A null or empty text is one empty line and comes back empty; a document whose lines
    all go stays, with an empty text. A null id counts as the smallest. All other columns stay as they are;
    ``counts`` adds ``n_lines`` and ``n_dropped``, in place of columns of these names.
    """
    repeated = stored(repeated_lines(docs, min_chars, min_documents), "repeated_lines")
    shards = max(1, math.ceil(repeated.count() / SHARD_KEYS))
    index = stored(build_index(repeated, shards), "line_index")
    sizes = {r[0]: r[1] for r in index.select("shard", sum(F.length(c) for c in index.columns[1:])).collect()}
    groups: list[list[int]] = [[]]
    for shard in sorted(sizes):
        if groups[-1] and sum(sizes[s] for s in groups[-1]) + sizes[shard] > index_bytes:
            groups.append([])
        groups[-1].append(shard)
    docs = docs.drop("n_lines", "n_dropped") if counts else docs
    for k, group in enumerate(groups):
        docs = _without(docs if not k else stored(docs, "documents_without_lines"), index.where(F.col("shard").isin(group)), shards, min_chars, counts)
    return docs


def _without(docs: DataFrame, index: DataFrame, shards: int, min_chars: int, counts: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in index.collect()])
    id_at, text_at = docs.columns.index("doc_id"), docs.columns.index("text")
    again = "n_dropped" in docs.columns and counts
    schema = T.StructType([f for f in docs.schema if not again or f.name not in ("n_lines", "n_dropped")])
    width = len(schema)
    if counts:
        schema = schema.add("n_lines", "long").add("n_dropped", "long")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (np.uint64, np.int64, np.uint64, np.uint32, np.int64)
        arrays = {r[0]: [np.frombuffer(x, kind) for x, kind in zip(r[1:], kinds)] for r in shared.value}
        hashes = {shard: PerfectHash(x[0], x[1]) for shard, x in arrays.items()}
        for batch in few_rows(batches):
            texts = [_lines(t) for t in batch.column(text_at).to_pylist()]
            found = [line_keys(lines, min_chars) for lines in texts]
            rows = np.repeat(np.arange(len(texts)), [len(at) for at, _ in found])
            at, keys = np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])
            own = np.array([NO_ID if d is None else d for d in batch.column(id_at).to_pylist()], np.int64)[rows]
            shard_of, gone = keys[:, 0].view(np.int64) % shards if len(keys) else np.empty(0, np.int64), np.zeros(len(at), bool)
            for shard, (_, _, prints, _, keepers) in arrays.items():
                mine = np.flatnonzero(shard_of == shard)
                slots = hashes[shard].slots(keys[mine, 0], keys[mine, 1])
                gone[mine] = (slots >= 0) & (prints[slots] == keys[mine, 1]) & (keepers[slots] != own[mine])
            dropped = np.bincount(rows[gone], minlength=len(texts))
            n_lines = [len(lines) for lines in texts]
            for row in np.flatnonzero(dropped):
                out = set(at[gone & (rows == row)].tolist())
                texts[row] = [line for k, line in enumerate(texts[row]) if k not in out]
            columns = [*batch.columns]
            columns[text_at] = pa.array([b"\n".join(lines).decode() for lines in texts], pa.string())
            if again:
                n_lines, dropped = columns[width].to_numpy(), columns[width + 1].to_numpy() + dropped
            columns[width:] = [pa.array(n_lines, pa.int64()), pa.array(dropped, pa.int64())] if counts else []
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(drop, schema)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines every document loses, and a hash of what it keeps."""
    kept = drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"), counts=True)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
