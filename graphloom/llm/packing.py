"""Packing tokenised documents into training sequences by minimum bin slack.

Documents become pieces of at most one sequence. How to fill the sequences depends only on how many
pieces there are of each length, so it is planned on these counts: a bitset of reachable sums finds the
fullest combination of available lengths, which is taken as often as the counts allow. Spark numbers the
pieces of each length, and every piece reads its place off the plan.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.llm.tables import stored, table

SEQUENCE = 2048
END_OF_DOCUMENT = 0
#: Word tokens that one task remembers, so that common words are split once.
REMEMBERED_WORDS = 300_000
RANKS_PER_BLOCK = 100_000
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPECIAL = "<|endoftext|>"


def byte_pair_encoder(ranks: bytes) -> Callable[[str], bytes]:
    """A function from text to token ids, as little-endian unsigned 32-bit numbers, for a vocabulary
    given as lines of a base64 token and its rank.

    The vocabulary never joins across a blank that a visible character follows, so the text is cut
    there and common words are remembered. Texts with other blanks are encoded whole.
    """
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    coder = tiktoken.Encoding("documents", pat_str=_PATTERN, mergeable_ranks=table, special_tokens={_SPECIAL: len(table)})
    known: dict[str, bytes] = {}

    def encode(text: str) -> bytes:
        if _SPECIAL in text:
            return np.array(coder.encode(text, allowed_special="all"), "<u4").tobytes()
        first, *words = text.split(" ")
        out: list[bytes | None] = list(map(known.get, words))
        at = -1
        for _ in range(out.count(None)):
            at = out.index(None, at + 1)
            word = words[at]
            if not word or word[0].isspace():
                return np.array(coder.encode_ordinary(text), "<u4").tobytes()
            out[at] = np.array(coder.encode_ordinary(" " + word), "<u4").tobytes()
            if len(known) < REMEMBERED_WORDS:
                known[word] = out[at]
        return np.array(coder.encode_ordinary(first), "<u4").tobytes() + b"".join(out)

    return encode


def tokenized_pieces(docs: DataFrame, ranks: bytes, capacity: int = SEQUENCE, with_ids: bool = True) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``.

    Every document ends with token 0; a null text is only that. Longer documents are cut into full
    pieces, of which the first may be shorter. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = byte_pair_encoder(shared.value), END_OF_DOCUMENT.to_bytes(4, "little")
        for batch in batches:
            source, rows = [], []
            for row, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or "") + end
                edges = range(len(ids) // 4, 0, -capacity)
                for piece, stop in enumerate(reversed(edges)):
                    start = max(0, stop - capacity)
                    part = ids[4 * start : 4 * stop]
                    source.append(row)
                    rows.append((piece, start, stop - start, zlib.crc32(part), *([np.frombuffer(part, "<i4")] if with_ids else [])))
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(source)), *(pa.array(x, k) for x, k in zip(zip(*rows), kinds))], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def fullest_combination(available: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``capacity``. The longest
    available length is always among them; longer ones are preferred."""
    lengths = sorted((n for n, count in available.items() if count and n <= capacity), reverse=True)
    taken = {lengths[0]: 1}
    room = capacity - lengths[0]
    reach, steps, within = 1, [], (1 << (room + 1)) - 1
    for n in lengths:
        for _ in range(min(available[n] - taken.get(n, 0), room // n)):
            more = (reach | reach << n) & within
            if more == reach:
                break
            steps.append((n, reach))
            reach = more
        if reach >> room:
            break
    left = reach.bit_length() - 1
    for n, before in reversed(steps):
        if not before >> left & 1:
            taken[n] = taken.get(n, 0) + 1
            left -= n
    return taken


def packing_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows of length, first rank, pieces per sequence, first sequence and offset: pieces of a length, from
    that rank on, fill the sequences from the given one on. Sorted by length and rank."""
    left, used, plan, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while any(left.values()):
        taken, offset = fullest_combination(left, capacity), 0
        times = min(left[n] // k for n, k in taken.items())
        for n, k in taken.items():
            plan.append((n, used[n], k, sequence, offset))
            used[n] += k * times
            left[n] -= k * times
            offset += n * k
        sequence += times
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Ranks within a length are counted in blocks by a hash of the piece, so that a length which
    most pieces share is numbered by many tasks.
    """
    blocks = max(1, pieces.count() // RANKS_PER_BLOCK)
    order = [c for c in ("doc_id", "piece", "ids_crc32") if c in pieces.columns]
    blocked = pieces.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    sizes = stored(blocked.groupBy("length", "_block").count(), "piece_lengths")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(packing_plan(counts, capacity))
    earlier = F.sum("count").over(Window.partitionBy("length").orderBy("_block")) - F.col("count")
    ranked = blocked.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_block").orderBy(*order)) - 1)
    ranked = ranked.join(sizes.select("length", "_block", earlier.alias("_before")), ["length", "_block"])
    schema = pieces.select(*pieces.columns, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, each, sequence, offset = plan.value.T
        for batch in batches:
            n, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            at = np.searchsorted((length << 48) + first, (n << 48) + rank, side="right") - 1
            nth = rank - first[at]
            places = [sequence[at] + nth // each[at], offset[at] + nth % each[at] * n]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in pieces_columns), *map(pa.array, places)], schema.names)

    pieces_columns = pieces.columns
    return ranked.withColumn("_rank", F.col("_rank") + F.col("_before")).drop("_before", "_block").mapInArrow(place, schema)


def packed_documents(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Pack all documents. ``ranks_file`` is read on the driver and defaults to the 50,000-token byte-level
    vocabulary in the folder that TOKENIZER_DIR names."""
    return pack_documents(table(spark, folder, "documents"), ranks_file)


def pack_documents(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    return pack(stored(tokenized_pieces(docs, ranks, with_ids=False), "document_pieces"))
