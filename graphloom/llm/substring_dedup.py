"""Removing byte strings that an earlier document already holds, by a radix sort of all 50-byte windows.

The sort goes no deeper than a window and drops what is alone after each pass:

1. The first digit is a window's anchor: the 16-byte run in it with the smallest hash. Neighbouring windows share
   their anchor, so this pass costs one row for about 18 windows. Anchors of one document drop out. A run of windows
   that an earlier document holds as a whole is a repeat and needs no further pass; most repeats end here.
2. The runs that are left, one for each different text, send their bytes to their anchor. There the windows are
   ordered by eight bytes after another. What is still together after the fiftieth byte is equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.llm.tables import few_rows, per_batch, stored, table
from graphloom.llm.text import SLICE, mixed, slices, span_hashes

LENGTH, DIGIT = 50, 16
_PLACE = np.uint64((1 << 20) - 1)
#: Stands for windows that cross from one row to the next.
_ACROSS = np.uint64((1 << 64) - 1)


def _blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """Slices of whole rows, and long rows in parts that overlap by one window less a byte: bytes, row
    edges, first row and where the part begins in its row."""
    for row, _, data, offsets in slices(texts):
        if len(data) <= SLICE:
            yield data, offsets, row, 0
        else:
            for at in range(0, len(data) - LENGTH + 1, SLICE):
                part = data[at : at + SLICE + LENGTH - 1]
                yield part, np.array([0, len(part)]), row, at


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, the first byte weighing most."""
    out = np.empty(max(0, len(data) - 7), np.uint64)
    for k in range(min(8, len(out))):
        out[k::8] = np.frombuffer(data[k : k + (len(data) - k) // 8 * 8].tobytes(), ">u8")
    return out


def _run_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 16 bytes from each position on."""
    halves = _eights(data)
    return mixed(halves[: -DIGIT // 2] * np.uint64(0x9E3779B97F4A7C15) ^ mixed(halves[DIGIT // 2 :]))


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with the same anchor: the anchor's hash, the row, the first window's
    start and the last window's end."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return np.empty(0, np.uint64), *np.empty((3, 0), np.int64)
    runs = _run_hashes(data)
    least, width, reach = (runs & ~_PLACE) | np.arange(len(runs), dtype=np.uint64), 1, LENGTH - DIGIT + 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    for edge in offsets[1:-1]:
        least[max(0, edge - LENGTH + 1) : edge] = _ACROSS
    edges = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1], [True])))
    inside = least[edges[:-1]] != _ACROSS
    start, stop = edges[:-1][inside], edges[1:][inside] - 1 + LENGTH
    return runs[(least[start] & _PLACE).astype(np.int64)], np.searchsorted(offsets, start, side="right") - 1, start, stop


def held_earlier(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which entries share their key with an entry of a smaller document."""
    order = np.lexsort((docs, keys))
    new = np.ones(len(keys), bool)
    new[1:] = np.diff(keys[order]) != 0
    held = np.empty(len(keys), bool)
    held[order] = docs[order] > docs[order][new][np.cumsum(new) - 1]
    return held


def equal_windows(data: np.ndarray, start: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For each 50-byte window, the first window of its group with the same bytes, which may be itself.

    Each pass orders the windows within their groups by their next eight bytes and splits the groups where
    these differ. Windows that are then alone take no part in later passes."""
    first, left, eights = np.arange(len(start)), np.arange(len(start)), _eights(data)
    for depth in (*range(0, LENGTH - 7, 8), LENGTH - 8):
        digit = eights[start[left] + depth]
        order = np.lexsort((digit, group))
        left, digit, group = left[order], digit[order], group[order]
        new = np.ones(len(left), bool)
        new[1:] = (digit[1:] != digit[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(new) - 1
        together = np.bincount(group)[group] > 1
        left, group, new = left[together], group[together], new[together]
    first[left] = left[new][np.cumsum(new) - 1]
    return first


def _runs(docs: DataFrame) -> DataFrame:
    """Runs of windows with one anchor: ``anchor``, a hash of the whole ``run``, ``doc``, ``at`` and ``size``. Those
    that an earlier document of the same batch holds are joined to longer ones and have no ``run``."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = batch.column(0).to_numpy(), []
            for data, offsets, first, begin in _blocks(batch.column(1)):
                h, row, start, stop = anchors(data, offsets)
                parts.append((h, span_hashes(data, start, stop, fold=False), ids[row + first], start + begin - offsets[row], stop - start))
            if not parts:
                continue
            h, run, doc, at, size = (np.concatenate(x) for x in zip(*parts))
            held = held_earlier(run, doc)
            yield rows(h[~held], run[~held], doc[~held], at[~held], size[~held])
            doc, at, stop = doc[held], at[held], (at + size)[held]
            edge = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (at[1:] < at[:-1]) | (at[1:] > stop[:-1]), [True])))
            if len(doc):
                a, b = edge[:-1], edge[1:] - 1
                yield rows(mixed(doc[a].view(np.uint64)), None, doc[a], at[a], stop[b] - at[a])

    def rows(h: np.ndarray, run: np.ndarray | None, doc: np.ndarray, at: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
        runs = pa.nulls(len(h), pa.int64()) if run is None else pa.array(run.view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), runs, pa.array(doc), pa.array(at.astype(np.int32)), pa.array(size.astype(np.int32))], ["anchor", "run", "doc", "at", "size"])

    return docs.mapInArrow(found, "anchor long, run long, doc long, at int, size int")


def _first_pass(docs: DataFrame) -> DataFrame:
    """Per document, the runs that an earlier one holds as a whole (``held``) and those that share no more than
    their anchor with another document's (``unsettled``)."""
    anchor, run = Window.partitionBy("anchor"), Window.partitionBy("anchor", "run")
    runs = _runs(docs).repartition("anchor").sortWithinPartitions("anchor", "run")
    differ = (F.min("run").over(anchor) != F.max("run").over(anchor)) & (F.min("doc").over(anchor) != F.max("doc").over(anchor))
    judged = runs.select("*", (F.col("run").isNull() | (F.min("doc").over(run) < F.col("doc"))).alias("whole"), differ.alias("differ")).where("whole or differ")
    return judged.groupBy("doc").agg(
        F.collect_list(F.when(F.col("whole"), F.struct("at", "size"))).alias("held"),
        F.collect_list(F.when(~F.col("whole"), F.struct("anchor", "at", "size"))).alias("unsettled"),
    )


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each unsettled run, from rows of ``doc``, ``text`` and ``unsettled``."""
    for batch in few_rows(batches):
        texts, lists = batch.column(1).cast(pa.large_binary()), batch.column(2)
        begin = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :]
        row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        anchor, at, size = lists.flatten().flatten()
        start, size = begin[row] + at.to_numpy(), size.to_numpy().astype(np.int64)
        edges = np.concatenate(([0], np.cumsum(size)))
        own = np.frombuffer(texts.buffers()[2], np.uint8)[np.arange(edges[-1]) + np.repeat(start - edges[:-1], size)]
        pieces = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(own)])
        yield pa.RecordBatch.from_arrays([anchor, batch.column(0).take(pa.array(row)), at, pieces], ["anchor", "doc", "at", "piece"])


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows that an earlier document holds, neighbouring ones joined. Pieces come by anchor, then document;
    of an anchor that goes on in the next batch, its different windows are carried along."""
    last, carried, holders = None, np.empty(0, np.uint8), np.empty(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, doc, at = (batch.column(k).to_numpy() for k in range(3))
        if anchor[0] != last:
            carried, holders = carried[:0], holders[:0]
        pieces, n = batch.column(3), len(holders)
        edges = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset :][: len(anchor) + 1].astype(np.int64)
        data, count = np.concatenate((carried, np.frombuffer(pieces.buffers()[2], np.uint8)[edges[0] : edges[-1]])), np.diff(edges) - LENGTH + 1
        row = np.repeat(np.arange(len(anchor)), count)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        start = np.concatenate((np.arange(n) * LENGTH, len(carried) + edges[row] - edges[0] + nth))
        group = np.concatenate((np.zeros(n, np.int64), np.concatenate(([0], np.cumsum(anchor[1:] != anchor[:-1])))[row]))
        owner = np.concatenate((holders, doc[row]))
        first = equal_windows(data, start, group)
        gone = np.flatnonzero(owner[first] < owner) - n
        kept = np.flatnonzero((group == group[-1]) & (first == np.arange(len(first))))
        last, carried, holders = anchor[-1], data[start[kept][:, None] + np.arange(LENGTH)].ravel(), owner[kept]
        if len(gone):
            edge = np.flatnonzero(np.concatenate(([True], (np.diff(gone) != 1) | (np.diff(row[gone]) != 0), [True])))
            a, b = gone[edge[:-1]], gone[edge[1:] - 1]
            yield pa.RecordBatch.from_arrays([pa.array(doc[row[a]]), pa.array((at[row[a]] + nth[a]).astype(np.int32)), pa.array((nth[b] - nth[a] + LENGTH).astype(np.int32))], ["doc", "at", "size"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Per ``doc``, the ``spans`` (``at``, ``size``) of its bytes that lie in strings which also start in a document with a
    smaller id. Spans may overlap."""
    first = stored(_first_pass(docs), "repeated_runs")
    pieces = docs.join(first.where("size(unsettled) > 0").select("doc", "unsettled"), "doc").select("doc", "text", "unsettled")
    pieces = pieces.mapInArrow(_pieces, "anchor long, doc long, at int, piece binary")
    settled = pieces.repartition("anchor").sortWithinPartitions("anchor", "doc").mapInArrow(_settled, "doc long, at int, size int")
    settled = settled.groupBy("doc").agg(F.collect_list(F.struct("at", "size")).alias("spans"))
    both = settled.unionByName(first.where("size(held) > 0").select("doc", F.col("held").alias("spans")))
    return both.groupBy("doc").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))


def drop_repeated_strings(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the
    bytes left of the text, which may begin or end within a character.

    A byte goes if it lies in a string of 50 bytes that also starts in a document with a smaller id. Null
    texts count as empty; a null id counts as the smallest. Rows that repeat an id must repeat its text.
    Other columns are not read.
    """
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    texts = docs.select(ids.alias("doc"), "text")
    spans = stored(repeated_spans(texts), "repeated_strings")

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            data, kept, runs, end, n_removed = (text or "").encode(), [], 0, -1, 0
            for span in spans or ():
                start, stop = span["at"], span["at"] + span["size"]
                if start > end:
                    kept.append(data[max(end, 0) : start])
                    runs += 1
                n_removed += max(0, stop - max(end, start))
                end = max(end, stop)
            kept.append(data[max(end, 0) :])
            out.append((len(data), n_removed, runs, b"".join(kept)))
        return pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, k) for x, k in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary())))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    both = docs.select("doc_id", ids.alias("doc"), "text").join(spans, "doc", "left").select("doc_id", "text", "spans")
    return per_batch(both, cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document an earlier one holds already, and a hash of the rest."""
    kept = drop_repeated_strings(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
