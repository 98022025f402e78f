"""A quality classifier: random-indexing word vectors, pooled per document, and a small neural network.

Each word owns a fixed random vector. A word's learned vector is its own plus those of the words it
stands next to, summed over the whole corpus. Words are hashed into ``WORDS`` slots, so the vectors
have a fixed size whatever the vocabulary. A document is the mean and the spread of its word vectors;
a two-layer network turns these into a probability, calibrated with a temperature on rows that the
network was not trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.language import fold
from graphloom.llm.tables import per_batch, stored, table
from graphloom.llm.text import BLANK, byte_set, slices, span_hashes

WORDS, WIDTH = 1 << 13, 24
#: The network learns from at most this many labelled documents.
LABELLED_ROWS = 20_000
_KIND = np.full(256, 1, np.uint8)
_KIND[byte_set(range(0x21, 0x30), range(0x3A, 0x41), range(0x5B, 0x61), range(0x7B, 0x7F))] = 2
_KIND[BLANK] = 0


def random_vectors(seed: int = 11) -> np.ndarray:
    return np.random.default_rng(seed).choice(np.array([-1, 0, 0, 1], np.float32), (WORDS, WIDTH))


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the runs of letters and digits and of the runs of punctuation, and each row's number of them."""
    kind = _KIND[data]
    new = np.ones(len(data) + 1, bool)
    new[1:-1] = kind[1:] != kind[:-1]
    new[offsets] = True
    edges = np.flatnonzero(new)
    starts, ends = edges[:-1], edges[1:]
    filled = kind[starts] > 0
    starts, ends = starts[filled], ends[filled]
    return (span_hashes(data, starts, ends, fold=False) % np.uint64(WORDS)).astype(np.int64), np.diff(np.searchsorted(starts, offsets))


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Sum, over all texts, what stands next to each word. ``WORDS`` rows reach the driver."""
    columns = [f"d{k}" for k in range(WIDTH)]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, sums = random_vectors(), np.zeros((WORDS, WIDTH))
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                words, sizes = _tokens(data, offsets)
                if not len(words):
                    continue
                vectors, rows = own[words], np.repeat(np.arange(len(sizes)), sizes)
                near = vectors.copy()
                together = (rows[1:] == rows[:-1])[:, None]
                near[1:] += vectors[:-1] * together
                near[:-1] += vectors[1:] * together
                order = np.argsort(words, kind="stable")
                first = np.flatnonzero(np.diff(words[order], prepend=-1))
                sums[words[order][first]] += np.add.reduceat(near[order], first, axis=0)
        used = np.flatnonzero(np.abs(sums).sum(1))
        if len(used):
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *(pa.array(sums[used, k]) for k in range(WIDTH))], ["word", *columns])

    rows = docs.select("text").mapInArrow(gather, ", ".join(["word int", *(f"{c} double" for c in columns)]))
    total = rows.groupBy("word").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()
    vectors = np.zeros((WORDS, WIDTH), np.float32)
    vectors[total["word"].to_numpy(int)] = total[columns].to_numpy(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def pooled_vectors(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """``doc_id`` and ``features``: mean and spread of each text's word vectors; zeros without words."""
    both = np.concatenate([vectors, vectors**2], 1)

    def pool(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = []
        for _, _, data, offsets in slices(batch.column(1)):
            words, sizes = _tokens(data, offsets)
            sums = np.zeros((len(sizes), 2 * WIDTH))
            if len(words):
                sums[sizes > 0] = np.add.reduceat(both[words], (np.cumsum(sizes) - sizes)[sizes > 0], axis=0)
            sums /= np.maximum(sizes, 1)[:, None]
            sums[:, WIDTH:] = np.sqrt(np.maximum(sums[:, WIDTH:] - sums[:, :WIDTH] ** 2, 0))
            parts.append(sums)
        flat = pa.array(np.concatenate(parts).astype(np.float32).ravel())
        return pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, 2 * WIDTH), pa.int32()), flat)], ["doc_id", "features"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return per_batch(docs.select("doc_id", "text"), pool, f"doc_id {kind}, features array<float>")


@dataclass
class Network:
    shift: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        into, bias, out, last = self.layers
        return np.maximum((x - self.shift) / self.scale @ into + bias, 0) @ out + last[0]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -40, 40)))


def train_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 3) -> Network:
    """Fit by Adam on four fifths of the rows, then choose the temperature that suits the last fifth best."""
    draw = np.random.default_rng(seed)
    order = draw.permutation(len(x))
    held, learn = order[: len(x) // 5], order[len(x) // 5 :]
    width = x.shape[1] if x.ndim == 2 else 2 * WIDTH
    layers = [draw.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), draw.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    if not len(learn):
        return Network(np.zeros(width), np.ones(width), [w * 0 for w in layers])
    net = Network(x[learn].mean(0), x[learn].std(0) + 1e-4, layers)
    moments, step = [(np.zeros_like(w), np.zeros_like(w)) for w in layers], 0
    for _ in range(epochs):
        for rows in np.array_split(draw.permutation(learn), max(1, len(learn) // 128)):
            z = (x[rows] - net.shift) / net.scale
            inner = np.maximum(z @ layers[0] + layers[1], 0)
            error = (1 / (1 + np.exp(-np.clip(inner @ layers[2] + layers[3][0], -40, 40))) - y[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (inner > 0)
            step += 1
            for w, grad, (m, v) in zip(layers, (z.T @ back + 1e-4 * layers[0], back.sum(0), inner.T @ error, np.array([error.sum()])), moments):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                w -= 3e-3 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    if len(held):
        logits, truth = net.logits(x[held]), y[held]
        net.temperature = min(np.geomspace(0.25, 8, 41), key=lambda t: np.logaddexp(0, np.where(truth > 0, -logits, logits) / t).mean())
    return net


def score_quality(pooled: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """``doc_id`` and ``score``, the calibrated chance of label 1, for every pooled document.

    Learns from ``labels`` (``doc_id``, ``quality``; null labels are left out), at most
    ``labelled_rows`` of them, chosen by a hash of the id. Without labels every score is 0.5.
    """
    sample = labels.select("doc_id", "quality").dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(labelled_rows)
    rows = pooled.join(F.broadcast(sample), "doc_id").select("doc_id", "features", "quality").toPandas().sort_values(["doc_id", "quality"])
    net = train_network(np.array(rows["features"].tolist(), float), rows["quality"].to_numpy(float))

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = np.asarray(batch.column(1).flatten()).reshape(batch.num_rows, -1)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(net.probabilities(x).astype(float))], ["doc_id", "score"])

    return per_batch(pooled, score, f"doc_id {pooled.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a quarter of the ids is held out: their labels are never learned from."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    pooled = stored(pooled_vectors(docs, learn_word_vectors(docs)), "pooled_vectors")
    scored = score_quality(pooled, labels.where(fold("doc_id", 4) != 2))
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
