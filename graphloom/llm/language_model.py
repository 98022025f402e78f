"""Scoring texts with a log-bilinear language model trained by noise-contrastive estimation.

A token is a word or the end of its text. Spark counts all tokens of the training texts. The model itself
predicts classes: the commonest words have one each, all others share one with the words of the same
ending. Three earlier tokens, each scaled by weights for its distance, are summed into a vector whose
products with the class vectors give normalised class probabilities; within its class, a word has its share
of the counts. Every task trains on all its texts and the parameters are averaged over the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.language import fold
from graphloom.llm.tables import stored, table
from graphloom.llm.text import slices, span_hashes, word_spans

COMMON, ENDINGS = 63, 64
END_CLASS, CLASSES = COMMON, COMMON + 1 + ENDINGS
WIDTH, BACK, NOISE, STEP = 16, 3, 32, 4096
#: The counts of so many of the commonest tokens go to every task; the rest are looked up by a join.
SHARED_COUNTS = 100_000
END = np.uint64(0)
_SHAPES = [(CLASSES, WIDTH), (CLASSES, WIDTH), (BACK, WIDTH), (CLASSES,)]


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes row after row, each row closed by ``END``, the classes of their endings, and row sizes."""
    starts, ends, before = word_spans(data, offsets)
    sizes = np.diff(before) + 1
    at = np.arange(len(starts)) + np.repeat(np.arange(len(sizes)), sizes - 1)
    tokens, endings = np.full(sizes.sum(), END), np.full(sizes.sum(), END_CLASS)
    tokens[at] = span_hashes(data, starts, ends)
    if len(starts):
        endings[at] = COMMON + 1 + ((data[ends - 1] | 32).astype(int) * 37 + (data[np.maximum(ends - 2, starts)] | 32)) % ENDINGS
    return tokens, endings, sizes


def count_tokens(docs: DataFrame) -> DataFrame:
    """``token``, ``ending`` and ``n`` for every distinct token of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_tokens(data, offsets)[:2] for _, _, data, offsets in slices(batch.column(0))]
            if found:
                tokens, endings = (np.concatenate(x) for x in zip(*found))
                tokens, first, n = np.unique(tokens, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(endings[first], pa.int32()), pa.array(n, pa.int64())], ["token", "ending", "n"])

    return docs.select("text").mapInArrow(count, "token long, ending int, n long").groupBy("token").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """``tokens`` ascend; ``classes`` and ``logs`` (log10 of count + 0.5) belong to them; ``mass`` is each class's share."""

    tokens: np.ndarray
    classes: np.ndarray
    logs: np.ndarray
    mass: np.ndarray
    total: int
    distinct: int

    def look_up(self, tokens: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Classes, logs of counts, and which tokens are among the shared counts."""
        if not len(self.tokens):
            return endings, np.zeros(len(tokens)), np.zeros(len(tokens), bool)
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        known = self.tokens[at] == tokens
        return np.where(known, self.classes[at], endings), np.where(known, self.logs[at], 0.0), known


def share_vocabulary(counts: DataFrame, shared_counts: int = SHARED_COUNTS) -> Vocabulary:
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "token").limit(shared_counts).toPandas()
    tokens, n, classes = top["token"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(float), top["ending"].to_numpy(int).copy()
    own = np.flatnonzero(tokens != END)[:COMMON]
    mass = np.full(CLASSES, 0.5)
    for ending, part in counts.groupBy("ending").agg(F.sum(F.col("n") + 0.5)).collect():
        mass[ending] += part
    np.subtract.at(mass, classes[own], n[own] + 0.5)
    classes[own] = np.arange(len(own))
    mass[: len(own)] = n[own] + 0.5
    order = np.argsort(tokens)
    return Vocabulary(tokens[order], classes[order], np.log10(n + 0.5)[order], mass, int(total), int(distinct))


def _contexts(classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The classes of the ``BACK`` tokens before each token; the end of a text stands before its first."""
    nth = np.arange(len(classes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.full((BACK, len(classes)), END_CLASS)
    for k in range(BACK):
        out[k, k + 1 :] = np.where(nth[k + 1 :] > k, classes[: -k - 1], END_CLASS)
    return out


def _first_parameters(mass: np.ndarray) -> list[np.ndarray]:
    draw = np.random.default_rng(5)
    return [*(draw.normal(0, 0.3, shape).astype(np.float32) for shape in _SHAPES[:2]), np.ones(_SHAPES[2], np.float32), np.log(mass / mass.sum()).astype(np.float32)]


def _learn(parameters: list[np.ndarray], squares: list[np.ndarray], target: np.ndarray, context: np.ndarray, noise: np.ndarray, odds: np.ndarray) -> None:
    """One step: tell the targets from ``noise`` classes drawn by frequency, with Adagrad."""
    before, after, scale, bias = parameters
    each = before[context]
    vector = (each * scale[:, None]).sum(0)
    real = 1 / (1 + np.exp(odds[target] - (vector * after[target]).sum(1) - bias[target])) - 1
    fake = 1 / (1 + np.exp(odds[noise] - vector @ after[noise].T - bias[noise]))
    back = real[:, None] * after[target] + fake @ after[noise]
    chosen = np.zeros((len(target), CLASSES), np.float32)
    chosen[np.arange(len(target)), target] = real
    grads = [np.zeros_like(before), chosen.T @ vector, (each * back).sum(1), chosen.sum(0)]
    np.add.at(grads[1], noise, fake.T @ vector)
    np.add.at(grads[3], noise, fake.sum(0))
    for k in range(BACK):
        one = np.zeros((len(target), CLASSES), np.float32)
        one[np.arange(len(target)), context[k]] = 1
        grads[0] += one.T @ (back * scale[k])
    for p, s, g in zip(parameters, squares, grads):
        g /= len(target)
        s += g * g
        p -= 0.1 * g / (np.sqrt(s) + 1e-6)


def train(docs: DataFrame, vocabulary: Vocabulary) -> list[np.ndarray]:
    """The parameters, averaged over the tasks by the number of tokens that each has learned from."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        share = known.mass / known.mass.sum()
        odds, draw, seen = np.log(NOISE * share).astype(np.float32), np.random.default_rng(9), 0
        parameters = _first_parameters(known.mass)
        squares = [np.full_like(p, 1e-4) for p in parameters]
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                tokens, endings, sizes = _tokens(data, offsets)
                classes = known.look_up(tokens, endings)[0]
                context = _contexts(classes, sizes)
                for at in range(0, len(classes), STEP):
                    _learn(parameters, squares, classes[at : at + STEP], context[:, at : at + STEP], draw.choice(CLASSES, NOISE, p=share), odds)
                seen += len(classes)
        if seen:
            flat = np.concatenate([p.ravel() for p in parameters]).astype(float) * seen
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat)), pa.int32()), pa.array(flat), pa.array(np.full(len(flat), seen))], ["k", "v", "n"])

    found = docs.select("text").mapInArrow(learn, "k int, v double, n long").groupBy("k").agg((F.sum("v") / F.sum("n")).alias("v")).toPandas().sort_values("k")
    if found.empty:
        return _first_parameters(vocabulary.mass)
    edges = np.cumsum([int(np.prod(s)) for s in _SHAPES])[:-1]
    return [part.reshape(shape) for part, shape in zip(np.split(found["v"].to_numpy(np.float32), edges), _SHAPES)]


def score_texts(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, parameters: list[np.ndarray]) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (unigram) and
    ``score``, both log10 probabilities of the whole text.

    A null or empty text is only its end. Unknown words count half an occurrence. Without training texts every
    token is unknown. Repeated rows are scored one by one; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, parameters))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, (before, after, scale, bias) = shared.value
        log_mass, row = np.log10(known.mass), TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, upto, data, offsets in slices(batch.column(1)):
                tokens, endings, sizes = _tokens(data, offsets)
                classes, logs, found = known.look_up(tokens, endings)
                context, chance = _contexts(classes, sizes), np.empty(len(classes))
                for at in range(0, len(classes), STEP):
                    part = slice(at, at + STEP)
                    products = (before[context[:, part]] * scale[:, None]).sum(0) @ after.T + bias
                    products -= products.max(1, keepdims=True)
                    chance[part] = (products[np.arange(len(products)), classes[part]] - np.log(np.exp(products).sum(1))) / np.log(10)
                start = np.cumsum(sizes) - sizes
                rare = tokens[~found].view(np.int64)
                n_known = np.add.reduceat(found.astype(np.int64), start)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes - n_known))), pa.int32()), pa.array(rare))
                columns = [pa.array(np.arange(row, row + len(sizes))), batch.column(0).slice(first, upto - first), pa.array(sizes), pa.array(n_known), pa.array(np.add.reduceat(logs, start)), pa.array(np.add.reduceat(chance - log_mass[classes], start)), lists]
                row += len(sizes)
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_tokens", "n_known", "logs", "gain", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(docs.select("doc_id", "text").mapInArrow(score, f"row long, doc_id {kind}, n_tokens long, n_known long, logs double, gain double, rare array<long>"), "partly_scored")
    looked_up = scored.select("row", F.explode("rare").alias("token")).join(counts.select("token", "n"), "token", "left")
    rest = looked_up.groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_logs"))
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * F.log10(F.lit(vocabulary.total + 0.5 * (vocabulary.distinct + 1)))).alias("base_score"), (logs + F.col("gain")).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; one fifth of them is held out from learning."""
    docs = table(spark, folder, "documents")
    learned = docs.where(fold("doc_id", 5) != 1)
    counts = stored(count_tokens(learned), "token_counts")
    vocabulary = share_vocabulary(counts)
    scored = score_texts(docs, counts, vocabulary, train(learned, vocabulary))
    return scored.select("doc_id", (fold("doc_id", 5) == 1).alias("held_out"), *scored.columns[1:])
