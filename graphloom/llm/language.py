"""Language identification with error-correcting output codes.

Every language gets a codeword. For each bit, a linear classifier on byte trigrams separates the
languages whose bit is 1 from those whose bit is 0. A text takes the language whose codeword costs
least under a logistic loss, each bit weighted by how well it separates; wrong bits are outvoted.
Close calls are flagged as ambiguous.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.tables import per_batch, table
from graphloom.llm.text import slices

BINS = 1 << 15
UNDETERMINED = "und"
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[ord("A") : ord("Z") + 1] += 32


def trigram_bins(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams that lie within one row, and how many each row has."""
    folded = _FOLD[data]
    inside = np.ones(len(data), bool)
    for back in (1, 2):
        inside[np.maximum(offsets[1:] - back, offsets[:-1])[np.diff(offsets) > 0]] = False
    inside = inside[: max(0, len(data) - 2)]
    codes = (folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:])[inside] if len(data) > 2 else np.empty(0, np.uint32)
    return (codes * np.uint32(0x9E3779B1)) >> np.uint32(17), np.maximum(np.diff(offsets) - 2, 0)


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """One row of -1 and 1 per language. Up to six languages use every distinct split; more use the
    random code, of 12 bits per doubling, whose nearest two codewords lie farthest apart."""
    if n < 2:
        return np.ones((n, 0))
    if n <= 6:
        return np.array([(1, *rest) for rest in itertools.product((-1, 1), repeat=n - 1) if -1 in rest], float).T
    draw, best, code = np.random.default_rng(seed), -1.0, np.empty(0)
    for _ in range(200):
        tried = draw.choice((-1.0, 1.0), (n, 12 * int(np.ceil(np.log2(n)))))
        tried = tried[:, np.abs(tried.sum(0)) < n]
        apart = (tried.shape[1] - (tried @ tried.T)[~np.eye(n, dtype=bool)].max()) / 2
        if apart > best:
            best, code = apart, tried
    return code


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from every row that has a ``text`` and a ``lang``. Tasks count trigrams per language, and
    only these counts, at most ``BINS`` per language, reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for row, upto, data, offsets in slices(batch.column(0)):
                bins, sizes = trigram_bins(data, offsets)
                own = np.array(langs[row:upto])
                for lang in set(langs[row:upto]):
                    sums[lang] = sums.get(lang, 0) + np.bincount(bins[np.repeat(own == lang, sizes)], minlength=BINS)
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used], pa.int64())], ["lang", "bin", "n"])

    rows = labelled.select("text", "lang").dropna().mapInArrow(count, "lang string, bin int, n long")
    found = rows.groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    shares = np.full((len(languages), BINS), 0.5)
    np.add.at(shares, (np.searchsorted(languages, found["lang"]) if languages else np.empty(0, int), found["bin"].to_numpy(int)), found["n"].to_numpy(float))
    shares /= shares.sum(1, keepdims=True)
    code = codewords(len(languages))
    ones = np.stack([shares[bit > 0].mean(0) for bit in code.T]) if code.size else np.empty((0, BINS))
    zeros = np.stack([shares[bit < 0].mean(0) for bit in code.T]) if code.size else np.empty((0, BINS))
    weights = np.log(ones / zeros)
    apart = ((ones - zeros) * weights).sum(1)
    return LanguageModel(languages, code, weights.T.astype(np.float32), apart / apart.mean() if len(apart) else apart)


def _evidence(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Per text and bit: the mean log-odds of its trigrams, scaled up with the square root of their number."""
    parts = []
    for _, _, data, offsets in slices(texts):
        bins, sizes = trigram_bins(data, offsets)
        sums = np.zeros((len(sizes), model.weights.shape[1]))
        if len(bins):
            filled = sizes > 0
            sums[filled] = np.add.reduceat(model.weights[bins], (np.cumsum(sizes) - sizes)[filled], axis=0)
        parts.append(sums / np.sqrt(np.maximum(sizes, 1))[:, None])
    return np.concatenate(parts)


def identify_languages(docs: DataFrame, model: LanguageModel, ambiguous_below: float = 0.6) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    A text that is null or has no letter, and every text if no language was learned, gets ``und``
    with score 0. Equal losses go to the language first in order. Other columns are not read.
    """

    def identify(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(1)
        lettered = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts.to_pylist()], bool)
        if model.languages:
            margins = _evidence(texts, model)
            loss = np.stack([(np.logaddexp(0, -margins * word) * model.trust).sum(1) for word in model.code], 1)
            chance = np.exp(loss.min(1, keepdims=True) - loss)
            best, score = loss.argmin(1), 1 / chance.sum(1)
        else:
            lettered[:], best, score = False, np.zeros(len(texts), int), np.zeros(len(texts))
        names = [model.languages[b] if known else UNDETERMINED for b, known in zip(best, lettered)]
        score = np.where(lettered, score, 0.0)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(score), pa.array(score < ambiguous_below)], ["doc_id", "lang_pred", "score", "ambiguous"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return per_batch(docs.select("doc_id", "text"), identify, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")


def fold(doc_id: str | Column, parts: int) -> Column:
    """A fixed part number per document, from the CRC-32 of its id."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; one fifth of them is held out from learning."""
    docs = table(spark, folder, "documents")
    model = fit_languages(docs.where(fold("doc_id", 5) != 0))
    return identify_languages(docs, model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "ambiguous")
