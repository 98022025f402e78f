"""Quality rules as a short-circuit cascade.

Each rule rejects a text by a few counts taken from it. On a sample the operator measures how long
each rule takes and how many texts it rejects, then applies the rules by rejections per second: a
text that one rule rejects is not measured for the later ones. The order changes the work, never
the verdict, since a text is kept only if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.tables import per_batch, table
from graphloom.llm.text import BLANK, byte_set, mixed, run_hashes, slices, span_hashes, word_spans

SYMBOLS = byte_set(*b"#*$%&|<>")
LINE_END = byte_set(0x0A)
CAPITALS = byte_set(range(ord("A"), ord("Z") + 1))
SMALL = byte_set(range(ord("a"), ord("z") + 1))

Figures = dict[str, np.ndarray]


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each row."""
    before = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=before[1:])
    return np.diff(before[offsets])


def _row_of(counts: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(counts) - 1), np.diff(counts))


def word_figures(data: np.ndarray, offsets: np.ndarray) -> Figures:
    """Words, their code points, and symbols anywhere in the text."""
    starts, _, counts = word_spans(data, offsets)
    first_bytes = (data & 0xC0) != 0x80
    return {"n_words": np.diff(counts), "word_chars": _per_row(first_bytes & ~BLANK[data], offsets), "n_symbols": _per_row(SYMBOLS[data], offsets)}


def line_figures(data: np.ndarray, offsets: np.ndarray) -> Figures:
    """Lines with a word, and how many of them equal an earlier line of the text."""
    starts, ends, counts = word_spans(data, offsets, LINE_END)
    words = np.zeros(len(data) + 1, np.int64)
    np.cumsum(~BLANK[data], out=words[1:])
    rows, filled = _row_of(counts), words[ends] > words[starts]
    keys = mixed(span_hashes(data, starts, ends, fold=False) + mixed(rows.astype(np.uint64)))[filled]
    _, first = np.unique(keys, return_index=True)
    lines = np.bincount(rows[filled], minlength=len(offsets) - 1)
    return {"n_lines": lines, "n_dup_lines": lines - np.bincount(rows[filled][first], minlength=len(lines))}


def repeat_figures(data: np.ndarray, offsets: np.ndarray) -> Figures:
    """Words inside three-word windows that the text holds twice or more."""
    starts, ends, counts = word_spans(data, offsets)
    rows = _row_of(counts)
    covered = np.zeros(len(starts) + 2, bool)
    if len(starts) >= 3:
        windows = np.flatnonzero(rows[:-2] == rows[2:])
        keys = mixed(run_hashes(span_hashes(data, starts, ends, fold=False), 3)[windows] + mixed(rows[windows].astype(np.uint64)))
        order = np.argsort(keys)
        same = np.zeros(len(keys) + 1, bool)
        same[1:-1] = keys[order][1:] == keys[order][:-1]
        twice = windows[order[same[1:] | same[:-1]]]
        for k in range(3):
            covered[twice + k] = True
    return {"n_repeat_words": _per_row(covered[: len(starts)], counts)}


def letter_figures(data: np.ndarray, offsets: np.ndarray) -> Figures:
    """Capital and small letters among A-Z and a-z."""
    return {"n_capitals": _per_row(CAPITALS[data], offsets), "n_small": _per_row(SMALL[data], offsets)}


def measured(texts: pa.Array, measure: Callable[[np.ndarray, np.ndarray], Figures]) -> Figures:
    parts = [measure(data, offsets) for _, _, data, offsets in slices(texts)]
    return {k: np.concatenate([p[k] for p in parts]) for k in parts[0]} if parts else {}


@dataclass(frozen=True)
class Rule:
    """``needs`` are the measures whose figures ``rejects`` reads."""

    name: str
    needs: tuple[Callable[[np.ndarray, np.ndarray], Figures], ...]
    rejects: Callable[[Figures], np.ndarray]


RULES = (
    Rule("few_words", (word_figures,), lambda f: f["n_words"] < 50),
    Rule("repeated_words", (word_figures, repeat_figures), lambda f: 100 * f["n_repeat_words"] > 50 * f["n_words"]),
    Rule("symbols", (word_figures,), lambda f: 10 * f["n_symbols"] > f["n_words"]),
    Rule("repeated_lines", (line_figures,), lambda f: 2 * f["n_dup_lines"] > f["n_lines"]),
    Rule("capitals", (letter_figures,), lambda f: 10 * f["n_capitals"] > 4 * (f["n_capitals"] + f["n_small"])),
)
SAMPLE_ROWS = 1000


def _judged(texts: pa.Array, rules: tuple[Rule, ...], reported: tuple = ()) -> tuple[np.ndarray, Figures]:
    """Which texts no rule rejects, and the figures of the reported measures for all texts."""
    figures: Figures = {}
    for measure in reported:
        figures |= measured(texts, measure)
    done, left = set(reported), np.arange(len(texts))
    for rule in rules:
        for measure in rule.needs:
            if measure not in done and len(left):
                for name, values in measured(texts.take(pa.array(left)), measure).items():
                    figures[name] = np.zeros(len(texts), np.int64)
                    figures[name][left] = values
                done.add(measure)
        if len(left):
            left = left[~rule.rejects({name: values[left] for name, values in figures.items()})]
    kept = np.zeros(len(texts), bool)
    kept[left] = True
    return kept, figures


def cascade_order(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> tuple[Rule, ...]:
    """The rules by rejections per second, both measured on at most ``sample_rows`` texts."""

    def trial(batch: pa.RecordBatch) -> pa.RecordBatch:
        cost, rejected = [], []
        for rule in rules:
            began = time.perf_counter()
            kept, _ = _judged(batch.column(0), (rule,))
            cost.append(time.perf_counter() - began)
            rejected.append(int((~kept).sum()))
        return pa.RecordBatch.from_pydict({"rule": [r.name for r in rules], "cost": cost, "rejected": pa.array(rejected, pa.int64())})

    tried = per_batch(docs.select("text").limit(sample_rows), trial, "rule string, cost double, rejected long")
    gain = {r["rule"]: r["rejected"] / max(r["cost"], 1e-9) for r in tried.groupBy("rule").agg(F.sum("cost").alias("cost"), F.sum("rejected").alias("rejected")).collect()}
    return tuple(sorted(rules, key=lambda r: -gain.get(r.name, 0.0)))


def apply_quality_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, reported: tuple = (), sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``kept`` and the figures of the ``reported`` measures.

    A null text has no words. Repeated rows are judged one by one; other columns are not read.
    """
    ordered = cascade_order(docs, rules, sample_rows)
    names = [name for measure in reported for name in measure(np.empty(0, np.uint8), np.zeros(1, np.int64))]

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept, figures = _judged(batch.column(1), ordered, reported)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept), *(pa.array(figures[n], pa.int64()) for n in names)], ["doc_id", "kept", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return per_batch(docs.select("doc_id", "text"), judge, ", ".join([f"doc_id {kind}", "kept boolean", *(f"{n} long" for n in names)]))


def document_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document, with the counts that explain the commonest rejections."""
    judged = apply_quality_rules(table(spark, folder, "documents"), reported=(word_figures, line_figures, repeat_figures))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), "kept")
