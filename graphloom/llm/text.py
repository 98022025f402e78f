"""Whole Arrow text columns as bytes: words, their positions and their hashes, without a Python loop per word.

Texts are handled as UTF-8. A null text counts as empty. Work is done in slices of about
``SLICE`` bytes, so memory does not follow the size of a batch.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 1 << 18


def byte_set(*parts: int | range) -> np.ndarray:
    """A lookup table over the 256 byte values that is true for the given ones."""
    table = np.zeros(256, bool)
    for part in parts:
        table[list(part) if isinstance(part, range) else part] = True
    return table


#: What separates words: blank, tab, line feed, vertical tab, form feed and carriage return.
BLANK = byte_set(0x20, range(0x09, 0x0E))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits (the finishing steps of splitmix64); one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_EXACT = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FOLDED = _EXACT.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _EXACT[ord("a") : ord("z") + 1]
_BASE = 0x5851F42D4C957F2D


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of each span ``data[start:end]``; ``starts`` ascend. ``fold``: A-Z count as a-z."""
    out = np.empty(len(starts), np.uint64)
    done, table = 0, _FOLDED if fold else _EXACT
    while done < len(starts):
        low = int(starts[done])
        upto = max(done + 1, int(np.searchsorted(starts, low + SLICE)))
        s, e = starts[done:upto] - low, ends[done:upto] - low
        size = int(e.max())
        up, down = _powers(max(2 * SLICE, 1 << size.bit_length()))
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(table[data[low : low + size]] * up[:size], out=total[1:])
        out[done:upto] = mixed((total[e] - total[s]) * down[s] + (e - s).astype(np.uint64))
        done = upto
    return out


def slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a column of strings into runs of whole rows of about ``SLICE`` bytes: the first row, the
    row after the last, their bytes, and where each row begins in these (with the end as last)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE, side="right")) - 1)
        yield row, upto, data[offsets[row] : offsets[upto]], offsets[row : upto + 1] - offsets[row]
        row = upto


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of a slice start and end, and the number of words before each row (with the
    total as last). No word crosses from one row to the next."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~between[data]
    row_start = np.zeros(len(data) + 1, bool)
    row_start[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | row_start[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | row_start[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` consecutive word hashes."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    total = np.zeros(len(words) - length + 1, np.uint64)
    for k in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(total)]
    return mixed(total)
