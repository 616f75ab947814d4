"""Words of whole texts, found and hashed with NumPy over Arrow's string buffers.

A word is a longest run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``), with A-Z
lower-cased.  Texts are handled some megabytes at a time, so memory does not grow with the batch;
nothing is cut off: a slice ends between texts, and one long text makes one long slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
_HASH_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass
class Words:
    """The words of some texts: byte ranges in ``data`` and the row of each word's text."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    rows: int

    def text(self, i: int) -> str:
        return self.data[self.start[i]:self.end[i]].tobytes().decode("utf-8", "replace")


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut a batch into runs of rows with about ``size`` bytes of text; null texts become empty."""
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    part = (offsets[1:] - offsets[0]) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a), texts.slice(a, b - a)


def split_words(texts: pa.Array) -> Words:
    """The words of a large_string array without nulls."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    n = int(offsets[-1] - offsets[0])
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), none, none, none, len(texts))
    data = _LOWER[np.frombuffer(buffer, np.uint8)[offsets[0]:offsets[-1]]]
    offsets = offsets - offsets[0]
    solid = ~_WHITE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1] | edge[1:-1]
    closes[:-1] &= ~solid[1:] | edge[1:-1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, start, end, np.searchsorted(offsets, start, "right") - 1, len(texts))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers


def hash_words(w: Words) -> np.ndarray:
    """A 64-bit hash of each word: the same for equal words wherever they stand."""
    out = np.empty(len(w.start), np.uint64)
    a = 0
    while a < len(out):
        b = max(a + 1, int(np.searchsorted(w.end, w.start[a] + _HASH_BYTES, "right")))
        first, last = int(w.start[a]), int(w.end[b - 1])
        up, down = _power_tables(max(_HASH_BYTES, last - first))
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum(_BYTE_CODES[w.data[first:last]] * up[:last - first], out=sums[1:])
        s, e = w.start[a:b] - first, w.end[a:b] - first
        out[a:b] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        a = b
    return out


def shingle_sets(hashes: np.ndarray, row: np.ndarray, rows: int, size: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has one shingle, its whole word sequence; a text without words none.
    """
    bounds = np.searchsorted(row, np.arange(rows + 1))
    runs = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        m = max(0, len(hashes) - k)
        runs[:m] = mix(runs[:m] * np.uint64(3) + hashes[k:] + np.uint64(k + 1))
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if 0 < b - a < size:
            h = np.zeros(1, np.uint64)
            for k in range(a, b):
                h = mix(h * np.uint64(3) + hashes[k] + np.uint64(k - a + 1))
        else:
            h = np.sort(runs[a:max(a, b - size + 1)])
        out.append(h[np.concatenate([[True], h[1:] != h[:-1]])] if len(h) else h)
    return out
