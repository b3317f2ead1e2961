"""Vectorised word and shingle hashing over Arrow string columns.

Words are runs of characters other than blanks, tabs and line breaks (bytes
0x20 and 0x09-0x0D).  Hashes are 64-bit, depend on the bytes alone and are the
same on every machine, so they can be compared across tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SLAB = 1 << 16

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(n, base & (2**64 - 1), np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP = powers(_BASE, _SLAB + 1)
_DOWN = powers(pow(_BASE, -1, 2**64), _SLAB + 1)


@dataclass
class Words:
    """Words of a run of texts: byte range and hash of each, and ``first[d]``, the index of text d's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the byte offset of each text; a null text is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(column: pa.Array, lower: bool = False, separator: np.ndarray = SEPARATOR) -> Words:
    """Find and hash the words of every text of a string column; ``lower`` folds A-Z, ``separator`` marks the bytes between words."""
    data, offsets = text_bytes(column)
    if lower:
        data = LOWER[data]
    inside = np.empty(len(data) + 1, bool)
    np.logical_not(separator[data], out=inside[:-1])
    inside[-1] = False
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cuts = offsets[1:-1]  # a text's first word never continues the text before it
    opens[cuts] = inside[cuts]
    starts = np.flatnonzero(opens)
    # A word ends at the next separator or the next text, whichever comes first.
    closes = ~inside
    closes[cuts] = True
    stops = np.flatnonzero(closes)
    ends = stops[np.searchsorted(stops, starts, side="right")]
    return Words(data, starts, ends, hash_ranges(data, starts, ends), np.searchsorted(starts, offsets))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash ``data[start:end]`` of each word by differences of a running polynomial sum."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + _SLAB, side="right")))
        size = int(ends[to - 1] - low)
        up, down = (_UP, _DOWN) if size <= _SLAB else (powers(_BASE, size + 1), powers(int(_DOWN[1]), size + 1))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data[low : low + size].astype(np.uint64) + np.uint64(1)) * up[:size], out=sums[1:])
        a, b = starts[at:to] - low, ends[at:to] - low
        out[at:to] = (sums[b] - sums[a]) * down[a]
        at = to
    return mix(out)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the index of each text's first one.

    A text with fewer words gives one hash over all of them; a text without
    words gives none.
    """
    h, counts = words.hashes, words.counts
    n = len(h)
    out = np.zeros(n, np.uint64)
    scale = powers(int(_STEP), size)
    for j in range(size):
        out[: max(n - j, 0)] += h[j:] * scale[j]
    keep = np.ones(n, bool)
    for j in range(1, size):  # positions with fewer than ``size`` words left in their text
        last = words.first[1:] - j
        keep[last[last >= words.first[:-1]]] = False
    for d in np.flatnonzero((counts > 0) & (counts < size)):
        a, b = words.first[d], words.first[d + 1]
        out[a] = (h[a:b] * scale[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
        keep[a] = True
    sizes = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mix(out[keep]), np.concatenate([[0], np.cumsum(sizes)])


def slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 20, rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of at most ``rows`` rows and about ``limit`` bytes of text, which bounds the memory of what is derived from them."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    at, ends = 0, np.cumsum(sizes)
    while at < len(ends):
        done = ends[at - 1] if at else 0
        to = min(at + rows, max(at + 1, int(np.searchsorted(ends, done + limit, side="right"))))
        yield batch.slice(at, to - at)
        at = to


def single_spaced(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts with a blank after each, as bytes, and the offset at which each word begins."""
    words = split_words(column)
    sizes = words.ends - words.starts + 1
    begins = np.cumsum(sizes) - sizes
    source = np.arange(int(sizes.sum())) + np.repeat(words.starts - begins, sizes)
    data = np.append(words.data, np.uint8(0x20))[source]
    data[begins + sizes - 1] = 0x20
    return data, begins


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` values, across text borders as well."""
    n = len(hashes)
    if n < size:
        return np.zeros(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * powers(_BASE, n), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * powers(pow(_BASE, -1, 2**64), n - size + 1))


def sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every run of ``size`` values."""
    width = 1
    while width * 2 <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[: len(values) - (size - width)], values[size - width :])


def minimisers(words: Words, phrase: int, window: int) -> np.ndarray:
    """Indexes of the words where a phrase begins that has the least hash of a whole window of words of its text.

    Windows with equal words choose equal phrases, wherever they stand.
    """
    n = len(words.hashes)
    if n < window:
        return np.zeros(0, np.int64)
    hashes = run_hashes(words.hashes, phrase) | np.uint64(1)
    span = window - phrase + 1
    least = sliding(hashes, span, np.minimum)  # of the window that begins at each word
    least[~whole_windows(words, window)[: len(least)]] = 0
    padded = np.concatenate([np.zeros(span - 1, np.uint64), least, np.zeros(span - 1, np.uint64)])
    return np.flatnonzero(sliding(padded, span, np.maximum)[: len(hashes)] == hashes)


def whole_windows(words: Words, window: int) -> np.ndarray:
    """Mask of the words from which a window stays inside its text."""
    left = np.repeat(words.first[1:], words.counts) - np.arange(len(words.hashes))
    return left >= window
