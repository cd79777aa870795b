"""Whole text columns as numpy arrays of words.

Tasks receive Arrow batches.  The functions here find the words of all rows of
a batch at once, on the UTF-8 bytes the batch already holds, so no Python
object is made per word.  A word is a run of characters other than the space
and the control characters tab to carriage return; letters A to Z count as
lower case.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
"""Text handled at once; working arrays take about 40 times this."""

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * BLOCK_BYTES)
        start = np.ones(1, np.uint64)
        _powers = np.cumprod(np.concatenate([start, np.full(size - 1, _BASE, np.uint64)]))
        _inverses = np.cumprod(np.concatenate([start, np.full(size - 1, pow(_BASE, -1, 1 << 64), np.uint64)]))
    return _powers[:n], _inverses[:n]


def text_blocks(batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of `batches` in slices of at most `limit` bytes of text, or of one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column end to end, and where each row starts (one more entry: the end)."""
    text = pc.fill_null(text, "").cast(pa.large_string())
    _, offsets, data = text.buffers()
    bounds = np.frombuffer(offsets, np.int64)[text.offset : text.offset + len(text) + 1]
    if data is None or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(bounds), np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def hash_prefixes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums from which the hash of any stretch follows; see `stretch_hashes`."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data) + 1)[0][:-1], out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the stretches [start, end); equal bytes have equal hashes wherever they lie."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start])


@dataclass
class Words:
    """Words of a block of rows, in order."""

    data: np.ndarray
    """Bytes of all rows."""
    bounds: np.ndarray
    """Where each row starts in `data`, and the end."""
    start: np.ndarray
    end: np.ndarray
    """First byte of each word and the byte after its last."""
    first: np.ndarray
    """Number of the first word of each row, and the number of words."""

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """64-bit hash of each word, with A to Z as lower case."""
        return stretch_hashes(hash_prefixes(lower_ascii(self.data)), self.start, self.end)


def split_words(text: pa.Array) -> Words:
    """Words of every row of a text column; null counts as empty."""
    data, bounds = text_bytes(text)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    starts[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, bounds, start, end, np.searchsorted(start, bounds))


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every `size` consecutive values; those that cross rows are for the caller to skip."""
    n = max(0, len(values) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + values[k : k + n]
    return mix(total)
