"""Words, hashes and shingles of many texts at once, as numpy arrays.

Spark hands a task its texts in Arrow batches.  The functions here work on the
UTF-8 bytes of a whole slice of such a batch, so no Python code runs for a
single word.  Hashes are 64 bits wide and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of about this many bytes, which keeps the
# arrays of a slice (eight bytes for each byte of text) within the CPU cache.
SLICE_BYTES = 1 << 19

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class Texts(NamedTuple):
    """Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


class Words(NamedTuple):
    """Word ``j`` is ``data[starts[j]:ends[j]]``; text ``i`` has the words
    ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def from_arrow(column: pa.Array) -> Texts:
    """The texts of an Arrow string column; null reads as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    return Texts(np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0])


def slices(texts: Texts, size: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """Runs of whole texts of about ``size`` bytes, each with its first index."""
    offsets, start, n = texts.offsets, 0, len(texts.offsets) - 1
    while start < n:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        lo, hi = offsets[start], offsets[end]
        yield start, Texts(texts.data[lo:hi], offsets[start:end + 1] - lo)
        start = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case and all others as they are."""
    return data | ((data >= 65) & (data <= 90)).astype(np.uint8) << 5


def find_words(texts: Texts, separators: bytes = WHITE_SPACE) -> Words:
    """Maximal runs of bytes that are no separators."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    inside = table[texts.data]
    edges = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    before = np.zeros(len(inside) + 1, bool)
    before[1:] = inside
    after = before[1:].copy()
    after[:-1] = inside[1:]
    after[-1:] = False
    before[edges] = False
    after[edges[1:] - 1] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def xxhash64(values: np.ndarray, number: int) -> np.ndarray:
    """What Spark's ``xxhash64(value, number)`` gives for a bigint and an int."""
    a, b, c, d, e = (np.uint64(p) for p in (
        11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))

    def turned(x: np.ndarray, bits: int) -> np.ndarray:
        return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))

    def spread(x: np.ndarray) -> np.ndarray:
        x = (x ^ (x >> np.uint64(33))) * b
        x = (x ^ (x >> np.uint64(29))) * c
        return x ^ (x >> np.uint64(32))

    first = (e + np.uint64(42 + 8)) ^ (turned(values * b, 31) * a)
    second = (spread(turned(first, 27) * a + d) + e + np.uint64(4)) ^ (np.full(1, number, np.uint64) * a)
    return spread(turned(second, 23) * b + c)


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[int, np.ndarray] = {}


def _power(base: int, length: int) -> np.ndarray:
    """``base`` to the power of 0, 1, ..., at least ``length`` of them."""
    known = _powers.get(base)
    if known is None or len(known) < length:
        size = max(length, SLICE_BYTES + 1)
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
    return known


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``range_hashes`` takes the hash of any byte range."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data))[:len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``data[starts:ends]``, equal for equal bytes anywhere."""
    shift = _power(_BASE_INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * shift[starts])


def word_hashes(texts: Texts, words: Words) -> np.ndarray:
    return range_hashes(prefix_sums(texts.data), words.starts, words.ends)


def join_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` values, whichever text they are from."""
    size = max(0, len(hashes) - n + 1)
    out = np.full(size, n, np.uint64)
    for i in range(n):
        out = out * np.uint64(_BASE) + hashes[i:i + size]
        out ^= out >> np.uint64(29)
    return mix(out)


def shingle_sets(texts: Texts, n: int, separators: bytes = WHITE_SPACE) -> list[np.ndarray]:
    """For each text its sorted distinct ``n``-word shingles, as hashes.

    A text with fewer words has its whole word sequence as one shingle, one
    without words has none.
    """
    words = find_words(texts, separators)
    hashes = word_hashes(texts, words)
    runs = join_hashes(hashes, n)
    out = []
    for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if end - start >= n:
            out.append(np.unique(runs[start:end - n + 1]))
        else:
            out.append(join_hashes(hashes[start:end], end - start) if end > start else runs[:0])
    return out
