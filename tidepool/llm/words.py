"""Vectorised word hashing over Arrow text columns.

Texts stay one byte buffer with document offsets, so no Python object is made per
document or word. A word's 64-bit hash comes from prefix sums of ``byte * P**position``:
the difference over the word, times ``P**-start``, depends on the word's bytes alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 20  # bytes hashed at once
_BASE = 0x9E3779B97F4A7C15

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """P**i and P**-i modulo 2**64 for i < n."""
    size = max(PIECE, n)
    if size not in _tables:
        up = np.full(size, _BASE, np.uint64)
        down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        made = np.multiply.accumulate(up), np.multiply.accumulate(down)
        if size > PIECE:
            return made  # a single gigantic word: not worth keeping
        _tables[size] = made
    return _tables[size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, and where each text starts (with the end as last entry).
    A null text counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def document_ranges(offsets: np.ndarray, most: int = 2 * PIECE) -> Iterator[tuple[int, int]]:
    """Ranges of whole documents with about ``most`` bytes; a longer document is alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        end = min(n, max(end, first + 1))
        yield first, end
        first = end


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end position of every run of ``word_bytes`` within a document."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    edge |= inside[1:] != inside[:-1]
    return np.flatnonzero(edge & inside[1:]), np.flatnonzero(edge & inside[:-1])


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each word."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(int(np.searchsorted(ends, base + PIECE, "right")), first + 1)
        size = int(ends[last - 1] - base)
        up, down = _powers(size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data[base : base + size].astype(np.uint64) + np.uint64(1)) * up[:size], out=sums[1:])
        a, b = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (sums[b] - sums[a]) * down[a]
        first = last
    return mix(out)


def hash_sequences(hashes: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of the words from each ``first`` up to its ``end``, in the same time for any length."""
    up, down = _powers(len(hashes) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)], dtype=np.uint64)))
    return mix((sums[end] - sums[first]) * down[first])


def windows(hashes: np.ndarray, document: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; words beyond the document count as none."""
    total = np.zeros(len(hashes), np.uint64)
    n = len(hashes)
    for k in range(min(size, n)):
        part = hashes[k:] * np.uint64((2 * k + 1) * 0xD6E8FEB86659FD93 & (1 << 64) - 1)
        if k:
            part[document[k:] != document[: n - k]] = 0
        total[: n - k] += part
    return mix(total)
