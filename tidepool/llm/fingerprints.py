"""Document fingerprints that add up over paragraphs.

A fingerprint is a wide vector of sums modulo powers of two, to which every paragraph adds
its own vector. So the order of paragraphs doesn't matter, and a paragraph is inserted or
deleted by adding or subtracting its fingerprint alone.

The first lanes hold 64-bit hashes of the whole paragraph and tell equal paragraph multisets
from others. The remaining 32-bit lanes count the paragraph's three-word sequences, each in
one lane with one sign: the dot product of two such vectors estimates how many sequences two
documents share. No text that fits a column holds enough sequences to overflow a lane.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tidepool.llm.words import NOT_SPACE, document_ranges, find_words, hash_words, mix, text_buffer, windows

EXACT_LANES = 4
COUNT_LANES = 128
_SALTS = [np.uint64(k * 0xA24BAED4963EE407 & (1 << 64) - 1) for k in range(1, EXACT_LANES + 1)]
_NOT_LINE_END = np.ones(256, dtype=bool)
_NOT_LINE_END[[10, 13]] = False


def _vectors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    texts = len(offsets) - 1
    starts, ends = find_words(data, offsets, _NOT_LINE_END)
    paragraphs = np.searchsorted(starts, offsets)
    hashed = hash_words(data, starts, ends)
    exact = np.empty((texts, EXACT_LANES), np.uint64)
    for lane, salt in enumerate(_SALTS):
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashed ^ salt), dtype=np.uint64)))
        exact[:, lane] = sums[paragraphs[1:]] - sums[paragraphs[:-1]]
    first, end = find_words(data, offsets, NOT_SPACE)
    owner = np.searchsorted(offsets, first, "right") - 1
    grams = windows(hash_words(data, first, end), np.searchsorted(starts, first, "right"), 3)
    place = owner * COUNT_LANES + (grams % np.uint64(COUNT_LANES)).astype(np.int64)
    sign = np.where(grams >> np.uint64(63), 1.0, -1.0)
    counts = np.bincount(place, sign, texts * COUNT_LANES).astype(np.int64).astype(np.int32)
    return exact, counts.reshape(texts, COUNT_LANES)


def _pack(exact: np.ndarray, counts: np.ndarray) -> list[str]:
    raw = np.concatenate([exact.astype("<u8").view(np.uint8), counts.astype("<i4").view(np.uint8)], axis=1)
    return [row.tobytes().hex() for row in raw]


def _unpack(prints: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(prints)), np.uint8).reshape(len(prints), 8 * EXACT_LANES + 4 * COUNT_LANES)
    return raw[:, : 8 * EXACT_LANES].copy().view("<u8"), raw[:, 8 * EXACT_LANES :].copy().view("<i4")


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of each text, in hexadecimal digits; a null text counts as empty."""
    data, offsets = text_buffer(texts)
    out: list[str] = []
    for first, end in document_ranges(offsets):
        at = offsets[first : end + 1]
        out += _pack(*_vectors(data[at[0] : at[-1]], at - at[0]))
    return pa.array(out, pa.string())


@F.arrow_udf(DoubleType())
def likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    """Estimated share of three-word sequences that two fingerprints have in common: 1 for
    equal texts, near 0 for unrelated ones."""
    (exact, a), (other_exact, b) = _unpack(one.to_pylist()), _unpack(other.to_pylist())
    a, b = a.astype(float), b.astype(float)
    size = ((a * a).sum(axis=1) + (b * b).sum(axis=1)) / 2
    shared = np.clip((a * b).sum(axis=1) / np.maximum(size, 1), 0, 1)
    return pa.array(np.where((exact == other_exact).all(axis=1), 1.0, shared))


def _combine(one: pa.Array, other: pa.Array, sign: int) -> pa.Array:
    (exact, a), (other_exact, b) = _unpack(one.to_pylist()), _unpack(other.to_pylist())
    return pa.array(_pack(exact + other_exact if sign > 0 else exact - other_exact, a + b if sign > 0 else a - b), pa.string())


@F.arrow_udf(StringType())
def insert_paragraphs(document: pa.Array, paragraphs: pa.Array) -> pa.Array:
    """Fingerprint of a document after paragraphs with the second fingerprint came in."""
    return _combine(document, paragraphs, 1)


@F.arrow_udf(StringType())
def delete_paragraphs(document: pa.Array, paragraphs: pa.Array) -> pa.Array:
    """Fingerprint of a document after paragraphs with the second fingerprint went out."""
    return _combine(document, paragraphs, -1)
