"""Language identification with string kernels.

Two texts are as alike as the n-grams that both hold: the blended-spectrum presence kernel
counts the distinct byte n-grams of several lengths that they share, divided by the
geometric mean of their own counts. Nystroem features, the kernel values against some
landmark texts, make ridge regression on this kernel linear; there is one regression per
language against the rest.

The kernel is a dot product of presence vectors, so landmarks and regressions merge into one
matrix of n-grams by languages, and a batch of documents is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.tables import materialize, small_side
from tidepool.llm.words import document_ranges, text_buffer

BUCKETS = 1 << 16
LENGTHS = (2, 3, 4)
UNKNOWN = "und"

#: Letters in lower case; digits, signs and white space all become one separator.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = 32
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: which hashed n-grams it holds."""
    codes = _FOLD[data].astype(np.uint32)
    repeat = np.zeros(len(codes), dtype=bool)
    repeat[1:] = (codes[1:] == 32) & (codes[:-1] == 32)
    repeat[offsets[:-1][offsets[:-1] < len(codes)]] = False  # what stands before a text is another text
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[~repeat]
    codes = codes[~repeat]
    out = np.zeros((len(offsets) - 1, BUCKETS), dtype=np.uint8)
    gram = codes.copy()
    for n in range(2, max(LENGTHS) + 1):
        gram = gram[:-1] * np.uint32(0x01000193) ^ codes[n - 1 :] * np.uint32(0x85EBCA6B)
        if n in LENGTHS and len(gram):
            place = (gram * np.uint32(0x9E3779B1)) >> np.uint32(16)
            whole = owner[: len(gram)] == owner[n - 1 :]
            out[owner[: len(gram)][whole], place[whole]] = 1
    return out


def has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    seen = np.concatenate(([0], np.cumsum(_FOLD[data] != 32)))
    some = seen[offsets[1:]] > seen[offsets[:-1]]
    ascii_seen = np.concatenate(([0], np.cumsum((_FOLD[data] != 32) & (data < 128))))
    doubtful = some & (ascii_seen[offsets[1:]] == ascii_seen[offsets[:-1]])
    for i in np.flatnonzero(doubtful):
        some[i] = any(map(str.isalpha, data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace")))
    return some


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # n-gram buckets by languages


def _normal(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def fit_languages(
    labelled: DataFrame, docs: DataFrame, max_rows: int = 2_048, landmarks: int = 256, ridge: float = 0.01
) -> LanguageModel:
    """Learn from ``labelled`` (``doc_id``, ``lang``) and the texts of ``docs``.

    At most ``max_rows`` documents are read, spread evenly over the languages and drawn by a
    hash of their ids; ``landmarks`` of them become the landmarks.
    """
    # A language's smallest hashes lie below about max_rows of its count, so only twice that
    # many rows are sorted, whatever share of the documents one language has.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    named = labelled.where("lang is not null and doc_id is not null").select("doc_id", "lang", place.alias("place"))
    counts = materialize(named.groupBy("lang").agg(F.count("*").alias("rows")), "languages")
    near = named.join(small_side(counts), "lang").where(F.col("place") / (1 << 40) * F.col("rows") <= 2 * max_rows)
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("place", "doc_id"))
    drawn = near.withColumn("turn", turn).where(F.col("turn") <= max_rows).orderBy("turn", "lang").limit(max_rows)
    drawn = drawn.select("doc_id", "lang", "turn")
    drawn = materialize(drawn, "labelled")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for first, end in document_ranges(offsets, 1 << 19):
                at = offsets[first : end + 1]
                bits = np.packbits(presence(data[at[0] : at[-1]], at - at[0]), axis=1)
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays(
                    [part.column(2), part.column(3), pa.array([b.tobytes() for b in bits], pa.binary())],
                    ["lang", "turn", "bits"],
                )

    texts = docs.where("text is not null").select("doc_id", "text").join(small_side(drawn), "doc_id")
    rows = texts.select("doc_id", "text", "lang", "turn").mapInArrow(run, "lang string, turn int, bits binary").collect()
    rows.sort(key=lambda r: (r.turn, r.lang, bytes(r.bits)))
    languages = sorted({r.lang for r in rows})
    if not rows:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))

    packed = np.stack([np.frombuffer(r.bits, np.uint8) for r in rows])
    basis = _normal(np.unpackbits(packed[:landmarks], axis=1))
    kernel = np.concatenate(
        [_normal(np.unpackbits(packed[i : i + 128], axis=1)) @ basis.T for i in range(0, len(packed), 128)]
    )
    values, vectors = np.linalg.eigh((basis @ basis.T).astype(float))
    keep = values > 1e-4 * values[-1]
    root = vectors[:, keep] / np.sqrt(values[keep])
    features = kernel @ root
    target = np.array([[r.lang == name for name in languages] for r in rows], float)
    inner = features.T @ features + ridge * len(rows) / max(1, len(languages)) * np.eye(features.shape[1])
    solution = np.linalg.solve(inner, features.T @ target)
    return LanguageModel(languages, (basis.T @ (root @ solution)).astype(np.float32))


def language_of(spark: SparkSession, model: LanguageModel) -> Callable[[Column | str], Column]:
    """A column function from whole texts to ``lang_pred`` and ``score`` (0 to 1).

    A text that is null or has no letter gets ``und`` and 0.
    """
    held = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*held.value.languages, UNKNOWN], dtype=object)
        for texts in batches:
            data, offsets = text_buffer(texts)
            best = np.full(len(texts), len(names) - 1)
            score = np.zeros(len(texts))
            if len(names) > 1:
                for first, end in document_ranges(offsets, 1 << 18):
                    for i in range(first, end, 64):
                        at = offsets[i : min(i + 64, end) + 1]
                        part, at = data[at[0] : at[-1]], at - at[0]
                        found = _normal(presence(part, at)) @ held.value.weights
                        lettered = has_letter(part, at)
                        here = slice(i, i + len(found))
                        best[here] = np.where(lettered, found.argmax(axis=1), len(names) - 1)
                        score[here] = np.where(lettered, np.clip(found.max(axis=1), 0, 1), 0)
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang_pred", "score"])

    return identify
