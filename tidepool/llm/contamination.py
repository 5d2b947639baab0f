"""Benchmark items inside documents, also with changed numbers, names and units.

Texts become templates: numbers, names and units of measure give way to typed placeholders,
all other words stay in lower case. Documents and items share a template window when some
consecutive template words agree; a hash join finds these. The values behind the
placeholders then have to fit: within one passage, a value of the item stands for the value
that most windows give it, and windows with another value don't count. A document holds an
item when enough of the item's windows are found that way.

Items without such a window (short ones, or made mostly of numbers and names) and those in
scripts without spaces are also searched as a whole, as one exact sequence of words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tidepool.llm.tables import materialize, small_side
from tidepool.llm.words import LOWER, PIECE, document_ranges, find_words, hash_sequences, hash_words, mix, text_buffer, windows

#: Units that count as a placeholder after a number.
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometers kilometres "
    "mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons ml l liter liters litre litres "
    "s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent kmh mph w kw v a j n pa k c f hz"
).split()

FILTER_BITS = 24
_WORD = np.zeros(256, dtype=bool)
_WORD[48:58] = _WORD[97:123] = _WORD[128:] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
#: Code points, from each first up to its end, of scripts without spaces between words (Thai, Lao,
#: Myanmar, Khmer, kana, Han), and of East Asian punctuation.
_UNSPACED = np.array([
    0xE00, 0xF00, 0x1000, 0x10A0, 0x1780, 0x1800, 0x3005, 0x3008, 0x3040, 0x3100, 0x3400, 0x4DC0, 0x4E00, 0xA000,
    0xF900, 0xFB00, 0xFF66, 0xFFA0, 0x20000, 0x40000,
])
_PUNCTUATION = np.array([0x3000, 0x3005, 0x3008, 0x3021, 0xFF00, 0xFF10, 0xFF1A, 0xFF21, 0xFF3B, 0xFF41, 0xFF5B, 0xFF66])
_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (1, 2, 3))


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    return hash_words(data, *find_words(data, np.array([0, len(data)]), _WORD))


def _clean(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes with non-ASCII signs blanked and decimal marks joined to their
    numbers; and where a capital letter stood."""
    data, capital = LOWER[raw], (raw >= 65) & (raw <= 90)
    if len(raw) > 2:
        accented = np.flatnonzero((raw[:-1] == 0xC3) & (raw[1:] >= 0x80) & (raw[1:] <= 0x9E))
        data[accented + 1] += 32
        capital[accented] = True
        signs = np.flatnonzero((raw[:-1] == 0xC2) & (raw[1:] >= 0x80))
        data[signs] = data[signs + 1] = 32
        signs = np.flatnonzero((raw[:-2] == 0xE2) & ((raw[1:-1] == 0x80) | (raw[1:-1] == 0x81)))
        data[signs] = data[signs + 1] = data[signs + 2] = 32
        mark = np.flatnonzero(((raw[1:-1] == 46) | (raw[1:-1] == 44)) & _DIGIT[raw[:-2]] & _DIGIT[raw[2:]]) + 1
        data[mark] = 48
    return data, capital


def template_windows(raw: np.ndarray, offsets: np.ndarray, size: int) -> dict[str, np.ndarray]:
    """All windows of ``size`` template words with at least half plain words.

    ``document``, ``place`` (of the first word) and ``window`` (hash) per window; ``kind`` and
    ``value`` of all template words from each ``first`` on give the slots.
    """
    data, capital = _clean(raw)
    starts, ends = find_words(data, offsets, _WORD)
    document = np.searchsorted(offsets, starts, "right") - 1
    value = hash_words(data, starts, ends)
    kind = np.zeros(len(starts), np.uint64)
    number = _DIGIT[data[starts]]
    kind[number] = _NUMBER
    same = document[1:] == document[:-1]
    kind[1:][same & number[:-1] & np.isin(value[1:], _unit_hashes())] = _UNIT
    # A capital inside a sentence starts a name; a run of names is one name.
    stops = np.concatenate(([0], np.cumsum(np.isin(raw, np.frombuffer(b".!?:\n\r", np.uint8)))))
    inner = np.zeros(len(starts), dtype=bool)
    inner[1:] = same & (stops[starts[1:]] == stops[ends[:-1]])
    name = inner & capital[starts] & (kind == 0)
    kind[name] = _NAME
    keep = np.ones(len(starts), dtype=bool)
    keep[1:] = ~(name[1:] & name[:-1])
    document, value, kind = document[keep], value[keep], kind[keep]

    hashed = windows(np.where(kind > 0, mix(kind), value), document, size)
    place = np.arange(len(value)) - np.searchsorted(document, document)
    slots = np.concatenate(([0], np.cumsum(kind > 0)))
    end = np.minimum(np.arange(len(value)) + size, len(value))
    whole = np.zeros(len(value), dtype=bool)
    if len(value) >= size:
        whole[: len(value) - size + 1] = document[size - 1 :] == document[: len(value) - size + 1]
    first = np.flatnonzero(whole & (2 * (slots[end] - slots[:-1]) <= size))
    return {"document": document[first], "place": place[first], "window": hashed[first], "first": first, "kind": kind, "value": value}


def _window_table(texts: DataFrame, key: str, size: int, wanted: Broadcast | None = None) -> DataFrame:
    """``key, place, window, slots`` for the template windows of ``texts``; with ``wanted``,
    only those whose hash falls on a set bit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if wanted is None else np.unpackbits(wanted.value).astype(bool)
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for first, end in document_ranges(offsets, PIECE // 2):
                at = offsets[first : end + 1]
                found = template_windows(data[at[0] : at[-1]], at - at[0], size)
                hit = slice(None) if bits is None else bits[(found["window"] % np.uint64(len(bits))).astype(np.int64)]
                starts = found["first"][hit]
                kind, value = found["kind"], found["value"].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, end - first).take(pa.array(found["document"][hit])),
                        pa.array(found["place"][hit]),
                        pa.array(found["window"][hit].view(np.int64)),
                        pa.array([value[i : i + size][kind[i : i + size] > 0].tolist() for i in starts], pa.list_(pa.int64())),
                    ],
                    [key, "place", "window", "slots"],
                )

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, "text").mapInArrow(run, f"{key} {kind}, place long, window long, slots array<long>")


def plain_words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document and hash of every word as it stands, and whether it is a character of a script
    without spaces; each of these counts as a word."""
    data, _ = _clean(raw)
    marks = (data == 48) & (raw != 48)
    data[marks] = raw[marks] | 128  # 1.5 is neither 15 nor 105
    lead = np.flatnonzero(raw >= 0xE0)
    long = raw[lead] >= 0xF0
    byte = [raw[np.minimum(lead + k, len(raw) - 1)].astype(np.int64) & 63 for k in range(4)]
    code = (byte[0] & 15) << 12 | byte[1] << 6 | byte[2]
    code = np.where(long, (byte[0] & 7) << 18 | byte[1] << 12 | byte[2] << 6 | byte[3], code)
    signs = lead[np.searchsorted(_PUNCTUATION, code, "right") % 2 == 1]
    data[signs] = data[signs + 1] = data[signs + 2] = 32
    alone = np.searchsorted(_UNSPACED, code, "right") % 2 == 1
    single = lead[alone]
    cuts = np.concatenate((offsets, single, single + 3 + long[alone]))
    starts, ends = find_words(data, cuts, _WORD)
    return np.searchsorted(offsets, starts, "right") - 1, hash_words(data, starts, ends), np.isin(starts, single)


def _whole_items(items: DataFrame) -> DataFrame:
    """``item_id, window, length, unspaced``: each item with a word as one sequence of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for first, end in document_ranges(offsets, PIECE // 2):
                at = offsets[first : end + 1]
                document, value, unspaced = plain_words(data[at[0] : at[-1]], at - at[0])
                held, begin, length = np.unique(document, return_index=True, return_counts=True)
                hashed = hash_sequences(value, begin, begin + length).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, end - first).take(pa.array(held)),
                        pa.array(hashed),
                        pa.array(length.astype(np.int64)),
                        pa.array(np.isin(held, document[unspaced])),
                    ],
                    ["item_id", "window", "length", "unspaced"],
                )

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(run, f"item_id {kind}, window long, length long, unspaced boolean")


def _sequences(docs: DataFrame, lengths: list[int], wanted: Broadcast) -> DataFrame:
    """``doc_id, window`` for the word sequences of these ``lengths`` whose hash falls on a set bit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(wanted.value).astype(bool)
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for first, end in document_ranges(offsets, PIECE // 2):
                at = offsets[first : end + 1]
                document, value, _ = plain_words(data[at[0] : at[-1]], at - at[0])
                for length in lengths:
                    begin = np.flatnonzero(document[length - 1 :] == document[: max(0, len(document) - length + 1)])
                    hashed = hash_sequences(value, begin, begin + length)
                    hit = bits[(hashed % np.uint64(len(bits))).astype(np.int64)]
                    found = np.unique(np.stack([document[begin[hit]], hashed[hit].view(np.int64)]), axis=1)
                    ids = batch.column(0).slice(first, end - first).take(pa.array(found[0]))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(found[1])], ["doc_id", "window"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, window long")


@F.arrow_udf(ArrayType(LongType()))
def _fitting(passages: pa.Array) -> pa.Array:
    """Places of a passage's windows whose slots all have the value that most windows give them;
    of equally frequent values, the first one counts."""
    out = []
    for hits in passages.to_pylist():
        hits.sort(key=lambda h: (h["item_place"], h["slots"]))
        votes = Counter(pair for h in hits for pair in set(zip(h["item_slots"], h["slots"])))
        usual: dict[int, int] = {}
        for (item, value), n in votes.items():
            if item not in usual or n > votes[item, usual[item]]:
                usual[item] = value
        out.append(sorted({h["item_place"] for h in hits if all(usual[i] == v for i, v in zip(h["item_slots"], h["slots"]))}))
    return pa.array(out, pa.list_(pa.int64()))


def _filter_bits(items: DataFrame) -> np.ndarray:
    """A bitmap of fixed size over the windows' hashes, whatever their number."""
    value = F.pmod("window", F.lit(1 << FILTER_BITS)) + 1
    parts = (
        items.groupBy(F.bitmap_bucket_number(value).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("bits"))
        .collect()
    )
    out = np.zeros(1 << FILTER_BITS, dtype=bool)
    for part in parts:
        bits = np.unpackbits(np.frombuffer(part.bits, np.uint8), bitorder="little")
        out[(part.part - 1) * len(bits) : part.part * len(bits)] = bits
    return out


def find_contamination(docs: DataFrame, items: DataFrame, size: int = 6, coverage: float = 0.4) -> DataFrame:
    """Which documents hold which benchmark items.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``. Returns
    ``doc_id``, ``item_id``, ``windows`` (the item's windows found) and ``coverage`` (their
    share) for each pair from ``coverage`` on. An item without a window counts as one window,
    found where all its words stand one after the other. Rows without an id or a word match
    nothing. Rows that repeat an id count as one text.
    """
    named = items.where("item_id is not null")
    wanted = materialize(_window_table(named, "item_id", size), "item-windows")
    held = docs.sparkSession.sparkContext.broadcast(np.packbits(_filter_bits(wanted)))
    named_docs = docs.where("doc_id is not null")
    found = _window_table(named_docs, "doc_id", size, held)

    total = wanted.groupBy("item_id").agg(F.countDistinct("place").alias("total"))
    item = wanted.select("window", "item_id", F.col("place").alias("item_place"), F.col("slots").alias("item_slots"))
    aligned = (
        found.join(item, "window")
        .groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(F.collect_set(F.struct("item_place", "item_slots", "slots")).alias("hits"))
        .select("doc_id", "item_id", _fitting("hits").alias("places"))
    )
    in_windows = (
        aligned.groupBy("doc_id", "item_id")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("windows"))
        .join(total, "item_id")
        .select("doc_id", "item_id", "windows", (F.col("windows") / F.col("total")).alias("coverage"))
        .where(F.col("coverage") >= coverage)
    )

    whole = _whole_items(named).join(total, "item_id", "left").where("total is null or unspaced")
    whole = materialize(whole.select("item_id", "window", "length", F.coalesce("total", F.lit(1)).alias("total")).distinct(), "whole-items")
    lengths = sorted(r.length for r in whole.select("length").distinct().collect())
    if not lengths:
        return in_windows
    held_whole = docs.sparkSession.sparkContext.broadcast(np.packbits(_filter_bits(whole)))
    at_once = _sequences(named_docs, lengths, held_whole).join(whole, "window")
    at_once = at_once.select("doc_id", "item_id", F.col("total").cast("int").alias("windows"), F.lit(1.0).alias("coverage"))
    best = F.max(F.struct("windows", "coverage")).alias("best")
    return in_windows.unionByName(at_once).groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = materialize(find_contamination(docs, items).select("doc_id").distinct(), "contaminated")
    return docs.join(small_side(found), "doc_id", "left_anti").select(docs.columns)
