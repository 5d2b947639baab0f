"""Near-duplicate documents by fast similarity sketching.

A document is its set of distinct word shingles. Its sketch has ``bands * rows``
coordinates, filled in turns: in each turn every shingle is hashed to one coordinate, and a
coordinate keeps the smallest value of the first turn that reached it. Once as many turns
as coordinates have passed, turn ``i`` puts all shingles at coordinate ``i``, so every
coordinate is filled even for a single shingle. Two sets agree on a coordinate with the
probability of their Jaccard similarity, at a cost near one hash per shingle and not one
per shingle and coordinate.

Documents that agree on all rows of a band share a bucket and become candidates; a link
counts only after the full shingle sets confirm it. At similarity 0.75 a pair misses all
of the 40 bands of 5 rows with probability 0.00002, and far less above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.tables import materialize, small_side
from tidepool.llm.words import LOWER, NOT_SPACE, document_ranges, find_words, hash_words, mix, text_buffer, windows

_EMPTY = np.uint64(2**64 - 1)
_VALUE_BITS = np.uint64(52)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all documents in a row, and where each set starts.

    A document with fewer than ``size`` words has its whole word sequence as one shingle.
    """
    data = LOWER[data]
    starts, ends = find_words(data, offsets, NOT_SPACE)
    document = np.searchsorted(offsets, starts, "right") - 1
    shingles = windows(hash_words(data, starts, ends), document, size)
    words = np.searchsorted(starts, offsets)  # first word of each document
    sets = []
    for first, end in zip(words[:-1], words[1:]):
        own = np.sort(shingles[first : max(end - size + 1, min(first + 1, end))])
        sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))] if len(own) else own)
    bounds = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int64)
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), bounds


def sketches(values: np.ndarray, bounds: np.ndarray, coordinates: int) -> np.ndarray:
    """One row of ``coordinates`` values per set; a row of an empty set stays unfilled."""
    sizes = np.diff(bounds)
    out = np.full((len(sizes), coordinates), _EMPTY, np.uint64)
    active = np.flatnonzero(sizes)
    table = out[active]
    owner = np.repeat(np.arange(len(active)), sizes[active])
    for turn in range(2 * coordinates):
        if not len(active):
            break
        hashed = mix(values ^ np.uint64((turn + 1) * 0xA0761D6478BD642F & (1 << 64) - 1))
        if turn < coordinates:
            place = ((hashed >> np.uint64(32)) * np.uint64(coordinates) >> np.uint64(32)).astype(np.int64)
        else:
            place = turn - coordinates
        value = (np.uint64(turn) << _VALUE_BITS) | (mix(hashed) >> np.uint64(12))
        np.minimum.at(table.reshape(-1), owner * coordinates + place, value)
        full = (table != _EMPTY).all(axis=1)
        if full.any():
            out[active[full]] = table[full]
            stay = ~full
            kept = stay[owner]
            values, owner = values[kept], (np.cumsum(stay) - 1)[owner[kept]]
            active, table = active[stay], table[stay]
    return out


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    return (total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def sketch_documents(docs: DataFrame, shingle: int, bands: int, rows: int) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, bands`` per row: set size, a 128-bit value that
    equal sets share, and one bucket per band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(0xE7037ED1A0B428DB)
        weight = np.arange(1, rows + 1, dtype=np.uint64) * np.uint64(0x8EBC6AF09C88C6E3) | np.uint64(1)
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for first, end in document_ranges(offsets):
                at = offsets[first : end + 1]
                values, bounds = shingle_sets(data[at[0] : at[-1]], at - at[0], shingle)
                sketch = sketches(values, bounds, bands * rows).reshape(-1, bands, rows)
                keys = mix((mix(sketch) * weight).sum(axis=2, dtype=np.uint64) + salt)
                some = np.diff(bounds) > 0
                edges = np.concatenate(([0], np.cumsum(np.where(some, bands, 0))))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, end - first),
                        pa.array(np.diff(bounds)),
                        pa.array(_sums(mix(values), bounds)),
                        pa.array(_sums(mix(values ^ np.uint64(0x589965CC75374CC3)), bounds)),
                        _lists(keys[some].reshape(-1), edges),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles long, set_a long, set_b long, bands array<long>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _shingle_table(docs: DataFrame, ids: DataFrame, shingle: int) -> DataFrame:
    """``id, n, shingles`` of the documents in ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for first, end in document_ranges(offsets):
                at = offsets[first : end + 1]
                values, bounds = shingle_sets(data[at[0] : at[-1]], at - at[0], shingle)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), _lists(values, bounds)], ["id", "shingles"]
                )

    wanted = docs.select("doc_id", "text").join(small_side(ids.withColumnRenamed("id", "doc_id")), "doc_id", "left_semi")
    return wanted.mapInArrow(run, f"id {docs.schema['doc_id'].dataType.simpleString()}, shingles array<long>")


def confirm(docs: DataFrame, pairs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets are at least ``percent`` % alike.

    Only ``b``'s set travels with each pair; ``a``'s joins it where it lies.
    """
    pairs = materialize(pairs, "candidates")
    ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "candidate-ids")
    sets = _shingle_table(docs, ids, shingle)
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    return pairs.join(right, "b").join(left, "a").where(common * 100 >= union * percent).select("a", "b")


def _alike_in_size(n: str, m: str, percent: int) -> Column:
    """Sets of these sizes can reach the similarity at all."""
    return F.least(n, m) * 100 >= F.greatest(n, m) * percent


def _ordered_pair(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _rare_shingle_pairs(docs: DataFrame, members: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Pairs of ``members`` (node, size, component) of different components that share one
    of their rarest shingles.

    Two sets with the wanted similarity must share a shingle among the rarest
    ``100 - percent`` % (and one more) of each, whatever the order of equally rare ones.
    Documents that only share a common passage have other shingles there and never meet.
    """
    sets = _shingle_table(docs, members.select(F.col("node").alias("id")), shingle)
    words = materialize(sets.select(F.col("id").alias("node"), F.explode("shingles").alias("word")), "shingles")
    found_in = words.groupBy("word").agg(F.count("*").alias("found_in"))
    order = Window.partitionBy("node").orderBy("found_in", "word")
    reach = F.floor(F.col("size") * (100 - percent) / 100) + 1
    rare = (
        words.join(found_in, "word")
        .withColumn("place", F.row_number().over(order))
        .join(members, "node")
        .where((F.col("place") <= reach) & (F.col("found_in") > 1))
        .select("word", "node", "size", "component", "place")
    )
    rare = materialize(rare, "rare-shingles")
    other = rare.select("word", *[F.col(c).alias(f"other_{c}") for c in ("node", "size", "component", "place")])
    # Were this the rarest common shingle, would enough shingles follow it in both sets?
    follow = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place")) + 1
    enough = follow * (100 + percent) >= (F.col("size") + F.col("other_size")) * percent
    meet = (F.col("component") < F.col("other_component")) & _alike_in_size("size", "other_size", percent) & enough
    return rare.join(other, "word").where(meet).select(*_ordered_pair("node", "other_node"))


def near_duplicates(
    docs: DataFrame,
    percent: int = 75,
    shingle: int = 5,
    bands: int = 40,
    rows: int = 5,
    small_bucket: int = 32,
) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` % or more.

    ``docs`` needs ``doc_id`` and ``text``. Words are runs of anything but ASCII white
    space, with A-Z lower-cased. Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id that links reach) and ``kept`` (this document
    stands for its group).

    Equal shingle sets are one node of the link graph from the start, so copies are never
    paired. Every bucket member is compared with the bucket's smallest id, which joins
    groups of near copies in linear work. What is still apart in a bucket is then compared
    exactly: pair by pair in buckets of up to ``small_bucket`` members, and in larger ones
    through the members' rarest shingles. No bucket is capped.

    Null and blank texts have no shingles and are linked with nothing. A row without a
    doc_id takes the group of an equal text that has one, else its component is null and it
    is kept. Rows that repeat a doc_id are judged each by its own text.
    """
    found = materialize(sketch_documents(docs, shingle, bands, rows), "sketches")
    key = ["n_shingles", "set_a", "set_b"]
    named = found.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(
        named.groupBy(*key).agg(F.min("doc_id").alias("node"), F.min_by("bands", "doc_id").alias("bands")), "classes"
    )
    members = classes.select(F.explode("bands").alias("bucket"), "node", F.col("n_shingles").alias("size"))
    shared = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.min_by("size", "node").alias("leader_size"), F.count("*").alias("members")
    )
    buckets = materialize(members.join(shared.where("members > 1"), "bucket"), "buckets")

    candidates = buckets.where(F.col("node") != F.col("leader")).where(_alike_in_size("size", "leader_size", percent))
    links = confirm(docs, candidates.select(*_ordered_pair("node", "leader")).distinct(), shingle, percent)
    groups = materialize(connected_components(links), "groups")

    grouped = buckets.join(groups.withColumnRenamed("id", "node"), "node", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "node"))
    split = grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = materialize(
        grouped.join(split.where("low < high"), "bucket").select("bucket", "members", "node", "size", "component"),
        "apart",
    )
    few = apart.where(F.col("members") <= small_bucket)
    other = few.select("bucket", *[F.col(c).alias(f"other_{c}") for c in ("node", "size", "component")])
    meet = (F.col("component") < F.col("other_component")) & _alike_in_size("size", "other_size", percent)
    pairs = few.join(other, "bucket").where(meet).select(*_ordered_pair("node", "other_node"))
    many = materialize(apart.where(F.col("members") > small_bucket).select("node", "size", "component").distinct(), "many")
    pairs = pairs.union(_rare_shingle_pairs(docs, many, shingle, percent)).distinct()
    more = confirm(docs, pairs, shingle, percent)
    stars = groups.select(F.col("component").alias("a"), F.col("id").alias("b"))
    groups = materialize(connected_components(stars.union(more)), "groups")

    node_groups = classes.drop("bands").join(groups.withColumnRenamed("id", "node"), "node", "left")
    result = found.drop("bands").join(node_groups, key, "left")
    component = F.coalesce("component", "node", "doc_id")
    return result.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Of rows that repeat a doc_id one stays. Rows without a doc_id all stay.
    """
    groups = materialize(near_duplicates(docs, **options).where("doc_id is not null").select("doc_id", "kept"), "decisions")
    gone = materialize(groups.where("not kept").select("doc_id").distinct(), "gone")
    repeated = materialize(groups.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    left = docs.join(small_side(gone), "doc_id", "left_anti")
    order = Window.partitionBy("doc_id").orderBy("text")
    once = left.join(small_side(repeated), "doc_id", "left_semi").withColumn("__turn", F.row_number().over(order))
    rest = left.join(small_side(repeated), "doc_id", "left_anti")
    return rest.unionByName(once.where("__turn = 1").drop("__turn")).select(docs.columns)
