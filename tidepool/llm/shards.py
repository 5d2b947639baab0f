"""Cutting a corpus into shards of nearly equal size without tearing groups apart.

Groups stand in the order of a hash. A shard is a run of neighbouring groups, so the shards
follow from the smallest capacity with which enough of them hold everything: the capacity is
found by binary search, and each try fills one shard after the other.

A try needs the running total of sizes only where a shard may end. The search therefore starts
with a few thousand ranges of the hash and looks at single groups only in those ranges that hold
such an end. However many groups there are, the search sees a bounded number of totals, and its
result is exact.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.tables import materialize

RANGE_BITS = 14  # ranges of the hash per look at the groups: 2 to this power
PART_ROWS = 1 << 16  # rows numbered together


class Range(NamedTuple):
    """Groups whose hashes lie from ``first`` to ``last``."""

    first: int
    last: int
    size: int
    groups: int


def fill(ends: Sequence[int], solid: Sequence[bool], capacity: int, shards: int, anywhere: bool) -> list[int]:
    """Where each shard ends if it takes all that fits behind the one before.

    ``ends`` are running totals over the ranges. A shard ends between two ranges or, with
    ``anywhere``, also inside one that isn't ``solid``.
    """
    at, cuts = 0, []
    for _ in range(shards):
        fits = bisect_right(ends, at + capacity)
        if fits == len(ends):
            at = ends[-1]
        elif anywhere and not solid[fits]:
            at += capacity
        else:
            at = max(at, ends[fits - 1] if fits else 0)
        cuts.append(at)
    return cuts


def least_capacity(ends: Sequence[int], solid: Sequence[bool], shards: int, anywhere: bool) -> int:
    """Smallest capacity with which ``shards`` shards hold everything."""
    return bisect_left(range(ends[-1]), True, key=lambda c: fill(ends, solid, c, shards, anywhere)[-1] == ends[-1])


def level_cuts(ends: Sequence[int], capacity: int, shards: int) -> list[int]:
    """Ends of shards within ``capacity``, each as close to an equal share of the rest as it can be.

    Filling every shard up would leave the last ones short. A shard must end where the later
    ones can still hold the rest, which filling from the back tells.
    """
    total = ends[-1]
    starts = [total - e for e in reversed([0, *ends[:-1]])]
    earliest = [total - c for c in reversed(fill(starts, [True] * len(starts), capacity, shards, False)[:-1])]
    at, cuts = 0, []
    for left, least in zip(range(shards, 1, -1), earliest):
        share = at + (total - at) / left
        near = bisect_right(ends, share)
        choices = [at, least, *ends[max(0, near - 1) : near + 1], total]
        at = min((c for c in choices if max(at, least) <= c <= at + capacity), key=lambda c: (abs(c - share), c))
        cuts.append(at)
    return [*cuts, total]


def _ranges(groups: DataFrame, bits: int) -> list[Range]:
    summed = groups.groupBy(F.shiftright("hash", 64 - bits)).agg(
        F.min("hash").alias("first"), F.max("hash").alias("last"), F.sum("size").alias("size"), F.count("*").alias("groups")
    )
    return [Range(r["first"], r["last"], int(r["size"]), r["groups"]) for r in summed.drop(summed.columns[0]).collect()]


def shard_starts(groups: DataFrame, shards: int) -> list[int]:
    """Hash with which each shard but the first begins. ``groups`` has one row per group: ``hash, size``."""
    bits = RANGE_BITS
    ranges = sorted(_ranges(groups, bits))
    while ranges:
        ends = list(accumulate(r.size for r in ranges))
        solid = [r.groups == 1 for r in ranges]
        least, enough = (least_capacity(ends, solid, shards, anywhere) for anywhere in (True, False))
        if least == enough:
            cuts = level_cuts(ends, enough, shards)[:-1]
            places = [bisect_right(ends, c) for c in cuts]
            return [ranges[p].first if p < len(ranges) else (1 << 63) for p in places]
        # With any capacity in between, the i-th shard ends within the i-th of these windows.
        windows = zip(fill(ends, solid, least, shards, False), fill(ends, solid, enough, shards, True))
        open_ranges = set()
        for low, high in windows:
            open_ranges.update(i for i in range(bisect_right(ends, low), min(bisect_left(ends, high) + 1, len(ends))) if not solid[i])
        spans: list[list[int]] = []
        for i in sorted(open_ranges):
            if spans and spans[-1][1] == i - 1:
                spans[-1][1] = i
            else:
                spans.append([i, i])
        inside = reduce(or_, (F.col("hash").between(ranges[a].first, ranges[b].last) for a, b in spans))
        bits = min(64, bits + max(1, RANGE_BITS - len(open_ranges).bit_length()))
        ranges = sorted([r for i, r in enumerate(ranges) if i not in open_ranges] + _ranges(groups.where(inside), bits))
    return []


def assign_shards(rows: DataFrame, group: str | Column, size: str | Column, shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard) to ``rows``.

    Rows with equal ``group`` share a shard; null is a group of its own. The largest shard is as
    small as the order of groups allows. A group larger than an equal share of what is left gets
    a shard of its own, so that the others still come out even; with few groups, shards may stay
    empty. A null ``size`` counts as 0. Slots follow a hash of the whole row, so a shard is
    read in random order. ``rows`` is read three times: pass a written table, without columns
    that the shards don't need. Equal runs give equal results.
    """
    names = rows.columns
    hashed = rows.withColumns({"__group": F.xxhash64(group), "__size": F.coalesce(size, F.lit(0)).cast("long")})
    summed = hashed.groupBy(F.col("__group").alias("hash")).agg(F.sum("__size").alias("size"), F.count("*").alias("rows"))
    groups = materialize(summed, "shard-groups")
    totals = groups.agg(F.sum("size").alias("size"), F.sum("rows").alias("rows")).first()
    left, alone = totals["size"] or 0, []
    for large in groups.orderBy(F.desc("size"), "hash").limit(shards - 1).collect():
        if large["size"] * (shards - len(alone)) <= left:
            break
        alone.append(large["hash"])
        left -= large["size"]
    starts = shard_starts(groups.where(~F.col("hash").isin(alone)) if alone else groups, shards - len(alone))

    shard = sum((F.when(F.col("__group") >= s, 1).otherwise(0) for s in starts if s < 1 << 63), F.lit(0))
    for i, hash_ in enumerate(alone):
        shard = F.when(F.col("__group") == hash_, shards - 1 - i).otherwise(shard)
    parts = -(-(totals["rows"] or 1) // PART_ROWS)
    place = F.xxhash64("__group", *names)
    placed = hashed.select(*names, shard.cast("int").alias("__shard"), place.alias("__place"), F.pmod(place, F.lit(parts)).alias("__part"))
    before = Window.partitionBy("__shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("__shard", "__part").agg(F.count("*").alias("__rows"))
    counts = counts.withColumn("__before", F.coalesce(F.sum("__rows").over(before), F.lit(0))).drop("__rows")
    inside = F.row_number().over(Window.partitionBy("__shard", "__part").orderBy("__place")) - 1
    slotted = placed.withColumn("__inside", inside).join(counts, ["__shard", "__part"])
    return slotted.select(
        *[c for c in names if c not in ("shard", "slot")],
        F.col("__shard").alias("shard"),
        (F.col("__before") + F.col("__inside")).cast("long").alias("slot"),
    )


def document_sizes(docs: DataFrame, overhead: int = 8) -> DataFrame:
    """``doc_id``, ``size`` (bytes of the text and ``overhead`` for its record) and checksum
    ``text_crc32`` of each document, with ``text_hash``, by which equal texts go together. A null
    text is empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
