"""Shards against the best contiguous cut found by trying every capacity."""

from __future__ import annotations

from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.llm import shards
from tidepool.llm.shards import assign_shards, document_sizes, shard_starts


def smallest_largest(sizes: list[int], n: int) -> int:
    """Size of the largest of ``n`` runs, at best."""
    best = [0] + [float("inf")] * len(sizes)
    for _ in range(n):
        best = [min(max(best[i], sum(sizes[i:j])) for i in range(j + 1)) for j in range(len(sizes) + 1)]
    return best[-1]


@given(st.lists(st.integers(1, 30), min_size=1, max_size=12), st.integers(1, 6))
def test_level_cuts_keep_the_least_capacity(sizes, n):
    ends = [sum(sizes[: i + 1]) for i in range(len(sizes))]
    least = shards.least_capacity(ends, [True] * len(ends), n, False)
    cuts = [0, *shards.level_cuts(ends, least, n)]
    assert least == smallest_largest(sizes, n) == max(b - a for a, b in zip(cuts, cuts[1:]))
    assert set(cuts) <= {0, *ends} and cuts == sorted(cuts) and cuts[-1] == ends[-1]


@pytest.mark.parametrize("bits", [2, 5, 14])
def test_ranges_of_the_hash_give_the_exact_cut(spark, monkeypatch, bits):
    monkeypatch.setattr(shards, "RANGE_BITS", bits)
    groups = spark.range(300).select(F.xxhash64("id").alias("hash"), (F.pmod(F.xxhash64("id", "id"), F.lit(97)) + 1).alias("size"))
    rows = sorted(groups.collect())
    starts = shard_starts(groups, 7)
    sums = defaultdict(int)
    for hash_, size in rows:
        sums[sum(hash_ >= s for s in starts)] += size
    assert len(sums) == 7 and max(sums.values()) == smallest_largest([r["size"] for r in rows], 7)


def test_documents(spark, monkeypatch):
    monkeypatch.setattr(shards, "PART_ROWS", 16)
    texts = [f"text {i} " + "é" * (i % 50) for i in range(400)] + ["copy"] * 900 + [None, "", None]
    docs = spark.createDataFrame([(i if i % 100 else None, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, shard string, __x int")
    out = assign_shards(document_sizes(docs), "text_hash", "size", 5).collect()
    assert sorted(r["size"] for r in out) == sorted(len((t or "").encode()) + 8 for t in texts)
    slots, of_text, size = defaultdict(list), defaultdict(set), defaultdict(int)
    for r in out:
        slots[r.shard].append(r.slot)
        of_text[r.text_hash].add(r.shard)
        size[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in of_text.values())
    copies, *others = sorted(size.values(), reverse=True)
    assert copies == 900 * 12 and len(others) == 4 and max(others) - min(others) < 100
    again = assign_shards(document_sizes(docs.repartition(7)), "text_hash", "size", 5).collect()
    assert sorted(again, key=str) == sorted(out, key=str)
    kept = assign_shards(docs, "text", F.lit(1), 3)
    assert kept.columns == ["doc_id", "text", "__x", "shard", "slot"] and kept.count() == len(texts)


def test_few_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    assert sorted(r.slot for r in assign_shards(docs, "text", F.lit(None), 24).collect()) in ([0, 0], [0, 1])
    assert len({r.shard for r in assign_shards(document_sizes(docs), "text_hash", "size", 24).collect()}) == 2
    assert assign_shards(docs.limit(0), "text", F.lit(1), 24).count() == 0
