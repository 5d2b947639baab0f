"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm import hard_negatives as search
from tidepool.llm.hard_negatives import feasible_ranges, hard_negatives, integer_vectors

SCHEMA = "vec_id long, label int, v array<float>, length string, rank int"


def invented_vectors(seed: int, n: int, width: int) -> list[tuple]:
    """Vectors of very different lengths around a few centres, some repeated or unusable."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    rows = []
    for i in range(n):
        size = rng.choice([0.01, 0.3, 1, 1, 1, 5])
        rows.append((i, rng.randrange(4), [size * (c + rng.gauss(0, 0.3)) for c in rng.choice(centres)]))
    rows += [(n + i, rng.randrange(4), rows[7][2]) for i in range(40)]  # equal scores
    rows += [(5000, None, rows[0][2]), (5001, 1, None), (5002, 1, [float("nan")]), (5003, 1, [None, 1.0]), (None, 1, [1.0])]
    rows += [(5004, 1, [float("inf")]), (5005, 1, [1e30]), (5010, 2, []), (5011, 2, [0.0] * width), (5012, 3, [2.0])]
    return rows


def by_search(rows: list[tuple], every: int) -> set[tuple]:
    width = max(len(v or []) for _, _, v in rows)
    known = {}
    for i, label, v in rows:
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) and abs(x) < 1e9 for x in v):
            known[i] = label, [math.floor(256 * float(np.float32(x))) for x in v] + [0] * (width - len(v))
    out = set()
    for a, (label, v) in known.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, (other, w) in known.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [(i, -n) for n, i, same in scored if not same and 30 * -p <= 100 * -n <= 90 * -p]
            out |= {(a, positive, r + 1, i, -p, n) for r, (i, n) in enumerate(fits[:10])}
    return out


@pytest.mark.parametrize("seed, width, bucket", [(1, 8, 16), (2, 3, 64), (3, 1, 32), (4, 24, 4096)])
def test_all_pairs(spark, monkeypatch, seed, width, bucket):
    for name, value in (("BUCKET", bucket), ("TOGETHER", 4), ("ANCHOR_BLOCK", 30), ("ROW_BLOCK", 100)):
        monkeypatch.setattr(search, name, value)
    rows = invented_vectors(seed, 400, width)
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    vectors = integer_vectors(table.unionByName(table.limit(50)), "v")
    found = {tuple(r) for r in hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()}
    assert found == by_search(rows, 10) and len(found) > 500


@pytest.mark.parametrize("spread, share, most_kept", [([10, 200, 260], 0.3, 1), ([250, 260], 0.9, 0.3)])
def test_ranges_lose_nothing_and_prune_like_lengths(spread, share, most_kept):
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(2000, 6))
    rows *= rng.choice(spread, size=(2000, 1)) / np.sqrt((rows**2).sum(1, keepdims=True))
    kept = []
    for anchor in rows[:50]:
        length, longest = np.sqrt((anchor**2).sum()), max(spread)
        least = share * length * longest
        low, high = feasible_ranges(anchor, np.full(6, length), longest, np.full(6, least))
        inside = ((rows >= low) & (rows <= high)).all(1)
        assert inside[rows @ anchor >= least].all()
        kept.append(inside.mean())
    assert np.mean(kept) <= most_kept


def test_nothing_to_search(spark):
    for rows in ([], [(0, 1, [1.0], "", 1)], [(0, 1, [1.0], "", 1), (1, 2, [1.0], "", 1)]):
        vectors = integer_vectors(spark.createDataFrame(rows, SCHEMA), "v")
        assert hard_negatives(vectors, F.col("vec_id") % 100 == 0).count() == 0
