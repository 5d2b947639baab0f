"""Source budgets against step-by-step sharing, and the cuts that they lead to."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from tidepool.llm import mixture
from tidepool.llm.mixture import mix_sources, mixed_documents

SCHEMA = "doc_id long, source string, text string, size string, taken string"


def shared_targets(sizes: dict) -> dict:
    """Share by weight, stop sources at three times their size, share the rest again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, open_, left = dict.fromkeys(names, 0.0), set(names), float(sum(sizes.values()))
    while left > 1e-6 and open_:
        share = left / sum(weight[s] for s in open_)
        for s in list(open_):
            target[s] += share * weight[s]
        over = {s for s in open_ if target[s] > 3 * sizes[s]}
        left = sum(target[s] - 3 * sizes[s] for s in over)
        for s in over:
            target[s] = 3.0 * sizes[s]
        open_ -= over
    return target


def invented_documents(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for source, n in (("a", 300), ("b", 3), ("c", 1), ("é", 20), ("", 2), (None, 9), ("zero", 4)):
        for _ in range(n):
            words = 0 if source == "zero" else rng.choice([0, 1, 5, 40, 200])
            rows.append((len(rows), source, "\t" + " \n".join(["w"] * words) if words else rng.choice([None, "", " "]), "x", "y"))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_targets_and_cuts(spark, monkeypatch, seed):
    monkeypatch.setattr(mixture, "RANGE_ROWS", 32)
    rows = invented_documents(seed)
    docs = spark.createDataFrame(rows, SCHEMA)
    out = mix_sources(docs.repartition(5)).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in out:
        assert r.size == len(re.findall(r"\S+", dict((i, t) for i, _, t, *_ in rows)[r.doc_id] or ""))
        assert 0 <= r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    target = shared_targets(sizes)
    assert len(out) == len(rows) and all(abs(r.target - target[r.source]) < 1e-6 * (1 + target[r.source]) for r in out)
    assert all(abs(taken[s] - target[s]) <= 0.5 + 1e-6 for s in sizes)
    assert sorted(mix_sources(docs).collect(), key=str) == sorted(out, key=str)

    mixed = mixed_documents(docs).collect()
    used = defaultdict(int)
    for r in mixed:
        assert len(r.text.split()) == r.taken > 0
        used[r.doc_id] += r.taken
    assert used == {r.doc_id: r.taken for r in out if r.taken}


def test_nothing_to_mix(spark):
    docs = spark.createDataFrame([(1, "a", None, "", ""), (None, None, " ", "", "")], SCHEMA)
    assert [r.taken for r in mix_sources(docs).collect()] == [0, 0]
    assert mixed_documents(docs).count() == mix_sources(docs.limit(0)).count() == 0


def test_rows_without_ids(spark):
    rng = random.Random(4)
    rows = [(None, s, " ".join([f"w{rng.randrange(50)}"] * rng.choice([3, 40, 200])), "", "") for s in ("a", "b", "c") for _ in range(60)]
    rows += [(None, "same", "one two three four five", "", "")] * 700
    docs = spark.createDataFrame(rows, SCHEMA)
    planned, mixed = defaultdict(int), defaultdict(int)
    for r in mix_sources(docs).collect():
        planned[r.source] += r.taken
    for r in mixed_documents(docs.repartition(5)).collect():
        assert len(r.text.split()) == r.taken > 0
        mixed[r.source] += r.taken
    assert planned == mixed and len(mixed) == 4
