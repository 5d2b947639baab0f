"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

from tidepool.llm.components import connected_components
from tidepool.llm.near_duplicates import drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, component string"


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows: list[tuple]) -> dict[int, int]:
    sets = {i: shingle_set(t) for i, t, *_ in rows}
    group = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def invented_documents(seed: int) -> list[tuple]:
    """Made-up word sequences: chains of edits, shared passages, copies and odd texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 6)))
    passage = [word() for _ in range(60)]
    texts: list[str | None] = [None, "", " \t\n", "one", "ONE", "one two", "a b c d", "A  b\tc\nd", "a b c e"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([6, 20, 80, 300]))]
        for _ in range(rng.randint(1, 8)):
            texts.append(" ".join(base))
            for _ in range(rng.randint(0, 1 + len(base) // 40)):
                base[rng.randrange(len(base))] = word()
    for _ in range(60):  # documents that are alike only by a common passage
        texts.append(" ".join(passage + [word() for _ in range(rng.choice([8, 15, 30]))]))
    rng.shuffle(texts)
    return [(i * 7 + 3, t, "x") for i, t in enumerate(texts)]


def test_groups_equal_brute_force(spark):
    for seed, small_bucket in ((1, 32), (2, 2)):
        rows = invented_documents(seed)
        out = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), small_bucket=small_bucket).collect()
        assert {r.doc_id: r.component_id for r in out} == brute_force(rows)
        assert all(r.n_shingles == len(shingle_set(dict((i, t) for i, t, _ in rows)[r.doc_id])) for r in out)
        assert all(r.kept == (r.doc_id == r.component_id) for r in out) and len(out) == len(rows)


def test_odd_rows(spark):
    same = "a b c d e f"
    rows = [(5, same, None), (5, same, None), (9, same.upper(), None), (None, same, None), (None, "x y", None), (1, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = Counter((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert found == Counter({(5, 5, True): 2, (9, 5, False): 1, (None, 5, False): 1, (None, None, True): 1, (1, 1, True): 1})
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter({5: 1, 1: 1, None: 2})
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_long_chains(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (103, 101), (7, 7)]
    out = connected_components(spark.createDataFrame(chain, "a long, b long").repartition(4)).collect()
    assert {r.id: r.component for r in out} == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100, 103: 100}
