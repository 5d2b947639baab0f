"""Items bought together, and recommendations that find purchases held back from them."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.sql_check import assert_matches_sql
from tidepool.plans import baskets
from tidepool.sources.schemas import USER_BEHAVIOR


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bought_together_matches_sql(spark, data_root, results_dir, folder):
    source = f"{data_root}/{folder}"
    assert assert_matches_sql(baskets.bought_together_job(spark, source, results_dir), source, baskets.BOUGHT_TOGETHER_SQL) > 0


def test_all_sizes_of_baskets_match_all_pairs(spark, tmp_path, results_dir):
    # Made up for the test: few items, so that pairs repeat, and some bought only once.
    rng = random.Random(3)
    rows = [(i, rng.randrange(12), rng.choice([rng.randrange(9), rng.randrange(9, 60)]), None, "buy", rng.randrange(3) * 86_400) for i in range(160)]
    pq.write_table(spark.createDataFrame(rows, USER_BEHAVIOR).toArrow(), f"{tmp_path}/user_behavior.parquet")
    assert assert_matches_sql(baskets.bought_together_job(spark, str(tmp_path), results_dir), str(tmp_path), baskets.BOUGHT_TOGETHER_SQL) > 50


def test_recommendations_follow_taste(spark):
    # Made up for the test: five groups of visitors, each with 12 items of its own.
    rng = random.Random(5)
    rows, held_back = [], {}
    for user in range(200):
        own = rng.sample(range(user % 5 * 12, user % 5 * 12 + 12), 7)
        held_back[user] = own.pop()
        for k, item in enumerate([*own, 999]):  # everybody looks at item 999
            rows.append((len(rows), user, item, None, "buy" if k == 0 else "pv", 100 + k))
    rows.append((len(rows), 500, 777, None, "pv", 100))  # a visitor like no other
    events = spark.createDataFrame(rows, USER_BEHAVIOR)
    got = baskets.item_recommendations(events, baskets.similar_items(events), n=12).collect()
    bought = {(r[1], r[2]) for r in rows if r[4] == "buy"}
    assert not bought & {(r.user_id, r.item_id) for r in got}
    assert len({(r.user_id, r.item_id) for r in got}) == len(got)
    assert {r.user_id for r in got} == {*range(200), 500}
    hits = sum(held_back.get(r.user_id) == r.item_id for r in got)
    assert hits >= 190
    assert [r.score for r in sorted(got, key=lambda r: r["rank"]) if r.user_id == 500] == [0.0] * 12


def test_recommendations_match_plain_sums(spark):
    # Made up for the test: a few items that many visitors know among many that few do.
    rng = random.Random(8)
    rows = [
        (i, rng.randrange(60), rng.choice([rng.randrange(4), rng.randrange(4, 90)]), None, rng.choice(["pv", "pv", "cart", "buy"]), rng.randrange(9) * 1800)
        for i in range(900)
    ]
    events = spark.createDataFrame(rows, USER_BEHAVIOR)
    similar = baskets.similar_items(events)
    alike = defaultdict(list)
    for r in similar.collect():
        alike[r.item_id].append((r.other_id, r.likeness))
    tastes, interest = defaultdict(dict), Counter()
    for _, user, item, _, behavior, _ in rows:
        tastes[user][item] = max(tastes[user].get(item, 0), baskets.INTEREST[behavior])
    for items in tastes.values():
        interest.update(items)
    popular = sorted(interest, key=lambda item: (-interest[item], item))[:20]
    expected = []
    for user, items in tastes.items():
        scores = dict.fromkeys(popular, 0.0)
        for item, weight in items.items():
            for other, likeness in alike[item]:
                scores[other] = scores.get(other, 0.0) + weight * likeness
        fresh = [(-round(s, 9), popular.index(i) if i in popular else 99, i) for i, s in scores.items() if items.get(i) != baskets.INTEREST["buy"]]
        expected += [(user, rank, i, pytest.approx(-s, abs=2e-9)) for rank, (s, _, i) in enumerate(sorted(fresh)[:10], 1)]
    # No item, some items and all items count as common.
    for common in (1, 60, 10**6):
        got = baskets.recommend(baskets.visitor_tastes(events), similar, common=common).collect()
        assert sorted(map(tuple, got)) == sorted(expected, key=lambda r: r[:2])


def test_similar_items_are_spread_out_after_the_last_shuffle(spark, capsys):
    events = spark.createDataFrame([(0, 1, 2, None, "pv", 100), (1, 1, 3, None, "pv", 101)], USER_BEHAVIOR)
    similar = spark.createDataFrame([(2, 3, 1.0), (3, 2, 1.0)], "item_id long, other_id long, likeness double")
    baskets.item_recommendations(events, similar).explain()
    after, spread, _ = capsys.readouterr().out.partition("Generate ")
    assert spread and "Exchange" not in after


def test_no_events(spark):
    events = spark.createDataFrame([], USER_BEHAVIOR)
    assert baskets.bought_together(baskets.purchase_baskets(events)).count() == 0
    assert baskets.item_recommendations(events, baskets.similar_items(events)).count() == 0
