"""Reducers over sliding windows against every window computed on its own."""

from __future__ import annotations

import random
from functools import reduce

import pytest
from pyspark.sql import functions as F

from tests.sql_check import assert_matches_sql
from tidepool.operators.reductions import aggregate, pairwise, sliding_reductions
from tidepool.plans import levels


@pytest.mark.parametrize("seed, size, slide", [(1, 20, 5), (2, 12, 1), (3, 7, 7), (4, 60, 3)])
def test_every_window(spark, seed, size, slide):
    rng = random.Random(seed)
    rows = [(rng.choice(["a", "b", None]), rng.choice([rng.randrange(-40, 90), rng.randrange(5000, 5030)]), rng.randrange(1, 97)) for _ in range(150)]
    rows += rows[:9] + [("c", 3, None)]
    values = {
        "top": (F.col("x"), aggregate(F.max)),
        "total": (F.col("x"), aggregate(F.sum)),
        "product": (F.col("x"), pairwise(lambda a, b: F.pmod(a * b, F.lit(97)))),  # can't be undone
    }
    table = spark.createDataFrame(rows, "k string, t long, x long")
    got = sorted(map(tuple, sliding_reductions(table, ["k"], "t", size, slide, values).collect()), key=str)
    want = []
    for key in ("a", "b", "c", None):
        for end in range((-40 - size) // slide * slide, 5030 + size + slide, slide):
            inside = [x for k, t, x in rows if k == key and end - size <= t < end]
            known = [x for x in inside if x is not None]
            if inside:
                want.append((key, end, *((max(known), sum(known), reduce(lambda a, b: a * b % 97, known)) if known else (None,) * 3)))
    assert got == sorted(want, key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_level_extremes(spark, data_root, results_dir, folder):
    source = f"{data_root}/{folder}"
    assert assert_matches_sql(levels.sensor_level_extremes_job(spark, source, results_dir), source, levels.SENSOR_LEVEL_EXTREMES_SQL) > 0
