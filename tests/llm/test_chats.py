"""Collapsed chat logs against a comparison of all conversations."""

from __future__ import annotations

import random
from collections import defaultdict

from tidepool.llm import chats
from tidepool.llm.chats import render_conversations

SCHEMA = "conv_id long, turn long, role string, text string, part string"


def test_only_longest_conversations_stay(spark, monkeypatch):
    """The turns are made up for the test."""
    monkeypatch.setattr(chats, "PART", 3)
    rng = random.Random(4)
    logs: dict[int, list] = {}
    for _ in range(25):
        full = [("user" if i % 2 == 0 else rng.choice(["assistant", None]), rng.choice(["a", "b", None, ""])) for i in range(rng.randint(1, 11))]
        for _ in range(rng.randint(1, 3)):
            logs[len(logs)] = full[: rng.randint(1, len(full))]
    rows = [(c, i, *turn, "x") for c, turns in logs.items() for i, turn in enumerate(turns)]
    rows += rows[:5]
    out = defaultdict(str)
    for r in sorted(render_conversations(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: (r.conv_id, r.part)):
        out[r.conv_id] += r.text
    keep = {
        c for c, t in logs.items()
        if not any((len(u) > len(t) or (len(u) == len(t) and d < c)) and u[: len(t)] == t for d, u in logs.items() if d != c)
    }
    line = lambda role, text: f"<|im_start|>{role or 'unknown'}\n{text or ''}<|im_end|>\n"
    assert out == {c: "".join(line(*turn) for turn in logs[c]) for c in keep}


def test_odd_rows(spark):
    rows = [(None, 0, "user", "q", ""), (None, 1, "user", "r", ""), (1, None, "user", "s", ""), (1, 0, None, None, "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: r.n_turns for r in render_conversations(turns).groupBy("conv_id").sum("n_turns").withColumnRenamed("sum(n_turns)", "n_turns").collect()}
    assert found == {None: 2, 1: 2}
    assert render_conversations(turns.limit(0)).count() == 0


def test_turns_without_a_conversation_stay_apart(spark):
    """The turns are made up for the test."""
    turns = spark.range(50_000).selectExpr("cast(null as long) conv_id", "id % 4 turn", "'user' role", "concat('q', id) text")
    got = render_conversations(turns.unionByName(turns.limit(10)))
    assert got.selectExpr("count(*)", "max(n_turns)", "max(length(text))").first()[:] == (50_000, 1, len("<|im_start|>user\nq49999<|im_end|>\n"))
