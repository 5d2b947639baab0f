"""Fingerprints add up over paragraphs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidepool.llm.fingerprints import delete_paragraphs, fingerprint, insert_paragraphs, likeness


def test_paragraphs_in_any_order_and_edits(spark):
    rng = random.Random(8)
    lines = [" ".join(rng.choices("abcdefghijklmnop", k=40)) for _ in range(9)]
    mixed = rng.sample(lines, len(lines))
    row = {
        "full": "\n".join(lines), "mixed": "\n\n".join(mixed), "first": "\n".join(lines[:6]), "last": "\n".join(lines[6:]),
        "twice": "\n".join(lines + lines[:1]), "other": " ".join(rng.choices("qrstuvwxyz", k=300)), "none": None, "empty": "",
    }
    texts = spark.createDataFrame([tuple(row.values())], ", ".join(f"{k} string" for k in row))
    prints = texts.select(*[fingerprint(k).alias(k) for k in row])
    p = prints.first()
    assert p.full == p.mixed and p.none == p.empty and len({p.full, p["first"], p["last"], p.twice, p.other, p.empty}) == 6
    edits = prints.select(
        insert_paragraphs("first", "last").alias("joined"), delete_paragraphs("full", "last").alias("cut"),
        likeness("full", "mixed").alias("same"), likeness("full", "first").alias("near"), likeness("full", "other").alias("far"),
        likeness("empty", "full").alias("nothing"), likeness("empty", "none").alias("both"),
    ).first()
    assert edits.joined == p.full and edits.cut == p["first"]
    assert edits.same == edits.both == 1 and 0.5 < edits.near < 1 and edits.far < 0.3 and edits.nothing == 0
    assert texts.limit(0).select(fingerprint(F.col("full"))).count() == 0


def test_likeness_of_long_repetitive_texts(spark):
    for repeats in (40_000, 65_536):
        text = "over and out " * repeats
        edited = text[: len(text) * 2 // 3] + "far and wide " * (repeats // 3)
        row = spark.createDataFrame([(text, edited)], "text string, edited string")
        prints = row.select(fingerprint("text").alias("a"), fingerprint("edited").alias("b"))
        assert 0.7 < prints.select(likeness("a", "b")).first()[0] < 1
