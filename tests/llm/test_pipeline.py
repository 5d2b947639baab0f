"""Stages of the corpus pipeline on documents that lack labels or are very short."""

from __future__ import annotations

from corpus_pipeline import drop_unknown_languages


def test_languages_without_labels(spark):
    rows = [(1, "A text in English.", None), (2, "Да", None), (3, "12 + 34!", None), (4, None, None), (5, "", None), (6, "好", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = drop_unknown_languages(spark, docs, "")
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {1, 2, 6}


def test_short_texts_in_known_languages(spark):
    words = "the house and the garden are near the old river where other people gather".split()
    rows = [(i, " ".join(words[i % 7 :] + words[: i % 5]), "en") for i in range(40)]
    rows += [(100, "the", None), (101, "река и дом у старого сада", None), (102, "река", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = {r.doc_id for r in drop_unknown_languages(spark, docs, "").collect()}
    assert left == {*range(40), 100}
