"""URL rules, word splitting and verdicts beyond the rules."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tidepool.llm.urls import WordModel, judge_urls, learn_words

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "com/"), ("allow", "com/docs/"))


def test_names_split_into_words():
    model = WordModel({"free": 50, "casino": 20, "news": 60, "new": 40, "in": 90})
    assert model.split("freecasino") == ["free", "casino"]
    assert model.split("newsqqq") == ["news", "qqq"] and model.split("") == []


def test_rules_and_classifier(spark):
    urls = {
        1: ("http://A.ORG/x", "a.org", "/x", "org/", "allow"),
        2: ("https://www.example.org/es/1?q#f", "www.example.org", "/es/1", "example.org/es/", "block"),
        3: ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
        4: ("http://x.com/docs/a", "x.com", "/docs/a", "com/docs/", "allow"),
        5: ("http://x.org?a/b", "x.org", "", None, None),
        6: (None, "", "", None, None),
        7: ("no scheme.org/", "", "", None, None),
        8: ("http://casinofree.net/win", "casinofree.net", "/win", None, "block"),
        9: ("http://schoolnews.net/read", "schoolnews.net", "/read", None, "allow"),
    }
    rows = [(i, u[0]) for i, u in urls.items()]
    rows += [(100 + i, f"http://freecasino.com/win/{i}") for i in range(20)] + [(200 + i, f"http://newsschool.org/read/{i}") for i in range(20)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, host string")
    texts = spark.createDataFrame([("free casino school news " * 9,), (None,)], "text string")
    words = learn_words(texts, "text")
    found = {r.page_id: r for r in judge_urls(pages, RULES, words).collect()}
    for i, (_, host, path, rule, verdict) in urls.items():
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict if verdict else found[i].verdict in ("allow", "block")
    assert judge_urls(pages.limit(0), RULES, words).count() == 0


def test_rare_words_count(spark):
    """Words and tokens that occur once still decide, however many others are more frequent."""
    many = spark.range(60_000).select(F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij").alias("w"))
    texts = many.select(F.concat_ws(" ", F.concat(F.lit("q"), "w"), F.concat(F.lit("q"), "w")).alias("text"))
    texts = texts.unionByName(spark.createDataFrame([("zebra lotto",)], "text string"))
    rows = [(i, f"http://a.{'org' if i % 2 else 'com'}/x") for i in range(10)] + [(10, "http://lotto.com/y"), (11, "http://zebralotto.net/")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    found = {r.page_id: r for r in judge_urls(pages, RULES, learn_words(texts, "text")).collect()}
    assert len(found) == 12 and found[11].verdict == "block"
    assert found[11].odds < math.log(6 / 7) - 0.1
