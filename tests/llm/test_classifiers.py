"""Language and toxicity models on invented texts, judged on rows they have not learned from."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.llm.language import fit_languages, language_of, presence
from tidepool.llm.toxicity import TOXIC, fit_toxicity, fold, toxicity_score
from tidepool.llm.words import text_buffer

SYLLABLES = {"aa": ["ba", "lo", "mi", "tu"], "bb": ["sch", "ung", "eit", "ver"], "cc": ["é", "eau", "ou", "ç"]}


def sentence(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, lang, rng.randint(8, 200)), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=240))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id < 120"), docs, landmarks=32)
    found = docs.where("doc_id >= 120").select("lang", language_of(spark, model)("text").alias("f")).select("lang", "f.*").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_texts_without_letters(spark):
    odd = [(1, None, "aa"), (2, "", "aa"), (3, "12 + 34!", "bb"), (4, "«» €", "bb"), (5, "é", None), (6, "baloba " * 50_000, "aa"), (7, "verung", "bb")]
    docs = spark.createDataFrame(odd, "doc_id long, text string, lang string")
    identify = language_of(spark, fit_languages(docs, docs))
    found = {r.doc_id: r.f for r in docs.select("doc_id", identify("text").alias("f")).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4, 6, 7)] == ["und"] * 4 + ["aa", "bb"] and found[1].score == 0
    nothing = language_of(spark, fit_languages(docs.limit(0), docs))
    assert {r.f.lang_pred for r in docs.select(nothing("text").alias("f")).collect()} == {"und"}


def test_fold_undoes_disguises():
    assert fold("5tup1d") == fold("ѕtuріd") == fold("STÚPID") == fold("ｓｔｕｐｉｄ") == fold("stu​pid") == fold("stupid")
    assert fold(None) == "  "


def test_toxicity_of_unseen_texts(spark):
    """The insults are made up for the test."""
    rng = random.Random(5)
    rows = []
    for i in range(400):
        words, toxic = sentence(rng, "aa", rng.randint(20, 60)).split(), int(rng.random() < 0.3)
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["grumblor", "grumbl0r", "snorkface"]))
        rows.append((i, " ".join(words), toxic))
    rows += [(900, None, None), (901, "", None), (902, "a grumblor pie " * 2, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.where("doc_id < 200").select("doc_id", "toxic"), docs.drop("toxic"), exceptions=("grumblor pie",))
    score = {r.doc_id: r.s for r in docs.select("doc_id", toxicity_score(model)("text").alias("s")).collect()}
    assert all((score[i] >= TOXIC) == bool(toxic) for i, _, toxic in rows if 200 <= i < 900)
    assert max(score[900], score[901], score[902]) < TOXIC
    unlearned = fit_toxicity(docs.limit(0).select("doc_id", "toxic"), docs.drop("toxic"))
    assert docs.select(toxicity_score(unlearned)("text").alias("s")).where(F.col("s") >= TOXIC).count() == 0


@given(st.lists(st.text("a1 é.", max_size=12), min_size=1, max_size=6))
def test_texts_beside_it_do_not_change_a_text(texts):
    together = presence(*text_buffer(pa.array(texts)))
    alone = [presence(*text_buffer(pa.array([text])))[0] for text in texts]
    assert (together == np.array(alone)).all()


def test_every_telling_word_enters_the_lexicon(spark):
    # Made-up words, each in many toxic texts and in no clean one.
    rng = random.Random(9)
    insults = ["".join(p) + "ka" for p in itertools.product("bcdfghkmnprs", "aeiou", "bcdfghkmnprs", "aeiou")][:2_400]
    quarters = [" ".join(insults[i::4]) for i in range(4)]
    rows = [(i, rng.choice(["a fine day ", "so it goes "]) * 40 + quarters[i // 2 % 4] * (i % 2), i % 2) for i in range(160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = fit_toxicity(docs.select("doc_id", "toxic"), docs).weights
    words = {fold(w).strip() for w in insults}
    assert len(weights) >= 2_400 and all(w[:4] in weights for w in words)
