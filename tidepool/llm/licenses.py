"""Licence notices in documents, by a positional index of rare words.

Notice templates are indexed by their rarest words (highest inverse document frequency over
the templates). Where a document holds such words, each one says at which word a template
would have to begin. Beginnings on which enough rare words agree are candidates; one counts
if the template's key phrase stands at its place. All of it is column functions over one
row, so nothing is shuffled.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that count wherever their words stand one after the other, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label, wording of the notice, and the phrase in it that must be there.
TEMPLATES = (
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3", "general public license version 3"),
    ("gpl-2.0", "this program is licensed under the gnu general public license version 2", "general public license version 2"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by", "lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license as published by", "affero general public license"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "permission to use copy modify"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
)


def rare_word_index(per_template: int = 3) -> dict[str, list[tuple[int, int]]]:
    """Per rare word its postings: template and position."""
    texts = [text.split() for _, text, _ in TEMPLATES]
    found_in = Counter(word for text in texts for word in set(text))
    index = defaultdict(list)
    for number, text in enumerate(texts):
        rarity = {place: math.log(len(texts) / found_in[word]) for place, word in enumerate(text)}
        for place in sorted(rarity, key=lambda p: (-rarity[p], p))[:per_template]:
            index[text[place]].append((number, place))
    return dict(index)


def _phrase_at(place: Column, phrase: str) -> Column:
    words = phrase.split()
    return F.slice("words", place + 1, F.lit(len(words))) == F.array(*map(F.lit, words))


def _phrase_places(phrase: str) -> Column:
    """Where the phrase stands, among the known words."""
    starts = F.filter("known", lambda k: (k["word"] == phrase.split()[0]) & _phrase_at(k["place"], phrase))
    return F.transform(starts, lambda k: k["place"])


def _beginnings(word: str, place: int) -> Column:
    """Where a template with ``word`` at ``place`` would begin."""
    return F.transform(F.filter("known", lambda k: k["word"] == word), lambda k: k["place"] - place)


def _best_share(begins: str, template: str, phrase: str, agree: int) -> Column:
    """Largest share of the template's words that stand at their places, over the beginnings
    on which ``agree`` rare words agree and where the key phrase is in place; else 0."""
    wording = template.split()
    offset = template[: template.index(phrase)].count(" ")

    # In order, a beginning with enough votes equals the one that many places further on.
    ordered = F.sort_array(begins)
    agreed = F.zip_with(ordered, F.slice(ordered, F.lit(agree), F.greatest(F.size(ordered), F.lit(0))), lambda a, b: F.when(a == b, a))

    def in_place(begin: Column) -> Column:
        at = begin + offset
        return (at >= 0) & _phrase_at(F.greatest(at, F.lit(0)), phrase)

    def share(begin: Column) -> Column:
        standing = [F.when(begin + i >= 0, F.get("words", F.greatest(begin + i, F.lit(0)))) == word for i, word in enumerate(wording)]
        return sum((F.coalesce(s, F.lit(False)).cast("int") for s in standing), F.lit(0)) / len(wording)

    return F.coalesce(F.array_max(F.transform(F.filter(F.array_distinct(F.array_compact(agreed)), in_place), share)), F.lit(0.0))


def scan_licenses(docs: DataFrame, agree: int = 2) -> DataFrame:
    """Licence notices of every document of ``docs`` (``doc_id``, ``text``).

    Words are runs of digits, letters a-z and non-ASCII characters, after A-Z are lower-cased.
    Returns per row ``doc_id``, ``n_words``, ``n_base`` (places of ``PHRASES``), ``first_word`` and
    ``last_word`` (the first and last such place), ``base_labels``, ``labels`` (those of
    templates too) and ``score``: 1 with a phrase, else the best template's share of words
    that stand at their places. A null or empty text has no words and the score 0.
    """
    index = rare_word_index()
    text = F.coalesce("text", F.lit(""))
    starters = {phrase.split()[0] for phrase in PHRASES}
    # Every phrase and template has one of these in it; other texts are only counted.
    signs = ("cc", "licen", "reserved", "permission", "redistribution", "unencumbered", "creative", "gnu")
    lower = F.lower(text)
    possible = F.lit(False)
    for sign in signs:
        possible = possible | F.contains(lower, F.lit(sign))
    folded = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = docs.select("doc_id", folded.alias("folded"), possible.alias("possible"))
    rows = rows.withColumn("words", F.when(F.col("possible"), F.array_remove(F.split("folded", SEPARATORS), "")))
    rows = rows.withColumn("n_words", F.coalesce(F.size("words"), F.size(F.array_remove(F.split("folded", SEPARATORS), ""))).cast("long"))
    rows = rows.select("doc_id", "n_words", "words")

    known = F.transform("words", lambda word, place: F.struct(word.alias("word"), place.alias("place")))
    rows = rows.withColumn("known", F.filter(known, lambda k: k["word"].isin(sorted(starters | set(index)))))
    places = {label: _phrase_places(phrase) for phrase, label in PHRASES.items()}
    rows = rows.withColumns({f"at_{i}": p for i, p in enumerate(places.values())})
    base = F.array_compact(F.array(*[F.when(F.size(f"at_{i}") > 0, F.lit(label)) for i, label in enumerate(places)]))
    rows = rows.withColumn("base", base).withColumn("places", F.concat(*[f"at_{i}" for i in range(len(places))]))

    # Where each template would begin, according to each of its rare words in the text.
    begins: dict[int, list[Column]] = defaultdict(list)
    for word, postings in index.items():
        for number, place in postings:
            begins[number].append(_beginnings(word, place))
    rows = rows.withColumns({f"begins_{number}": F.concat(*own) for number, own in begins.items()})
    shares = [_best_share(f"begins_{i}", template, phrase, agree) for i, (_, template, phrase) in enumerate(TEMPLATES)]
    rows = rows.withColumn("shares", F.when(F.size("known") > 0, F.array(*shares)))
    more = F.array(*[F.when(F.get("shares", F.lit(i)) > 0, F.lit(label)) for i, (label, _, _) in enumerate(TEMPLATES)])
    labels = F.array_sort(F.array_distinct(F.concat("base", F.array_compact(more))))
    n_base = F.coalesce(F.size("places"), F.lit(0))
    return rows.select(
        "doc_id",
        "n_words",
        n_base.cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.coalesce(F.array_join(F.array_sort("base"), ","), F.lit("")).alias("base_labels"),
        F.coalesce(F.array_join(labels, ","), F.lit("")).alias("labels"),
        F.when(n_base > 0, 1.0).otherwise(F.coalesce(F.array_max("shares"), F.lit(0.0))).alias("score"),
    )
