"""Licence notices against a word-by-word search."""

from __future__ import annotations

import re
import time

from tidepool.llm.licenses import PHRASES, scan_licenses

TEXTS = [
    None,
    "",
    "...",
    "All rights reserved.",
    "all rights\nRESERVED all-rights-reserved, CC BY; cc  by",
    "Licensed under the Apache License, Version 2.0.",
    "The Apache had no License; version 2 was licensed later.",
    "This work is licensed under the GNU General Public License, version 3.",
    "Licensed under CC BY-NC 4.0.",
    "Released under the MIT License. Released under the MIT License.",
    "accé by cc by",
    "word " * 50_000 + "all rights reserved",
    "License, MIT",
    "A friend and I took an iPhone to the USA.",
]


def test_a_text_full_of_licence_words(spark):
    text = "apache license " * 250_000 + "licensed under the apache license version 2 0"
    started = time.monotonic()
    found = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found.n_words == 500_008 and found.labels == "apache-2.0" and found.score == 1
    assert time.monotonic() - started < 60


def test_phrases_and_templates(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, words string")
    found = {r.doc_id: r for r in scan_licenses(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = sorted((k, label) for p, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split())
        got = found[i]
        assert (got.n_words, got.n_base) == (len(words), len(places))
        assert (got.first_word, got.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert got.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, got.base_labels.split(","))) <= set(got.labels.split(",")) and 0 <= got.score <= 1
    assert [found[i].labels for i in (5, 6, 7, 8, 9, 12)] == ["apache-2.0", "", "gpl,gpl-3.0", "cc-by,cc-by-nc", "mit", ""]
    assert scan_licenses(docs.limit(0)).count() == 0
