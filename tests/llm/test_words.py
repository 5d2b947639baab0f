"""Word hashing gives equal words equal hashes wherever they stand."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidepool.llm import words


def test_hashes_follow_the_words(monkeypatch):
    monkeypatch.setattr(words, "PIECE", 16)
    monkeypatch.setattr(words, "_tables", {})
    texts = ["one two  one", None, "", "two", "a" * 100 + " one", " é\tone\n"]
    data, offsets = words.text_buffer(pa.array(["skipped", *texts]).slice(1))
    starts, ends = words.find_words(data, offsets, words.NOT_SPACE)
    found = [data[a:b].tobytes().decode() for a, b in zip(starts, ends)]
    assert found == [w for t in texts for w in (t or "").split()]
    hashes = words.hash_words(data, starts, ends).tolist()
    assert len(set(zip(found, hashes))) == len(set(found)) == len(set(hashes))


def test_adjacent_texts_do_not_run_together():
    data, offsets = words.text_buffer(pa.array(["ab", "cd"]))
    assert [a.tolist() for a in words.find_words(data, offsets, words.NOT_SPACE)] == [[0, 2], [2, 4]]
    assert [list(r) for r in words.document_ranges(np.array([0, 5, 5, 30, 31]), 10)] == [[0, 2], [2, 3], [3, 4]]
