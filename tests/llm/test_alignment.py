"""Aligned tokens against a search over all pairs of tokens."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.llm import alignment
from tidepool.llm.alignment import Sparse, align_tokens, link_scores, product, row_sums, transpose

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    "The quick brown fox", "", None, "  two  spaces\n\tand\ttabs ", "naïve café — 日本語 🙂🙂", "<|endoftext|> is text", "a", " ",
    "same words same words", "same words same words", "==========================", "\x00▁", "supercalifragilistic " * 40, "é",
]


def sparse(dense: np.ndarray) -> Sparse:
    return Sparse(np.concatenate(([0], np.cumsum(dense.sum(1)))), np.nonzero(dense)[1])


@given(st.integers(1, 5), st.integers(1, 5), st.integers(1, 5), st.randoms(use_true_random=False))
def test_products(n, k, m, rng):
    a, b = (np.array([[rng.random() < 0.5 for _ in range(c)] for _ in range(r)], int) for r, c in ((n, k), (m, k)))
    out = np.zeros((n, m), int)
    rows, columns, values = product(sparse(a), transpose(sparse(b), k))
    out[rows, columns] = values
    assert (out == a @ b.T).all() and len(rows) == np.count_nonzero(out)
    assert (row_sums(sparse(a), transpose(sparse(b), k)) == (a @ b.T).sum(1)).all()


def by_search(text: str | None) -> tuple[list, list, str]:
    """Tokens, links and groups of one text, pair by pair."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    bpe, model = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    bpe.encode_special_tokens = True
    whole, spans = (" " + (text or "")).encode(), []
    a = bpe.encode(" " + (text or ""), add_special_tokens=False)
    tokens_a = alignment.byte_level(open(FILES[0], "rb").read()).tokens
    b = model.encode(text or "")
    tokens_b = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(model.id_to_piece, b))]
    for tokens in ([tokens_a[i] for i in a.ids], tokens_b):
        if not text or b"".join(tokens) != whole:
            return [], [], ""
        ends = np.cumsum([len(t) for t in tokens]).tolist()
        spans.append(list(zip([0, *ends], ends)))
    pairs = [(i, j) for i, (s, e) in zip(a.ids, spans[0]) for j, (t, f) in zip(b, spans[1]) if max(s, t) < min(e, f)]
    cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
    groups = [[[str(i) for i, (_, e) in zip(ids, span) if low < e <= cut] for ids, span in zip((a.ids, b), spans)] for low, cut in zip([0, *cuts], cuts)]
    return [a.ids, b], pairs, ";".join("|".join(map(",".join, g)) for g in groups)


@pytest.mark.parametrize("batch", [1, 40, 1 << 20])
def test_documents(spark, monkeypatch, batch):
    monkeypatch.setattr(alignment, "BATCH_BYTES", batch)
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a string, other int")
    aligned = align_tokens(docs.coalesce(2), *FILES).withColumn("row", F.monotonically_increasing_id())
    found = {r.doc_id: r for r in link_scores(aligned).collect()}
    wanted = {i: by_search(t) for i, t in enumerate(TEXTS)}
    counts = Counter(p for _, pairs, _ in wanted.values() for p in pairs)
    best = {j: max(n for (_, k), n in counts.items() if k == j) for _, j in counts}
    assert len(found) == len(TEXTS) and sum(bool(w[0]) for w in wanted.values()) > 8
    for i, (ids, pairs, groups) in wanted.items():
        r = found[i]
        assert [r.n_a, r.n_b] == [len(x) for x in ids or ([], [])]
        assert (r.groups, r.n_groups, r.n_links) == (groups, len(groups.split(";")) if groups else 0, len(pairs))
        assert r.n_shared == sum(len(a.split(",")) * len(b.split(",")) for a, b in (g.split("|") for g in groups.split(";") if g))
        assert (r.count_sum, r.n_best) == (sum(counts[p] for p in pairs), sum(counts[p] == best[p[1]] for p in pairs))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = align_tokens(docs, *FILES).withColumn("row", F.monotonically_increasing_id())
    assert link_scores(aligned).count() == 0
