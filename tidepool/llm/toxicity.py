"""Toxicity of documents by a weighted lexicon.

Texts are folded first, so that disguised spellings meet the plain ones: accents and
look-alike letters of other scripts become Latin letters, digits and signs used as letters
become those letters, and everything else becomes a space. One Aho-Corasick automaton then
finds all lexicon entries and exception phrases in a single pass. An exception phrase
cancels the entries that it covers. The summed weights, as such and per length, give the
score.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.tables import materialize, small_side

#: Harmless phrases with a word that insults elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "class clown", "pond scum", "soap scum")
#: Signs and digits that stand for letters. l, 1, | and i look alike and count as one letter.
SUBSTITUTES = {"0": "o", "1": "i", "l": "i", "|": "i", "3": "e", "4": "a", "@": "a", "5": "s", "$": "s", "7": "t", "8": "b", "9": "g"}
#: Cyrillic and Greek letters and the Latin letters that they look like.
LOOKALIKES = dict(zip("авекмнорстухѕіјԁαβεηικνορτυχω", "abekmhopctyxsijdabenikvoptuxw"))

PREFIXES = range(4, 9)
LEAST_EVIDENCE = 8.0
COUNTED_TOGETHER = 250  # texts whose terms a task holds in memory
TOXIC = 0.3  # a document counts as toxic from this score on


def _fold_table() -> dict[int, str | None]:
    """What each character below U+3000, and each full-width or mathematical letter, becomes."""
    table: dict[int, str | None] = {}
    for code in (*range(0x3000), *range(0xFF01, 0xFF5F), *range(0x1D400, 0x1D800)):
        char = chr(code)
        kind = unicodedata.category(char)
        plain = unicodedata.normalize("NFKD", char).lower()[:1] if kind[0] in "LN" else char
        plain = LOOKALIKES.get(plain, plain)
        plain = SUBSTITUTES.get(plain, plain)
        if kind in ("Mn", "Cf"):
            table[code] = None  # combining and invisible characters
        else:
            table[code] = plain if plain.isalnum() else " "
    return table


_FOLD = _fold_table()


def fold(text: str | None) -> str:
    """The folded text, with a space before and after."""
    return f" {(text or '').translate(_FOLD)} "


@dataclass
class ToxicityModel:
    """``weights`` of folded word beginnings (or, with a space at the end, whole words),
    the exception phrases, and the logistic curve over the two sums."""

    weights: dict[str, float]
    exceptions: Sequence[str]
    curve: tuple[float, float, float] = (-3.0, 1.0, 0.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        entries: dict[str, float | None] = {f" {k}": w for k, w in self.weights.items()}
        entries |= {fold(" ".join(fold(p).split())): None for p in self.exceptions}
        for entry, weight in entries.items():
            found.add_word(entry, (len(entry), weight))
        found.add_word("\0", (1, 0.0))  # an automaton needs an entry
        found.make_automaton()
        return found


def _sums(texts: Sequence[str | None], automaton: ahocorasick.Automaton) -> np.ndarray:
    """Per text: log of the summed weights, and of the sum per hundred words."""
    out = np.zeros((len(texts), 2))
    for i, text in enumerate(texts):
        folded = fold(text)
        hits = [(end - size + 1, end, weight) for end, (size, weight) in automaton.iter(folded)]
        if hits:
            covered = [(a, b) for a, b, weight in hits if weight is None]
            total = sum(w for a, b, w in hits if w is not None and not any(x <= a and b <= y for x, y in covered))
            out[i] = math.log1p(total), math.log1p(600 * total / (len(folded) + 100))
    return out


def _term_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many toxic and clean texts each word and word beginning stands, for some texts at a time."""
    for batch in (b.iloc[i : i + COUNTED_TOGETHER] for b in batches for i in range(0, len(b), COUNTED_TOGETHER)):
        counts = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = set(fold(text).split())
            terms = {w[:n] for w in words for n in PREFIXES if len(w) > n} | {f"{w} " for w in words if len(w) > 2}
            counts[int(toxic)].update(terms)
        terms = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"term": terms, "toxic": [counts[1][t] for t in terms], "clean": [counts[0][t] for t in terms]})


def fit_toxicity(
    labelled: DataFrame,
    docs: DataFrame,
    max_rows: int = 12_000,
    exceptions: Sequence[str] = EXCEPTIONS,
) -> ToxicityModel:
    """Learn the lexicon from ``labelled`` (``doc_id``, ``toxic``) and the texts of ``docs``.

    At most ``max_rows`` labelled documents, drawn by a hash of their ids, are read. An entry
    is the shortest word beginning, or a whole word, that toxic texts hold at least eight
    times as often as clean ones, too often for chance.
    """
    drawn = labelled.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int"))
    drawn = materialize(drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows), "labelled")
    texts = materialize(docs.select("doc_id", "text").join(small_side(drawn), "doc_id"), "sample")
    sizes = texts.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).first()
    bad, good = sizes["toxic"] or 0, sizes["all"] - (sizes["toxic"] or 0)
    model = ToxicityModel({}, exceptions)
    if not bad or not good:
        return model

    counts = texts.repartition("doc_id").select("text", "toxic").mapInPandas(_term_counts, "term string, toxic long, clean long")
    weight = F.log((F.col("toxic") + 0.5) / (bad + 1)) - F.log((F.col("clean") + 0.5) / (good + 1))
    # How far the toxic texts' share among those with the term is from chance: by Chernoff's
    # bound, chance alone gets there with a probability of exp(-evidence).
    toxic, clean, share = F.col("toxic"), F.col("clean"), bad / (bad + good)
    seen = toxic + clean
    evidence = toxic * F.log((toxic + 1e-9) / (seen * share)) + clean * F.log((clean + 1e-9) / (seen * (1 - share)))
    terms = (
        counts.groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(evidence >= LEAST_EVIDENCE)
        .select("term", weight.alias("weight"))
        .where(F.col("weight") >= math.log(8))
        .collect()
    )
    for term, value in sorted((r.term, r.weight) for r in terms):
        if not any(term[:n] in model.weights for n in PREFIXES if n < len(term)):
            model.weights[term] = value

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = model.automaton()
        for batch in batches:
            found = _sums(batch["text"], automaton)
            yield pd.DataFrame({"a": found[:, 0], "b": found[:, 1], "toxic": batch["toxic"]})

    model.curve = _logistic(texts.select("text", "toxic").mapInPandas(sums, "a double, b double, toxic int").toPandas())
    return model


def _logistic(rows: pd.DataFrame) -> tuple[float, float, float]:
    """Ridge-damped logistic regression of ``toxic`` on ``a`` and ``b`` by Newton steps."""
    x = np.column_stack([np.ones(len(rows)), rows["a"], rows["b"]])
    y, beta = rows["toxic"].to_numpy(float), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + np.eye(3)
        beta += np.linalg.solve(hessian, x.T @ (y - p) - beta)
    return float(beta[0]), float(beta[1]), float(beta[2])


def toxicity_score(model: ToxicityModel) -> Callable[[Column | str], Column]:
    """A column function from text to its score, 0 to 1.

    A null or empty text holds no entry and gets the score of a clean text.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = model.automaton()
        for texts in batches:
            line = model.curve[0] + _sums(texts, automaton) @ np.array(model.curve[1:])
            yield pd.Series(1 / (1 + np.exp(-np.clip(line, -30, 30))))

    return score
