"""URL filtering by rules, and by a classifier where no rule fits.

Host names are often several words run together. The most likely split under a unigram word
model, found by Viterbi search, turns them into words; the path gives words as it is.
Multinomial naive Bayes, learned from the URLs that the rules decide, scores the rest.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tidepool.llm.tables import materialize, small_side

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LONGEST_WORD = 63  # a name in a host has no more letters
MOST_HOSTS = 200_000  # with their words, for a broadcast


@dataclass
class WordModel:
    """Word counts for splitting names; an unknown piece costs more the longer it is."""

    counts: dict[str, int]
    total: int = 0  # of all words, also those not in ``counts``

    def __post_init__(self) -> None:
        self.total = self.total or sum(self.counts.values()) + 1

    def _cost(self, piece: str) -> float:
        count = self.counts.get(piece)
        return math.log(self.total / count) if count else math.log(self.total) + 3.0 * len(piece)

    def split(self, name: str) -> list[str]:
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            reach = range(max(0, end - LONGEST_WORD), end)
            best.append(min((best[i][0] + self._cost(name[i:end]), i) for i in reach))
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1] : end])
            end = best[end][1]
        return words[::-1]


def host_and_path(url: str) -> tuple[Column, Column]:
    """Lower-case host and path of a URL column; both empty for null or without ``://``."""
    parts = F.coalesce(F.col(url), F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(parts, pattern, 1), _UPPER, _LOWER), F.regexp_extract(parts, pattern, 2)


def matching_rule(host: str, path: str, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` (verdict, ``host/path``) that fits, as a struct; else null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        name, slash, start = rule.partition("/")
        own = (F.col(host) == name) | F.endswith(F.col(host), F.lit(f".{name}"))
        found = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(own & F.startswith(F.col(path), F.lit(slash + start)), found))
    return F.coalesce(*fits)


def learn_words(texts: DataFrame, column: str) -> DataFrame:
    """``word, count`` for all words of a text column."""
    words = texts.select(F.explode(F.split(F.lower(F.col(column)), r"[^\p{L}]+")).alias("word"))
    return materialize(words.where(F.length("word").between(2, LONGEST_WORD)).groupBy("word").count(), "words")


def _names(host: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", host)


def host_words(hosts: DataFrame, words: DataFrame) -> DataFrame:
    """``host, host_tokens`` for distinct ``hosts``, whose names are split with the counts of ``words``."""
    total = (words.agg(F.sum("count")).first()[0] or 0) + 1

    @F.pandas_udf(ArrayType(StringType()))
    def pieces(hosts: pd.Series) -> pd.Series:
        def of(name: str) -> set[str]:
            return {name[i:j] for i in range(len(name)) for j in range(i + 2, min(i + LONGEST_WORD, len(name)) + 1)}

        return pd.Series([sorted(set().union(*map(of, _names(host)))) for host in hosts], dtype=object)

    @F.pandas_udf(ArrayType(StringType()))
    def split(hosts: pd.Series, pieces: pd.Series, counts: pd.Series) -> pd.Series:
        out = []
        for host, own, count in zip(hosts, pieces, counts):
            model = WordModel(dict(zip(own, map(int, count))), total)
            out.append([f"host:{w}" for name in _names(host) for w in model.split(name)])
        return pd.Series(out, dtype=object)

    held = materialize(hosts.select("host", F.explode_outer(pieces("host")).alias("word")), "host-pieces")
    known = small_side(materialize(words.join(held.select("word").distinct(), "word", "left_semi"), "host-words"))
    found = F.collect_list(F.when(F.col("count").isNotNull(), F.struct("word", "count")))
    grouped = held.join(known, "word", "left").groupBy("host").agg(found.alias("found"))
    return grouped.select("host", split("host", "found.word", "found.count").alias("host_tokens"))


@F.pandas_udf(ArrayType(StringType()))
def path_words(paths: pd.Series) -> pd.Series:
    """Words of a path. Digits only tell how many there are."""
    parts = (re.findall(r"[^\W\d_]+|\d+", path.lower()) for path in paths)
    return pd.Series([[f"path:{'0' * len(p) if p.isdigit() else p}" for p in own] for own in parts], dtype=object)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], words: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict, odds`` for every row of ``pages`` (page_id, url).

    The verdict is the longest fitting rule's; without one it is ``allow`` if naive Bayes,
    over all tokens of the URLs with a rule, finds that at least as likely as ``block``.
    ``odds`` is the logarithm of that likelihood ratio. ``words`` (``word, count``) splits the
    hosts' names. URLs without a host have no token and get the more frequent verdict.
    """
    host, path = host_and_path("url")
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("fit", matching_rule("host", "path", rules))
    rows = materialize(rows.select("page_id", "host", "path", "fit.rule", "fit.verdict"), "urls")

    # Pages with the same URL have the same tokens, so each URL is taken apart once.
    allowed = F.coalesce(F.sum((F.col("verdict") == "allow").cast("long")), F.lit(0)).alias("allow")
    blocked = F.coalesce(F.sum((F.col("verdict") == "block").cast("long")), F.lit(0)).alias("block")
    urls = rows.groupBy("host", "path").agg(allowed, blocked)
    split = small_side(materialize(host_words(rows.select("host").distinct(), words), "hosts"), MOST_HOSTS)
    tokens = F.explode(F.concat("host_tokens", path_words("path"))).alias("token")
    tokens = materialize(urls.join(split, "host").select("host", "path", "allow", "block", tokens), "url-tokens")

    counts = tokens.groupBy("token").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
    counts = materialize(counts.where("allow + block > 0"), "token-counts")
    both = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("allow", "block")]
    seen, pages_seen = counts.agg(*both, F.count("*").alias("tokens")).first(), rows.agg(allowed, blocked).first()
    all_allowed, all_blocked = seen.allow + seen.tokens + 1, seen.block + seen.tokens + 1
    prior = math.log((pages_seen.allow + 1) / (pages_seen.block + 1))

    # Exact decimals: the sum doesn't depend on the order of the tokens.
    weight = F.log((F.col("allow") + 1) / all_allowed) - F.log((F.col("block") + 1) / all_blocked)
    weights = small_side(counts.select("token", weight.cast("decimal(20,14)").alias("weight")))
    scores = tokens.join(weights, "token").groupBy("host", "path").agg(F.sum("weight").cast("double").alias("score"))
    rows = rows.join(scores, ["host", "path"], "left").withColumn("odds", F.coalesce("score", F.lit(0.0)) + prior)
    guess = F.when(F.col("odds") >= 0, "allow").otherwise("block")
    return rows.select("page_id", "host", "path", "rule", F.coalesce("verdict", guess).alias("verdict"), "odds")
