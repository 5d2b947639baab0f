"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id of ``links`` (columns ``a``, ``b``): the smallest id
    that can be reached from it.

    Every pass re-hangs each id's neighbours under the smallest id among them, first the
    larger ones, then the smaller ones, until every component is a star. The number of
    passes grows with the logarithm of the graph's size. Each pass uses sums per key and
    ordinary joins, so that an id with very many links is no single task.
    """
    links = materialize(_pairs(links), "links")
    before = None
    while True:
        links = materialize(_pairs(_rehang(links, larger=True)), "links")
        links = materialize(_pairs(_rehang(links, larger=False)), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    centres = links.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct()
    return centres.union(links.select(F.col("b").alias("id"), F.col("a").alias("component")))


def _pairs(links: DataFrame) -> DataFrame:
    """Each link once, smaller id first."""
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _rehang(links: DataFrame, larger: bool) -> DataFrame:
    both = links.union(links.select("b", "a")) if larger else links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    lowest = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("low"))
    joined = both.join(lowest, "a")
    if larger:
        return joined.where("b > a").select(F.col("low").alias("a"), "b")
    return joined.select(F.col("low").alias("a"), "b").union(lowest.select(F.col("low").alias("a"), F.col("a").alias("b")))
