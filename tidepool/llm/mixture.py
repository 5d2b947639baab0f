"""Mixing sources to target weights, with exact word budgets.

Every source gets a budget of words from the weights. Within a source, documents stand in
the order of a hash of their ids and texts, a random order that is the same in every run. Running
totals along this order show where the budget ends; a budget beyond the source's size
starts over from the first document.

The order is cut into ranges of the hash, which hold equal shares of the documents: running
totals are computed inside each range and then over the ranges' totals, so a source of any
size spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.tables import materialize, small_side

RANGE_ROWS = 1 << 16
_KEYS = 1 << 62


def word_count(text: str) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    pieces = F.size(F.split(F.btrim(F.col(text), F.lit(" \t\n\x0b\x0c\r")), r"[\x20\x09-\x0D]+")).cast("long")
    blank = F.coalesce(F.length(F.btrim(F.col(text), F.lit(" \t\n\x0b\x0c\r"))), F.lit(0)) == 0
    return F.when(blank, F.lit(0).cast("long")).otherwise(pieces)


def _key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def source_budgets(sources: DataFrame, most: int = 3) -> DataFrame:
    """Add ``weight`` and ``target`` to ``source, source_size``.

    Sources weigh 1, 2, 3, 1, ... in code point order, null last, and share the total of all
    sizes. No target passes ``most`` times its source's size; what is left over goes to the
    other sources by weight. So a target is the smaller of its cap and ``weight * level``,
    and the level follows from the sources in the order in which they reach their caps.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cap = F.col("source_size") * most
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranked = (
        sources.withColumn("place", F.row_number().over(order))
        .withColumn("weight", (F.col("place") - 1) % 3 + 1)
        .withColumn("cap", cap)
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("level", F.col("left") / F.col("open"))
    )
    # The first source that its cap doesn't stop fixes the level for it and all later ones.
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "place", "level"))).over(everything)
    target = F.least(F.col("cap").cast("double"), F.col("weight") * F.coalesce(level["level"], F.lit(float("inf"))))
    return ranked.withColumn("target", target).select("source", "source_size", "documents", "weight", "target")


def _taken(docs: DataFrame, most: int, seed: int) -> DataFrame:
    """Per row its ``size``, ``hash``, the source's figures, the number of ``whole`` passes over
    the source, and ``rest``: words left for this row in the last, partial pass."""
    sizes = materialize(docs.select("doc_id", "source", word_count("text").alias("size"), _key(seed).alias("hash")), "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    budgets = materialize(source_budgets(sources, most), "budgets").withColumnRenamed("source", "of")

    of_source = F.col("source").eqNullSafe(F.col("of"))
    ranges = F.ceil(F.col("documents") / RANGE_ROWS)
    place = F.floor((F.shiftright("hash", 1) + F.lit(_KEYS)) / F.lit(2.0 * _KEYS) * ranges)
    rows = sizes.join(budgets, of_source).select("doc_id", "source", "size", "hash", place.alias("range"))
    inside = Window.partitionBy("source", "range").orderBy("hash", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        rows.groupBy("source", "range")
        .agg(F.sum("size").alias("total"))
        .withColumn("earlier", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
        .join(budgets, of_source)
        .select("of", F.col("range").alias("part"), "earlier", "source_size", "target")
    )
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("int")
    return (
        rows.join(totals, of_source & (F.col("range") == F.col("part")))
        .withColumn("whole", whole)
        .withColumn("rest", budget - F.col("whole") * F.col("source_size") - F.col("earlier") - F.col("inside"))
        .select("doc_id", "source", "size", "hash", "source_size", "target", "whole", "rest")
    )


def mix_sources(docs: DataFrame, most: int = 3, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` needs ``doc_id``, ``source`` and ``text``. Returns one row per input row:
    ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (the source's) and
    ``taken`` (words taken, repeats counted). Each source's taken words add up to its target,
    rounded; the document at the cut gives its first words only. A null source is a source of
    its own, a null text has no words, and every row of a repeated document counts.
    """
    last = F.greatest(F.lit(0), F.least("size", "rest"))
    taken = (F.col("whole") * F.col("size") + last).cast("long")
    return _taken(docs, most, seed).select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(docs: DataFrame, most: int = 3, seed: int = 0) -> DataFrame:
    """The mix itself: ``docs`` with one row per pass that takes a document, and its words in
    ``taken``. Documents that the mix doesn't take, or without words, are left out.

    One cut per source, found by ``mix_sources``' running totals, tells for every document how
    often it is taken, so no text is shuffled. Only where a cut falls among rows with the same
    id and text, these rows are numbered.
    """
    key = F.struct("hash", "doc_id", "size").alias("key")
    equal = _taken(docs, most, seed).groupBy("source", key)
    equal = equal.agg(F.max("whole").alias("whole"), F.max("rest").alias("rest"), F.count("*").alias("copies"))
    at_cut = F.col("rest") < F.col("key.size") * F.col("copies")
    cuts = equal.groupBy(F.col("source").alias("__of")).agg(
        F.max("whole").alias("__whole"),
        F.min(F.when(at_cut, F.struct("key", F.greatest(F.lit(0), "rest").alias("words"), "copies"))).alias("__cut"),
    )
    cuts = materialize(cuts, "cuts")
    few = small_side(cuts)
    rows = docs.join(few, docs["source"].eqNullSafe(few["__of"]), "left").withColumn("__size", word_count("text"))
    rows = rows.withColumn("__key", F.struct(_key(seed).alias("hash"), "doc_id", F.col("__size").alias("size"))).withColumn("__earlier", F.lit(0))
    before, at = F.col("__key") < F.col("__cut.key"), F.col("__key") == F.col("__cut.key")
    if not cuts.where("__cut.copies > 1").isEmpty():
        tied = F.coalesce(at & (F.col("__cut.copies") > 1), F.lit(False))
        earlier = F.row_number().over(Window.partitionBy("source").orderBy("__key")) - 1
        rows = rows.where(~tied).unionByName(rows.where(tied).withColumn("__earlier", earlier))
    left = F.greatest(F.lit(0), F.col("__cut.words") - F.col("__earlier") * F.col("__size"))
    last = F.when(F.col("__cut").isNull() | before, F.col("__size")).when(at, F.least("__size", left)).otherwise(0)
    passes = F.filter(F.concat(F.array_repeat("__size", F.col("__whole")), F.array(last.cast("long"))), lambda n: n > 0)
    words = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(F.col("taken") < F.col("__size"), F.array_join(F.slice(words, F.lit(1), F.col("taken").cast("int")), ""))
    rows = rows.drop("taken").withColumn("taken", F.explode(passes))
    return rows.withColumn("text", text.otherwise(F.col("text"))).select(*[c for c in docs.columns if c != "taken"], "taken")
