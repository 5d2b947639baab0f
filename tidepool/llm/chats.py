"""Chat transcripts from logs that store a conversation again after every turn.

A logged conversation that is the beginning of a longer one, or a copy of another, says
nothing new. Every turn gets a hash of the conversation up to it: the exclusive-or of hashes
of position, role and text. A conversation whose last such hash occurs inside a longer
conversation goes; the others are rendered.

Conversations are handled in parts of some hundred turns, so that one of any length spreads
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.tables import materialize

PART = 512


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation and hash each beginning: ``place, a, b``.

    The place in a conversation is its rank among the distinct turns, which are ordered by
    turn number, role and text."""
    key = ["conv_id", "part"]
    turns = turns.select("conv_id", "turn", "role", "text").distinct()
    turns = turns.withColumn("part", F.floor(F.coalesce("turn", F.lit(-1)) / PART))
    inside = Window.partitionBy(*key).orderBy("turn", "role", "text")
    rows = turns.withColumn("inside", F.row_number().over(inside).cast("long"))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)

    sizes = rows.groupBy(*key).agg(F.count("*").alias("n")).withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0)))
    rows = _with_part(rows, sizes.drop("n"))
    rows = rows.withColumn("place", F.col("inside") + F.col("earlier")).drop("inside", "earlier")
    # A null must not hash like a missing column, so nulls are marked.
    content = [F.col("place"), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    rows = rows.withColumn("h", F.xxhash64(*content)).withColumn("g", F.xxhash64(F.lit(1), *content))
    running = Window.partitionBy(*key).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    parts = rows.groupBy(*key).agg(F.bit_xor("h").alias("h"), F.bit_xor("g").alias("g"))
    parts = parts.select(*key, *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"{c}0") for c in "hg"])
    rows = rows.withColumn("h", F.bit_xor("h").over(running)).withColumn("g", F.bit_xor("g").over(running))
    rows = _with_part(rows, parts)
    return rows.withColumn("a", F.col("h").bitwiseXOR(F.col("h0"))).withColumn("b", F.col("g").bitwiseXOR(F.col("g0"))).drop("h", "g", "h0", "g0")


def _with_part(rows: DataFrame, parts: DataFrame) -> DataFrame:
    parts = parts.withColumnsRenamed({"conv_id": "of", "part": "number"})
    same = (F.col("conv_id") == F.col("of")) & (F.col("part") == F.col("number"))
    return rows.join(parts, same).drop("of", "number")


def render_turn(role: Column, text: Column) -> Column:
    """One turn as it stands in a transcript."""
    role, text = F.coalesce(role, F.lit("unknown")), F.coalesce(text, F.lit(""))
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n"))


def render_conversations(turns: DataFrame) -> DataFrame:
    """Transcripts of the conversations in ``turns`` (conv_id, turn, role, text) that are no
    beginning or copy of another one.

    Returns ``conv_id, part, n_turns, text``; the texts of a conversation's parts, in order,
    make its transcript. Of equal conversations the smallest conv_id stays. Repeated rows
    count once; several texts for one turn follow each other by role and text; turns without
    a number come first. Nothing tells which turns without a conv_id belong together, so each
    of them is a transcript of its own.
    """
    loose = turns.where("conv_id is null").select("conv_id", "turn", "role", "text").distinct()
    rows = materialize(_prefix_hashes(turns.where("conv_id is not null")), "turns")
    ends = rows.groupBy("conv_id").agg(F.max("place").alias("place"), F.max_by(F.struct("a", "b"), "place").alias("end"))
    ends = materialize(ends.select("conv_id", "place", "end.a", "end.b"), "ends")
    key = ["place", "a", "b"]
    # Beginnings of longer conversations: every hash but a conversation's last.
    last = ends.select(F.col("conv_id").alias("of"), F.col("place").alias("last"))
    inner = rows.join(last, F.col("conv_id") == F.col("of")).where("place < last").select(*key).distinct()
    whole = ends.join(inner, key, "left_anti").groupBy(*key).agg(F.min("conv_id").alias("keep"))
    kept = rows.join(whole.select("keep"), F.col("conv_id") == F.col("keep"), "left_semi")
    line = F.struct("place", render_turn(F.col("role"), F.col("text")).alias("line"))
    transcripts = kept.groupBy("conv_id", "part").agg(
        F.count("*").alias("n_turns"), F.array_join(F.transform(F.array_sort(F.collect_list(line)), lambda x: x["line"]), "").alias("text")
    )
    single = loose.select("conv_id", F.lit(0).cast("long").alias("part"), F.lit(1).cast("long").alias("n_turns"), render_turn(F.col("role"), F.col("text")).alias("text"))
    return transcripts.unionByName(single)
