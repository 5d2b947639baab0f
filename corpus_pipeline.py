"""From raw documents to a training mix.

The stages run in order; each one reads what the one before has written. All but the last
return the columns of ``documents``; the last one adds ``taken``, the words of the row that
the mix uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.contamination import drop_contaminated
from tidepool.llm.language import UNKNOWN, fit_languages, language_of
from tidepool.llm.mixture import mixed_documents
from tidepool.llm.near_duplicates import drop_near_duplicates
from tidepool.llm.tables import materialize, read_table
from tidepool.llm.toxicity import TOXIC, fit_toxicity, toxicity_score

LEAST_LANGUAGE_SCORE = 0.15  # below it a text looks like none of the known languages
FULL_SCORE_CHARS = 20  # shorter texts have fewer n-grams and so a lower score in any language


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the toxicity lexicon rejects."""
    model = fit_toxicity(read_table(spark, sf_dir, "labels"), docs)
    return docs.where(toxicity_score(model)("text") < TOXIC)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents without a letter or in none of the labelled languages.

    Without any labelled text there is no language to compare with; then only texts that
    are null or have no letter are removed.
    """
    model = fit_languages(docs, docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    least = LEAST_LANGUAGE_SCORE * F.least(F.lit(1.0), F.char_length("text") / FULL_SCORE_CHARS)
    known = docs.withColumn("__language", language_of(spark, model)("text")).where(
        (F.col("__language.lang_pred") != UNKNOWN) & (F.col("__language.score") >= least)
    )
    return known.drop("__language")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold benchmark items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the sources by their weights."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near duplicates", drop_copies),
    ("benchmark items", drop_benchmarks),
    ("mixture", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
