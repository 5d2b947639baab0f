"""The corpus operators applied to the tables of a folder.

Each function takes ``(spark, folder)``, reads whole tables and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.alignment import align_tokens, link_scores
from tidepool.llm.contamination import find_contamination
from tidepool.llm.language import fit_languages, language_of
from tidepool.llm.licenses import scan_licenses
from tidepool.llm.mixture import mix_sources
from tidepool.llm.near_duplicates import near_duplicates
from tidepool.llm.shards import assign_shards, document_sizes
from tidepool.llm.tables import fold_of, materialize, read_table
from tidepool.llm.toxicity import TOXIC, fit_toxicity, toxicity_score
from tidepool.llm.urls import judge_urls, learn_words


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three folds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(fold_of("doc_id") != 2), docs)
    found = docs.select("doc_id", language_of(spark, model)("text").alias("found"))
    return found.select("doc_id", (fold_of("doc_id") == 2).alias("held_out"), "found.lang_pred", "found.score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three folds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(read_table(spark, folder, "labels").where(fold_of("doc_id") != 2), docs)
    scores = docs.select("doc_id", (fold_of("doc_id") == 2).alias("held_out"), toxicity_score(model)("text").alias("score"))
    return scores.withColumn("predicted", (scores["score"] >= TOXIC).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    return mix_sources(read_table(spark, folder, "documents")).drop("source")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licenses(read_table(spark, folder, "documents"))


#: Rules for the pages' hosts: verdict, and host with the beginning of the path.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed; names are split with the words of the pages."""
    pages = read_table(spark, folder, "pages")
    return judge_urls(pages, URL_RULES, learn_words(pages, "html"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes; equal texts share a shard."""
    sizes = materialize(document_sizes(read_table(spark, folder, "documents")), "document-sizes")
    placed = assign_shards(sizes, "text_hash", "size", 24)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document. The vocabularies lie in the
    folder that ``TOKENIZER_DIR`` names."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = align_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256)).alias("groups_sha256")
    counts = ("n_a", "n_b", "n_groups", "n_links", "n_shared")
    aligned = aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", *counts, digest, "links")
    scores = link_scores(materialize(aligned, "aligned-tokens"))
    return scores.select("doc_id", *counts, "n_best", "count_sum", "groups_sha256")
