"""Text analyses over ``text_lines``: scanning, tokens, word counts, running
word counts, and the message records published per line.

Tokens split at every single space after dropping trailing spaces; an empty
line is one empty token, a line of spaces has none, and comparison is exact
(no case folding or normalisation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import space_tokens
from tidepool.operators.ordered import block_of, row_numbers
from tidepool.sinks.tables import publish
from tidepool.sources.tables import read_table


def scan_text_lines(lines: DataFrame) -> DataFrame:
    """One row per line, the text exactly as stored: ``line_no, value``."""
    return lines.select("line_no", F.col("line").alias("value"))


def tokenize(lines: DataFrame) -> DataFrame:
    """One row per token: ``line_no, pos, token``."""
    return lines.select("line_no", F.posexplode(space_tokens("line")).alias("pos", "token"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each token over all lines (partial counts per task absorb
    the hot word)."""
    tokens = lines.select(F.explode(space_tokens("line")).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def running_word_count(lines: DataFrame) -> DataFrame:
    """For each token in (line_no, pos) order, how often that word has occurred so far.

    The running count per word is split into blocks of lines, so the most
    frequent word is numbered by many tasks rather than one.
    """
    tokens = tokenize(lines).withColumnRenamed("token", "word")
    numbered = row_numbers(tokens, ["word"], ["line_no", "pos"], [block_of("line_no")], out="running_n")
    return numbered.select("line_no", "pos", "word", "running_n")


def message_records(lines: DataFrame) -> DataFrame:
    """The unkeyed messages to publish, one per line: ``line_no, value``."""
    return scan_text_lines(lines)


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "text_lines")


def scan_text_lines_job(spark: SparkSession, source_dir: str, results_dir: str | None = None) -> DataFrame:
    return publish(spark, "scan_text_lines", {"result": scan_text_lines(_lines(spark, source_dir))}, results_dir)


def tokenize_job(spark: SparkSession, source_dir: str, results_dir: str | None = None) -> DataFrame:
    return publish(spark, "tokenize", {"result": tokenize(_lines(spark, source_dir))}, results_dir)


def word_count_job(spark: SparkSession, source_dir: str, results_dir: str | None = None) -> DataFrame:
    return publish(spark, "word_count", {"result": word_count(_lines(spark, source_dir))}, results_dir)


def running_word_count_job(spark: SparkSession, source_dir: str, results_dir: str | None = None) -> DataFrame:
    return publish(spark, "running_word_count", {"result": running_word_count(_lines(spark, source_dir))}, results_dir)


# ---------------------------------------------------------------- expected-result SQL

_TOKENS = r"""
tokens AS (
  SELECT line_no, unnest(toks) AS token, unnest(range(len(toks))) AS pos
  FROM (
    SELECT line_no, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(line, ' '), ' ') END AS toks
    FROM text_lines
  )
)"""

SCAN_TEXT_LINES_SQL = "SELECT line_no, line AS value FROM text_lines"

TOKENIZE_SQL = f"""
WITH {_TOKENS}
SELECT line_no, CAST(pos AS INTEGER) AS pos, token FROM tokens
"""

WORD_COUNT_SQL = f"""
WITH {_TOKENS}
SELECT token AS word, count(*) AS n FROM tokens GROUP BY token
"""

RUNNING_WORD_COUNT_SQL = f"""
WITH {_TOKENS}
SELECT line_no, CAST(pos AS INTEGER) AS pos, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY line_no, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS running_n
FROM tokens
"""
