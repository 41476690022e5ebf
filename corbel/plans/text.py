"""Batch text analyses: whitespace tokens and word counts.

A batch token is a maximal run of characters other than space, tab, LF, CR and FF; case
and punctuation are kept. Counting is an ``explode`` followed by a ``groupBy``: Spark
splits the count into a partial step inside each scan task and a final step after the
shuffle, so a very frequent word (word frequencies are Zipf-like) costs one row per task
in the shuffle, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corbel.functions.tokens import whitespace_tokens
from corbel.operators.relational import top_k
from corbel.sources.tables import read_table
from corbel.sources.text import read_text_folder, write_key_value_text


def line_tokens(lines: DataFrame) -> DataFrame:
    """One row per token of each line: ``path, line_no, position`` (1-based) and ``token``."""
    return lines.select(
        "path", "line_no", F.posexplode(whitespace_tokens("value")).alias("pos", "token")
    ).select("path", "line_no", (F.col("pos") + 1).cast("int").alias("position"), "token")


def word_count(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Occurrences of every distinct token over all lines (case-sensitive), as 64-bit counts."""
    return (
        lines.select(F.explode(whitespace_tokens(text_col)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens (ties by code-point order of the word)."""
    return top_k(word_count(lines), k, F.desc("count"), F.asc("word"))


def approx_distinct_words(lines: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Exact line count and estimated number of distinct tokens, in one pass.

    Each task builds a HyperLogLog sketch (Apache DataSketches) and the sketches are
    merged; with ``2**16`` buckets the relative standard error is about 0.4%, well inside
    2% of the exact number. No token list is ever gathered in one place.
    """
    tokens = lines.select(F.posexplode_outer(whitespace_tokens("value")).alias("pos", "token"))
    return tokens.agg(
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("token", lg_config_k)).cast("double").alias("distinct_words"),
    )


_TOKENS_SQL = r"regexp_extract_all(value, '[^ \t\n\r\f]+')"

WORD_COUNT_SQL = f"""
SELECT word, CAST(COUNT(*) AS BIGINT) AS "count" FROM (SELECT unnest({_TOKENS_SQL}) AS word FROM text_lines) t
GROUP BY word
"""

LINE_TOKENS_SQL = f"""
SELECT path, line_no, CAST(i AS INTEGER) AS position, tokens[i] AS token
FROM (SELECT path, line_no, {_TOKENS_SQL} AS tokens FROM text_lines) t, generate_series(1, len(tokens)) AS g(i)
"""

TOP_WORDS_SQL = f"""SELECT * FROM ({WORD_COUNT_SQL}) c ORDER BY "count" DESC, word LIMIT 20"""


def word_count_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """The batch word count: read a folder as lines of text, store ``word<TAB>count`` lines.

    Each output file is sorted by word. Returns the counts as a DataFrame.
    """
    counts = word_count(read_text_folder(spark, input_path), "value")
    write_key_value_text(counts, "word", "count", output_path)
    return counts


# ---- runs over Parquet tables under a root folder ---------------------------------------


def line_tokens_at(spark: SparkSession, root: str) -> DataFrame:
    return line_tokens(read_table(spark, root, "text_lines"))


def word_count_at(spark: SparkSession, root: str) -> DataFrame:
    return word_count(read_table(spark, root, "text_lines"))


def top_words_at(spark: SparkSession, root: str) -> DataFrame:
    return top_words(read_table(spark, root, "text_lines"))


def approx_distinct_words_at(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_words(read_table(spark, root, "text_lines"))
