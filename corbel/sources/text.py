"""Text folders as lines, and key/value text output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``); lines split on LF, CR and CRLF, blank lines kept."""
    return spark.read.text(path)


def write_key_value_text(
    df: DataFrame, key: str, value: str, path: str, sep: str = "\t", mode: str = "errorifexists"
) -> None:
    """Store ``key<sep>value`` lines, each output file sorted by key.

    NULL values are written as empty fields rather than dropped, so fields never shift.
    """
    line = F.concat_ws(sep, F.coalesce(F.col(key).cast("string"), F.lit("")), F.coalesce(F.col(value).cast("string"), F.lit("")))
    df.sortWithinPartitions(key).select(line.alias("value")).write.mode(mode).text(path)
