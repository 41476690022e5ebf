"""Parquet table scans.

A table named ``name`` lives at ``<root>/<name>.parquet`` (a file or a folder of files).
Scans are lazy: Catalyst prunes the columns a plan does not use and pushes filters into
the Parquet reader, so a query reading 3 of 29 flight columns only decodes those 3.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]
