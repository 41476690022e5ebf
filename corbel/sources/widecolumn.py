"""Wide-column tables exported cell by cell.

A cell export holds one row per cell version: ``row_key`` (bytes), ``family``,
``qualifier``, ``ts`` (version) and ``value`` (bytes). A scan returns the newest version
of every cell; keys compare byte for byte.

Every step is an aggregate with a partial phase, so a row with many cells or versions is
reduced inside the scan tasks before it is shuffled by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL = ["row_key", "family", "qualifier"]


def latest_cells(cells: DataFrame) -> DataFrame:
    """The newest version of every (row_key, family, qualifier) cell: its ``ts`` and ``value``.

    Versions with equal ``ts`` are copies of one export, so any of them gives the value.
    An empty value is a value, not a deletion.
    """
    newest = F.max_by(F.struct("ts", "value"), "ts")
    return cells.groupBy(*CELL).agg(newest.alias("v")).select(*CELL, "v.ts", "v.value")


def wide_rows(cells: DataFrame) -> DataFrame:
    """Each row as one record: ``cells`` maps ``family:qualifier`` to the newest value."""
    entries = F.collect_list(F.struct(F.concat_ws(":", "family", "qualifier"), F.col("value")))
    return (
        latest_cells(cells)
        .groupBy("row_key")
        .agg(F.map_from_entries(entries).alias("cells"))
        .select("row_key", F.size("cells").alias("n_cells"), "cells")
    )


def row_count(cells: DataFrame) -> DataFrame:
    """Number of distinct row keys, however many cells or versions each has."""
    return cells.agg(F.count_distinct("row_key").alias("row_count"))
