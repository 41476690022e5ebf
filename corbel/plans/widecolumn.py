"""Wide-column table scans over a cell-by-cell export (``product_cells``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corbel.sources import widecolumn
from corbel.sources.tables import read_table


def wide_latest_cells(cells: DataFrame) -> DataFrame:
    """Newest version of every cell of every row."""
    return widecolumn.latest_cells(cells)


WIDE_LATEST_CELLS_SQL = """
SELECT row_key, family, qualifier, max(ts) AS ts, arg_max(value, ts) AS value
FROM product_cells GROUP BY row_key, family, qualifier
"""


def wide_rows(cells: DataFrame) -> DataFrame:
    """Each row as one record mapping ``family:qualifier`` to the newest value."""
    return widecolumn.wide_rows(cells)


def wide_row_count(cells: DataFrame) -> DataFrame:
    """Number of rows (distinct row keys), not cells."""
    return widecolumn.row_count(cells)


WIDE_ROW_COUNT_SQL = "SELECT CAST(COUNT(DISTINCT row_key) AS BIGINT) AS row_count FROM product_cells"


def wide_latest_cells_at(spark: SparkSession, root: str) -> DataFrame:
    return wide_latest_cells(read_table(spark, root, "product_cells"))


def wide_rows_at(spark: SparkSession, root: str) -> DataFrame:
    return wide_rows(read_table(spark, root, "product_cells"))


def wide_row_count_at(spark: SparkSession, root: str) -> DataFrame:
    return wide_row_count(read_table(spark, root, "product_cells"))
