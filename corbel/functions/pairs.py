"""Small expressions with NULL rules that the obvious built-ins get wrong.

``least``/``greatest`` skip NULLs, so they would turn the route (JFK, NULL) into JFK-JFK;
``when(cond, 1).otherwise(0)`` would count a flight with no delay as on time. These keep
SQL's three-valued logic instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unordered_pair(a: Column, b: Column) -> tuple[Column, Column]:
    """``(low, high)`` of two codes in code-point order; both NULL if either is NULL."""
    a_first = a < b  # NULL when either side is NULL
    low = F.when(a_first, a).when(~a_first, b)
    high = F.when(a_first, b).when(~a_first, a)
    return low, high


def late_share(delay: Column, threshold: int | Column) -> Column:
    """Aggregate: share of non-NULL ``delay`` values strictly above ``threshold`` (a double).

    Rows with a NULL delay leave both numerator and denominator; NULL when none remain.
    """
    return F.avg((delay > threshold).cast("int"))
