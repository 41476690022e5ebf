r"""Exact-literal parsing of text fields into typed values.

Patterns end in ``\z`` rather than ``$``: Java's ``$`` also matches before a trailing line
terminator, which would accept a field such as ``"12.50\r"``.

Spark's casts are lenient (they trim spaces and accept forms such as ``2024-1-5``), while
delimited loads must only accept a field that is exactly a literal of its type. Each
parser pairs a pattern test with a ``try_cast`` so that anything else, including an
out-of-range number, becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_LITERAL = r"^[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)\z"
DATE_LITERAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def decimal_literal_pattern(scale: int) -> str:
    """Pattern of a decimal with at most ``scale`` fractional digits."""
    if scale == 0:
        return INTEGER_LITERAL
    return rf"^[+-]?[0-9]+(\.[0-9]{{1,{scale}}})?\z"


def exact_integer(text: Column, dtype: T.DataType = T.LongType()) -> Column:
    """``text`` as an integer when it is exactly an integer literal in range, else NULL."""
    return F.when(text.rlike(INTEGER_LITERAL), text.try_cast(dtype))


def truncating_integer(text: Column, dtype: T.DataType = T.IntegerType()) -> Column:
    """An integer literal, or a decimal number truncated toward zero; else NULL."""
    return (
        F.when(text.rlike(INTEGER_LITERAL), text.try_cast(dtype))
        .when(text.rlike(DECIMAL_NUMBER), F.regexp_replace(text, r"^([+-]?)([0-9]*)\..*$", "$10$2").try_cast(dtype))
    )


def exact_decimal(text: Column, dtype: T.DecimalType) -> Column:
    """A decimal of at most ``dtype.scale`` places that fits ``dtype``; else NULL."""
    return F.when(text.rlike(decimal_literal_pattern(dtype.scale)), text.try_cast(dtype))


def exact_date(text: Column) -> Column:
    """A ``yyyy-mm-dd`` calendar date; impossible dates such as 2023-02-30 are NULL."""
    return F.when(text.rlike(DATE_LITERAL), F.try_to_date(text, "yyyy-MM-dd"))


def is_exact_literal(text: Column, dtype: T.DataType) -> Column:
    """Whether ``text`` is exactly a valid literal of ``dtype`` (text types always are)."""
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return exact_integer(text, dtype).isNotNull()
    if isinstance(dtype, T.DecimalType):
        return exact_decimal(text, dtype).isNotNull()
    if isinstance(dtype, T.DateType):
        return exact_date(text).isNotNull()
    return F.lit(True)
