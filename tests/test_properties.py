"""Property tests: the column expressions agree with plain-Python statements of their rules."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corbel.functions.literals import exact_date, exact_decimal, exact_integer, truncating_integer
from corbel.functions.tokens import record_words, whitespace_tokens

# Letters, accents, digits, punctuation and every kind of whitespace the rules mention.
TEXT_CHARS = "aZé9_ ,.!'-\t\n\r\x0b\x0c Ü"
FIELD_CHARS = "0123456789+-. \rNA\\x"


def py_whitespace_tokens(text):
    return None if text is None else re.findall(r"[^ \t\n\r\f]+", text)


def py_record_words(text):
    if text is None:
        return None
    if text == "":
        return [""]
    trimmed = re.sub(r"[^a-z0-9_]+\Z", "", text.lower())
    return [] if trimmed == "" else re.split(r"[^a-z0-9_]+", trimmed)


def py_exact_integer(text, bits=64):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def py_truncating_integer(text):
    if text is None:
        return None
    if re.fullmatch(r"[+-]?[0-9]+", text):
        return py_exact_integer(text, 32)
    if re.fullmatch(r"[+-]?([0-9]+\.[0-9]*|\.[0-9]+)", text):
        value = int(Decimal(text))
        return value if -(2**31) <= value < 2**31 else None
    return None


def py_exact_decimal(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]{1,2})?", text):
        return None
    value = Decimal(text)
    return value.quantize(Decimal("0.01")) if abs(value) < Decimal("100000000") else None


def py_exact_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def column_of(spark, values):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("s", T.StringType())]))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=TEXT_CHARS, max_size=12)), min_size=1, max_size=60))
def test_tokenizers_follow_their_rules(spark, values):
    rows = column_of(spark, values).select(
        whitespace_tokens("s").alias("batch"), record_words("s").alias("stream")
    ).collect()
    for value, row in zip(values, rows):
        assert row.batch == py_whitespace_tokens(value), repr(value)
        assert row.stream == py_record_words(value), repr(value)


integers = st.integers(min_value=-(2**70), max_value=2**70).map(str)
decimals = st.decimals(min_value=-(10**10), max_value=10**10, places=3, allow_nan=False).map(str)
dates = st.builds(
    lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}",
    st.integers(1900, 2100),
    st.integers(0, 13),
    st.integers(0, 32),
)
fields = st.one_of(st.none(), integers, decimals, dates, st.text(alphabet=FIELD_CHARS, max_size=8))


@settings(max_examples=15, deadline=None)
@given(st.lists(fields, min_size=1, max_size=60))
def test_exact_literals_follow_their_rules(spark, values):
    s = F.col("s")
    rows = column_of(spark, values).select(
        exact_integer(s).alias("big"),
        truncating_integer(s).alias("trunc"),
        exact_decimal(s, T.DecimalType(10, 2)).alias("money"),
        exact_date(s).alias("day"),
    ).collect()
    for value, row in zip(values, rows):
        assert row.big == py_exact_integer(value), repr(value)
        assert row.trunc == py_truncating_integer(value), repr(value)
        assert row.money == py_exact_decimal(value), repr(value)
        assert row.day == py_exact_date(value), repr(value)
