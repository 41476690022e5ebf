"""Column expressions shared by the jobs."""

from corbel.functions.literals import (
    exact_date,
    exact_decimal,
    exact_integer,
    is_exact_literal,
    truncating_integer,
)
from corbel.functions.pairs import late_share, unordered_pair
from corbel.functions.tokens import record_words, whitespace_tokens

__all__ = [
    "exact_date",
    "exact_decimal",
    "exact_integer",
    "is_exact_literal",
    "late_share",
    "record_words",
    "truncating_integer",
    "unordered_pair",
    "whitespace_tokens",
]
