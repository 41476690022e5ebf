"""Tokenizers, as JVM-side column expressions (no Python in the hot path).

Two tokenizers are needed because the batch and the streaming word counts split text
differently:

* ``whitespace_tokens`` -- a token is a maximal run of characters other than space, tab,
  line feed, carriage return and form feed. Case and punctuation are kept; vertical tab
  and no-break space belong to tokens. Empty and blank text give no token.
* ``record_words`` -- lower-case the text by Unicode rules, then split at every maximal run
  of characters outside ASCII ``[a-z0-9_]``. An empty text gives one empty word, a leading
  separator a leading empty word, and trailing empty words are dropped, so a text made
  only of separators gives none. NULL gives NULL (no words).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five characters that separate batch tokens: space, tab, LF, CR, FF.
WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"
# Characters that separate record words, after lower-casing.
WORD_SEPARATORS = r"[^a-z0-9_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(text: Column | str) -> Column:
    """Array of the whitespace-separated tokens of ``text`` (empty array for blank text)."""
    return F.regexp_extract_all(_col(text), F.lit(WHITESPACE_TOKEN), 0)


def record_words(text: Column | str) -> Column:
    """Array of the lower-cased words of ``text``; NULL for NULL text."""
    text = _col(text)
    lowered = F.lower(text)
    without_tail = F.regexp_replace(lowered, WORD_SEPARATORS + r"\z", "")
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when(text == "", F.array(F.lit("")))
        .when(without_tail == "", F.array().cast("array<string>"))
        .otherwise(F.split(without_tail, WORD_SEPARATORS))
    )
