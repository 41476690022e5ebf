r"""Token counts of texts, without keeping the tokens.

The tokenizer runs in Arrow functions that return lengths only. Texts are cut into parts where no
token can cross, so that the counts of its parts add up to a text's own, and equal parts are encoded
once. The tokenizer gets them in batches of about the same number of bytes, whatever the lengths of
the texts.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType
from tokenizers import Tokenizer

from corbel.llm.text_columns import add_from_text
from corbel.llm.text_hashing import utf8
from corbel.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Tokens that fit into one training window.
TOKEN_LIMIT = 512
#: Bytes of text looked at together, exceeded by one text at most.
SLAB_BYTES = 1 << 24
#: Bytes that the tokenizer gets in one call, exceeded by one part at most.
BATCH_BYTES = 1 << 20


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """For each byte of UTF-8 text, whether no token of a byte-level tokenizer can cross the place before it.

    Such a tokenizer first splits a text into words with their leading space, numbers, signs and
    white space. No piece goes on from anything else into white space, from a letter into a digit or
    back, or from an ideograph into a comma or full stop, and what follows is split without looking back.
    """
    last, lead2, lead3, here = (np.r_[np.zeros(k, np.uint8), data[: max(len(data) - k, 0)]][: len(data)] for k in (1, 2, 3, 0))
    two_bytes = (last >= 0x80) & (lead2 >= 0xC3) & (lead2 < 0xE0)
    three_bytes = (last >= 0x80) & (lead3 >= 0xE4) & (lead3 < 0xF0)
    white = (here == 32) | ((here >= 9) & (here <= 13))
    cuts = white & (((last > 32) & (last < 127)) | two_bytes | three_bytes)
    letter = lambda b: ((b | 32) >= 97) & ((b | 32) <= 122)
    digit = lambda b: (b >= 48) & (b <= 57)
    cuts |= (letter(last) & digit(here)) | (digit(last) & letter(here))
    signs = np.flatnonzero(three_bytes & (lead3 >= 0xE5) & (lead3 <= 0xE9) & ((here == 0xE3) | (here == 0xEF)))
    cuts[[i for i in signs.tolist() if data[i : i + 3].tobytes().decode("utf-8", "replace") in IDEOGRAPHIC_SIGNS]] = True
    return cuts


#: Comma and full stop between ideographs.
IDEOGRAPHIC_SIGNS = ("、", "。", "，")


def _can_be_cut(path: str) -> bool:
    """Whether the tokenizer file splits texts as :func:`safe_cuts` assumes and changes nothing before."""
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    splitter = settings.get("pre_tokenizer") or {}
    plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
    whole = [np.frombuffer(token["content"].encode(), np.uint8) for token in settings.get("added_tokens", [])]
    return bool(plain) and settings.get("normalizer") is None and not any(safe_cuts(word).any() for word in whole)


class TokenCounter:
    """Counts tokens by a tokenizer file, without special tokens around texts, truncation or padding."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cut = _can_be_cut(path)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of every text."""
        data, bounds = utf8(texts)
        totals = np.zeros(len(texts), dtype=np.int64)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLAB_BYTES, side="right")) - 1)
            totals[first:last] = self._slab(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
            first = last
        return totals

    def _slab(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Counts of neighbouring texts; parts that are equal are encoded once."""
        begins = np.zeros(len(data) + 1, dtype=bool)
        if self.cut:
            begins[:-1] = safe_cuts(data)
        begins[bounds] = True
        edges = np.flatnonzero(begins)
        if len(edges) < 2:
            return np.zeros(len(bounds) - 1, dtype=np.int64)
        buffers = [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
        parts = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, buffers).dictionary_encode()
        lengths = self._encode(parts.dictionary)
        sums = np.r_[0, np.cumsum(lengths[parts.indices.to_numpy()])]
        return np.diff(sums[np.searchsorted(edges, bounds)])

    def _encode(self, parts: pa.Array) -> np.ndarray:
        """Tokens of every part, encoded in batches of about the same number of bytes."""
        ends = np.cumsum(pc.binary_length(parts).to_numpy())
        batches = np.r_[0, np.flatnonzero(np.diff(ends // BATCH_BYTES)) + 1, len(parts)].tolist()
        lengths: list[int] = []
        for start, end in zip(batches, batches[1:]):
            lengths += map(len, self.tokenizer.encode_batch_fast(parts[start:end].to_pylist(), add_special_tokens=False))
        return np.array(lengths, dtype=np.int64)


_counters: dict[str, TokenCounter] = {}


def count_tokens(rows: DataFrame, text: str, tokenizer_file: str, keep: list[str] | None = None) -> DataFrame:
    """``rows`` with ``n_tokens``, the number of tokens of column ``text`` (NULL or empty text: 0).

    ``tokenizer_file`` is a JSON file of the tokenizers library, present on every machine. Strings of
    special tokens inside a text count as that library treats them, as one token each. ``keep`` names the
    columns to carry along (all by default); a column already named ``n_tokens`` is replaced.
    """

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        if tokenizer_file not in _counters:
            _counters[tokenizer_file] = TokenCounter(tokenizer_file)
        return {"n_tokens": pa.array(_counters[tokenizer_file].counts(texts), pa.int64())}

    return add_from_text(rows, text, StructType().add("n_tokens", LongType()), compute, keep)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training window of 512 tokens."""
    documents = read_table(spark, root, "documents")
    sized = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(sized, "text", os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), keep=["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
