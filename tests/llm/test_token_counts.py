"""Token counts against the tokenizers library on whole texts. All texts are made up."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corbel.llm import token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def counter():
    return token_counts.TokenCounter(PATH)


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


pieces = st.sampled_from([" ", "  ", "\n", "\t", " ", "　", " ", "\x85", "é", "Привет", "中文", "。", "，", "'s", "'", "a1", "9z", "²", "<|endoftext|>", "<|", "|>", "...", "🙂", "́", "﻿"])


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.one_of(st.lists(pieces, max_size=12).map("".join), st.text(max_size=25), st.none()), max_size=5))
def test_parts_add_up_to_the_text(counter, whole, texts):
    assert counter.counts(pa.array(texts, pa.string())).tolist() == [whole(t) for t in texts]


def test_long_texts_and_small_batches(counter, whole, monkeypatch):
    monkeypatch.setattr(token_counts, "SLAB_BYTES", 100)
    monkeypatch.setattr(token_counts, "BATCH_BYTES", 16)
    texts = ["word " * 3000, "", "x" * 5000, "日本語、" * 500, " " * 4000 + "end", "a1" * 700, None, "short"]
    assert counter.counts(pa.array(texts, pa.string())).tolist() == [whole(t) for t in texts]


def test_columns(spark, whole):
    rows = [(1, "Hello <|endoftext|> there", 5), (1, "Hello <|endoftext|> there", 5), (None, None, 6), (2, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, N_tokens int")
    got = token_counts.count_tokens(df, "text", PATH)
    assert got.columns == ["doc_id", "text", "n_tokens"]
    assert sorted(got.collect(), key=repr) == sorted([(i, t, whole(t)) for i, t, _ in rows], key=repr)
    assert token_counts.count_tokens(df.limit(0), "text", PATH, keep=["doc_id"]).collect() == []


def test_document_counts(spark, whole, tmp_path):
    texts = {1: "é" * 600, 2: None, 3: "one two"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.document_token_counts(spark, str(tmp_path)).collect()}
    assert got == {i: (len((t or "").encode()), whole(t), whole(t) > 512) for i, t in texts.items()}
