"""Encoding against the tiktoken library, and exact round trips. All texts are made up."""

from __future__ import annotations

import gc
import hashlib
import random
import struct
import tracemalloc

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from corbel.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def coder():
    return byte_bpe.PieceCoder(byte_bpe.default_rank_file())


@pytest.fixture(scope="module")
def reference(coder):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=coder.ranks, special_tokens={})


def encoded(coder, texts):
    return [list(struct.unpack(f"<{len(b) // 4}I", b)) for b in (b"".join(coder.ids[s] for s in slots) for slots in coder.look_up(texts))]


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.one_of(st.text(max_size=30), st.text(alphabet="ab'strelvmd =\n\té1²", max_size=60)), max_size=6))
def test_ids_equal_tiktoken(coder, reference, texts):
    assert encoded(coder, texts) == [reference.encode_ordinary(t) for t in texts]


def test_long_pieces(coder, reference):
    r = random.Random(5)
    texts = ["a" * 5000, "=" * 333 + "-" * 1001, " " * 700 + "x", "".join(r.choices("abcXYZ", k=900)), "tion" * 200, "ab" * 500 + "a"]
    assert encoded(coder, texts) == [reference.encode_ordinary(t) for t in texts]


def test_words_made_to_hash_alike(coder, reference):
    word = "a"
    while len(word) < 4096:  # the Thue-Morse word and its mirror image fool polynomial hashes
        word += word.translate({97: "b", 98: "a"})
    texts = [word, word.translate({97: "b", 98: "a"})]
    assert encoded(coder, texts) == [reference.encode_ordinary(t) for t in texts]


def test_digests_and_columns(spark, reference, monkeypatch):
    monkeypatch.setattr(byte_bpe, "SLAB_CHARACTERS", 10)
    texts = ["Hello, don't stop", "", None, "Zwölf Boxkämpfer  jagen\n", "<|endoftext|>", "Hello, don't stop"]
    df = spark.createDataFrame([(i, t, "taken") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    path = byte_bpe.default_rank_file()
    ids = [reference.encode_ordinary(t or "") for t in texts]
    digest = lambda data: hashlib.sha256(data).hexdigest()
    assert [tuple(r) for r in byte_bpe.token_digests(df, path).orderBy("doc_id").collect()] == [
        (i, len(x), digest(struct.pack(f"<{len(x)}I", *x)), digest((t or "").encode())) for i, (x, t) in enumerate(zip(ids, texts))
    ]
    both = byte_bpe.decode_column(byte_bpe.encode_column(df, "text", path), "token_ids", path).orderBy("doc_id").collect()
    assert [r.token_ids for r in both] == ids
    assert [bytes(r.decoded).decode() for r in both] == [t or "" for t in texts]


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.token_digests(df, byte_bpe.default_rank_file()).count() == 0


def test_a_worker_keeps_known_pieces_but_no_database(reference):
    path = byte_bpe.default_rank_file()
    texts = ["unheardofwords in twomadeup texts", "twomadeup"]
    for _ in range(2):
        batch = pa.record_batch({"text": pa.array(texts)})
        ids = [b.column("token_ids").to_pylist() for b in byte_bpe._encode_batches(path, digests=False)(iter([batch]))]
        assert ids == [[reference.encode_ordinary(t) for t in texts]]
        coder = byte_bpe._coders[path, False]
        assert coder.ids and "db" not in vars(coder)


def test_known_pieces_take_little_memory(coder):
    r = random.Random(3)
    texts = [" ".join("".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(4000)) for _ in range(5)]
    list(coder.look_up(texts[:1]))  # makes the tables that all lookups share
    coder.forget()
    tracemalloc.start()
    for text in texts:
        list(coder.look_up([text]))
    coder.rest()
    gc.collect()
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert len(coder.ids) >= 19_000
    assert kept < 80 * len(coder.ids)
