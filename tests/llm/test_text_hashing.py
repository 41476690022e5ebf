"""Word and n-gram hashes agree with splitting by a regular expression, word by word."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corbel.llm import text_hashing as th

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
KINDS = {
    "alphanumeric": (th.ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    "non_space": (th.NON_SPACE, r"[^\x20\x09-\x0D]+"),
}


@pytest.mark.parametrize("kind", KINDS)
@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.one_of(st.none(), st.text(alphabet="abAB1_ .\né€", max_size=40)), max_size=8))
def test_words_match_a_regular_expression(kind, texts):
    classes, pattern = KINDS[kind]
    hashes, counts = th.hash_words(pa.array(texts, pa.string()), classes)
    words = [re.findall(pattern, (t or "").translate(LOWER)) for t in texts]
    assert counts.tolist() == [len(w) for w in words]
    flat = [w for ws in words for w in ws]
    assert len(dict(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))


def test_slabs_do_not_change_the_words(monkeypatch):
    texts = pa.array(["one two  three", "x" * 50 + " four", None, "five", "", "six seven" * 9])
    whole = th.hash_words(texts, th.NON_SPACE)
    monkeypatch.setattr(th, "SLAB_BYTES", 7)
    small = th.hash_words(texts, th.NON_SPACE)
    assert np.array_equal(whole[0], small[0]) and np.array_equal(whole[1], small[1])


def test_ngrams_stay_within_texts_and_short_texts_have_one():
    texts = pa.array(["a b c d", "a b c", "b c d", "", "c"])
    words, counts = th.hash_words(texts, th.NON_SPACE)
    grams, sizes = th.ngram_hashes(words, counts, 3)
    assert sizes.tolist() == [2, 1, 1, 0, 1]
    assert grams[0] == grams[2] and grams[1] == grams[3]
    assert len(set(grams.tolist())) == 3
