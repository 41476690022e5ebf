"""The recurrent network: its gradient, held-out accuracy and odd rows. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from corbel.llm import language

SCHEMA = "doc_id long, text string, lang string, score string"
SYLLABLES = {"aa": ["the", "wh", "sh", "on"], "bb": ["ñe", "ción", "os", "la"], "cc": ["sch", "ü", "ein", "tz"]}


def made_up(count, seed=0):
    r = random.Random(seed)
    text = lambda own: " ".join("".join(r.choices(SYLLABLES[own], k=r.randint(1, 3))) for _ in range(r.randint(15, 60)))
    return [(i, text(own), own, "x") for i in range(count) for own in [r.choice(list(SYLLABLES))]]


def test_gradient_matches_differences():
    random_ = np.random.default_rng(0)
    network = language.train([("a", "abc" * 40), ("b", "xyz" * 40)], passes=1)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    stretches, labels = random_.integers(97, 123, (6, 9)).astype(np.uint8), np.array([0, 1, 0, 1, 1, 0])
    _, slopes = language.gradients(network, stretches, labels)
    for name, weight in network.weights.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), weight.shape)
        old, losses = weight[at], []
        for step in (1e-2, -1e-2):
            weight[at] = old + step
            losses.append(language.gradients(network, stretches, labels)[0])
        weight[at] = old
        assert slopes[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-2, rel=0.05)


def test_held_out_accuracy_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_DOCUMENTS", 60)
    rows = made_up(500)
    odd = [(1000, None, "aa", "x"), (1001, "", "aa", "x"), (1002, "12 !!", "aa", "x"), (None, rows[0][1], None, "x")]
    df = spark.createDataFrame(rows + odd, SCHEMA)
    out = language.identify(df.withColumn("held_out", language.held_out()), language.fit(df)).collect()
    held = [r for r in out if r.held_out and r.doc_id is not None and r.doc_id < 1000]
    assert 60 < len(held) < 200 and sum(r.lang_pred == r.lang for r in held) >= 0.97 * len(held)
    assert {r.doc_id: (r.lang_pred, r.score) for r in out if r.doc_id and r.doc_id >= 1000} == dict.fromkeys([1000, 1001, 1002], ("und", 0.0))
    assert all(0 <= r.score <= 1 for r in out) and len(out) == len(rows) + len(odd)


def test_large_batches_are_read_in_parts():
    rows = 12
    text = "the wh sh on " * 80_000  # about a megabyte
    batch = pa.record_batch({"text": pa.array([text] * rows), "_lettered": pa.array([True] * rows)})
    parts = list(language._predict(None, 0)(iter([batch])))
    assert sum(part.num_rows for part in parts) == rows and max(part.num_rows for part in parts) <= 5
    assert parts[0].schema.names == ["text", "lang_pred", "score"]


def test_no_labels(spark):
    df = spark.createDataFrame([(1, "some text", None, "x")], SCHEMA)
    assert language.fit(df) is None and language.fit(df.limit(0)) is None
    assert [(r.lang_pred, r.score) for r in language.identify(df, None).collect()] == [("und", 0.0)]
