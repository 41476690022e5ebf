"""The n-gram model against a plain version of it, and its verdict on made-up prose and junk."""

from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from corbel.llm import perplexity as px

SCHEMA = "doc_id long, lang string, text string, keep string"


def prose(r, words):
    return " ".join("".join(r.choices(["th", "er", "on", "an", "re"], k=r.randint(1, 3))) for _ in range(words)) + "."


def plain_model(texts):
    """Probability of the last byte of any n-gram, by the textbook formula over dictionaries."""
    joined = px.GAP + b"".join(t + px.GAP for t in texts)
    counts = {px.ORDER: Counter(joined[i : i + px.ORDER] for i in range(len(joined) - px.ORDER + 1))}
    for order in range(px.ORDER - 1, 0, -1):
        counts[order] = Counter(g[1:] for g in counts[order + 1])
    discounts = {}
    for order, table in counts.items():
        n = [max(sum(v == k for v in table.values()), 1) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        discounts[order] = [0] + [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), 0.9 * k) for k in (1, 2, 3)]

    def p(ngram):
        if not ngram:
            return 1 / 256
        order = len(ngram)
        after = {b: counts[order][ngram[:-1] + bytes([b])] for b in range(256)}
        total = sum(after.values())
        if not total:
            return p(ngram[1:])
        off = {b: discounts[order][min(n, 3)] for b, n in after.items()}
        return (after[ngram[-1]] - off[ngram[-1]] + sum(off.values()) * p(ngram[1:])) / total

    return p


def perplexity(p, text):
    padded = px.GAP + text
    return math.exp(-sum(math.log(p(padded[i : i + px.ORDER])) for i in range(len(text))) / len(text))


@pytest.mark.parametrize("block_bytes", [px.BLOCK_BYTES, 50])
def test_scores_equal_the_plain_model(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(px, "BLOCK_BYTES", block_bytes)
    r = random.Random(2)
    trusted = [prose(r, 12) for _ in range(12)]
    texts = [*trusted[:3], "th", "Ünseen $$ é", "x", "on " * 60, trusted[0], "", None]
    model = px.fit(spark.createDataFrame([(t,) for t in trusted], "text string").coalesce(1))
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = {row.id: row.perplexity for row in px.score(rows, "text", model).collect()}
    p = plain_model([t.encode() for t in trusted])
    assert sorted(found) == list(range(len(texts))) and found[8] is None and found[9] is None
    for i, text in enumerate(texts[:8]):
        assert found[i] == pytest.approx(perplexity(p, text.encode()), rel=1e-5)


def test_probabilities_sum_to_one(spark):
    model = px.fit(spark.createDataFrame([("the other one then",), ("another",)], "text string"))
    for context in (b"\nthe", b"zzzz"):
        start = int.from_bytes(context, "big") << 8
        rows = px.probabilities(spark.range(start, start + 256).withColumnRenamed("id", "ngram"), model).collect()
        assert len(rows) == 256 and sum(r.p for r in rows) == pytest.approx(1) and min(r.p for r in rows) > 0


def test_sums_do_not_depend_on_slabs(monkeypatch):
    r = random.Random(3)
    batch = pa.record_batch({"id": list(range(9)), "text": [prose(r, 9), None, "", "x", prose(r, 30), "", "ab", prose(r, 3), ""]})
    packed, asked = (pa.Table.from_batches(f(iter([batch]))) for f in (px._pack, px._ask))
    answers = asked.append_column("log_p", pa.array([-(g % 97) / 9 for g in asked["ngram"].to_pylist()], pa.float32()))
    whole = px._sum_up(packed, answers)["perplexity"].to_pylist()
    for size in (1, 2, 3, 7, 50):
        monkeypatch.setattr(px, "SLAB_BYTES", size)
        assert px._sum_up(packed, answers)["perplexity"].to_pylist() == pytest.approx(whole)


def test_junk_goes_and_prose_stays(spark):
    r = random.Random(1)
    junk = lambda: " ".join(x + "$$$" for x in prose(r, 60).upper().split())
    rows = [(i, "aa" if i % 2 else None, prose(r, 80), "x") for i in range(200)] + [(i, "aa", junk(), "x") for i in range(200, 240)]
    rows += [(300, "aa", None, "x"), (301, "aa", "", "x"), (302, "new", prose(r, 80), "x"), (None, "aa", prose(r, 80), "x"), (1, "aa", rows[1][2], "x")]
    trusted = spark.createDataFrame([(i, 1) for i in range(0, 150)] + [(3, 1), (None, 1)], "doc_id long, quality int")
    out = px.judge(spark.createDataFrame(rows, SCHEMA), trusted).collect()
    kept = {r.doc_id for r in out if r.keep}
    assert len(out) == len(rows) and len(kept & set(range(200))) >= 196
    assert not kept & {*range(200, 240), 300, 301} and 302 in kept


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "aa", "text", "x")], SCHEMA)
    nobody = spark.createDataFrame([], "doc_id long")
    assert [r.keep for r in px.judge(documents, nobody).collect()] == [True]
    assert px.judge(documents.limit(0), nobody).count() == 0


@pytest.mark.parametrize("words", [1, px.FILTER_WORDS])
def test_rows_with_given_ids(spark, monkeypatch, words):
    monkeypatch.setattr(px, "FILTER_WORDS", words)  # one word lets many other rows through to the exact join
    rows = spark.createDataFrame([(i, str(i)) for i in [*range(-50, 200), 7, None]], "doc_id long, text string")
    ids = spark.createDataFrame([(i,) for i in [-50, 7, 63, 64, 199, 1000]], "doc_id long")
    assert sorted(r.doc_id for r in px.with_ids(rows, ids).collect()) == [-50, 7, 7, 63, 64, 199]
    assert px.with_ids(rows, ids.limit(0)).count() == 0


def test_good_texts_the_model_has_not_seen_stay(spark):
    r = random.Random(4)
    good = [(i, "aa", prose(r, 60), "x") for i in range(400)]
    trusted = spark.createDataFrame([(i,) for i in range(0, 400, 2)], "doc_id long")
    kept = {row.doc_id for row in px.judge(spark.createDataFrame(good, SCHEMA), trusted).collect() if row.keep}
    assert len(kept & set(range(1, 400, 2))) >= 190 and len(kept & set(range(0, 400, 2))) >= 190
