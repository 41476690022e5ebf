"""Passage search against a word-by-word search. All texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from corbel.llm import decontamination as dc

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOCS, ITEMS = "doc_id long, text string, items string", "item_id long, text string, spans string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected(documents, benchmark):
    out = []
    for doc_id, text, *_ in documents:
        doc, hit, items = words(text), set(), set()
        for item_id, passage, *_ in benchmark:
            item = words(passage)
            size = min(10, len(item))
            for w in range(len(item) - size + 1 if item else 0):
                for at in range(len(doc) - size + 1):
                    if doc[at : at + size] == item[w : w + size]:
                        hit.update(range(at, at + size))
                        items.add(str(item_id))
        out.append((doc_id, len(doc), len(hit), sorted(items)))
    return sorted(out, key=repr)


def made_up(seed=1):
    r = random.Random(seed)
    word = lambda: r.choice(["the", "of", "and", "".join(r.choices("abcdé1", k=3))])
    benchmark = [(i, " ".join(word() for _ in range(r.choice([3, 9, 10, 11, 30]))), "s") for i in range(25)]
    benchmark += [(25, None, "s"), (26, "", "s"), (27, benchmark[4][1], "s"), (4, benchmark[5][1], "s")]
    documents = []
    for i in range(80):
        text = [word() for _ in range(r.randint(0, 60))]
        for _ in range(r.randint(0, 2)):
            passage = (benchmark[r.randrange(25)][1]).upper().split()
            a = r.randrange(len(passage))
            at = r.randint(0, len(text))
            text[at:at] = passage[a:] if r.random() < 0.5 else passage[:a]
        documents.append((i, ", ".join(text), "x"))
    return documents + [(80, None, "x"), (None, benchmark[0][1], "x"), (3, documents[3][1], "x")], benchmark


def result(df):
    return sorted(
        ((r.doc_id, r.n_words, sum(s.end - s.start for s in r.spans), r["items"]) for r in df.collect()), key=repr
    )


@pytest.mark.parametrize("block_bytes, segment", [(1 << 24, 4096), (700, 7)])
def test_matches_equal_a_plain_search(spark, monkeypatch, block_bytes, segment):
    monkeypatch.setattr(dc, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(dc, "SEGMENT_DOCUMENTS", segment)
    documents, benchmark = made_up()
    found = dc.find_passages(
        spark.createDataFrame(documents, DOCS).repartition(3), spark.createDataFrame(benchmark, ITEMS)
    )
    assert result(found) == expected(documents, benchmark)


@pytest.mark.parametrize("partitions", [1, 3])
def test_near_matches_allow_missing_and_moved_words(spark, partitions):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    documents = [
        (1, "alpha beta gamma new delta epsilon zeta eta theta iota kappa", ""),
        (2, "alpha beta gamma delta other zeta eta theta iota kappa", ""),
        (3, "alpha beta gamma delta", ""),
    ]
    found = dc.find_passages(
        spark.createDataFrame(documents, DOCS).repartition(partitions), spark.createDataFrame([(7, item, "")], ITEMS)
    )
    assert {r.doc_id: (r["items"], r.near_items) for r in found.collect()} == {
        1: ([], ["7"]), 2: ([], ["7"]), 3: ([], []),
    }


def near_items(text, benchmark):
    doc, found = words(text), set()
    for item_id, passage, *_ in benchmark:
        item = words(passage)
        size = min(10, len(item))
        for w in range(len(item) - size + 1 if item else 0):
            for at in range(-12, len(doc) + 2):
                near = [item[w + i] in doc[max(at + i - 2, 0) : max(at + i + 3, 0)] for i in range(size)]
                if sum(near) >= 0.8 * size:
                    found.add(str(item_id))
    return sorted(found)


@pytest.mark.parametrize("segment, places", [(4096, 1 << 20), (7, 50)])
def test_near_matches_equal_a_plain_search(spark, monkeypatch, segment, places):
    monkeypatch.setattr(dc, "SEGMENT_DOCUMENTS", segment)
    monkeypatch.setattr(dc, "PLACES", places)
    documents, benchmark = made_up(3)
    found = dc.find_passages(
        spark.createDataFrame(documents, DOCS).coalesce(1), spark.createDataFrame(benchmark, ITEMS)
    )
    want = [(doc_id, near_items(text, benchmark)) for doc_id, text, *_ in documents]
    assert sorted(((r.doc_id, r.near_items) for r in found.collect()), key=repr) == sorted(want, key=repr)


def test_passages_of_items_without_an_id_are_found(spark):
    text = "alpha beta gamma delta"
    found = dc.find_passages(spark.createDataFrame([(1, f"so {text}", "")], DOCS), spark.createDataFrame([(None, text, "")], ITEMS))
    assert result(found) == [(1, 5, 4, [])]
    assert found.first().near_items == []


def test_empty_tables(spark):
    documents, benchmark = made_up()
    none, some = spark.createDataFrame([], DOCS), spark.createDataFrame(documents, DOCS)
    assert dc.find_passages(none, spark.createDataFrame(benchmark, ITEMS)).count() == 0
    assert dc.find_passages(some, spark.createDataFrame([], ITEMS)).where("size(spans) > 0").count() == 0
