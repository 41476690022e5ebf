"""Periodic runs against a search through all stretches of made-up texts."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corbel.llm import periodic_runs


def all_runs(words: list[str], least_words: int = 6, least_periods: int = 4) -> list[tuple[int, int, int]]:
    """Every run, found by trying each start and period."""
    found = {}
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least_words, least_periods * period):
                found.setdefault((start, end - start), period)  # smaller periods come first
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def columns(texts: list[str | None], *limits: int) -> list[tuple]:
    runs, collapsed = periodic_runs._slab_columns(pa.array(texts, pa.string()), *(limits or (6, 4)))
    return [([tuple(r.values()) for r in found], text) for found, text in zip(runs.to_pylist(), collapsed.to_pylist())]


def expected(text: str | None, *limits: int) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = all_runs(words, *limits)
    return runs, collapse(words, runs)


loops = st.tuples(st.text("abc", min_size=1, max_size=5), st.integers(1, 7)).map(lambda t: " ".join(t[0] * t[1]))
texts = st.lists(st.one_of(st.none(), st.lists(st.one_of(loops, st.sampled_from(["x", " ", "a\n", "é x"])), max_size=6).map(" ".join)), max_size=5)


@settings(max_examples=400, deadline=None)
@given(texts=texts, limits=st.sampled_from([(6, 4), (6, 2), (2, 2), (9, 3)]))
def test_finds_every_run(texts, limits):
    assert columns(texts, *limits) == [expected(t, *limits) for t in texts]


def test_very_long_texts():
    once = " ".join(f"w{i}" for i in range(3000))
    loop, single = " ".join([once] * 5), "la " * 100_000
    (long, _), (short, left), (plain, same) = columns([loop, single, once])
    assert long == [(0, 15000, 3000)]
    assert (short, left) == ([(0, 100_000, 1)], "la")
    assert (plain, same) == ([], once)


def test_columns(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "SLAB_BYTES", 20)
    rows = [(1, "go " * 7 + "on", "old"), (1, "go " * 7 + "on", "old"), (2, None, None), (None, "", ""), (3, " a  b ", "")]
    df = spark.createDataFrame(rows, "doc_id long, text string, RUNS string")
    got = periodic_runs.periodic_runs(df, "text")
    assert got.columns == ["doc_id", "text", "runs", "collapsed"]
    assert sorted([(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got.collect()], key=repr) == sorted(
        [(1, [(0, 7, 1)], "go on"), (1, [(0, 7, 1)], "go on"), (2, [], ""), (None, [], ""), (3, [], "a b")], key=repr
    )
    assert periodic_runs.periodic_runs(df.limit(0), "text").collect() == []
    with pytest.raises(ValueError):
        periodic_runs.periodic_runs(df, "text", least_periods=1)


def test_report_names_the_longest_run(spark):
    text = "a b " * 4 + "x " * 8 + "end"
    row = periodic_runs.run_report(spark.createDataFrame([(5, text)], "doc_id long, text string")).first()
    assert tuple(row)[:6] == (5, 2, 0, 8, 2, 4000)
    row = periodic_runs.run_report(spark.createDataFrame([(6, "none")], "doc_id long, text string")).first()
    assert tuple(row)[:6] == (6, 0, None, None, None, None)
    assert row.runs_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
