"""Dropped lines against a comparison of all pairs of lines. All texts are made up."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from corbel.llm import line_dedup as ld

SCHEMA = "doc_id long, text string, n_dropped string, line string"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, left = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(left[j] + 1, row[-1] + 1, left[j - 1] + (x != y)))
    return row[-1]


@given(*[st.lists(st.sampled_from("ab"), max_size=6)] * 2)
def test_one_edit(a, b):
    assert ld.one_edit_apart(" ".join(a), " ".join(b)) == (distance(a, b) <= 1)


def test_dropped_lines_match_brute_force(spark):
    r = random.Random(2)
    word = lambda: "".join(r.choices("abc", k=2))
    base = [[word() for _ in range(r.randint(3, 9))] for _ in range(30)]
    rows = []
    for i in range(60):
        lines = []
        for _ in range(r.randint(1, 6)):
            line = list(r.choice(base)) if r.random() < 0.7 else [word() for _ in range(6)]
            for _ in range(r.choice([0, 0, 1, 1, 2])):
                at = r.randrange(len(line))
                line[at : at + r.randint(0, 1)] = [word().upper()] * r.randint(0, 1)
            lines.append("  ".join(line) if r.random() < 0.2 else " ".join(line))
        rows.append((i, "\n".join(lines), "x", "y"))
    # removal looks at all earlier lines, dropped ones included
    order, seen, want = rows, [], {}
    for doc, text, *_ in order:
        for line in text.split("\n"):
            words = tuple(line.lower().split())
            near = len(words) >= 5 and any(len(old) >= 5 and distance(words, old) <= 1 for old in seen)
            if not near and words not in seen:
                want.setdefault(doc, []).append(line)
            seen.append(words)
    out = ld.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r.doc_id: r.text for r in out} == {doc: "\n".join(want.get(doc, [])) for doc, *_ in rows}
    assert sum(r.n_dropped for r in out) == sum(len(t.split("\n")) for _, t, *_ in rows) - sum(map(len, want.values()))


def test_odd_rows(spark):
    line = "five words are enough here"
    rows = [(2, line, "", ""), (1, f"{line}\nshort\n", "", ""), (1, f"{line}\nshort\n", "", ""), (3, None, "", ""), (4, "", "", ""), (None, line, "", ""), (5, "short\nshort", "", "")]
    df = spark.createDataFrame(rows, SCHEMA)
    out = sorted(((r.doc_id, r.text, r.n_dropped) for r in ld.drop_repeated_lines(df).collect()), key=repr)
    assert out == sorted([(2, "", 1), (1, f"{line}\nshort\n", 0), (1, f"{line}\nshort\n", 0), (3, None, 0), (4, "", 0), (None, "", 1), (5, "", 2)], key=repr)
    assert sorted(r.doc_id for r in ld.with_fresh_lines(spark, df, "").collect()) == [1, 1, 3, 4]
    assert ld.drop_repeated_lines(df.limit(0)).count() == 0


def test_short_lines_and_lines_without_spaces_go_if_repeated(spark):
    rows = [(1, "All rights reserved.\n\n版权所有未经许可不得转载本站内容", "", ""), (2, "all rights  reserved.\n\n版权所有未经许可不得转载本站内容\nAll rights reversed.", "", "")]
    out = {r.doc_id: (r.text, r.n_dropped) for r in ld.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {1: (rows[0][1], 0), 2: ("\nAll rights reversed.", 2)}


@given(st.lists(st.sampled_from("ab"), min_size=15, max_size=40), st.lists(st.tuples(st.integers(0, 39), st.sampled_from(["", "a", "b", "a b"])), max_size=5))
def test_near_copies(a, edits):
    b = list(a)
    for at, new in edits:
        b[at : at + 1] = new.split()
    assert ld.near_copies(" ".join(a), " ".join(b)) == (distance(a, b) <= min(len(a), len(b)) // 10)


@pytest.mark.parametrize("pairs_per_row, sample", [(4, 64), (0, 1)])
def test_long_lines_may_differ_by_more_words(spark, monkeypatch, pairs_per_row, sample):
    monkeypatch.setattr(ld, "PAIRS_PER_ROW", pairs_per_row)
    monkeypatch.setattr(ld, "SAMPLE", sample)
    r = random.Random(5)
    word = lambda: "".join(r.choices("abcdefgh", k=3))
    quoted = [word() for _ in range(15)]
    base = [[word() for _ in range(r.randint(10, 90))] + quoted for _ in range(12)]
    rows = []
    for i in range(60):
        line = list(r.choice(base))
        for _ in range(r.randint(0, len(line) // 9)):
            at = r.randrange(len(line))
            line[at : at + r.randint(0, 1)] = [word()] * r.randint(0, 1)
        rows.append((i, " ".join(line), "", ""))
    out = {x.doc_id: x.n_dropped for x in ld.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    lines = [text.split() for _, text, *_ in rows]
    near = lambda i, j: distance(lines[i], lines[j]) <= max(1, min(len(lines[i]), len(lines[j])) // 10)
    kept = [i for i in out if not out[i]]
    assert not any(near(i, j) for i in kept for j in kept if i < j)
    assert all(any(near(i, j) for j in range(i)) for i in out if out[i])
    assert any(distance(lines[i], lines[j]) > 1 for i in out if out[i] for j in range(i) if near(i, j))


@given(st.lists(st.sampled_from("abcdef"), min_size=20, max_size=60), st.lists(st.tuples(st.integers(0, 59), st.sampled_from(["", "a", "x", "a b"])), max_size=4))
def test_tallies_keep_all_near_copies(a, edits):
    b = list(a)
    for at, new in edits:
        b[at : at + 1] = new.split()
    words, counts = ld.hash_words(pa.array([" ".join(a), " ".join(b)]), ld.NON_SPACE)
    tallies = ld.word_tallies(words, counts)
    assert ld.may_be_near(tallies[:1], tallies[1:], counts[:1], counts[1:])[0] or not ld.near_copies(" ".join(a), " ".join(b))


def test_a_passage_in_many_unlike_lines_takes_few_rounds(spark, monkeypatch):
    rounds, stored = [], ld._stored
    monkeypatch.setattr(ld, "_stored", lambda df, label: (rounds.append(label), stored(df, label))[1])
    r = random.Random(3)
    words = lambda n: ["".join(r.choices("abcdefgh", k=5)) for _ in range(n)]
    quoted = words(22)
    rows = [(i, " ".join(words(9) + quoted + words(9)), "", "") for i in range(120)]
    rows.append((120, rows[7][1].replace(quoted[3], "x").replace(quoted[9], "y"), "", ""))
    out = {x.doc_id: x.n_dropped for x in ld.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert out == {i: int(i == 120) for i in range(121)}
    assert rounds.count("line-copies") < 10


def test_words_are_split_as_they_are_hashed():
    assert ld.one_edit_apart("ten parts of 10\u00a0kg", "ten parts of 12\u00a0lb")


def test_columns_with_any_name(spark):
    line = "five words are enough here"
    df = spark.createDataFrame([(1, line, 1, 2, 3), (2, line, 4, 5, 6)], "doc_id long, text string, _id int, _column0 int, lines int")
    assert sorted(map(tuple, ld.drop_repeated_lines(df).collect())) == [(1, line, 1, 2, 3, 0), (2, "", 4, 5, 6, 1)]


def test_rows_do_not_grow_with_the_square_of_a_family(spark, monkeypatch):
    """Lines with many words replaced, all near the first one or unlike all others."""
    counts, stored = [], ld._stored

    def counted(df, label):
        out = stored(df, label)
        counts.append((label, out.count()))
        return out

    monkeypatch.setattr(ld, "_stored", counted)
    r = random.Random(8)
    word = lambda: "".join(r.choices("abcdefgh", k=5))
    base = [word() for _ in range(60)]
    rows = []
    for i in range(300):
        line = list(base)
        for at in r.sample(range(60), 0 if i == 0 else 5 if i % 2 else 20):
            line[at] = word()
        rows.append((i, " ".join(line), "", ""))
    out = {x.doc_id: x.n_dropped for x in ld.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert out == {i: i % 2 for i in range(300)}
    pairs = [count for label, count in counts if label == "line-pairs"]
    assert len(pairs) == 2 and sum(pairs) <= 2 * len(rows)


def test_rows_do_not_grow_with_the_square_if_the_earliest_lines_are_unlike(spark, monkeypatch):
    """Near copies of each other, each half of which an earlier, unlike line quotes."""
    counts, stored = {}, ld._stored

    def counted(df, label):
        out = stored(df, label)
        counts.setdefault(label, []).append(out.count())
        return out

    monkeypatch.setattr(ld, "_stored", counted)
    r = random.Random(4)
    word = lambda: "".join(r.choices("abcdefgh", k=5))
    base = [word() for _ in range(60)]
    lines = [base[:33] + [word() for _ in range(27)], [word() for _ in range(27)] + base[27:]]
    for _ in range(300):
        line = list(base)
        for at in r.sample(range(60), 2):
            line[at] = word()
        lines.append(line)
    rows = [(i, " ".join(line), "", "") for i, line in enumerate(lines)]
    out = {x.doc_id: x.n_dropped for x in ld.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert out == {i: int(i > 2) for i in range(len(lines))}
    assert max(counts["line-pairs"]) <= max(counts["line-runs"]) < 300 * 299 / 4
