"""The Jaccard join against a brute-force comparison of all pairs. All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from corbel.llm import similar_documents as sd

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, set_key string, component string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = [shingles(r[1]) for r in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[find(a)] = find(b)
    groups = {}
    for i, r in enumerate(rows):
        groups.setdefault(find(i), []).append(r[0])
    return sorted(
        ((r[0], len(sets[i]), min((x for x in groups[find(i)] if x is not None), default=None)) for i, r in enumerate(rows)),
        key=repr,
    )


def made_up_documents(seed=3, bases=12, copies=7):
    r = random.Random(seed)
    word = lambda: "".join(r.choices("abcdef", k=r.randint(2, 6)))
    passage = [word() for _ in range(25)]
    texts = []
    for _ in range(bases):
        base = [word() for _ in range(r.randint(30, 160))]
        for _ in range(copies):
            words = list(base)
            for _ in range(r.randint(0, 4)):
                words[r.randrange(len(words))] = word().upper()
            if r.random() < 0.4:
                at = r.randrange(len(words))
                words[at:at] = passage
            texts.append(" ".join(words))
    texts += ["", None, "one two", "One  two", "  ", texts[0], texts[0], "a b c d e", "a b c d e f", " ".join(passage)]
    r.shuffle(texts)
    return [(i if i != 5 else None, t, "x", "y") for i, t in enumerate(texts)] + [(3, texts[3], "x", "y")]


def result(df):
    return sorted(((r.doc_id, r.n_shingles, r.component_id) for r in df.collect()), key=repr)


def test_groups_match_brute_force(spark):
    rows = made_up_documents()
    assert result(sd.similar_sets(spark.createDataFrame(rows, SCHEMA).repartition(5))) == expected(rows)


def test_blocks_and_buckets_do_not_change_the_groups(spark, monkeypatch):
    monkeypatch.setattr(sd, "BLOCK_SETS", 3)
    monkeypatch.setattr(sd, "BYTES_PER_BUCKET", 5000)
    rows = made_up_documents(seed=4, bases=5)
    assert result(sd.similar_sets(spark.createDataFrame(rows, SCHEMA).repartition(4))) == expected(rows)


@pytest.mark.parametrize("probing", [False, True])
def test_tree_walk_finds_all_components(probing):
    r = np.random.default_rng(1)
    base = r.integers(0, 400, (6, 40))
    sets = [np.unique(np.where(r.random(40) < 0.06, r.integers(0, 900, 40), base[i % 6])) for i in range(60)]
    probes = np.random.default_rng(2).random(60) < 0.4 if probing else None
    found = sd.linked_components(np.array([len(s) for s in sets]), sets, 0.8, probes)

    def components(pairs):
        root = list(range(60))
        for a, b in pairs:
            old, new = root[a], root[b]
            root = [new if x == old else x for x in root]
        return {tuple(i for i in range(60) if root[i] == x) for x in set(root)}

    true = [
        (a, b)
        for a in range(60)
        for b in range(a)
        if (probes is None or probes[a] != probes[b])
        and len(np.intersect1d(sets[a], sets[b])) >= 0.8 * len(np.union1d(sets[a], sets[b]))
    ]
    assert true and components(list(enumerate(found.tolist()))) == components(true)


def test_a_passage_in_many_documents(spark):
    r = random.Random(5)
    words = lambda n: ["".join(r.choices("abcdefgh", k=6)) for _ in range(n)]
    passage, texts = words(40), []
    for _ in range(30):
        base = words(60) + passage
        texts += [" ".join(base), " ".join(base[1:]), " ".join(base + words(1))]
    base = words(50) + passage
    texts += [" ".join(base + words(1)) for _ in range(20)]  # a group whose own n-grams are frequent too
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    assert result(sd.similar_sets(spark.createDataFrame(rows, SCHEMA))) == expected(rows)


def test_empty_table(spark):
    assert sd.similar_sets(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_document_of_each_group_stays(spark):
    rows = made_up_documents(seed=5)
    df = spark.createDataFrame(rows, SCHEMA)
    kept = sd.one_per_group(spark, df, "")
    assert kept.columns == df.columns
    wordless = [r[0] for r in rows if not shingles(r[1])]
    groups = {c for d, n, c in expected(rows) if n}
    assert sorted((r.doc_id for r in kept.collect()), key=repr) == sorted([*wordless, *groups], key=repr)
