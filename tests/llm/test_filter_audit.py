"""The audit against running every order of the filters on made-up documents."""

from __future__ import annotations

import random
import re
from itertools import permutations
from math import factorial

from corbel.llm import filter_audit

FILTERS = "ABCDE"


def failed_filters(documents: list[tuple]) -> list[set[str]]:
    """What every document fails, by the definitions, one document at a time."""
    out = []
    for i, (doc_id, text, _) in enumerate(documents):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search("[#$%&*|]", text) is not None,
            "E": any((t or "") == text and d is not None and (doc_id is None or d < doc_id) for d, t, _ in documents),
        }
        out.append({name for name, failed in fails.items() if failed})
    return out


def run_every_order(documents: list[tuple], labels: dict) -> set[tuple]:
    fails = failed_filters(documents)
    out = set()
    for part in {lang or "" for _, _, lang in documents}:
        rows = [i for i, d in enumerate(documents) if (d[2] or "") == part]
        removed_by, steps = dict.fromkeys(FILTERS, 0), []
        for order in permutations(FILTERS):
            left = rows
            for step, name in enumerate(order, start=1):
                removed = [i for i in left if name in fails[i]]
                redundant = sum(name in fails[i] for i in rows) - len(removed)
                left = [i for i in left if name not in fails[i]]
                removed_by[name] += len(removed)
                lost = [sum(labels.get(documents[i][0], (0, 0))[k] == 1 for i in removed) for k in (0, 1)]
                alone = sum(fails[i] == {name} for i in rows)
                steps.append((part, "".join(order), step, len(left), len(removed), redundant, alone, *lost, name))
        out |= {(*s[:-1], removed_by[s[-1]]) for s in steps}
    return out


def made_up_documents() -> list[tuple]:
    r = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "  ", "short $ text", "ALL CAPITALS HERE", "é\x85 a b"]
    for i in range(40):
        chosen = r.choices(words[: r.choice([30, 400])], k=r.choice([20, 99, 100, 160]))
        texts.append(" ".join(chosen) + r.choice(["", " #", " ABC" * 30]))
    rows = [(i, r.choice(texts), r.choice(["en", "fr", None, ""])) for i in range(150)]
    rows += [(7, *rows[7][1:])] * 2 + [(None, texts[9], "en"), (None, texts[9], "fr"), (None, "only here", "en"), (None, "only here", "en")]
    rows += [(1000 + i, texts[8], "en") for i in range(60)]
    return rows


def test_equals_running_every_order(spark, tmp_path):
    r = random.Random(4)
    documents = made_up_documents()
    labels = {i: (r.choice([0, 1, None]), r.choice([0, 1])) for i in range(0, 1050, 2)}
    spark.createDataFrame([(*d, "x") for d in documents], "doc_id long, text string, lang string, part string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = [(i, *v) for i, v in labels.items()] + [(None, 1, 1)]
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = [tuple(row) for row in filter_audit.document_filter_audit(spark, str(tmp_path)).collect()]
    assert len(got) == 3 * 120 * 5
    assert set(got) == run_every_order(documents, labels)


def test_no_documents(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.count_failures(documents, labels), FILTERS).collect() == []


def test_every_edge_lies_on_its_share_of_orders():
    reaching, leaving = filter_audit.path_counts(4)
    for state in range(16):
        size = bin(state).count("1")
        assert (reaching[state], leaving[state]) == (factorial(size), factorial(4 - size))
