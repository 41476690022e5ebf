"""The corpus pipeline as a chain, on made-up documents with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    r = random.Random(8)
    vocabulary = {"en": "the cat sat on a warm stone wall near old trees", "fr": "le chat dort sur un mur chaud près des vieux arbres"}
    line = lambda lang, n: " ".join(r.choice(vocabulary[lang].split()) + r.choice(["", "", str(r.randrange(99))]) for _ in range(n))
    rows = [(i, "\n".join(line(lang, 30) for _ in range(3)), lang) for i, lang in enumerate(["en", "fr"] * 40)]
    passage = line("en", 14)
    rows += [(200, rows[0][1], "en"), (201, line("en", 20) + " " + passage + " " + line("en", 20), "en"), (202, None, None), (203, "", "en"), (204, "12 34", "en"), (None, line("fr", 40), "fr")]
    schema = "doc_id long, text string, lang string, _id int"
    documents = spark.createDataFrame([(*row, 1) for row in rows], schema)
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", passage), (None, None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*documents.columns, "token_ids"]
    kept = {row.doc_id: row for row in out.collect()}
    assert set(range(80)) <= kept.keys()  # clean documents stay
    assert not {200, 201, 202, 204} & kept.keys()  # a copy, a benchmark passage, and texts of no language
    assert all(row.token_ids for row in kept.values() if row.text)
