"""Balance, gapless slots and limited movement of the hash ring. All rows are made up."""

from __future__ import annotations

import zlib

from collections import Counter, defaultdict

from corbel.llm import sharding
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, slot string, law string"


def shards_of(df):
    return {r.doc_id: r.shard for r in df.collect()}


def test_counts_differ_by_one_and_slots_are_gapless(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RUN", 7)
    rows = [(i, f"t{i % 9}", "a", "b") for i in range(700)] + [(3, "same", "a", "b")] * 400 + [(None, None, None, None)] * 5
    out = sharding.shard_rows(spark.createDataFrame(rows, SCHEMA), "doc_id").collect()
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [69] * 15 + [70]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter((r.doc_id, r.text, r.law) for r in out) == Counter((a, b, d) for a, b, _, d in rows)


def test_one_more_shard_moves_few_rows(spark):
    df = spark.range(20_000).select(F.col("id").alias("doc_id"))
    before, after = shards_of(sharding.shard_rows(df, "doc_id", 16)), shards_of(sharding.shard_rows(df, "doc_id", 17))
    moved = sum(before[i] != after[i] for i in before)
    assert 20_000 / 17 * 0.9 <= moved < 20_000 * 0.35  # dealing by remainder would move 94 %
    assert before == shards_of(sharding.shard_rows(df.repartition(7), "doc_id", 16))


def test_overflow_goes_on_clockwise():
    plan = sharding.ring_plan({0: 5, 1: 0, 2: 1}, [0, 1, 2])
    assert plan == [(0, 0, 2, 0, 0), (2, 0, 1, 2, 0), (0, 2, 4, 1, 0), (0, 4, 5, 2, 1)]


def test_empty_table(spark):
    assert sharding.shard_rows(spark.createDataFrame([], SCHEMA), "doc_id").count() == 0


def test_document_digest(spark, tmp_path):
    rows = [(1, "é", "", ""), (2, None, "", ""), (3, "", "", "")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    out = {r.doc_id: (r.size, r.text_crc32, r.law) for r in sharding.document_shards(spark, str(tmp_path)).collect()}
    assert out == {1: (3, zlib.crc32("é".encode()), "rows"), 2: (1, 0, "rows"), 3: (1, 0, "rows")}


def test_columns_with_any_name(spark):
    df = spark.createDataFrame([(1, 5, 6), (2, 7, 8)], "doc_id long, _hash int, own0 int")
    assert sorted(tuple(r)[:3] for r in sharding.shard_rows(df, "doc_id", 2).collect()) == [(1, 5, 6), (2, 7, 8)]
