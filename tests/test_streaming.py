"""Streams equal their batch result across several batches, stops and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

from corbel.sources.records import Topic
from corbel.streaming import topics

SCHEMA = "topic string, partition int, offset bigint, ts timestamp, key string, value string"


def add_file(spark, folder: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def record(offset: int, value: str | None, key: str | None = "k", partition: int = 0) -> tuple:
    return ("text-in", partition, offset, dt.datetime(2024, 1, 1, 0, 0, offset), key, value)


def run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def test_word_count_resumes_after_restart(spark, scratch):
    base = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    source, output, checkpoint = base + "/topic", base + "/out", base + "/checkpoint"
    topic = Topic(location=source)
    add_file(spark, source, [record(0, "a b a")])
    run(topics.stream_word_count(spark, topic, output, checkpoint))
    first = dict(spark.read.parquet(output).select("key", "value").collect())
    assert first == {"a": "2", "b": "1"}
    add_file(spark, source, [record(1, "a c"), record(2, None), record(3, ""), record(4, "!!!")])
    run(topics.stream_word_count(spark, topic, output, checkpoint))
    changed = {r.key: r.value for r in spark.read.parquet(output).where("batch_id = 1").collect()}
    assert changed == {"a": "3", "c": "1", "": "1"}
    final = dict(topics.read_latest_totals(spark, output).collect())
    assert final == {"a": "3", "b": "1", "c": "1", "": "1"}
    assert dict(topics.read_state_totals(spark, checkpoint).collect()) == final


def test_consume_records_stores_each_record_once(spark, scratch):
    base = tempfile.mkdtemp(prefix="consume-", dir=scratch)
    source, table, checkpoint = base + "/topic", base + "/table", base + "/checkpoint"
    topic = Topic(location=source)
    add_file(spark, source, [record(0, "x"), record(1, "x", key=None)])
    run(topics.consume_records(spark, topic, table, checkpoint))
    add_file(spark, source, [record(2, "x"), record(0, "y", partition=1)])
    run(topics.consume_records(spark, topic, table, checkpoint))
    run(topics.consume_records(spark, topic, table, checkpoint))
    got = sorted((r.partition, r.offset, r.key, r.value) for r in spark.read.parquet(table).collect())
    assert got == [(0, 0, "k", "x"), (0, 1, None, "x"), (0, 2, "k", "x"), (1, 0, "k", "y")]


def test_stream_word_count_equals_batch_count_over_the_topic(spark, sf001):
    from corbel.plans import records
    from pyspark.sql import functions as F

    streamed = dict(topics.stream_word_count_at(spark, sf001).collect())
    batch = dict(
        records.record_words_at(spark, sf001)
        .groupBy("word")
        .agg(F.count(F.lit(1)).cast("string").alias("n"))
        .collect()
    )
    assert streamed == batch


def test_changelog_stream_tracks_updates_and_deletes(spark, scratch):
    from corbel.plans import records

    base = tempfile.mkdtemp(prefix="changelog-", dir=scratch)
    source, output, checkpoint = base + "/topic", base + "/out", base + "/checkpoint"
    topic = Topic(location=source)
    first = [record(0, "v1", key="a"), record(1, "v1", key="b"), record(0, "p1", key="c", partition=1)]
    add_file(spark, source, first)
    run(topics.latest_values_stream(spark, topic, output, checkpoint))
    got = {r.key: r.value for r in topics.read_latest_values(spark, output).collect()}
    assert got == {"a": "v1", "b": "v1", "c": "p1"}
    second = [record(2, "v2", key="a"), record(3, None, key="b"), record(1, "p2", key="c", partition=2)]
    add_file(spark, source, second)
    run(topics.latest_values_stream(spark, topic, output, checkpoint))
    changed = sorted(r.key for r in spark.read.parquet(output).where("batch_id = 1").collect())
    assert changed == ["a", "b", "c"]
    final = topics.read_latest_values(spark, output)
    assert {r.key: (r.value, r.partition) for r in final.collect()} == {"a": ("v2", 0), "c": ("p2", 2)}
    every = spark.createDataFrame(first + second, SCHEMA)
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, records.latest_value_per_key(every).collect()))


def test_state_width_is_chosen_per_stream(spark, scratch):
    base = tempfile.mkdtemp(prefix="width-", dir=scratch)
    source, output, checkpoint = base + "/topic", base + "/out", base + "/checkpoint"
    add_file(spark, source, [record(i, f"w{i} x") for i in range(20)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    run(topics.stream_word_count(spark, Topic(location=source), output, checkpoint, state_partitions=3))
    state = spark.read.format("statestore").load(checkpoint)
    assert {r.partition_id for r in state.select("partition_id").distinct().collect()} <= {0, 1, 2}
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert dict(topics.read_state_totals(spark, checkpoint).collect())["x"] == "20"


def test_default_state_width_is_one_partition_per_core(spark):
    child = topics.state_session(spark)
    assert child.conf.get("spark.sql.shuffle.partitions") == str(spark.sparkContext.defaultParallelism)
    assert topics.state_session(spark, 5).conf.get("spark.sql.shuffle.partitions") == "5"
