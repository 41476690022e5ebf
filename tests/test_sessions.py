"""Sessions kept by a stream: the same for any order of arrival and any number of restarts."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from corbel.sources.records import Topic
from corbel.streaming import sessions

START = dt.datetime(2024, 1, 1)
SCHEMA = "topic string, partition int, offset bigint, ts timestamp, key string, value string"


def plain_sessions(records: list[tuple[str, int]]) -> list[tuple]:
    """Sessions of (key, minute) records, found by going through each key's minutes in order."""
    out = []
    for key in {k for k, _ in records if k is not None}:
        minutes = sorted(m for k, m in records if k == key)
        current = [minutes[0]]
        for minute in minutes[1:] + [None]:
            if minute is not None and minute - current[-1] <= 30:
                current.append(minute)
                continue
            out.append((key, current[0], current[-1], len(current)))
            current = [minute]
    return sorted(out)


def run_in_batches(spark, scratch: str, batches: list[list[tuple[str, int]]]) -> list[tuple]:
    base = tempfile.mkdtemp(prefix="sessions-", dir=scratch)
    for batch in batches:  # every batch is a new run of the job on the same checkpoint
        rows = [("t", 0, i, START + dt.timedelta(minutes=minute), key, None) for i, (key, minute) in enumerate(batch)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/topic")
        query = sessions.topic_sessions(spark, Topic(f"{base}/topic"), f"{base}/out", f"{base}/checkpoint", state_partitions=2)
        sessions.run_to_end(query)
    minute = lambda ts: int((ts - START).total_seconds() // 60)
    rows = sessions.read_sessions(spark, f"{base}/out").collect()
    return sorted((r.key, minute(r.session_start), minute(r.session_end), r.records) for r in rows)


def test_late_records_merge_sessions(spark, scratch):
    early, late = [("a", 0), ("a", 60), ("b", 5), (None, 7)], [("a", 30), ("a", 0), ("", 200)]
    assert run_in_batches(spark, scratch, [early]) == [("a", 0, 0, 1), ("a", 60, 60, 1), ("b", 5, 5, 1)]
    assert run_in_batches(spark, scratch, [early, late]) == [("", 200, 200, 1), ("a", 0, 60, 4), ("b", 5, 5, 1)]


def test_any_order_gives_the_same_sessions(spark, scratch):
    r = random.Random(1)
    records = [(r.choice("aaab"), r.randrange(2500)) for _ in range(150)]
    for _ in range(2):
        r.shuffle(records)
        assert run_in_batches(spark, scratch, [records[:40], records[40:45], records[45:]]) == plain_sessions(records)


def test_no_records(spark, scratch):
    assert sessions.read_sessions(spark, f"{scratch}/no-sessions").collect() == []
