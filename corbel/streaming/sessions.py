"""Sessions of activity per key of a topic, kept by a stream in which no record is too late.

Spark's own session windows close a session once the watermark has passed it, so a late record would
be lost or start a session of its own. Here each key's state holds all its sessions as ``start, end,
records``. New records extend a session, start one, or merge those they connect, whenever they
arrive. Tasks first reduce their records to pieces of sessions, so a key with very many records
sends only few rows to its state.

Each batch writes the sessions that changed; a session that became part of another one is written
with no records. :func:`read_sessions` keeps the latest row of each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from corbel.session import fresh_path, path_exists
from corbel.sources.records import Topic, read_record_stream
from corbel.streaming.topics import _emit_to_folder, _trigger, run_to_end, state_session, topic_of

GAP_MINUTES = 30

_PIECES = "topic string, key string, first long, last long, records long"
_STATE = "firsts array<long>, lasts array<long>, records array<long>"

Session = tuple[int, int, int]


def merge_sessions(pieces: Iterable[Session], gap: int) -> list[Session]:
    """Join pieces (first and last time, records) that lie at most ``gap`` apart, in order of time."""
    merged: list[Session] = []
    for first, last, records in sorted(pieces):
        if merged and first - merged[-1][1] <= gap:
            start, end, count = merged[-1]
            merged[-1] = (start, max(end, last), count + records)
        else:
            merged.append((first, last, records))
    return merged


def _reduce_batches(gap: int):
    """Records of a task as pieces of sessions, one Arrow batch at a time."""

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch.sort_values(["topic", "key", "at"], ignore_index=True)
            previous = rows.shift()
            follows = (rows["topic"] == previous["topic"]) & (rows["key"] == previous["key"]) & (rows["at"] - previous["at"] <= gap)
            piece = (~follows).cumsum()
            yield rows.groupby(piece).agg(
                topic=("topic", "first"), key=("key", "first"), first=("at", "min"), last=("at", "max"), records=("at", "size")
            )

    return reduce


def _update_key(gap: int):
    """Add pieces to a key's sessions; give those that changed, and those that are gone with no records."""

    def update(key: tuple[str, str], pieces: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = list(zip(*state.get)) if state.exists else []
        new = [row for frame in pieces for row in zip(frame["first"].tolist(), frame["last"].tolist(), frame["records"].tolist())]
        after = merge_sessions([tuple(map(int, session)) for session in before] + new, gap)
        state.update(tuple(list(column) for column in zip(*after)))
        starts, old = {first for first, _, _ in after}, set(before)
        changed = [s for s in after if s not in old] + [(first, last, 0) for first, last, _ in before if first not in starts]
        yield pd.DataFrame([(*key, *session) for session in changed], columns=["topic", "key", "first", "last", "records"])

    return update


def session_changes(records: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Changes to the sessions of every topic and key of a record stream, in microseconds; NULL keys are left out."""
    gap = gap_minutes * 60_000_000
    timed = records.where(F.col("key").isNotNull() & F.col("ts").isNotNull()).select("topic", "key", F.unix_micros("ts").alias("at"))
    return (
        timed.mapInPandas(_reduce_batches(gap), _PIECES)
        .groupBy("topic", "key")
        .applyInPandasWithState(_update_key(gap), _PIECES, _STATE, "update", GroupStateTimeout.NoTimeout)
    )


def topic_sessions(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    gap_minutes: int = GAP_MINUTES,
    starting: str = "earliest",
    available_now: bool = True,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start keeping the sessions of a topic; each batch writes its changes to a sub-folder of ``output``.

    A session goes on while a record comes at most ``gap_minutes`` after the one before, by record time.
    A restart with the same ``checkpoint`` goes on where the last batch ended and counts no record twice.
    """
    changes = session_changes(read_record_stream(state_session(spark, state_partitions), topic, starting), gap_minutes)
    writer = changes.writeStream.outputMode("update").foreachBatch(_emit_to_folder(output)).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    """All sessions as of the last batch: ``topic, key, session_start, session_end, records``."""
    if not path_exists(spark, output):
        return spark.createDataFrame([], "topic string, key string, session_start timestamp, session_end timestamp, records long")
    latest = spark.read.parquet(output).groupBy("topic", "key", "first").agg(F.max_by(F.struct("last", "records"), "batch_id").alias("now"))
    return latest.where("now.records > 0").select(
        "topic",
        "key",
        F.timestamp_micros("first").alias("session_start"),
        F.timestamp_micros("now.last").alias("session_end"),
        "now.records",
    )


def topic_sessions_at(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of the whole topic, with half an hour between them at least, read as a stream."""
    output = fresh_path(spark, "topic-sessions")
    run_to_end(topic_sessions(spark, topic_of(root, None), output, fresh_path(spark, "topic-sessions-checkpoint")))
    return read_sessions(spark, output)


TOPIC_SESSIONS_SQL = """
WITH marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true) AS starts
  FROM topic_records WHERE key IS NOT NULL WINDOW w AS (PARTITION BY topic, key ORDER BY ts)),
numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY topic, key ORDER BY ts ROWS UNBOUNDED PRECEDING) AS n FROM marked)
SELECT topic, key, min(ts) AS session_start, max(ts) AS session_end, count(*) AS records FROM numbered GROUP BY topic, key, n
"""
