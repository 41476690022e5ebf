"""Streaming jobs over keyed record topics.

Every job keeps its read position in a checkpoint folder (under the shared checkpoint
root by default): a stopped or failed query restarts where its last committed batch
ended, and each record is counted or stored exactly once.

* ``consume_records``      -- append every record to a table (Spark's file sink commits
  each batch atomically through its metadata log, so a retried batch is not stored twice).
* ``stream_word_count``    -- a running count of lower-cased words that never expires;
  each batch emits the totals that changed, as string key/value records. The count's
  state is partitioned by word across the shuffle partitions; a hot word costs one state
  row, and each batch aggregates partially before it touches the state.
* ``latest_values_stream`` -- the changelog view of a topic: the latest record per key and
  partition is kept in state and changed records are emitted per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corbel.functions.tokens import record_words
from corbel.plans.records import latest_across_partitions, latest_per_partition
from corbel.session import fresh_path, path_exists
from corbel.sources.records import Topic, read_record_stream
from corbel.sources.tables import table_path

CONSUMED_COLUMNS = ["topic", "partition", "offset", "key", "value"]


def state_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A child session whose shuffle width sets the width of a stream's state.

    A session's shuffle width is usually tuned for batch work; a stateful stream instead
    wants about one state partition per core, each doing work on every micro-batch. The
    width is fixed by the checkpoint at the first run. The caller's session is untouched.
    """
    width = state_partitions or spark.sparkContext.defaultParallelism
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(width))
    return session


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def consume_records(
    spark: SparkSession,
    topic: Topic,
    table_location: str,
    checkpoint: str,
    starting: str = "earliest",
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Start ingesting a topic into a Parquet table at ``table_location``.

    With ``available_now`` the query reads what is there and stops; otherwise it runs
    until stopped, triggering every ``interval``.
    """
    records = read_record_stream(spark, topic, starting).select(*CONSUMED_COLUMNS)
    writer = (
        records.writeStream.format("parquet")
        .option("path", table_location)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def word_totals(records: DataFrame) -> DataFrame:
    """Running totals per lower-cased word of the record values, as string key/value."""
    words = records.select(F.explode(record_words("value")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("total")).select(
        F.col("word").alias("key"), F.col("total").cast("string").alias("value")
    )


def latest_values_stream(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    starting: str = "earliest",
    available_now: bool = True,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start keeping the changelog view of a topic: the latest record per key and partition.

    The state holds one record per (topic, key, partition) and never expires; each batch
    emits the records that changed to one sub-folder of ``output``. Read the current
    values with :func:`read_latest_values`, which applies the cross-partition rule and
    drops deleted keys.
    """
    latest = latest_per_partition(read_record_stream(state_session(spark, state_partitions), topic, starting))
    writer = (
        latest.writeStream.outputMode("update")
        .foreachBatch(_emit_to_folder(output))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


def read_latest_values(spark: SparkSession, output: str) -> DataFrame:
    """Current value per (topic, key) from the per-batch folders of :func:`latest_values_stream`."""
    if not path_exists(spark, output):
        return spark.createDataFrame([], "topic string, key string, value string, partition int, offset bigint, ts timestamp")
    changes = spark.read.parquet(output)
    per_partition = (
        changes.groupBy("topic", "key", "partition")
        .agg(F.max_by(F.struct("offset", "ts", "value"), "batch_id").alias("r"))
        .select("topic", "key", "partition", "r.offset", "r.ts", "r.value")
    )
    return latest_across_partitions(per_partition)


def _emit_to_folder(output: str):
    def emit(batch: DataFrame, batch_id: int) -> None:
        # One folder per batch id, overwritten on a retry, so a replayed batch is idempotent.
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return emit


def _emit_to_kafka(topic: Topic):
    def emit(batch: DataFrame, batch_id: int) -> None:
        (
            batch.write.format("kafka")
            .option("topic", topic.location)
            .option("kafka.acks", "all")
            .options(**topic.options)
            .save()
        )

    return emit


def stream_word_count(
    spark: SparkSession,
    topic: Topic,
    output: str | Topic,
    checkpoint: str,
    starting: str = "earliest",
    available_now: bool = True,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the running word count; each batch emits its changed totals.

    ``output`` is a Kafka topic, or a folder that receives one sub-folder of records per
    batch (read the current totals back with :func:`read_latest_totals`). The state has
    ``state_partitions`` partitions (one per core by default; see :func:`state_session`).
    """
    totals = word_totals(read_record_stream(state_session(spark, state_partitions), topic, starting))
    emit = _emit_to_kafka(output) if isinstance(output, Topic) else _emit_to_folder(output)
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(emit)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


def read_latest_totals(spark: SparkSession, output: str) -> DataFrame:
    """The latest emitted value per key of a per-batch changelog folder (empty if none)."""
    if not path_exists(spark, output):
        return spark.createDataFrame([], "key string, value string")
    changes = spark.read.parquet(output)
    return changes.groupBy("key").agg(F.max_by("value", "batch_id").alias("value"))


def read_state_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The running totals as kept in the query's state store, read from its checkpoint.

    This is the counting table itself (every word ever seen, as of the last committed
    batch), queryable without the emitted changelog; it equals :func:`read_latest_totals`.
    """
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(F.col("key.word").alias("key"), F.col("value.count").cast("string").alias("value"))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to finish, however long it takes; raise what ended it early."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---- runs over Parquet tables under a root folder ---------------------------------------


def topic_of(root: str, name: str | None = "text-in") -> Topic:
    """The topic ``name`` (all topics if None) in the record export under ``root``, read as a file topic."""
    return Topic(location=table_path(root, "topic_records"), name=name)


def consume_records_at(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the whole record topic into a new table, exactly once, and read the table back."""
    target = fresh_path(spark, "consumed-records")
    run_to_end(consume_records(spark, topic_of(root), target, fresh_path(spark, "consume-checkpoint")))
    return spark.read.parquet(target)


def stream_latest_value_per_key_at(spark: SparkSession, root: str) -> DataFrame:
    """Keep the changelog view of the whole topic as a stream and read the current values."""
    output = fresh_path(spark, "latest-values")
    run_to_end(latest_values_stream(spark, topic_of(root), output, fresh_path(spark, "latest-values-checkpoint")))
    return read_latest_values(spark, output)


def stream_word_count_at(spark: SparkSession, root: str) -> DataFrame:
    """Run the word count over the whole topic and return the latest total per word."""
    output = fresh_path(spark, "word-totals")
    run_to_end(stream_word_count(spark, topic_of(root), output, fresh_path(spark, "word-count-checkpoint")))
    return read_latest_totals(spark, output)
