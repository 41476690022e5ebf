"""Keyed record topics: reading them as tables or streams, and publishing tables to them.

A topic is either a Kafka topic (``format="kafka"``; needs the Spark Kafka connector on
the classpath) or a folder of files holding records with the columns
``topic, partition, offset, ts, key, value`` (any file format Spark reads). Both give
the same record schema, with key and value as strings.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corbel import schemas
from corbel.session import path_exists

RECORD_COLUMNS = ["topic", "partition", "offset", "ts", "key", "value"]


@dataclass(frozen=True)
class Topic:
    """Where records live: a Kafka topic name, or a folder of record files.

    ``partitions`` is what a folder's records are dealt to by key; Kafka knows its own number.
    """

    location: str
    format: str = "parquet"
    name: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    partitions: int = 8

    @property
    def is_kafka(self) -> bool:
        return self.format == "kafka"


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def _subscribed(df: DataFrame, topic: Topic) -> DataFrame:
    records = df.select(*RECORD_COLUMNS)
    return records.where(F.col("topic") == topic.name) if topic.name else records


def read_records(spark: SparkSession, topic: Topic) -> DataFrame:
    """All records of a topic as a batch DataFrame."""
    if topic.is_kafka:
        reader = spark.read.format("kafka").option("subscribe", topic.location).options(**topic.options)
        return _from_kafka(reader.load())
    reader = spark.read.format(topic.format).schema(schemas.TOPIC_RECORDS).options(**topic.options)
    return _subscribed(reader.load(topic.location), topic)


def read_record_stream(spark: SparkSession, topic: Topic, starting: str = "earliest") -> DataFrame:
    """The topic as an unbounded stream of records.

    ``starting`` applies when the query has no saved position (Kafka ``startingOffsets``).
    A file topic is always read from its first file; after a restart both kinds resume
    from the position saved in the query's checkpoint.
    """
    if topic.is_kafka:
        reader = (
            spark.readStream.format("kafka")
            .option("subscribe", topic.location)
            .option("startingOffsets", starting)
            .options(**topic.options)
        )
        return _from_kafka(reader.load())
    location, options = _stream_location(spark, topic.location)
    reader = spark.readStream.format(topic.format).schema(schemas.TOPIC_RECORDS).options(**options)
    return _subscribed(reader.options(**topic.options).load(location), topic)


def _stream_location(spark: SparkSession, location: str) -> tuple[str, dict[str, str]]:
    """A folder for the file stream source: a single file is streamed as its folder, filtered to its name."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return path.getParent().toString(), {"pathGlobFilter": path.getName()}
    return location, {}


def as_records(df: DataFrame, key: str, value: str) -> DataFrame:
    """String ``key``/``value`` records from two columns; NULL stays NULL."""
    return df.select(F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value"))


def publish_records(records: DataFrame, topic: Topic) -> None:
    """Write ``key``/``value`` records to a topic; any failed write fails the job.

    Kafka writes wait for acknowledgement from all in-sync replicas (``acks=all``). A file
    topic is appended through Spark's commit protocol, so a batch appears whole or not at all.
    All records of one key go to one partition, those without a key to any.
    """
    if topic.is_kafka:
        (
            records.select("key", "value")
            .write.format("kafka")
            .option("topic", topic.location)
            .option("kafka.acks", "all")
            .options(**topic.options)
            .save()
        )
        return
    # offsets go on rising over repeated publishes
    start = 0
    if path_exists(records.sparkSession, topic.location):
        last = read_records(records.sparkSession, replace(topic, name=None)).agg(F.max("offset")).first()[0]
        start = 0 if last is None else last + 1
    place = F.coalesce(F.when(F.col("key").isNotNull(), F.xxhash64("key")), F.monotonically_increasing_id())
    stamped = records.select(
        F.lit(topic.name or "").alias("topic"),
        F.pmod(place, F.lit(topic.partitions)).cast("int").alias("partition"),
        (F.monotonically_increasing_id() + F.lit(start)).alias("offset"),
        F.current_timestamp().alias("ts"),
        "key",
        "value",
    )
    stamped.write.mode("append").format(topic.format).options(**topic.options).save(topic.location)
