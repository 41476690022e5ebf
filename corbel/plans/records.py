"""Keyed record jobs in batch: changelog views, publishing, write-once datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corbel import schemas
from corbel.functions.tokens import record_words as record_word_array
from corbel.session import fresh_path
from corbel.sources.files import table_files, write_once
from corbel.sources.records import Topic, as_records, publish_records, read_records
from corbel.sources.tables import read_table


def latest_per_partition(records: DataFrame) -> DataFrame:
    """The record with the highest offset per (topic, key, partition); NULL keys ignored.

    An aggregate with a partial phase (``max_by``), so a key carrying many records is
    reduced inside the scan tasks rather than shuffled whole. It also runs as a streaming
    aggregate, whose state then holds one record per (topic, key, partition).
    """
    return (
        records.where(F.col("key").isNotNull())
        .groupBy("topic", "key", "partition")
        .agg(F.max_by(F.struct("offset", "ts", "value"), "offset").alias("r"))
        .select("topic", "key", "partition", "r.offset", "r.ts", "r.value")
    )


def latest_across_partitions(per_partition: DataFrame) -> DataFrame:
    """Current value per (topic, key) from each partition's latest record.

    Across partitions the latest is the one with the highest ``ts``, then the highest
    partition. A NULL value deletes the key, which then gives no row.
    """
    latest = per_partition.groupBy("topic", "key").agg(
        F.max_by(F.struct("partition", "offset", "ts", "value"), F.struct("ts", "partition")).alias("w")
    )
    return latest.where(F.col("w.value").isNotNull()).select(
        "topic", "key", F.col("w.value").alias("value"), "w.partition", "w.offset", "w.ts"
    )


def latest_value_per_key(records: DataFrame) -> DataFrame:
    """Current value per (topic, key) of a topic read as a changelog.

    Within a partition the latest record of a key has the highest offset; across
    partitions the latest is the one with the highest ``ts``, then the highest partition.
    A NULL value deletes the key; NULL keys are ignored.
    """
    return latest_across_partitions(latest_per_partition(records))


LATEST_VALUE_PER_KEY_SQL = """
WITH keyed AS (SELECT * FROM topic_records WHERE key IS NOT NULL),
per_partition AS (
  SELECT topic, key, "partition", max("offset") AS max_offset FROM keyed GROUP BY topic, key, "partition"),
candidates AS (
  SELECT k.topic, k.key, k.value, k."partition", k."offset", k.ts
  FROM keyed k JOIN per_partition p
    ON k.topic = p.topic AND k.key = p.key AND k."partition" = p."partition" AND k."offset" = p.max_offset),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY ts DESC, "partition" DESC) AS rn FROM candidates)
SELECT topic, key, value, "partition", "offset", ts FROM ranked WHERE rn = 1 AND value IS NOT NULL
"""


def record_words(records: DataFrame) -> DataFrame:
    """One row per lower-cased word of each record value, with its 1-based position."""
    return records.select(
        "topic", "partition", "offset", F.posexplode(record_word_array("value")).alias("pos", "word")
    ).select("topic", "partition", "offset", (F.col("pos") + 1).cast("int").alias("position"), "word")


_RECORD_WORDS_ARRAYS_SQL = r"""
SELECT topic, "partition", "offset",
  CASE WHEN value = '' THEN ['']
       WHEN regexp_replace(lower(value), '[^a-z0-9_]+$', '') = '' THEN []::VARCHAR[]
       ELSE string_split_regex(regexp_replace(lower(value), '[^a-z0-9_]+$', ''), '[^a-z0-9_]+') END AS words
FROM topic_records WHERE value IS NOT NULL
"""

RECORD_WORDS_SQL = f"""
SELECT topic, "partition", "offset", CAST(i AS INTEGER) AS position, words[i] AS word
FROM ({_RECORD_WORDS_ARRAYS_SQL}) w, generate_series(1, len(words)) AS g(i)
"""

STREAM_WORD_COUNT_SQL = f"""
SELECT word AS key, CAST(COUNT(*) AS VARCHAR) AS value FROM ({RECORD_WORDS_SQL}) r GROUP BY word
"""

CONSUME_RECORDS_SQL = 'SELECT topic, "partition", "offset", key, value FROM topic_records'

PUBLISH_RECORDS_SQL = "SELECT CAST(depno AS VARCHAR) AS key, dname AS value FROM departments"

PUBLISH_ONCE_SQL = "SELECT depno, dname FROM departments"


def publish_table(df: DataFrame, key: str, value: str, topic: Topic) -> None:
    """Publish a table's rows as string key/value records."""
    publish_records(as_records(df, key, value), topic)


def revenue_per_city_and_year(hotels: DataFrame, reservations: DataFrame) -> DataFrame:
    """Exact revenue per ``ville`` and check-in ``year``; NULL if no booking of that year has a price.

    Bookings are added up per hotel and year before they meet the hotels. Repeated rows of either table count.
    """
    yearly = (
        reservations.select("hotel_id", F.year("date_debut").alias("year"), "prix_total")
        .where(F.col("hotel_id").isNotNull() & F.col("year").isNotNull())
        .groupBy("hotel_id", "year")
        .agg(F.sum("prix_total").alias("revenue"))
    )
    cities = hotels.where(F.col("ville").isNotNull()).select("hotel_id", "ville")
    return cities.join(yearly, "hotel_id").groupBy("ville", "year").agg(F.sum("revenue").cast("decimal(20,2)").alias("revenue"))


def city_revenue_feed(hotels: DataFrame, reservations: DataFrame, topic: Topic) -> None:
    """Publish each city's revenue to ``topic``, one publish a year from the earliest on: key city, value revenue.

    A city's records share a partition and later years have higher offsets, so a reader gets each city's history
    in order. A failed write fails the job before the next year is published.
    """
    spark = hotels.sparkSession
    path = fresh_path(spark, "city-revenue")
    revenue_per_city_and_year(hotels, reservations).write.parquet(path)
    revenue = spark.read.parquet(path)
    for (year,) in revenue.select("year").distinct().orderBy("year").collect():
        publish_records(as_records(revenue.where(F.col("year") == year), "ville", "revenue"), topic)


def key_histories(records: DataFrame) -> DataFrame:
    """Every record with its ``position`` among those of its key in offset order, from 1: ``key, position, value``."""
    order = Window.partitionBy("topic", "key").orderBy("offset")
    return records.select("key", F.row_number().over(order).cast("long").alias("position"), "value")


CITY_REVENUE_FEED_SQL = """
WITH yearly AS (
  SELECT h.ville AS key, year(r.date_debut) AS year, CAST(CAST(sum(r.prix_total) AS DECIMAL(20,2)) AS VARCHAR) AS value
  FROM hotels h JOIN reservations r ON h.hotel_id = r.hotel_id
  WHERE h.ville IS NOT NULL AND r.date_debut IS NOT NULL GROUP BY ALL)
SELECT key, row_number() OVER (PARTITION BY key ORDER BY year) AS position, value FROM yearly
"""


# ---- runs over Parquet tables under a root folder ---------------------------------------


def latest_value_per_key_at(spark: SparkSession, root: str) -> DataFrame:
    return latest_value_per_key(read_table(spark, root, "topic_records"))


def record_words_at(spark: SparkSession, root: str) -> DataFrame:
    return record_words(read_table(spark, root, "topic_records"))


def publish_records_at(spark: SparkSession, root: str) -> DataFrame:
    """Publish the departments as (depno, dname) records to a new file topic; read them back."""
    topic = Topic(location=fresh_path(spark, "departments-topic"), name="departments")
    publish_table(read_table(spark, root, "departments"), "depno", "dname", topic)
    return read_records(spark, topic).select("key", "value")


def table_files_at(spark: SparkSession, root: str) -> DataFrame:
    """Name and size of every data file of the input tables under ``root``."""
    return table_files(spark, root, sorted(schemas.TABLES))


def publish_once_at(spark: SparkSession, root: str) -> DataFrame:
    """Write the departments to a new path twice; the second write leaves it unchanged."""
    target = fresh_path(spark, "departments-once")
    departments = read_table(spark, root, "departments")
    write_once(departments, target)
    write_once(departments, target)
    return spark.read.parquet(target)


def city_revenue_feed_at(spark: SparkSession, root: str) -> DataFrame:
    """Publish the yearly revenue of all cities to a new file topic and read every city's history back."""
    topic = Topic(location=fresh_path(spark, "city-revenue-topic"), name="city-revenue")
    city_revenue_feed(read_table(spark, root, "hotels"), read_table(spark, root, "reservations"), topic)
    return key_histories(read_records(spark, topic))
