"""Analyses against results worked out by hand on small made-up tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from corbel import schemas
from corbel.functions.literals import truncating_integer
from corbel.plans import flights
from corbel.plans import records as records_plans
from corbel.sources.records import Topic, publish_records, read_records

DAY = dt.date(2021, 5, 1)


@pytest.fixture(scope="module")
def guests(spark):
    return spark.createDataFrame([(1, "Roy"), (2, "Roy"), (3, "Kim"), (4, "Lee"), (None, "Ann")], "client_id long, nom string")


@pytest.fixture(scope="module")
def hotel_rows(spark):
    rows = [(10, "Ritz", "Paris", 5), (11, "Ritz", "Nice", 3), (12, "Sun", "", 4), (13, "Moon", None, None)]
    return spark.createDataFrame(rows, "hotel_id long, nom string, ville string, etoiles int")


@pytest.fixture(scope="module")
def bookings(spark):
    rows = [
        (100, 1, 10, DAY, DAY, Decimal("10.50")),
        (101, 2, 10, DAY, DAY, Decimal("1.00")),
        (102, 3, 11, DAY, DAY, Decimal("-2.00")),
        (None, 3, 11, DAY, DAY, None),
        (104, 9, 12, DAY, DAY, Decimal("7.00")),
        (105, None, None, None, None, None),
    ]
    schema = "reservation_id long, client_id long, hotel_id long, date_debut date, date_fin date, prix_total decimal(10,2)"
    return spark.createDataFrame(rows, schema)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_numbers_are_cut_off_at_the_point(spark):
    texts = ["1.9999999999", "-1.9999999999", "-0.5", ".7", "12.", "7", "x.1", "99999999999.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(truncating_integer(F.col("t"))).collect()] == [1, -1, 0, 0, 12, 7, None, None]


def test_empty_tail_numbers_count(spark):
    df = spark.createDataFrame([("A", 2004, ""), ("A", 2004, "N1"), ("B", 2004, ""), ("B", 2004, None)], "carrier string, year int, tailnum string")
    assert {r.carrier: round(r.tails) for r in flights.fleet_size_estimate(df).collect()} == {"A": 2, "B": 1}


def test_topics_are_told_apart_and_offsets_rise(spark, tmp_path):
    place = f"{tmp_path}/topic"
    one = spark.createDataFrame([("k", "1"), ("k", "2")], "key string, value string")
    for name in ("a", "b", "a"):
        publish_records(one, Topic(place, name=name))
    assert read_records(spark, Topic(place, name="a")).count() == 4
    places = [(r.partition, r.offset) for r in read_records(spark, Topic(place)).collect()]
    assert len(places) == len(set(places)) == 6
    assert schemas.TOPIC_RECORDS.names == read_records(spark, Topic(place)).columns


def test_city_histories_are_published_in_order(spark, tmp_path):
    hotel_rows = spark.createDataFrame([(1, "Nice"), (1, "Nice"), (2, "Lyon"), (3, None), (None, "Nice")], "hotel_id long, ville string")
    booked = [(1, 2021, "1.50"), (1, 2019, "2.00"), (1, 2019, None), (2, 2020, None), (3, 2019, "9.00"), (None, 2019, "9.00"), (2, None, "4.00"), (2, 2022, "-3.10")]
    rows_ = [(h, y and dt.date(y, 1, 1), p and Decimal(p)) for h, y, p in booked]
    topic = Topic(f"{tmp_path}/feed", name="feed")
    records_plans.city_revenue_feed(hotel_rows, spark.createDataFrame(rows_, "hotel_id long, date_debut date, prix_total decimal(10,2)"), topic)
    published = read_records(spark, topic)
    expected = {("Nice", 1, "4.00"), ("Nice", 2, "3.00"), ("Lyon", 1, None), ("Lyon", 2, "-3.10")}
    assert rows(records_plans.key_histories(published)) == Counter(expected)
    places = [(r.key, r.partition, r.offset) for r in published.collect()]
    assert len({(p, o) for _, p, o in places}) == len(places)
    assert len({(k, p) for k, p, _ in places}) == 2  # one partition for each key
