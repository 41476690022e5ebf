"""Loads of landed booking lines and corrections of stored bookings. All lines are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from corbel.plans import booking_loads

BOOKING = "reservation_id long, client_id long, hotel_id long, date_debut date, date_fin date, prix_total decimal(10,2)"
DAY = dt.date(2021, 5, 1)
LINES = [
    ("reservations_b.txt", 1, "7,1,10,2021-05-01,2021-05-02,5.00", "duplicate"),  # the line in file a loads first
    ("reservations_a.txt", 2, "7,1,10,2021-05-01,2021-05-02,9.99", "loaded"),
    ("reservations_a.txt", 3, "", "blank"),
    ("reservations_a.txt", 4, "1,2,3", "field_count"),
    ("reservations_a.txt", 5, "8,1,10,2021-02-30,2021-05-02,1", "bad_value"),
    ("reservations_a.txt", 6, "8,1,10,2021-05-01,2021-05-02,1.5\r", "bad_value"),
    ("reservations_a.txt", 7, "8,\\N,10,2021-05-01,2021-05-02,1.5", "missing_id"),
    ("reservations_a.txt", 8, "8,99,10,2021-05-01,2021-05-02,1.5", "unknown_id"),
    ("reservations_a.txt", 9, "8,1,98,2021-05-01,2021-05-02,1.5", "unknown_id"),
    ("reservations_a.txt", 10, "100,1,10,2021-05-01,2021-05-02,1.5", "duplicate"),  # stored before
    ("reservations_a.txt", 11, "8,1,10,\\N,\\N,\\N", "loaded"),
]


@pytest.fixture()
def tables(spark, tmp_path):
    landing = spark.createDataFrame([line[:3] for line in LINES] + [("clients_a.txt", 1, "x")], "source string, line_no long, line string")
    guests = spark.createDataFrame([(1,), (1,), (None,)], "client_id long")
    hotels = spark.createDataFrame([(10,), (11,)], "hotel_id long")
    bookings = f"{tmp_path}/bookings"
    booking_loads.start_bookings(spark.createDataFrame([(100, 1, 10, DAY, DAY, None), (None, 1, 10, DAY, DAY, None)], BOOKING), bookings)
    return landing, guests, hotels, bookings


def test_lines_load_once(spark, tables, tmp_path):
    landing, guests, hotels, bookings = tables
    expected = sorted((source, no, outcome) for source, no, _, outcome in LINES)
    outcomes = lambda quarantine: sorted(map(tuple, booking_loads.landed_booking_load(landing, guests, hotels, bookings, quarantine).collect()))
    assert outcomes(f"{tmp_path}/quarantine") == expected
    stored = Counter(map(tuple, spark.read.parquet(bookings).drop("source", "line_no").collect()))
    assert stored[7, 1, 10, DAY, dt.date(2021, 5, 2), Decimal("9.99")] == stored[8, 1, 10, None, None, None] == 1
    assert sum(stored.values()) == 4
    assert outcomes(f"{tmp_path}/quarantine") == expected
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 9
    # the load stopped after it had stored the bookings: nothing is in quarantine yet
    assert outcomes(f"{tmp_path}/quarantine-of-a-new-run") == expected
    assert spark.read.parquet(bookings).count() == 4


def test_no_lines(tables, tmp_path):
    landing, guests, hotels, bookings = tables
    assert booking_loads.landed_booking_load(landing.limit(0), guests, hotels, bookings, f"{tmp_path}/quarantine").collect() == []


def day(n: int | None) -> dt.date | None:
    return n and dt.date(2021, 1, n)


def test_the_last_line_corrects(spark):
    rows = [("b", 1, "", None, 1, 2, None, None, None, None), ("a", 9, "", None, 1, 3, 4, DAY, DAY, None), ("c", 1, "", "bad_value", 1, 5, None, None, None, None),
            ("c", 2, "", None, None, 5, None, None, None, None)]
    lines = spark.createDataFrame(rows, f"source string, line_no long, line string, fault string, {BOOKING}")
    assert [tuple(r) for r in booking_loads.last_corrections(lines).collect()] == [(1, 2, None, None, None, None)]
