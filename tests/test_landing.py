"""Landed delimited lines: typed parsing and reject reasons, pinned by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from corbel import schemas
from corbel.plans import landing

# Made-up landed lines for the test, several of them deliberately malformed.
LINES = [
    ("reservations_a.txt", 1, "1,2,3,2021-01-05,2021-01-07,100.50"),
    ("reservations_a.txt", 2, ""),
    ("reservations_a.txt", 3, "4,5,6,2023-02-30,2023-03-02,10"),
    ("reservations_a.txt", 4, "7,8,9,2021-01-05,2021-01-07,12.345"),
    ("reservations_a.txt", 5, "x7,8,9,\\N,\\N,\\N"),
    ("reservations_a.txt", 6, "10,11,12,2021-01-05,2021-01-07,5.00\r"),
    ("reservations_a.txt", 7, "10,11"),
    ("clients_a.txt", 1, "1, Martin,,\\N"),
    ("clients_a.txt", 2, "two,Roux,r@x,01"),
    ("hotels_a.txt", 1, "5,Astoria,Paris,four"),
    ("hotels_a.txt", 2, "6,Central,\\N,\\N"),
    ("employees_a.txt", 1, "1,A,,10,Paris,61500.50,F"),
    ("employees_a.txt", 2, "2,B,b,10,Lyon,60000,F,extra"),
    ("employees_a.txt", 3, ",,,,,,"),
    ("flights_a.csv", 1, "Year,Month,header"),
    ("flights_a.csv", 2, "2008,1,3,4,NA,1,2,3,AA,9,NA,1,2,3,16,4,JFK,LAX,100,1,2,0,,0,NA,NA,NA,NA,NA"),
    ("flights_a.csv", 3, "2008,1,3,4,12.5,1,2,3,AA,9,N1,1,2,3,x,4,JFK,LAX,100,1,2,0,B,0,1,2,3,4,5"),
    ("other_a.txt", 1, "whatever"),
]


@pytest.fixture(scope="module")
def landed(spark):
    return spark.createDataFrame(LINES, schemas.LANDING_LINES)


def by_line(df):
    return {r.line_no: r for r in df.collect()}


def test_booking_lines(landed):
    rows = by_line(landing.parse_reservation_lines(landed))
    assert len(rows) == 7
    assert tuple(rows[1])[2:] == (1, 2, 3, dt.date(2021, 1, 5), dt.date(2021, 1, 7), Decimal("100.50"))
    assert all(v is None for v in tuple(rows[2])[2:])
    assert rows[3].date_debut is None and rows[3].date_fin == dt.date(2023, 3, 2)
    assert rows[4].prix_total is None
    assert rows[5].reservation_id is None and rows[5].date_debut is None
    assert rows[6].prix_total is None
    assert rows[7].client_id == 11 and rows[7].hotel_id is None


def test_client_and_hotel_lines_keep_exact_text(landed):
    clients = by_line(landing.parse_client_lines(landed))
    assert tuple(clients[1])[2:] == (1, " Martin", "", None)
    assert clients[2].client_id is None
    hotel_rows = by_line(landing.parse_hotel_lines(landed))
    assert tuple(hotel_rows[1])[2:] == (5, "Astoria", "Paris", None)
    assert tuple(hotel_rows[2])[2:] == (6, "Central", None, None)


def test_employee_lines_truncate_and_null_empty_fields(landed):
    rows = by_line(landing.parse_employee_lines(landed))
    assert tuple(rows[1])[2:] == (1, "A", None, 10, "Paris", 61500, "F")
    assert tuple(rows[2])[2:] == (2, "B", "b", 10, "Lyon", 60000, "F")
    assert all(v is None for v in tuple(rows[3])[2:])


def test_flight_lines_skip_the_header(landed):
    rows = by_line(landing.parse_flight_lines(landed))
    assert set(rows) == {2, 3}
    assert rows[2].deptime is None and rows[2].tailnum == "NA" and rows[2].cancellationcode is None
    assert rows[3].deptime == 12 and rows[3].arrdelay is None and rows[3].cancellationcode == "B"


def test_reject_reasons(landed):
    got = {(r.source, r.line_no): r.reason for r in landing.landing_line_rejects(landed).collect()}
    assert got == {
        ("reservations_a.txt", 2): "blank",
        ("reservations_a.txt", 3): "bad_value",
        ("reservations_a.txt", 4): "bad_value",
        ("reservations_a.txt", 5): "bad_value",
        ("reservations_a.txt", 6): "bad_value",
        ("reservations_a.txt", 7): "field_count",
        ("clients_a.txt", 2): "bad_value",
        ("hotels_a.txt", 1): "bad_value",
        ("employees_a.txt", 1): "bad_value",
        ("employees_a.txt", 2): "field_count",
        ("flights_a.csv", 3): "bad_value",
    }
