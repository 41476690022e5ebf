"""Hand-sized inputs that pin the NULL, duplicate and tie rules of the analyses."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from corbel import schemas
from corbel.functions.tokens import record_words, whitespace_tokens
from corbel.plans import films, flights, workforce


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def hotel_tables(spark):
    # made-up guests, hotels and bookings for the test
    guests = spark.createDataFrame(
        [
            (1, "Martin", "m1@example.org", "0101"),
            (2, "Martin", "m2@example.org", "0102"),
            (3, "Petit", "", None),
            (4, "Roux", "r@example.org", "0104"),
        ],
        schemas.GUESTS,
    )
    hotel_rows = spark.createDataFrame(
        [(10, "Astoria", "Paris", 5), (11, "Astoria", "Lyon", 4), (12, "Bellevue", "Paris", 3), (13, "Central", None, 5)],
        schemas.HOTELS,
    )
    bookings = spark.createDataFrame(
        [
            (100, 1, 10, d("2024-01-01"), d("2024-01-04"), Decimal("300.00")),
            (101, 2, 10, d("2024-01-01"), d("2024-01-03"), Decimal("200.50")),
            (102, 3, 11, d("2024-01-02"), d("2024-01-04"), Decimal("99.99")),
            (103, 3, 13, None, d("2024-01-09"), None),
        ],
        schemas.RESERVATIONS,
    )
    return guests, hotel_rows, bookings


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def staff(spark):
    # made-up staff for the test
    employees = spark.createDataFrame(
        [
            (1, "A", "a", 10, "Paris", 70000, "F"),
            (2, "B", "b", 10, "Lyon", 60000, "F"),
            (3, "C", "c", 20, "Paris", 70000, "M"),
            (None, "D", "d", 20, "Paris", None, "M"),
            (5, "E", "e", 99, "Lyon", 1000, "F"),
        ],
        schemas.EMPLOYEES,
    )
    departments = spark.createDataFrame([(10, "Ventes"), (20, "RH"), (30, "Achats")], schemas.DEPARTMENTS)
    return employees, departments


def test_workforce_groupings(staff):
    employees, departments = staff
    assert dict(workforce.avg_salary_per_dept(employees).collect()) == {10: 65000.0, 20: 70000.0, 99: 1000.0}
    assert dict(workforce.headcount_per_dept(employees).collect()) == {10: 2, 20: 1, 99: 1}
    assert sorted(r.id for r in workforce.high_earners(employees).collect()) == [1, 3]
    assert [tuple(r) for r in workforce.top_salary_dept(employees).collect()] == [(10, 70000)]
    assert as_set(workforce.empty_depts(departments, employees)) == [(20, "RH"), (30, "Achats")]
    assert workforce.total_headcount(employees).collect()[0].total == 4
    assert dict(workforce.payroll_per_city(employees).collect()) == {"Paris": 140000, "Lyon": 61000}
    women = workforce.women_with_dept(employees, departments).collect()
    assert sorted((r.id, r.dname) for r in women) == [(1, "Ventes"), (2, "Ventes")]


def test_dept_summary_agrees_with_single_analyses(staff):
    employees, _ = staff
    summary = {r.depno: r for r in workforce.dept_salary_summary(employees).collect()}
    assert summary[20].nb_employes == 1 and summary[20].max_salaire == 70000 and summary[20].total_salaire == 70000
    assert summary[10].salaire_moyen == 65000.0


@pytest.fixture(scope="module")
def catalogue(spark):
    film_rows = spark.createDataFrame(
        [
            ("m1", "One", 1999, None, None, "USA", {"_id": "a1"}, [("a1", "X"), ("a1", "Y"), ("a9", "Z")]),
            ("m2", "Two", 1999, None, None, "USA", {"_id": "a8"}, []),
            ("m3", "Trois", 2001, None, None, "FR", {"_id": "a2"}, [("a2", "W")]),
            ("m4", "Four", 2002, None, None, "USA", {"id": "a2"}, None),
        ],
        schemas.FILMS,
    )
    people = spark.createDataFrame(
        [("a1", "Lee", "Sam", "1950"), ("a2", "Roy", "Lou", None)], schemas.ARTISTS
    )
    return film_rows, people


def test_film_roles_and_cast(catalogue):
    film_rows, people = catalogue
    assert as_set(films.film_roles(film_rows)) == [("m1", "a1", "X"), ("m1", "a1", "Y"), ("m1", "a9", "Z")]
    assert films.film_cast_details(film_rows, people).count() == 2
    with_cast = {r.idFilm: len(r.actors) for r in films.films_with_cast(film_rows, people).collect()}
    assert with_cast == {"m1": 2, "m2": 0, "m4": 0}


def test_director_id_falls_back_to_id_key(catalogue):
    film_rows, _ = catalogue
    assert as_set(films.films_directed(film_rows)) == [("a1", "m1", "One"), ("a2", "m4", "Four"), ("a8", "m2", "Two")]


def test_filmography_covers_every_artist_and_credit(catalogue):
    film_rows, people = catalogue
    got = {
        r.idArtiste: (len(r.filmsJoues), len(r.filmsDiriges), r.last_name)
        for r in films.artist_filmography(film_rows, people).collect()
    }
    assert got == {"a1": (2, 1, "Lee"), "a2": (0, 1, "Roy"), "a8": (0, 1, None)}


@pytest.fixture(scope="module")
def flight_rows(spark):
    rows = [
        (2008, 1, 1, "AA", 16, "JFK", "LAX"),
        (2008, 1, 1, "AA", 15, "LAX", "JFK"),
        (2008, 1, 2, "AA", None, "JFK", "SFO"),
        (2008, 2, 1, "UA", 40, "BOS", "JFK"),
        (2008, 2, 1, "UA", 0, "JFK", None),
    ]
    return spark.createDataFrame(rows, "year int, month int, daymonth int, carrier string, arrdelay int, origin string, dest string")


def test_airport_traffic_keys_on_origins(flight_rows):
    got = {r.airport: (r.nb_out, r.nb_in, r.total) for r in flights.airport_traffic(flight_rows).collect()}
    assert got == {"JFK": (3, 2, 5), "LAX": (1, 1, 2), "BOS": (1, None, None)}


def test_delay_share_leaves_out_unknown_delays(flight_rows):
    assert flights.delay_rate_by_year(flight_rows).collect()[0].proportion == 0.5
    by_day = {(r.month, r.daymonth): r.proportion for r in flights.delay_rate_by_day(flight_rows).collect()}
    assert by_day == {(1, 1): 0.5, (1, 2): None, (2, 1): 0.5}


def test_routes_are_undirected_and_null_pairs_count_zero(flight_rows):
    got = [tuple(r) for r in flights.busiest_routes(flight_rows).collect()]
    assert got == [("JFK", "LAX", 2), ("BOS", "JFK", 1), ("JFK", "SFO", 1), (None, None, 0)]


def test_rollup_levels_match_single_groupings(flight_rows):
    rollup = {(r.level, r.year, r.month, r.daymonth): r.total for r in flights.traffic_rollup(flight_rows).collect()}
    assert rollup[("year", 2008, None, None)] == 5
    assert rollup[("month", 2008, 2, None)] == 2
    assert rollup[("day", 2008, 1, 1)] == 2
    assert len(rollup) == 1 + 2 + 3


TOKEN_TABLE = [
    ("", [], [""]),
    ("!!!", ["!!!"], []),
    (" a b", ["a", "b"], ["", "a", "b"]),
    ("Hello, world!", ["Hello,", "world!"], ["hello", "world"]),
    ("L'été à Paris", ["L'été", "à", "Paris"], ["l", "t", "paris"]),
    ("a_b 42", ["a_b", "42"], ["a_b", "42"]),
    ("a\x0bb", ["a\x0bb"], ["a", "b"]),
    ("tab\there\r\nform\x0cfeed", ["tab", "here", "form", "feed"], ["tab", "here", "form", "feed"]),
    (None, None, None),
]


def test_tokenizers(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TOKEN_TABLE], "s string")
    got = df.select(whitespace_tokens("s").alias("batch"), record_words("s").alias("stream")).collect()
    for (text, batch, stream), row in zip(TOKEN_TABLE, got):
        assert row.batch == batch, text
        assert row.stream == stream, text


def test_a_submitted_shuffle_width_stays(spark):
    from corbel.session import build_session

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        assert build_session().conf.get("spark.sql.shuffle.partitions") == "37"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_scale_conf_sizes_partitions_from_input():
    from corbel.session import scale_conf

    conf = scale_conf(100 * 1024**4, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert scale_conf(10 * 1024**2, 8)["spark.sql.shuffle.partitions"] == "16"


def test_nest_in_bounded_parts_keeps_every_row(spark):
    from collections import Counter

    from corbel.operators.relational import nest

    # a hot key (a third of the rows), small keys and a NULL key
    rows = [("hot", i) for i in range(300)] + [(f"k{i % 50}", i) for i in range(550)] + [(None, i) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(4)
    parts = nest(df, F.col("k"), "k", "vs", ["v"], max_elements=40).collect()
    got = Counter((r.k, e.v) for r in parts for e in r.vs)
    assert got == Counter(rows)
    hot = [len(r.vs) for r in parts if r.k == "hot"]
    assert len(hot) == 8 and max(hot) <= 40 + 4
    assert all(len(r.vs) <= 44 for r in parts)


def test_director_id_uses_id_only_when_underscore_id_is_absent(spark):
    film_rows = spark.createDataFrame(
        [
            ("m1", "A", 2000, None, None, "USA", {"_id": None, "id": "x"}, None),
            ("m2", "B", 2000, None, None, "USA", {"id": "y"}, None),
            ("m3", "C", 2000, None, None, "USA", None, None),
        ],
        schemas.FILMS,
    )
    assert as_set(films.films_directed(film_rows).select("idFilm", "idArtiste")) == sorted(
        [("m1", None), ("m2", "y"), ("m3", None)], key=lambda r: (r[0], r[1] or "")
    )


def test_estimates_are_zero_without_values(spark):
    from corbel.plans import text

    df = spark.createDataFrame(
        [("AA", 2008, None), ("AA", 2008, None), ("BB", 2008, "N1")], "carrier string, year int, tailnum string"
    )
    assert as_set(flights.fleet_size_estimate(df)) == [("AA", 2008, 2, 0.0), ("BB", 2008, 1, 1.0)]
    lines = spark.createDataFrame([("p", 1, ""), ("p", 2, "  ")], schemas.TEXT_LINES)
    assert [tuple(r) for r in text.approx_distinct_words(lines).collect()] == [(2, 0.0)]
