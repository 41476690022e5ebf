"""Connections, turnarounds and airport ranks against plain Python on made-up flights."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from corbel.plans import journeys

COLUMNS = "year int, month int, daymonth int, crsdeptime int, crsarrtime int, carrier string, flightnum int, tailnum string, origin string, dest string, depdelay int, arrdelay int"


@pytest.fixture(scope="module")
def rows():
    r = random.Random(2)
    maybe = lambda value: None if r.random() < 0.03 else value
    hhmm = lambda: r.randrange(24) * 100 + r.randrange(60)
    out = []
    for i in range(700):
        origin, dest = r.choice("HHHABC"), r.choice("HHHABD")
        day = r.choice([28, 29, 30, 31])  # 30 and 31 February aren't dates
        out.append((2007, r.choice([1, 2]), maybe(day), maybe(hhmm()), maybe(hhmm()), r.choice(["X", "X", "Y", None]), i, r.choice(["N1", "N1", "N2", None]), maybe(origin), maybe(dest), maybe(r.randrange(-5, 200)), maybe(r.randrange(-9, 300))))
    return out + out[:20]


def times(row) -> tuple:
    """Scheduled departure and arrival in minutes, None where unknown."""
    year, month, day, leaves, lands = row[:5]
    try:
        midnight = (dt.date(year, month, day) - dt.date(1970, 1, 1)).days * 1440
    except (TypeError, ValueError):
        return None, None
    minutes = lambda t: midnight + t // 100 * 60 + t % 100
    departs = None if leaves is None else minutes(leaves)
    arrives = None if departs is None or lands is None else minutes(lands) + (1440 if lands < leaves else 0)
    return departs, arrives


def test_missed_connections(spark, rows):
    connections, missed = Counter(), Counter()
    for a in rows:
        for b in rows:
            arrives, departs = times(a)[1], times(b)[0]
            if None in (arrives, departs, a[5], b[5], a[8], a[9], b[8], b[9], a[11], b[10]):
                continue
            if a[5] == b[5] and a[9] == b[8] and 45 <= departs - arrives <= 180 and b[9] != a[8]:
                connections[a[9]] += 1
                missed[a[9]] += arrives + a[11] > departs + b[10]
    got = {r.airport: (r.connections, r.missed, r.missed_share) for r in journeys.missed_connections(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert sum(missed.values()) > 0
    assert got == {k: (n, missed[k], missed[k] / n) for k, n in connections.items()}


def test_turnarounds(spark, rows):
    expected = Counter()
    for row in rows:
        departs = times(row)[0]
        if row[7] is None or departs is None:
            continue
        before = [(times(x)[1], x[9]) for x in rows if x[7] == row[7] and times(x)[1] is not None and times(x)[1] < departs]
        last = max((arrives for arrives, _ in before), default=None)
        place = min((dest for arrives, dest in before if arrives == last and dest is not None), default=None)
        expected[(row[7], *row[:4], row[5], row[6], row[8], place, last and departs - last)] += 1
    got = journeys.aircraft_turnarounds(spark.createDataFrame(rows, COLUMNS))
    assert Counter(map(tuple, got.collect())) == expected


def plain_ranks(routes: list[tuple[str, str]]) -> dict[str, float]:
    airports = sorted({a for route in routes for a in route})
    n, leaving = len(airports), Counter(a for a, _ in routes)
    ranks = dict.fromkeys(airports, 1 / n)
    for _ in range(200):
        passed = defaultdict(float)
        for a, b in routes:
            passed[b] += ranks[a] / leaving[a]
        stuck = sum(ranks[a] for a in airports if not leaving[a])
        ranks = {a: 0.15 / n + 0.85 * (passed[a] + stuck / n) for a in airports}
    return ranks


def test_airport_rank(spark):
    routes = [("A", "B"), ("A", "B"), ("B", "C"), ("C", "A"), ("D", "D"), ("A", "E"), ("F", "A")]
    flights = spark.createDataFrame(routes * 2 + [("A", None), (None, "Z")], "origin string, dest string")
    got = {r.airport: r.rank for r in journeys.airport_rank(flights).collect()}
    assert got == pytest.approx(plain_ranks(routes), abs=1e-6)
    assert sum(got.values()) == pytest.approx(1)
    assert journeys.airport_rank(flights.limit(0)).collect() == []
