"""Keyed records and wide-column cells: the changelog and newest-version rules, by hand."""

from __future__ import annotations

import datetime as dt

from corbel import schemas
from corbel.plans import records, text
from corbel.sources import widecolumn


def at(second: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, 0, 0, second)


def test_latest_value_per_key(spark):
    # made-up records for the test
    rows = [
        ("t", 0, 1, at(5), "a", "old"),
        ("t", 0, 2, at(1), "a", "new"),  # higher offset wins inside a partition, whatever ts says
        ("t", 1, 7, at(9), "b", "p1"),
        ("t", 2, 3, at(9), "b", "p2"),  # same ts across partitions: the higher partition wins
        ("t", 0, 4, at(2), "c", "kept"),
        ("t", 0, 5, at(3), "c", None),  # a NULL value deletes the key
        ("t", 3, 1, at(1), "d", ""),  # an empty string is a value
        ("t", 3, 2, at(2), None, "ignored"),
        ("u", 0, 1, at(1), "a", "other topic"),
    ]
    df = spark.createDataFrame(rows, schemas.TOPIC_RECORDS)
    got = {(r.topic, r.key): (r.value, r.partition, r.offset) for r in records.latest_value_per_key(df).collect()}
    assert got == {
        ("t", "a"): ("new", 0, 2),
        ("t", "b"): ("p2", 2, 3),
        ("t", "d"): ("", 3, 1),
        ("u", "a"): ("other topic", 0, 1),
    }


def test_record_and_line_token_positions(spark):
    df = spark.createDataFrame([("t", 0, 1, at(0), "k", " Été, x!"), ("t", 0, 2, at(0), "k", None)], schemas.TOPIC_RECORDS)
    got = [(r.offset, r.position, r.word) for r in records.record_words(df).orderBy("offset", "position").collect()]
    assert got == [(1, 1, ""), (1, 2, "t"), (1, 3, "x")]
    lines = spark.createDataFrame([("p", 1, "a  b\tc"), ("p", 2, "   ")], schemas.TEXT_LINES)
    tokens = [(r.line_no, r.position, r.token) for r in text.line_tokens(lines).orderBy("line_no", "position").collect()]
    assert tokens == [(1, 1, "a"), (1, 2, "b"), (1, 3, "c")]


def test_newest_cell_versions(spark):
    # made-up cells for the test
    cells = [
        (b"r1", "f", "a", 1, b"v1"),
        (b"r1", "f", "a", 3, b""),  # newest version, empty but still a value
        (b"r1", "f", "a", 3, b""),  # the same version exported twice
        (b"r1", "g", "a", 2, b"x"),
        (b"r2", "f", "a", 5, b"y"),
    ]
    df = spark.createDataFrame(cells, schemas.PRODUCT_CELLS)
    latest = {(bytes(r.row_key), r.family, r.qualifier): (r.ts, bytes(r.value)) for r in widecolumn.latest_cells(df).collect()}
    assert latest == {(b"r1", "f", "a"): (3, b""), (b"r1", "g", "a"): (2, b"x"), (b"r2", "f", "a"): (5, b"y")}
    rows = {bytes(r.row_key): (r.n_cells, {k: bytes(v) for k, v in r.cells.items()}) for r in widecolumn.wide_rows(df).collect()}
    assert rows == {b"r1": (2, {"f:a": b"", "g:a": b"x"}), b"r2": (1, {"f:a": b"y"})}
    assert widecolumn.row_count(df).collect()[0].row_count == 2
