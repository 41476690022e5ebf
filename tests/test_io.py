"""Round trips of every reader and writer, each in a fresh folder."""

from __future__ import annotations

import glob
import json
import os
import tempfile

import pytest

from corbel import schemas
from corbel.plans import films, text, workforce
from corbel.sources.delimited import HIVE, ONTIME, PIG, read_delimited, read_quoted
from corbel.sources.records import Topic, as_records, publish_records, read_records


@pytest.fixture()
def folder(scratch):
    return tempfile.mkdtemp(prefix="io-", dir=scratch)


def write_lines(path: str, name: str, lines: list[str]) -> str:
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8", newline="") as handle:
        handle.write("".join(lines))
    return path


def test_hive_text_keeps_empty_text_and_nulls_backslash_n(spark, folder):
    # made-up client lines for the test, one of them deliberately short and with a bad id
    path = write_lines(folder + "/clients", "c.txt", ["1,Martin,m1@example.org,0101\n", "3,Petit,,\\N\n", "x,Roux\n"])
    rows = [tuple(r) for r in read_delimited(spark, path, schemas.GUESTS, HIVE).orderBy("nom").collect()]
    assert rows == [(1, "Martin", "m1@example.org", "0101"), (3, "Petit", "", None), (None, "Roux", None, None)]


def test_pig_text_truncates_decimals_and_nulls_empty_fields(spark, folder):
    # made-up staff lines for the test, with a bad department number and an extra field
    path = write_lines(folder + "/emp", "e.txt", ["1,A,,10,Paris,61500.50,F\n", "2,B,b,x,,60000,M,extra\n"])
    rows = [tuple(r) for r in read_delimited(spark, path, schemas.EMPLOYEES, PIG).orderBy("id").collect()]
    assert rows == [(1, "A", None, 10, "Paris", 61500, "F"), (2, "B", "b", None, None, 60000, "M")]


def test_quoted_text_keeps_commas_and_tells_empty_from_null(spark, folder):
    # made-up department lines for the test
    path = write_lines(folder + "/dep", "d.txt", ['10,"Sales, north"\n', '20,""\n', "30,\n", '40.9,"the ""big"" one"\n', "x, plain \n"])
    rows = {tuple(r) for r in read_quoted(spark, path, schemas.DEPARTMENTS, PIG).collect()}
    assert rows == {(10, "Sales, north"), (20, ""), (30, None), (40, 'the "big" one'), (None, " plain ")}


def test_ontime_csv_skips_each_files_header(spark, folder):
    header = ",".join(c.capitalize() for c in schemas.FLIGHT_COLUMNS) + "\n"
    row = ["2008", "1", "3", "4", "NA", "1", "2", "3", "AA", "9", "NA", "1", "2", "3", "16", "4", "JFK", "LAX"]
    row += ["100", "1", "2", "0", "", "0", "NA", "NA", "NA", "NA", "NA"]
    write_lines(folder + "/fl", "a.csv", [header, ",".join(row) + "\n"])
    write_lines(folder + "/fl", "b.csv", [header, ",".join(row) + "\n", ",".join(row) + "\n"])
    got = read_delimited(spark, folder + "/fl", schemas.FLIGHTS, ONTIME, header=True).collect()
    assert len(got) == 3
    first = got[0]
    assert first.year == 2008 and first.deptime is None and first.tailnum == "NA" and first.cancellationcode is None


def test_women_with_dept_job_stores_raw_csv_and_refuses_existing_target(spark, folder):
    emp = write_lines(folder + "/emp", "e.txt", ["1, A,a,10,Paris,70000,F\n", "2,B,,10,Lyon,,F\n", "3,C,c,20,Nice,1,M\n"])
    dep = write_lines(folder + "/dep", "d.txt", ["10,Ventes\n", "20,RH\n"])
    out = folder + "/women"
    workforce.women_with_dept_job(spark, emp, dep, out)
    lines = sorted(line for f in glob.glob(out + "/part-*") for line in open(f, encoding="utf-8").read().splitlines())
    assert lines == ["1, A,a,10,Paris,70000,F,Ventes", "2,B,,10,Lyon,,F,Ventes"]
    with pytest.raises(Exception):
        workforce.women_with_dept_job(spark, emp, dep, out)


def test_filmography_job_writes_json_lines(spark, folder):
    films_path = write_lines(
        folder + "/films",
        "f.json",
        [
            '{"id":"m1","title":"One","year":1999,"country":"USA","director":{"_id":"a1"},'
            '"actors":[{"_id":"a1","role":"X"},{"_id":"a9","role":"Z"}]}\n',
            '{"id":"m2","title":"Two","year":1999,"country":"USA","director":{"_id":"a8"},"actors":[]}\n',
        ],
    )
    artists_path = write_lines(folder + "/artists", "a.json", ['{"id":"a1","last_name":"Lee","first_name":"Sam"}\n'])
    out = folder + "/filmography"
    films.artist_filmography_job(spark, films_path, artists_path, out)
    records = [json.loads(line) for f in glob.glob(out + "/part-*") for line in open(f, encoding="utf-8")]
    by_id = {r["idArtiste"]: r for r in records}
    assert set(by_id) == {"a1", "a8"}
    assert by_id["a1"]["filmsJoues"] == [{"idFilm": "m1", "role": "X"}]
    assert by_id["a8"]["filmsJoues"] == [] and by_id["a8"]["filmsDiriges"] == [{"idFilm": "m2", "title": "Two"}]
    with pytest.raises(Exception):
        films.artist_filmography_job(spark, films_path, artists_path, out)


def test_word_count_job_writes_sorted_tab_separated_files(spark, folder):
    src = write_lines(folder + "/text", "t.txt", ["b a\tb\n", "\n", "Word word, word\r\n"])
    out = folder + "/counts"
    counts = dict(text.word_count_job(spark, src, out).collect())
    assert counts == {"a": 1, "b": 2, "Word": 1, "word,": 1, "word": 1}
    stored = {}
    for f in glob.glob(out + "/part-*"):
        words = [line.split("\t") for line in open(f, encoding="utf-8").read().splitlines()]
        assert [w for w, _ in words] == sorted(w for w, _ in words)
        stored.update({w: int(c) for w, c in words})
    assert stored == counts


def test_file_topic_round_trip(spark, folder):
    topic = Topic(location=folder + "/topic", name="departments")
    departments = spark.createDataFrame([(1, "A"), (None, "B"), (1, "A")], "depno int, dname string")
    publish_records(as_records(departments, "depno", "dname"), topic)
    got = sorted((r.key or "", r.value) for r in read_records(spark, topic).collect())
    assert got == [("", "B"), ("1", "A"), ("1", "A")]


def test_json_readers_take_id_or_underscore_id(spark, folder):
    path = write_lines(
        folder + "/films",
        "f.json",
        ['{"_id":"m1","title":"One","country":"USA","actors":[{"_id":"a1","role":"X"}]}\n', '{"id":"m2","title":"Two"}\n'],
    )
    got = sorted((r.id, r.title) for r in films.read_films_json(spark, path).collect())
    assert got == [("m1", "One"), ("m2", "Two")]
    people = write_lines(folder + "/people", "a.json", ['{"_id":"a1","last_name":"Lee"}\n'])
    assert [r.id for r in films.read_artists_json(spark, people).collect()] == ["a1"]


def test_bag_text_export(spark, folder):
    from corbel.sources.delimited import write_bag_text

    df = spark.createDataFrame(
        [("a1", "Lee", [("m1", "X"), ("m2", None)]), ("a2", None, [])],
        "idArtiste string, last_name string, filmsJoues array<struct<idFilm:string,role:string>>",
    )
    write_bag_text(df, folder + "/bags")
    lines = sorted(line for f in glob.glob(folder + "/bags/part-*") for line in open(f, encoding="utf-8").read().splitlines())
    assert lines == ["a1,Lee,{(m1,X),(m2,)}", "a2,,{}"]


def test_table_files_lists_every_input_file(spark, sf001):
    from corbel.plans import records

    rows = records.table_files_at(spark, sf001).collect()
    by_table = {r.table: r for r in rows}
    assert set(by_table) == set(schemas.TABLES)
    for name, row in by_table.items():
        assert row.length == os.path.getsize(f"{sf001}/{name}.parquet")


def test_command_line_runs_an_analysis(spark, sf001, folder, capsys):
    from corbel.__main__ import main
    from corbel.catalog import runners

    assert main(["list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(runners()) and all(len(line.split()) > 1 for line in listed)
    out = folder + "/traffic"
    assert main(["run", "traffic_by_year", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == flights_years(sf001)
    assert main(["run", "no_such_analysis", sf001]) == 2


def flights_years(root: str) -> int:
    import pyarrow.parquet as pq

    return len(set(pq.read_table(f"{root}/flights.parquet", columns=["year"]).column("year").to_pylist()))
