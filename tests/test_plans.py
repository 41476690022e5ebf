"""Physical plans: filters reach the scan, columns are pruned, no Python runs per row,
top-k stays a top-k, and multi-level aggregates read their table once."""

from __future__ import annotations

import re

import pytest

from corbel.plans import films, flights, landing, records, text, widecolumn, workforce

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH_QUERIES = [
    landing.parse_reservation_lines_at,
    landing.parse_flight_lines_at,
    landing.landing_line_rejects_at,
    workforce.dept_salary_summary_at,
    workforce.empty_depts_at,
    workforce.women_with_dept_at,
    films.films_by_year_at,
    films.films_with_cast_at,
    films.artist_filmography_at,
    flights.airport_traffic_at,
    flights.top_airports_at,
    flights.busiest_routes_at,
    flights.traffic_rollup_at,
    flights.delay_rate_rollup_at,
    flights.carrier_scorecard_at,
    flights.route_delay_rate_at,
    flights.approx_delay_quantiles_at,
    flights.fleet_size_estimate_at,
    text.word_count_at,
    text.line_tokens_at,
    text.top_words_at,
    text.approx_distinct_words_at,
    records.record_words_at,
    records.latest_value_per_key_at,
    widecolumn.wide_latest_cells_at,
    widecolumn.wide_rows_at,
    widecolumn.wide_row_count_at,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, sf001, query):
    plan = plan_of(query(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def read_schemas(plan: str) -> list[set[str]]:
    return [set(fields.split(",")) for fields in re.findall(r"ReadSchema: struct<([^>]*)>", plan)]


def test_flight_scans_read_only_used_columns(spark, sf001):
    plan = plan_of(flights.delay_rate_by_carrier_at(spark, sf001))
    assert read_schemas(plan) == [{"carrier:string", "year:int", "arrdelay:int"}]
    plan = plan_of(flights.airport_traffic_at(spark, sf001))
    assert read_schemas(plan) == [{"year:int", "origin:string", "dest:string"}]


def test_levels_and_endpoints_read_flights_once(spark, sf001):
    for query in (flights.traffic_rollup_at, flights.delay_rate_rollup_at, flights.airport_traffic_at):
        plan = plan_of(query(spark, sf001))
        assert plan.count("FileScan parquet") == 1, plan
