"""Forecasts learn from earlier years only and use nothing that is known after departure."""

from __future__ import annotations

import statistics

from pyspark.sql import functions as F

from corbel.plans.arrival_forecast import arrival_delay_forecast
from corbel.sources.tables import read_table

ORDER = ["month", "daymonth", "carrier", "flightnum", "tailnum", "origin", "dest", "crsdeptime", "depdelay"]


def forecasts(flights):
    return sorted((tuple(str(r[c]) for c in ORDER), r.forecast) for r in arrival_delay_forecast(flights, 2008).collect())


def test_beats_the_median_by_half(spark, sf001):
    flights = read_table(spark, sf001, "flights")
    got = arrival_delay_forecast(flights, 2008).where("arrdelay IS NOT NULL").collect()
    median = flights.where("year < 2008").agg(F.median("arrdelay")).first()[0]
    error = statistics.mean(abs(r.forecast - r.arrdelay) for r in got)
    assert error <= statistics.mean(abs(median - r.arrdelay) for r in got) / 2


def test_later_values_change_nothing(spark, sf001):
    flights = read_table(spark, sf001, "flights")
    known = {"year", "month", "daymonth", "dayweek", "crsdeptime", "crsarrtime", "carrier", "flightnum", "tailnum", "origin", "dest", "distance", "crselapsed", "deptime", "depdelay"}
    now = F.col("year") == 2008
    changed = flights.select(*[F.col(f.name) if f.name in known else F.when(~now, F.col(f.name)).otherwise(F.lit("9").cast(f.dataType)).alias(f.name) for f in flights.schema])
    before = forecasts(flights)
    assert forecasts(changed) == before
    half = flights.where(~now | (F.col("daymonth") < 15))
    assert set(forecasts(half)) < set(before)


def test_nothing_to_learn_from(spark, sf001):
    flights = read_table(spark, sf001, "flights").where("year = 2008")
    assert all(r.forecast == r.depdelay for r in arrival_delay_forecast(flights, 2008).collect())
    assert arrival_delay_forecast(flights.limit(0), 2008).collect() == []
    unknown = flights.withColumn("carrier", F.lit(None).cast("string")).withColumn("distance", F.lit(None).cast("int")).withColumn("dayweek", F.lit(99))
    rows = arrival_delay_forecast(read_table(spark, sf001, "flights").where("year < 2008").unionByName(unknown), 2008).collect()
    assert rows and all(r.forecast is not None and r.forecast == r.forecast for r in rows)
