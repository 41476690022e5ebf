"""Forecasting how late a flight will arrive, at the moment it leaves the gate.

A linear regression learns from all flights of earlier years, so what it is judged on lies after what it
has seen. It may use only what is known at departure, above all the departure delay. Its exact solver reads
the flights once and keeps one small matrix, whatever their number.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corbel.sources.tables import read_table

COPIED = ["year", "month", "daymonth", "carrier", "flightnum", "tailnum", "origin", "dest", "crsdeptime", "depdelay", "arrdelay"]
CATEGORIES = ["f_carrier", "f_month", "f_dayweek", "f_hour"]
NUMBERS = ["f_delay", "f_late", "f_distance", "f_elapsed", "f_unknown_length"]


def _features(flights: DataFrame) -> DataFrame:
    """What is known at departure: delay, length of the trip, carrier, month, weekday and hour."""
    return flights.select(
        *COPIED,
        F.col("depdelay").cast("double").alias("f_delay"),
        F.greatest("depdelay", F.lit(0)).cast("double").alias("f_late"),  # lateness may carry over less or more than earliness
        F.coalesce("distance", F.lit(0)).cast("double").alias("f_distance"),
        F.coalesce("crselapsed", F.lit(0)).cast("double").alias("f_elapsed"),
        (F.col("distance").isNull() | F.col("crselapsed").isNull()).cast("double").alias("f_unknown_length"),
        F.col("carrier").alias("f_carrier"),
        F.col("month").cast("string").alias("f_month"),
        F.col("dayweek").cast("string").alias("f_dayweek"),
        F.expr("crsdeptime div 100").cast("string").alias("f_hour"),
    )


def arrival_delay_forecast(flights: DataFrame, year: int) -> DataFrame:
    """The flights of ``year`` that have left, with ``forecast``, the expected arrival delay in minutes.

    No flight's forecast depends on another one of that year. A carrier, month, weekday or hour that is NULL or new counts
    as none of the known ones. Without any earlier flight the forecast is the departure delay.
    """
    rows = _features(flights.where(F.col("depdelay").isNotNull()))
    asked = rows.where(F.col("year") == year)
    training = rows.where((F.col("year") < year) & F.col("arrdelay").isNotNull())
    if training.isEmpty():
        return asked.select(*COPIED, F.col("f_delay").alias("forecast"))
    indexed, vectors = [f"{c}_index" for c in CATEGORIES], [f"{c}_vector" for c in CATEGORIES]
    model = Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORIES, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=indexed, outputCols=vectors, handleInvalid="keep"),
            VectorAssembler(inputCols=NUMBERS + vectors, outputCol="features"),
            LinearRegression(labelCol="arrdelay", predictionCol="forecast", regParam=1e-3, solver="normal"),
        ]
    ).fit(training)
    return model.transform(asked).select(*COPIED, "forecast")


def arrival_delay_forecast_at(spark: SparkSession, root: str, year: int = 2008) -> DataFrame:
    """Forecasts for the flights of 2008, learnt from the years before."""
    return arrival_delay_forecast(read_table(spark, root, "flights"), year)
