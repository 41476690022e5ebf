"""Declared schemas of every input, applied on read and never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

GUESTS = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("nom", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("telephone", T.StringType()),
    ]
)

HOTELS = T.StructType(
    [
        T.StructField("hotel_id", T.LongType()),
        T.StructField("nom", T.StringType()),
        T.StructField("ville", T.StringType()),
        T.StructField("etoiles", T.IntegerType()),
    ]
)

RESERVATIONS = T.StructType(
    [
        T.StructField("reservation_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("hotel_id", T.LongType()),
        T.StructField("date_debut", T.DateType()),
        T.StructField("date_fin", T.DateType()),
        T.StructField("prix_total", T.DecimalType(10, 2)),
    ]
)

EMPLOYEES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("nom", T.StringType()),
        T.StructField("prenom", T.StringType()),
        T.StructField("depno", T.IntegerType()),
        T.StructField("ville", T.StringType()),
        T.StructField("salaire", T.IntegerType()),
        T.StructField("sexe", T.StringType()),
    ]
)

DEPARTMENTS = T.StructType(
    [
        T.StructField("depno", T.IntegerType()),
        T.StructField("dname", T.StringType()),
    ]
)

CAST_MEMBER = T.StructType([T.StructField("_id", T.StringType()), T.StructField("role", T.StringType())])

FILMS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("genre", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("director", T.MapType(T.StringType(), T.StringType())),
        T.StructField("actors", T.ArrayType(CAST_MEMBER)),
    ]
)

ARTISTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("birth_date", T.StringType()),
    ]
)

# The 29 on-time flight columns in file order; these five hold text, the rest integers.
FLIGHT_TEXT_COLUMNS = ("carrier", "tailnum", "origin", "dest", "cancellationcode")
FLIGHT_COLUMNS = (
    "year month daymonth dayweek deptime crsdeptime arrtime crsarrtime carrier flightnum tailnum "
    "actualelapsed crselapsed airtime arrdelay depdelay origin dest distance taxiin taxiout cancelled "
    "cancellationcode diverted carrierdelay weatherdelay nasdelay securitydelay lateaircraftdelay"
).split()
FLIGHTS = T.StructType(
    [
        T.StructField(name, T.StringType() if name in FLIGHT_TEXT_COLUMNS else T.IntegerType())
        for name in FLIGHT_COLUMNS
    ]
)

TEXT_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

TOPIC_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

PRODUCT_CELLS = T.StructType(
    [
        T.StructField("row_key", T.BinaryType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("value", T.BinaryType()),
    ]
)

LANDING_LINES = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

TABLES = {
    "guests": GUESTS,
    "hotels": HOTELS,
    "reservations": RESERVATIONS,
    "employees": EMPLOYEES,
    "departments": DEPARTMENTS,
    "films": FILMS,
    "artists": ARTISTS,
    "flights": FLIGHTS,
    "text_lines": TEXT_LINES,
    "topic_records": TOPIC_RECORDS,
    "product_cells": PRODUCT_CELLS,
    "landing_lines": LANDING_LINES,
}
