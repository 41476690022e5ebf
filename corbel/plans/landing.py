"""Landed delimited files: typed parsing and validation.

``landing_lines`` holds files as they landed, one row per line (``source`` file name,
``line_no``, ``line``). The file kind comes from the name prefix. Each parse keeps the
provenance columns and applies the kind's declared schema and dialect; the reject report
lists every line that does not fit its layout, with the first reason that applies.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corbel import schemas
from corbel.functions.literals import is_exact_literal
from corbel.sources.delimited import HIVE, ONTIME, PIG, Dialect, parse_lines, split_fields
from corbel.sources.tables import read_table

PROVENANCE = ("source", "line_no")


@dataclass(frozen=True)
class FileKind:
    prefix: str
    schema: T.StructType
    dialect: Dialect
    header: bool = False


RESERVATION_FILES = FileKind("reservations_", schemas.RESERVATIONS, HIVE)
CLIENT_FILES = FileKind("clients_", schemas.GUESTS, HIVE)
HOTEL_FILES = FileKind("hotels_", schemas.HOTELS, HIVE)
EMPLOYEE_FILES = FileKind("employees_", schemas.EMPLOYEES, PIG)
FLIGHT_FILES = FileKind("flights_", schemas.FLIGHTS, ONTIME, header=True)
FILE_KINDS = (RESERVATION_FILES, CLIENT_FILES, HOTEL_FILES, EMPLOYEE_FILES, FLIGHT_FILES)


def lines_of(landing: DataFrame, kind: FileKind) -> DataFrame:
    """The landed lines of one file kind, without header lines."""
    lines = landing.where(F.col("source").startswith(kind.prefix))
    return lines.where(~F.col("line_no").eqNullSafe(1)) if kind.header else lines


def parse_kind(landing: DataFrame, kind: FileKind) -> DataFrame:
    return parse_lines(lines_of(landing, kind), kind.schema, kind.dialect, keep=PROVENANCE)


def parse_reservation_lines(landing: DataFrame) -> DataFrame:
    """Booking files (Hive text, ``\\N`` for NULL) as typed booking rows."""
    return parse_kind(landing, RESERVATION_FILES)


def parse_client_lines(landing: DataFrame) -> DataFrame:
    """Client files (Hive text) as typed guest rows; empty text stays empty."""
    return parse_kind(landing, CLIENT_FILES)


def parse_hotel_lines(landing: DataFrame) -> DataFrame:
    """Hotel files (Hive text) as typed hotel rows."""
    return parse_kind(landing, HOTEL_FILES)


def parse_employee_lines(landing: DataFrame) -> DataFrame:
    """Employee files (Pig text, empty field for NULL, decimals truncated) as typed rows."""
    return parse_kind(landing, EMPLOYEE_FILES)


def parse_flight_lines(landing: DataFrame) -> DataFrame:
    """On-time files (header line, ``NA`` for missing) as rows of the 29 flight columns."""
    return parse_kind(landing, FLIGHT_FILES)


_TYPE_CODES = {T.IntegerType: "int", T.LongType: "bigint", T.DateType: "date", T.StringType: "text"}
_CODE_TYPES = {"int": T.IntegerType(), "bigint": T.LongType(), "date": T.DateType(), "decimal": T.DecimalType(10, 2)}


def _type_code(dtype: T.DataType) -> str:
    if isinstance(dtype, T.DecimalType):
        if (dtype.precision, dtype.scale) != (10, 2):
            raise TypeError(f"no validity rule for {dtype}")
        return "decimal"
    return _TYPE_CODES[type(dtype)]


def _per_kind(value_of) -> Column:
    """A CASE over the file kinds, ``value_of(kind)`` for the matching prefix, else NULL."""
    expr = None
    for kind in FILE_KINDS:
        branch = F.col("source").startswith(kind.prefix)
        expr = (expr if expr is not None else F).when(branch, value_of(kind))
    return expr


def _is_bad(value: Column, type_code: Column, markers: Column) -> Column:
    """A typed field that is neither a NULL marker nor exactly a valid literal of its type."""
    valid = F.lit(True)
    for code_name, dtype in _CODE_TYPES.items():
        valid = F.when(type_code == code_name, is_exact_literal(value, dtype)).otherwise(valid)
    return ~F.array_contains(markers, value) & ~valid


def landing_line_rejects(landing: DataFrame) -> DataFrame:
    """Every landed line that does not fit its file's layout, with ``reason``.

    Reasons, first match wins: ``blank`` (empty line), ``field_count`` (wrong number of
    comma-separated fields), ``bad_value`` (a typed field that is neither the kind's NULL
    marker nor exactly a valid literal). Text fields are never bad; a trailing carriage
    return belongs to the last field. Sources of other kinds are ignored, as are header
    lines.

    All kinds are checked in one pass: each line carries its kind's field layout (an array
    of type names) and NULL markers, and one small lambda checks every field against its
    type. This keeps the generated code compact whatever the number of kinds and fields.
    """
    header_kinds = [kind for kind in FILE_KINDS if kind.header]
    lines = landing.select("source", "line_no", "line")
    if header_kinds:
        with_header = reduce(lambda a, b: a | b, [F.col("source").startswith(k.prefix) for k in header_kinds])
        lines = lines.where(~(F.coalesce(with_header, F.lit(False)) & F.col("line_no").eqNullSafe(1)))
    layout = _per_kind(lambda k: F.array(*[F.lit(_type_code(f.dataType)) for f in k.schema.fields]))
    markers = _per_kind(lambda k: F.array(*[F.lit(m) for m in k.dialect.null_markers]))
    checked = lines.select(
        "source",
        "line_no",
        "line",
        split_fields(F.col("line")).alias("__fields"),
        layout.alias("__layout"),
        markers.alias("__markers"),
    )
    pairs = F.zip_with("__fields", "__layout", lambda v, t: F.struct(v.alias("v"), t.alias("t")))
    any_bad = F.exists(pairs, lambda p: _is_bad(p["v"], p["t"], F.col("__markers")))
    reason = (
        F.when(F.col("__layout").isNull(), F.lit(None))
        .when(F.col("line") == "", F.lit("blank"))
        .when(F.size("__fields") != F.size("__layout"), F.lit("field_count"))
        .when(any_bad, F.lit("bad_value"))
    )
    return checked.select("source", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def parse_reservation_lines_at(spark: SparkSession, root: str) -> DataFrame:
    return parse_reservation_lines(read_table(spark, root, "landing_lines"))


def parse_client_lines_at(spark: SparkSession, root: str) -> DataFrame:
    return parse_client_lines(read_table(spark, root, "landing_lines"))


def parse_hotel_lines_at(spark: SparkSession, root: str) -> DataFrame:
    return parse_hotel_lines(read_table(spark, root, "landing_lines"))


def parse_employee_lines_at(spark: SparkSession, root: str) -> DataFrame:
    return parse_employee_lines(read_table(spark, root, "landing_lines"))


def parse_flight_lines_at(spark: SparkSession, root: str) -> DataFrame:
    return parse_flight_lines(read_table(spark, root, "landing_lines"))


def landing_line_rejects_at(spark: SparkSession, root: str) -> DataFrame:
    return landing_line_rejects(read_table(spark, root, "landing_lines"))


# ---- reference SQL (DuckDB dialect), generated from the same declared layouts -------------

_SQL_INTEGER = r"[+-]?[0-9]+"
_SQL_DECIMAL_NUMBER = r"[+-]?([0-9]+\.[0-9]*|\.[0-9]+)"
_SQL_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_SQL_TYPES = {T.IntegerType: "INTEGER", T.LongType: "BIGINT", T.DateType: "DATE"}


def _sql_type(dtype: T.DataType) -> str:
    if isinstance(dtype, T.DecimalType):
        return f"DECIMAL({dtype.precision},{dtype.scale})"
    return _SQL_TYPES[type(dtype)]


def _sql_literal(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _sql_valid(raw: str, dtype: T.DataType) -> str:
    """SQL test that ``raw`` is exactly a valid literal of ``dtype``."""
    if isinstance(dtype, T.DecimalType):
        pattern = _SQL_INTEGER + (rf"(\.[0-9]{{1,{dtype.scale}}})?" if dtype.scale else "")
    elif isinstance(dtype, T.DateType):
        pattern = _SQL_DATE
    else:
        pattern = _SQL_INTEGER
    return f"(regexp_full_match({raw}, '{pattern}') AND TRY_CAST({raw} AS {_sql_type(dtype)}) IS NOT NULL)"


def _sql_field(i: int, dtype: T.DataType, dialect: Dialect) -> str:
    raw = f"f[{i + 1}]"
    if isinstance(dtype, T.StringType):
        markers = ", ".join(_sql_literal(m) for m in dialect.text_null_markers)
        return f"CASE WHEN {raw} IN ({markers}) THEN NULL ELSE {raw} END"
    typed = f"TRY_CAST({raw} AS {_sql_type(dtype)})"
    if isinstance(dtype, (T.IntegerType, T.LongType)) and dialect.truncate_decimals:
        truncated = f"TRY_CAST(trunc(TRY_CAST({raw} AS DECIMAL(38,9))) AS {_sql_type(dtype)})"
        return (
            f"CASE WHEN regexp_full_match({raw}, '{_SQL_INTEGER}') THEN {typed} "
            f"WHEN regexp_full_match({raw}, '{_SQL_DECIMAL_NUMBER}') THEN {truncated} END"
        )
    return f"CASE WHEN {_sql_valid(raw, dtype)} THEN {typed} END"


def _sql_lines(kind: FileKind) -> str:
    where = f"starts_with(source, {_sql_literal(kind.prefix)})"
    if kind.header:
        where += (
            " AND line_no <> (SELECT min(h.line_no) FROM landing_lines h WHERE h.source = landing_lines.source)"
        )
    return f"SELECT source, line_no, line, string_split(line, ',') AS f FROM landing_lines WHERE {where}"


def _sql_parse(kind: FileKind) -> str:
    fields = ",\n  ".join(
        f"{_sql_field(i, field.dataType, kind.dialect)} AS {field.name}" for i, field in enumerate(kind.schema.fields)
    )
    return f"SELECT source, line_no,\n  {fields}\nFROM ({_sql_lines(kind)}) l"


def _sql_bad(kind: FileKind) -> str:
    markers = ", ".join(_sql_literal(m) for m in kind.dialect.null_markers)
    checks = [
        f"(f[{i + 1}] NOT IN ({markers}) AND NOT {_sql_valid(f'f[{i + 1}]', field.dataType)})"
        for i, field in enumerate(kind.schema.fields)
        if not isinstance(field.dataType, T.StringType)
    ]
    return " OR ".join(checks) if checks else "FALSE"


def _sql_rejects() -> str:
    parts = [
        f"""SELECT source, line_no, line,
  CASE WHEN line = '' THEN 'blank'
       WHEN len(f) <> {len(kind.schema.fields)} THEN 'field_count'
       WHEN {_sql_bad(kind)} THEN 'bad_value' END AS reason
FROM ({_sql_lines(kind)}) l"""
        for kind in FILE_KINDS
    ]
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) r WHERE reason IS NOT NULL"


PARSE_RESERVATION_LINES_SQL = _sql_parse(RESERVATION_FILES)
PARSE_CLIENT_LINES_SQL = _sql_parse(CLIENT_FILES)
PARSE_HOTEL_LINES_SQL = _sql_parse(HOTEL_FILES)
PARSE_EMPLOYEE_LINES_SQL = _sql_parse(EMPLOYEE_FILES)
PARSE_FLIGHT_LINES_SQL = _sql_parse(FLIGHT_FILES)
LANDING_LINE_REJECTS_SQL = _sql_rejects()
