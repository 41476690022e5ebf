"""Delimited text loads with a declared schema: Hive text, Pig text and on-time CSV.

Lines are split at every comma -- there is no quoting, unless a reader is asked for it, and
fields are not trimmed. Fields
are taken by position: a missing field is NULL and fields past the last column are
ignored. What counts as NULL and how numbers parse depends on the dialect:

* ``HIVE``    -- ``\\N`` is NULL; an empty text field stays the empty string; a typed field
  that is not exactly a literal of its type is NULL.
* ``PIG``     -- an empty field is NULL in every column; an integer field holding a decimal
  number is truncated toward zero; other non-integers are NULL.
* ``ONTIME``  -- like ``PIG``, and ``NA`` (or any other non-number) is NULL in integer
  columns while text columns keep it; files start with a header line.

Parsing runs on a DataFrame of lines, so the same code serves files read with
``spark.read.text`` and lines already held in a table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corbel.functions.literals import exact_date, exact_decimal, exact_integer, truncating_integer

_INTEGRAL = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)


@dataclass(frozen=True)
class Dialect:
    """How one kind of delimited file marks NULL and parses numbers."""

    null_markers: tuple[str, ...]
    text_null_markers: tuple[str, ...]
    truncate_decimals: bool


HIVE = Dialect(null_markers=("\\N",), text_null_markers=("\\N",), truncate_decimals=False)
PIG = Dialect(null_markers=("",), text_null_markers=("",), truncate_decimals=True)
ONTIME = Dialect(null_markers=("", "NA"), text_null_markers=("",), truncate_decimals=True)


def split_fields(line: Column) -> Column:
    """Every comma-separated field of ``line``, empty ones included."""
    return F.split(line, ",", -1)


def typed_field(raw: Column, dtype: T.DataType, dialect: Dialect) -> Column:
    """Convert one raw text field to ``dtype`` under ``dialect``'s rules."""
    if isinstance(dtype, T.StringType):
        markers = dialect.text_null_markers
        return F.when(raw.isin(*markers), F.lit(None).cast(dtype)).otherwise(raw) if markers else raw
    if isinstance(dtype, _INTEGRAL):
        return truncating_integer(raw, dtype) if dialect.truncate_decimals else exact_integer(raw, dtype)
    if isinstance(dtype, T.DecimalType):
        return exact_decimal(raw, dtype)
    if isinstance(dtype, T.DateType):
        return exact_date(raw)
    raise TypeError(f"unsupported column type {dtype}")


def parse_lines(
    lines: DataFrame,
    schema: T.StructType,
    dialect: Dialect,
    line_col: str = "line",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Typed rows from a column of delimited lines: ``keep`` columns, then ``schema``'s fields."""
    fields = split_fields(F.col(line_col))
    typed = [
        typed_field(F.get(fields, F.lit(i)), field.dataType, dialect).alias(field.name)
        for i, field in enumerate(schema.fields)
    ]
    return lines.select(*[F.col(c) for c in keep], *typed)


def drop_first_line(lines: DataFrame, file_col: str = "source", line_no_col: str = "line_no") -> DataFrame:
    """Drop the first line (smallest line number) of every file, such as a header.

    The first line numbers come from an aggregate of one row per file, which Spark
    broadcasts back at run time; lines are never shuffled by file, so one huge file does
    not end up in one task. Rows with a NULL line number are kept.
    """
    firsts = lines.groupBy(F.col(file_col).alias("__first_of")).agg(F.min(line_no_col).alias("__first"))
    joined = lines.join(firsts, F.col(file_col).eqNullSafe(F.col("__first_of")), "left")
    return joined.where(~F.col(line_no_col).eqNullSafe(F.col("__first"))).drop("__first_of", "__first")


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType, dialect: Dialect, header: bool = False
) -> DataFrame:
    """Read a folder of delimited text files into typed rows of ``schema``.

    With ``header=True`` the first line of every file is skipped: it is the first row read
    from the split that starts at offset 0 of the file.
    """
    if not header:
        return parse_lines(spark.read.text(path).withColumnRenamed("value", "line"), schema, dialect)
    lines = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("__file"),
        F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()).alias("__pos"),
    )
    return parse_lines(drop_first_line(lines, "__file", "__pos"), schema, dialect)


def read_quoted(spark: SparkSession, path: str, schema: T.StructType, dialect: Dialect) -> DataFrame:
    """Read comma-separated text whose fields may be quoted, so that they can hold commas.

    A quote inside a quoted field is doubled. A quoted empty text field is the empty string
    and an unquoted one NULL, in every dialect; numbers parse as the dialect says.
    """
    raw = T.StructType([T.StructField(field.name, T.StringType()) for field in schema.fields])
    # an own mark for what is missing keeps it apart from the quoted empty string
    rows = spark.read.schema(raw).option("escape", '"').option("nullValue", "\0").csv(path)
    return rows.select(
        *[
            (F.col(f.name) if isinstance(f.dataType, T.StringType) else typed_field(F.col(f.name), f.dataType, dialect)).alias(f.name)
            for f in schema.fields
        ]
    )


def write_delimited(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store rows as comma-separated text: no header, no trimming, NULL as an empty field.

    The default mode refuses to write into an existing folder.
    """
    (
        df.write.mode(mode)
        .option("header", "false")
        .option("sep", ",")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def _tuple_text(names: list[str]):
    def render(t: Column) -> Column:
        fields = [F.coalesce(t[n].cast("string"), F.lit("")) for n in names]
        return F.concat(F.lit("("), F.concat_ws(",", *fields), F.lit(")"))

    return render


def write_bag_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store rows as comma-separated text with array-of-struct columns written as bag text.

    A bag renders as ``{(a,b),(c,d)}`` and NULL as an empty field. A bag's own commas make
    such lines impossible to split back by position, so this is an export format; JSON
    lines are the readable form of nested rows.
    """
    columns = []
    for field in df.schema.fields:
        dtype = field.dataType
        if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
            tuples = F.transform(F.col(field.name), _tuple_text([f.name for f in dtype.elementType.fields]))
            columns.append(F.concat(F.lit("{"), F.array_join(tuples, ","), F.lit("}")).alias(field.name))
        else:
            columns.append(F.coalesce(F.col(field.name).cast("string"), F.lit("")).alias(field.name))
    df.select(F.concat_ws(",", *columns).alias("value")).write.mode(mode).text(path)
