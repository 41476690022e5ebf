"""Loading landed booking files: a load that can be repeated, and corrections of stored bookings.

``landed_booking_load`` decides every landed line once. Good lines go to the bookings, the others to
a quarantine with the reason. Both tables keep the place each row came from (``source, line_no``), so a
line that is in one of them is never decided again: a rerun adds nothing, and a rerun after a stop
between the two writes adds only what is missing.

``apply_corrections`` replaces stored bookings in a table partitioned by check-in date and rewrites
only the partitions that lose, gain or change a booking.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corbel import schemas
from corbel.functions.literals import is_exact_literal
from corbel.plans.landing import RESERVATION_FILES, lines_of
from corbel.session import fresh_path, path_exists
from corbel.sources import warehouse as layout
from corbel.sources.delimited import parse_lines, split_fields
from corbel.sources.tables import read_table

BOOKING_COLUMNS = schemas.RESERVATIONS.fieldNames()
PLACE = ["source", "line_no"]
IDS = ["reservation_id", "client_id", "hotel_id"]


def checked_booking_lines(landing: DataFrame) -> DataFrame:
    """Landed booking lines as ``source, line_no, line``, typed booking columns and ``fault``.

    ``fault`` is ``blank`` (empty line), ``field_count`` (not one field per column), ``bad_value`` (a field that
    is neither the NULL marker nor exactly a literal of its type) or NULL. A trailing carriage return
    belongs to the last field.
    """
    kind = RESERVATION_FILES
    fields = split_fields(F.col("line"))
    bad = [
        ~F.get(fields, F.lit(i)).isin(*kind.dialect.null_markers) & ~is_exact_literal(F.get(fields, F.lit(i)), f.dataType)
        for i, f in enumerate(kind.schema.fields)
    ]
    fault = (
        F.when(F.col("line") == "", "blank")
        .when(F.size(fields) != len(kind.schema.fields), "field_count")
        .when(reduce(lambda a, b: a | b, bad), "bad_value")
    )
    lines = lines_of(landing, kind).select(*PLACE, "line", fault.alias("fault"))
    return parse_lines(lines, kind.schema, kind.dialect, keep=(*PLACE, "line", "fault"))


def _written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder for job state and read back, so that later steps don't compute it again."""
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _unknown(lines: DataFrame, key: str, table: DataFrame) -> DataFrame:
    """The distinct ids of ``lines`` that ``table`` lacks: few as a rule, whatever the number of lines."""
    return lines.select(key).where(F.col(key).isNotNull()).distinct().join(table.select(key), key, "left_anti")


def decide_lines(lines: DataFrame, guests: DataFrame, hotels: DataFrame, bookings: DataFrame) -> DataFrame:
    """``lines`` (as from :func:`checked_booking_lines`) with ``outcome`` instead of ``fault``.

    After the faults come ``missing_id`` (an id is NULL), ``unknown_id`` (no such guest or hotel), ``duplicate``
    (the booking is stored already, or an earlier line by source and number loads it) and ``loaded``. Lines are
    compared by keys reduced to one row each, so an id on many lines isn't gathered in one task.
    """
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in IDS])
    outcome = F.coalesce("fault", F.when(missing, "missing_id"))
    known = lines.withColumn("outcome", outcome).drop("fault")
    for key, table in (("client_id", guests), ("hotel_id", hotels)):
        unknown = _unknown(known, key, table).withColumn("_unknown", F.lit(True))
        known = known.join(unknown, key, "left")
        known = known.withColumn("outcome", F.coalesce("outcome", F.when(F.col("_unknown"), "unknown_id"))).drop("_unknown")
    known = _written(known, "checked-bookings")
    earliest = (
        known.where(F.col("outcome").isNull())
        .groupBy("reservation_id")
        .agg(F.min(F.struct(*PLACE)).alias("place"))
    )
    stored = bookings.join(earliest.select("reservation_id"), "reservation_id").select("reservation_id").distinct()
    loaded = earliest.join(stored, "reservation_id", "left_anti").select("place.*", F.lit("loaded").alias("_loaded"))
    decided = known.join(loaded, PLACE, "left")
    return decided.withColumn("outcome", F.coalesce("outcome", "_loaded", F.lit("duplicate"))).drop("_loaded")


def start_bookings(reservations: DataFrame, bookings: str) -> None:
    """Write the first rows of a bookings table at ``bookings``; they come from no landed line."""
    first = reservations.select(*BOOKING_COLUMNS, F.lit(None).cast("string").alias("source"), F.lit(None).cast("long").alias("line_no"))
    first.write.parquet(bookings)


def landed_booking_load(landing: DataFrame, guests: DataFrame, hotels: DataFrame, bookings: str, quarantine: str) -> DataFrame:
    """Load landed booking files once: append good lines to ``bookings`` and the rest to ``quarantine``.

    Both are Parquet folders; ``bookings`` exists (:func:`start_bookings`), ``quarantine`` may not. Returns
    ``source, line_no, outcome`` of all landed booking lines, those of earlier loads included. A line keeps the
    outcome it once got.
    """
    spark = landing.sparkSession
    lines = checked_booking_lines(landing)
    stored = spark.read.parquet(bookings)
    fresh = lines.join(stored.where(F.col("source").isNotNull()).select(*PLACE), PLACE, "left_anti")
    if path_exists(spark, quarantine):
        fresh = fresh.join(spark.read.parquet(quarantine).select(*PLACE), PLACE, "left_anti")
    decided = _written(decide_lines(fresh, guests, hotels, stored), "booking-outcomes")
    good = F.col("outcome") == "loaded"
    if not decided.where(good).isEmpty():
        decided.where(good).select(*BOOKING_COLUMNS, *PLACE).write.mode("append").parquet(bookings)
    if not path_exists(spark, quarantine) or not decided.where(~good).isEmpty():
        decided.where(~good).select(*PLACE, "line", "outcome").write.mode("append").parquet(quarantine)
    outcomes = (
        spark.read.parquet(bookings)
        .where(F.col("source").isNotNull())
        .select(*PLACE, F.lit("loaded").alias("outcome"))
        .unionByName(spark.read.parquet(quarantine).select(*PLACE, "outcome"))
    )
    return lines.select(*PLACE).join(outcomes, PLACE)


def last_corrections(lines: DataFrame) -> DataFrame:
    """One booking per ``reservation_id``: the last line without a fault, by source and number."""
    usable = lines.where(F.col("fault").isNull() & F.col("reservation_id").isNotNull())
    last = usable.groupBy("reservation_id").agg(F.max(F.struct(*PLACE, *BOOKING_COLUMNS[1:])).alias("row"))
    return last.select("reservation_id", *[F.col(f"row.{c}").alias(c) for c in BOOKING_COLUMNS[1:]])


def apply_corrections(spark: SparkSession, table: str, corrections: DataFrame) -> list:
    """Replace the bookings of ``table`` that ``corrections`` names, wherever they are stored; add those it lacks.

    ``table`` is partitioned by ``date_debut``; ``corrections`` has one row for each ``reservation_id``, none NULL, which
    replaces all stored rows of that id in every column. Corrections already in place are left out first. The
    others' old and new dates are the partitions that are rewritten; a partition left without rows is dropped.
    New partitions are computed in full before the first one is replaced, and a rerun after a stop completes the
    rest. Returns the dates of the rewritten partitions.
    """
    columns = spark.table(table).columns
    wanted = _written(corrections.select(*columns), "corrections")
    stored = spark.table(table)
    same = reduce(lambda a, b: a & b, [F.col(f"s.{c}").eqNullSafe(F.col(f"w.{c}")) for c in columns])
    met = stored.alias("s").join(wanted.alias("w"), F.col("s.reservation_id") == F.col("w.reservation_id"))
    found = _written(
        met.groupBy("w.reservation_id", F.col("s.date_debut").alias("old_date"))
        .agg(F.count("*").alias("rows"), F.sum(same.cast("int")).alias("same")),
        "stored-corrections",
    )
    in_place = found.groupBy("reservation_id").agg(F.sum("rows").alias("rows"), F.sum("same").alias("same")).where("rows = 1 AND same = 1")
    changes = _written(wanted.join(in_place, "reservation_id", "left_anti"), "changed-bookings")
    old_dates = found.join(changes, "reservation_id", "left_semi").select(F.col("old_date").alias("date_debut"))
    # one value per calendar day at most, which the driver needs to name partitions
    dates = [r[0] for r in old_dates.unionByName(changes.select("date_debut")).distinct().collect()]
    if not dates:
        return []
    days = [d for d in dates if d is not None]
    touched = F.col("date_debut").isin(days) if days else F.lit(False)
    if None in dates:
        touched = touched | F.col("date_debut").isNull()
    kept = stored.where(touched).join(changes.select("reservation_id"), "reservation_id", "left_anti")
    rewritten = _written(kept.select(*columns).unionByName(changes.select(*columns)), "rewritten-partitions")
    filled = {r[0] for r in rewritten.select("date_debut").distinct().collect()}
    layout.replace_partitions(rewritten, table, "date_debut", "reservation_id")
    for day in set(dates) - filled:
        value = "NULL" if day is None else f"DATE '{day.isoformat()}'"
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (date_debut = {value})")
    return dates


# ---- runs over Parquet tables under a root folder ---------------------------------------


def landed_booking_load_at(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed booking files into a copy of the bookings, then once more, which adds nothing."""
    inputs = [read_table(spark, root, name) for name in ("landing_lines", "guests", "hotels")]
    bookings, quarantine = fresh_path(spark, "bookings"), fresh_path(spark, "quarantine")
    start_bookings(read_table(spark, root, "reservations"), bookings)
    landed_booking_load(*inputs, bookings, quarantine)
    return landed_booking_load(*inputs, bookings, quarantine)


LANDED_BOOKING_LOAD_SQL = r"""
WITH lines AS (
  SELECT source, line_no, line, string_split(line, ',') AS f FROM landing_lines WHERE starts_with(source, 'reservations_')),
checked AS (
  SELECT source, line_no, f,
    CASE WHEN line = '' THEN 'blank' WHEN len(f) <> 6 THEN 'field_count'
         WHEN len(list_filter(f[1:3], lambda x: x <> '\N' AND NOT (regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL))) > 0
           OR len(list_filter(f[4:5], lambda x: x <> '\N' AND NOT (regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(x AS DATE) IS NOT NULL))) > 0
           OR (f[6] <> '\N' AND NOT (regexp_full_match(f[6], '[+-]?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(f[6] AS DECIMAL(10,2)) IS NOT NULL))
         THEN 'bad_value'
         WHEN list_contains(f[1:3], '\N') THEN 'missing_id' END AS outcome
  FROM lines),
known AS (
  SELECT *, CASE WHEN outcome IS NULL THEN CAST(f[1] AS BIGINT) END AS id,
    outcome IS NULL AND (NOT EXISTS (SELECT 1 FROM guests g WHERE g.client_id = TRY_CAST(f[2] AS BIGINT))
                      OR NOT EXISTS (SELECT 1 FROM hotels h WHERE h.hotel_id = TRY_CAST(f[3] AS BIGINT))) AS unknown
  FROM checked)
SELECT source, line_no,
  CASE WHEN outcome IS NOT NULL THEN outcome WHEN unknown THEN 'unknown_id'
       WHEN id IN (SELECT reservation_id FROM reservations WHERE reservation_id IS NOT NULL)
         OR row_number() OVER (PARTITION BY id, unknown, outcome ORDER BY source, line_no) > 1 THEN 'duplicate'
       ELSE 'loaded' END AS outcome
FROM known
"""
