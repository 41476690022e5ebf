"""Flights that belong together: missed connections, aircraft turnarounds and the rank of airports.

A flight is scheduled to leave at ``crsdeptime`` on its date and to arrive at ``crsarrtime`` that day, or the
next day if that is the smaller time. Time zones are ignored. Times are minutes since 1970.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corbel.session import fresh_path
from corbel.sources.tables import read_table

DAY = 1440


def _minutes(hhmm: str) -> Column:
    return F.expr(f"{hhmm} div 100 * 60 + {hhmm} % 100")


def with_schedule(flights: DataFrame) -> DataFrame:
    """``flights`` with ``departs`` and ``arrives``, the scheduled minutes; NULL where a part of them is."""
    zero = F.lit(0)
    date = F.try_make_timestamp_ntz("year", "month", "daymonth", zero, zero, zero)  # NULL for an impossible date
    midnight = F.datediff(date, F.lit("1970-01-01").cast("date")).cast("long") * DAY
    next_day = F.when(F.col("crsarrtime") < F.col("crsdeptime"), DAY).when(F.col("crsarrtime") >= F.col("crsdeptime"), 0)
    return flights.withColumn("departs", midnight + _minutes("crsdeptime")).withColumn(
        "arrives", midnight + _minutes("crsarrtime") + next_day
    )


def missed_connections(flights: DataFrame, shortest: int = 45, longest: int = 180) -> DataFrame:
    """Per airport, the planned connections between flights of one carrier, and how many of them delays broke.

    A connection is an arriving and a departing flight of one carrier, the second scheduled ``shortest`` to
    ``longest`` minutes after the first and not going back to where that came from. It is missed if the first
    really arrives after the second has left. Repeated rows count each time; NULLs connect nothing.

    Flights alike in all that matters are counted before they meet. They meet by carrier, airport and
    slot of time, so that a hub is spread over many tasks, and pairs are added up where they
    are found and never written out.
    """
    slot = longest - shortest + 1
    timed = with_schedule(flights)
    arriving = (
        timed.select("carrier", F.col("dest").alias("airport"), "arrives", F.col("origin").alias("came_from"), (F.col("arrives") + F.col("arrdelay")).alias("arrived"))
        .na.drop()
        .groupBy("carrier", "airport", "arrives", "came_from", "arrived")
        .agg(F.count("*").alias("n_in"))
        .withColumn("slot", F.explode(F.expr(f"sequence((arrives + {shortest}) div {slot}, (arrives + {longest}) div {slot})")))
    )
    departing = (
        timed.select("carrier", F.col("origin").alias("airport"), "departs", F.col("dest").alias("goes_to"), (F.col("departs") + F.col("depdelay")).alias("departed"))
        .na.drop()
        .groupBy("carrier", "airport", "departs", "goes_to", "departed")
        .agg(F.count("*").alias("n_out"))
        .withColumn("slot", F.expr(f"departs div {slot}"))
    )
    layover = F.col("departs") - F.col("arrives")
    pairs = F.col("n_in") * F.col("n_out")
    return (
        arriving.join(departing, ["carrier", "airport", "slot"])
        .where(layover.between(shortest, longest) & (F.col("goes_to") != F.col("came_from")))
        .groupBy("airport")
        .agg(F.sum(pairs).alias("connections"), F.sum(F.when(F.col("arrived") > F.col("departed"), pairs).otherwise(0)).alias("missed"))
        .withColumn("missed_share", F.col("missed") / F.col("connections"))
    )


_SCHEDULE_SQL = """
SELECT *, epoch(TRY_CAST(printf('%04d-%02d-%02d', year, month, daymonth) AS DATE)) / 60 + crsdeptime // 100 * 60 + crsdeptime % 100 AS departs,
  epoch(TRY_CAST(printf('%04d-%02d-%02d', year, month, daymonth) AS DATE)) / 60 + crsarrtime // 100 * 60 + crsarrtime % 100
    + CASE WHEN crsarrtime < crsdeptime THEN 1440 WHEN crsarrtime >= crsdeptime THEN 0 END AS arrives
FROM flights
"""

MISSED_CONNECTIONS_SQL = f"""
WITH s AS ({_SCHEDULE_SQL})
SELECT i.dest AS airport, count(*) AS connections, CAST(count(*) FILTER (i.arrives + i.arrdelay > o.departs + o.depdelay) AS BIGINT) AS missed,
  count(*) FILTER (i.arrives + i.arrdelay > o.departs + o.depdelay) / count(*) AS missed_share
FROM s i JOIN s o ON i.carrier = o.carrier AND i.dest = o.origin AND o.departs BETWEEN i.arrives + 45 AND i.arrives + 180
WHERE i.origin <> o.dest AND i.arrdelay IS NOT NULL AND o.depdelay IS NOT NULL
GROUP BY i.dest
"""


def aircraft_turnarounds(flights: DataFrame) -> DataFrame:
    """For every departure, where the same aircraft was last due to land before it, and how many minutes earlier.

    Rows without a tail number, date or departure time are left out. Of several arrivals at one minute the first
    airport in code-point order counts. Without an earlier arrival both columns are NULL.

    Landings are gathered by aircraft and day, a minute at most once, and each day also knows the last
    landing before it. A departure then needs the row of its own day only, and the departures of
    one aircraft are spread over tasks by day.
    """
    timed = with_schedule(flights).where(F.col("tailnum").isNotNull())
    copied = ["tailnum", "year", "month", "daymonth", "crsdeptime", "carrier", "flightnum", "origin"]
    departures = timed.where(F.col("departs").isNotNull()).select(*copied, "departs", F.expr(f"departs div {DAY}").alias("day"))
    landings = (
        timed.where(F.col("arrives").isNotNull())
        .groupBy("tailnum", "arrives")
        .agg(F.min("dest").alias("dest"))
        .select("tailnum", F.expr(f"arrives div {DAY}").alias("day"), F.struct("arrives", "dest").alias("landing"))
    )
    asked = departures.select("tailnum", "day", F.lit(None).cast(landings.schema["landing"].dataType).alias("landing")).distinct()
    before = Window.partitionBy("tailnum").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        landings.unionByName(asked)
        .groupBy("tailnum", "day")
        .agg(F.collect_list("landing").alias("landings"))  # leaves out NULLs
        .withColumn("earlier", F.last(F.array_max("landings"), ignorenulls=True).over(before))
    )
    same_day = F.array_max(F.filter("landings", lambda landing: landing["arrives"] < F.col("departs")))
    return (
        departures.join(days, ["tailnum", "day"])
        .withColumn("inbound", F.coalesce(same_day, "earlier"))
        .select(*copied, F.col("inbound.dest").alias("arrived_at"), (F.col("departs") - F.col("inbound.arrives")).alias("ground_minutes"))
    )


AIRCRAFT_TURNAROUNDS_SQL = f"""
WITH s AS ({_SCHEDULE_SQL}),
landings AS (SELECT tailnum, arrives, min(dest) AS dest FROM s WHERE tailnum IS NOT NULL AND arrives IS NOT NULL GROUP BY ALL)
SELECT s.tailnum, year, month, daymonth, crsdeptime, carrier, flightnum, origin, l.dest AS arrived_at,
  CAST(s.departs - l.arrives AS BIGINT) AS ground_minutes
FROM (SELECT * FROM s WHERE tailnum IS NOT NULL AND departs IS NOT NULL) s
ASOF LEFT JOIN landings l ON s.tailnum = l.tailnum AND s.departs > l.arrives
"""


def airport_rank(flights: DataFrame, damping: float = 0.85, tolerance: float = 1e-7) -> DataFrame:
    """Each airport's weight in the route network, where flights from airports of high rank count for more.

    An airport passes ``damping`` of its rank on along its departures, by the number of flights; one without departures
    passes it on to all alike, and so does every airport with the rest. Ranks sum to 1 and lie within ``tolerance``
    of the exact solution: a round shrinks the distance to it by ``damping`` at least, so the last change bounds
    what is left. Flights are reduced to one row per route first. Each round is written to the shared folder, and only
    sums come to the driver.
    """
    spark = flights.sparkSession

    def written(df: DataFrame) -> DataFrame:
        path = fresh_path(spark, "airport-rank")
        df.write.parquet(path)
        return spark.read.parquet(path)

    routes = written(flights.select("origin", "dest").na.drop().groupBy("origin", "dest").agg(F.count("*").alias("flights")))
    departures = routes.groupBy("origin").agg(F.sum("flights").alias("departures"))
    shares = written(routes.join(departures, "origin").select("origin", "dest", (F.col("flights") / F.col("departures")).alias("share")))
    airports = routes.select(F.col("origin").alias("airport")).union(routes.select("dest")).distinct()
    count = airports.count()
    ranks = written(airports.withColumn("rank", F.lit(1.0) / max(count, 1)))
    change = 1.0 if count else 0.0
    while change * damping / (1 - damping) > tolerance:
        passed = ranks.join(shares, F.col("airport") == F.col("origin")).groupBy(F.col("dest").alias("airport")).agg(F.sum(F.col("rank") * F.col("share")).alias("passed"))
        step = written(ranks.join(passed, "airport", "left").select("airport", F.col("rank").alias("old"), F.coalesce("passed", F.lit(0.0)).alias("passed")))
        spread = 1 - step.agg(F.sum("passed")).first()[0]  # the rank of airports without departures
        ranks = step.select("airport", ((1 - damping) / count + damping * (F.col("passed") + spread / count)).alias("rank"), "old")
        change = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
    return ranks.select("airport", "rank")


# ---- runs over Parquet tables under a root folder ---------------------------------------


def missed_connections_at(spark: SparkSession, root: str) -> DataFrame:
    return missed_connections(read_table(spark, root, "flights"))


def aircraft_turnarounds_at(spark: SparkSession, root: str) -> DataFrame:
    return aircraft_turnarounds(read_table(spark, root, "flights"))


def airport_rank_at(spark: SparkSession, root: str) -> DataFrame:
    return airport_rank(read_table(spark, root, "flights"))
