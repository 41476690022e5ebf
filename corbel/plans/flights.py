"""Airline on-time analyses over ``flights``.

Counting rule: a flight row counts only if its ``year`` is not NULL, so a group can count
0; repeated, cancelled and diverted rows all count. Late-arrival shares leave rows with a
NULL ``arrdelay`` out of both numerator and denominator (see ``late_share``).

Scale notes. ``flights`` is the largest table and one hub airport is the origin or the
destination of a large share of rows. Every analysis here is an aggregate whose partial
step runs inside the scan tasks, so the hub is collapsed to one row per task before any
shuffle; the year/month/day levels are computed in one pass with grouping sets rather
than three scans; the airport traffic reads each row once and folds both endpoints into
one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corbel.functions.pairs import late_share, unordered_pair
from corbel.operators.graph import connected_components
from corbel.operators.relational import top_k
from corbel.sources.tables import read_table

LATE_MINUTES = 15
DAY_KEYS = ["year", "month", "daymonth"]


def counted(year: str = "year"):
    """Flight count under the counting rule: rows with a non-NULL year."""
    return F.count(year)


def airport_traffic(flights: DataFrame) -> DataFrame:
    """Departures, arrivals and their sum per origin airport.

    Airports seen only as a destination are absent; ``nb_in`` (and so ``total``) is NULL for
    an airport that never appears as a destination, and always for the NULL origin.
    """
    endpoints = flights.select(
        "year",
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("outbound"), F.col("origin").alias("airport")),
                F.struct(F.lit(False).alias("outbound"), F.col("dest").alias("airport")),
            )
        ).alias("end"),
    ).select("year", "end.outbound", "end.airport")
    per_airport = endpoints.groupBy("airport").agg(
        F.max(F.col("outbound").cast("int")).alias("is_origin"),
        F.max((~F.col("outbound")).cast("int")).alias("is_dest"),
        F.count(F.when(F.col("outbound"), F.col("year"))).alias("nb_out"),
        F.count(F.when(~F.col("outbound"), F.col("year"))).alias("nb_in_all"),
    )
    nb_in = F.when((F.col("is_dest") == 1) & F.col("airport").isNotNull(), F.col("nb_in_all"))
    return (
        per_airport.where(F.col("is_origin") == 1)
        .select("airport", "nb_out", nb_in.alias("nb_in"))
        .withColumn("total", F.col("nb_out") + F.col("nb_in"))
    )


AIRPORT_TRAFFIC_SQL = """
WITH o AS (SELECT origin AS airport, COUNT(year) AS nb_out FROM flights GROUP BY origin),
     i AS (SELECT dest AS airport, COUNT(year) AS nb_in FROM flights GROUP BY dest)
SELECT o.airport, CAST(o.nb_out AS BIGINT) AS nb_out, CAST(i.nb_in AS BIGINT) AS nb_in,
       CAST(o.nb_out + i.nb_in AS BIGINT) AS total
FROM o LEFT JOIN i ON o.airport = i.airport
"""


def top_airports(flights: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest airports by total (NULL totals last, ties by airport code)."""
    return top_k(airport_traffic(flights), k, F.desc_nulls_last("total"), F.asc_nulls_last("airport"))


TOP_AIRPORTS_SQL = f"""
SELECT * FROM ({AIRPORT_TRAFFIC_SQL}) t ORDER BY total DESC NULLS LAST, airport NULLS LAST LIMIT 20
"""


def traffic_by_year(flights: DataFrame) -> DataFrame:
    """Flights per year (rows with a year)."""
    return flights.groupBy("year").agg(counted().alias("total"))


TRAFFIC_BY_YEAR_SQL = "SELECT year, CAST(COUNT(year) AS BIGINT) AS total FROM flights GROUP BY year"


def traffic_by_month(flights: DataFrame) -> DataFrame:
    """Flights per year and month."""
    return flights.groupBy("year", "month").agg(counted().alias("total"))


TRAFFIC_BY_MONTH_SQL = "SELECT year, month, CAST(COUNT(year) AS BIGINT) AS total FROM flights GROUP BY year, month"


def traffic_by_day(flights: DataFrame) -> DataFrame:
    """Flights per calendar day."""
    return flights.groupBy(*DAY_KEYS).agg(counted().alias("total"))


TRAFFIC_BY_DAY_SQL = """
SELECT year, month, daymonth, CAST(COUNT(year) AS BIGINT) AS total FROM flights GROUP BY year, month, daymonth
"""


def _log_of_count(total):
    return F.when(total > 0, F.log10(total.cast("double")))


def carrier_popularity(flights: DataFrame) -> DataFrame:
    """Base-10 logarithm of each (carrier, year) flight count; NULL for a count of 0."""
    return flights.groupBy("carrier", "year").agg(_log_of_count(counted()).alias("log_total"))


CARRIER_POPULARITY_SQL = """
SELECT carrier, year, CASE WHEN COUNT(year) > 0 THEN log10(COUNT(year)) END AS log_total
FROM flights GROUP BY carrier, year
"""


def _delay_rate(flights: DataFrame, keys: list[str], late: int) -> DataFrame:
    return flights.groupBy(*keys).agg(late_share(F.col("arrdelay"), late).alias("proportion"))


def delay_rate_by_year(flights: DataFrame, late: int = LATE_MINUTES) -> DataFrame:
    """Share of flights arriving more than ``late`` minutes late, per year."""
    return _delay_rate(flights, ["year"], late)


def delay_rate_by_month(flights: DataFrame, late: int = LATE_MINUTES) -> DataFrame:
    """Share of flights arriving more than ``late`` minutes late, per year and month."""
    return _delay_rate(flights, ["year", "month"], late)


def delay_rate_by_day(flights: DataFrame, late: int = LATE_MINUTES) -> DataFrame:
    """Share of flights arriving more than ``late`` minutes late, per calendar day."""
    return _delay_rate(flights, DAY_KEYS, late)


def delay_rate_by_carrier(flights: DataFrame, late: int = LATE_MINUTES) -> DataFrame:
    """Share of flights arriving more than ``late`` minutes late, per carrier and year."""
    return _delay_rate(flights, ["carrier", "year"], late)


_SHARE_SQL = "AVG(CASE WHEN arrdelay > 15 THEN 1 WHEN arrdelay <= 15 THEN 0 END)"
DELAY_RATE_BY_YEAR_SQL = f"SELECT year, {_SHARE_SQL} AS proportion FROM flights GROUP BY year"
DELAY_RATE_BY_MONTH_SQL = f"SELECT year, month, {_SHARE_SQL} AS proportion FROM flights GROUP BY year, month"
DELAY_RATE_BY_DAY_SQL = (
    f"SELECT year, month, daymonth, {_SHARE_SQL} AS proportion FROM flights GROUP BY year, month, daymonth"
)
DELAY_RATE_BY_CARRIER_SQL = f"SELECT carrier, year, {_SHARE_SQL} AS proportion FROM flights GROUP BY carrier, year"


def busiest_routes(flights: DataFrame) -> DataFrame:
    """Flight counts per undirected route, busiest first, no limit.

    A row's route is (smaller code, larger code); a NULL endpoint makes the pair (NULL,
    NULL), which counts 0 because the count is over the first code.
    """
    low, high = unordered_pair(F.col("origin"), F.col("dest"))
    return (
        flights.select(low.alias("origin"), high.alias("dest"))
        .groupBy("origin", "dest")
        .agg(F.count("origin").alias("total"))
        .orderBy(F.desc("total"), F.asc_nulls_last("origin"), F.asc_nulls_last("dest"))
    )


BUSIEST_ROUTES_SQL = """
SELECT a AS origin, b AS dest, CAST(COUNT(a) AS BIGINT) AS total FROM (
  SELECT CASE WHEN origin < dest THEN origin WHEN origin >= dest THEN dest END AS a,
         CASE WHEN origin < dest THEN dest WHEN origin >= dest THEN origin END AS b
  FROM flights) GROUP BY a, b
"""


def _by_levels(flights: DataFrame, value) -> DataFrame:
    """One pass computing a value per year, per (year, month) and per day."""
    grouped = flights.groupingSets([["year"], ["year", "month"], DAY_KEYS], *DAY_KEYS).agg(
        value.alias("value"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 3, "year").when(F.col("gid") == 1, "month").otherwise("day")
    return grouped.select(level.alias("level"), *DAY_KEYS, "value")


def traffic_rollup(flights: DataFrame) -> DataFrame:
    """Yearly, monthly and daily flight counts in one result (``level`` tells which)."""
    return _by_levels(flights, counted()).withColumnRenamed("value", "total")


TRAFFIC_ROLLUP_SQL = """
SELECT 'year' AS level, year, CAST(NULL AS INT) AS month, CAST(NULL AS INT) AS daymonth,
       CAST(COUNT(year) AS BIGINT) AS total FROM flights GROUP BY year
UNION ALL
SELECT 'month', year, month, CAST(NULL AS INT), CAST(COUNT(year) AS BIGINT) FROM flights GROUP BY year, month
UNION ALL
SELECT 'day', year, month, daymonth, CAST(COUNT(year) AS BIGINT) FROM flights GROUP BY year, month, daymonth
"""


def delay_rate_rollup(flights: DataFrame, late: int = LATE_MINUTES) -> DataFrame:
    """Late-arrival shares per year, month and day in one result."""
    return _by_levels(flights, late_share(F.col("arrdelay"), late)).withColumnRenamed("value", "proportion")


DELAY_RATE_ROLLUP_SQL = f"""
SELECT 'year' AS level, year, CAST(NULL AS INT) AS month, CAST(NULL AS INT) AS daymonth,
       {_SHARE_SQL} AS proportion FROM flights GROUP BY year
UNION ALL
SELECT 'month', year, month, CAST(NULL AS INT), {_SHARE_SQL} FROM flights GROUP BY year, month
UNION ALL
SELECT 'day', year, month, daymonth, {_SHARE_SQL} FROM flights GROUP BY year, month, daymonth
"""


def carrier_scorecard(flights: DataFrame, late: int = LATE_MINUTES) -> DataFrame:
    """Per (carrier, year): count, its logarithm and the late-arrival share, in one aggregate."""
    return (
        flights.groupBy("carrier", "year")
        .agg(counted().alias("total"), late_share(F.col("arrdelay"), late).alias("proportion"))
        .select("carrier", "year", "total", _log_of_count(F.col("total")).alias("log_total"), "proportion")
    )


CARRIER_SCORECARD_SQL = f"""
SELECT carrier, year, CAST(COUNT(year) AS BIGINT) AS total,
       CASE WHEN COUNT(year) > 0 THEN log10(COUNT(year)) END AS log_total, {_SHARE_SQL} AS proportion
FROM flights GROUP BY carrier, year
"""


def route_delay_rate(flights: DataFrame, late: int = LATE_MINUTES) -> DataFrame:
    """Flights and late-arrival share per undirected route (rows with a NULL endpoint left out)."""
    low, high = unordered_pair(F.col("origin"), F.col("dest"))
    return (
        flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
        .select(low.alias("origin"), high.alias("dest"), "arrdelay")
        .groupBy("origin", "dest")
        .agg(F.count(F.lit(1)).alias("flights"), late_share(F.col("arrdelay"), late).alias("proportion"))
    )


ROUTE_DELAY_RATE_SQL = f"""
SELECT LEAST(origin, dest) AS origin, GREATEST(origin, dest) AS dest, CAST(COUNT(*) AS BIGINT) AS flights,
       {_SHARE_SQL} AS proportion
FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY 1, 2
"""


def route_network_components(flights: DataFrame) -> DataFrame:
    """Airports grouped into connected parts of the undirected route network.

    ``component`` is the smallest code of the airport's component, ``component_size`` its
    number of airports. Only rows with both endpoints link airports.
    """
    labels = connected_components(flights.select(F.col("origin").alias("src"), F.col("dest").alias("dst")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("airport"), "component", "component_size")


ROUTE_NETWORK_COMPONENTS_SQL = """
WITH RECURSIVE links AS (
  SELECT origin AS a, dest AS b FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL
  UNION SELECT dest, origin FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL),
reach(a, b) AS (
  SELECT a, a FROM links
  UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
labels AS (SELECT a AS airport, min(b) AS component FROM reach GROUP BY a)
SELECT airport, component, CAST(COUNT(*) OVER (PARTITION BY component) AS BIGINT) AS component_size FROM labels
"""


def approx_delay_quantiles(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 arrival delay per carrier, plus the exact row count.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the aggregate is
    partial like any other; with the default accuracy the rank error is 1/10000.
    """
    quantiles = F.percentile_approx("arrdelay", [0.5, 0.9, 0.99], accuracy)
    return (
        flights.where(F.col("carrier").isNotNull() & F.col("arrdelay").isNotNull())
        .groupBy("carrier")
        .agg(F.count(F.lit(1)).alias("n"), quantiles.alias("q"))
        .select("carrier", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def fleet_size_estimate(flights: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct tail numbers per (carrier, year), with the exact flight count.

    Each task builds a HyperLogLog sketch (Apache DataSketches) per group and the sketches
    are merged after the shuffle. With ``2**16`` buckets the relative standard error is
    about 0.4%, well inside 2% of the exact count; NULL tail numbers are not counted.
    The sketch skips empty strings, so every tail number goes in with a sign before it.
    """
    return flights.groupBy("carrier", "year").agg(
        F.count(F.lit(1)).alias("flights"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("#"), "tailnum"), lg_config_k)).cast("double").alias("tails"),
    )


# ---- runs over Parquet tables under a root folder ---------------------------------------


def _flights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flights")


def airport_traffic_at(spark: SparkSession, root: str) -> DataFrame:
    return airport_traffic(_flights(spark, root))


def top_airports_at(spark: SparkSession, root: str) -> DataFrame:
    return top_airports(_flights(spark, root))


def traffic_by_year_at(spark: SparkSession, root: str) -> DataFrame:
    return traffic_by_year(_flights(spark, root))


def traffic_by_month_at(spark: SparkSession, root: str) -> DataFrame:
    return traffic_by_month(_flights(spark, root))


def traffic_by_day_at(spark: SparkSession, root: str) -> DataFrame:
    return traffic_by_day(_flights(spark, root))


def carrier_popularity_at(spark: SparkSession, root: str) -> DataFrame:
    return carrier_popularity(_flights(spark, root))


def delay_rate_by_year_at(spark: SparkSession, root: str) -> DataFrame:
    return delay_rate_by_year(_flights(spark, root))


def delay_rate_by_month_at(spark: SparkSession, root: str) -> DataFrame:
    return delay_rate_by_month(_flights(spark, root))


def delay_rate_by_day_at(spark: SparkSession, root: str) -> DataFrame:
    return delay_rate_by_day(_flights(spark, root))


def delay_rate_by_carrier_at(spark: SparkSession, root: str) -> DataFrame:
    return delay_rate_by_carrier(_flights(spark, root))


def busiest_routes_at(spark: SparkSession, root: str) -> DataFrame:
    return busiest_routes(_flights(spark, root))


def traffic_rollup_at(spark: SparkSession, root: str) -> DataFrame:
    return traffic_rollup(_flights(spark, root))


def delay_rate_rollup_at(spark: SparkSession, root: str) -> DataFrame:
    return delay_rate_rollup(_flights(spark, root))


def carrier_scorecard_at(spark: SparkSession, root: str) -> DataFrame:
    return carrier_scorecard(_flights(spark, root))


def route_delay_rate_at(spark: SparkSession, root: str) -> DataFrame:
    return route_delay_rate(_flights(spark, root))


def route_network_components_at(spark: SparkSession, root: str) -> DataFrame:
    return route_network_components(_flights(spark, root))


def approx_delay_quantiles_at(spark: SparkSession, root: str) -> DataFrame:
    return approx_delay_quantiles(_flights(spark, root))


def fleet_size_estimate_at(spark: SparkSession, root: str) -> DataFrame:
    return fleet_size_estimate(_flights(spark, root))
