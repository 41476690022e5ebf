"""Finding films by their words, and actors by the films that connect them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corbel.session import fresh_path
from corbel.sources.tables import read_table

# Runs of letters, combining marks and decimal digits of any script.
UNICODE_WORD = r"[\p{L}\p{M}\p{Nd}]+"


def _written(df: DataFrame, label: str) -> DataFrame:
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def film_search_index(films: DataFrame) -> DataFrame:
    """How strongly each word of title and summary marks each film: ``idFilm, word, occurrences, films, weight``.

    A film is a distinct id; rows equal in id, title and summary count once. ``films`` is the number of films that
    have the word, and the weight is ``occurrences * ln(all films / films)``, so a word of every film weighs nothing.
    Words are lower-cased by themselves; accents stay.

    Both the word counts and the number of films per word are written before they are joined. Spark
    then knows their sizes, and can split the rows of a word that most films have.
    """
    texts = films.where(F.col("id").isNotNull()).select("id", "title", "summary").distinct()
    found = F.concat(*[F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(UNICODE_WORD), 0) for c in ("title", "summary")])
    counts = _written(
        texts.select(F.col("id").alias("idFilm"), F.explode(found).alias("word"))
        .groupBy("idFilm", F.lower("word").alias("word"))
        .agg(F.count("*").alias("occurrences")),
        "film-words",
    )
    spread = _written(counts.groupBy("word").agg(F.count("*").alias("films")), "word-films")
    total = films.select("id").where(F.col("id").isNotNull()).distinct().count()
    weight = F.col("occurrences") * F.log(F.lit(float(total)) / F.col("films"))
    return counts.join(spread, "word").select("idFilm", "word", "occurrences", "films", weight.alias("weight"))


def artist_separation(films: DataFrame, start: str) -> DataFrame:
    """How many shared films lie between every actor and ``start``: ``idActeur, separation`` (NULL: no chain).

    A breadth-first search over credits. Each round goes from the newly reached actors to their films and on to
    the casts, so the pairs of actors within a film are never built. Whoever shares a film with an actor is one
    step further at most, so two levels tell who is new. Every level is written to the shared folder, and the search
    ends with the first empty one.
    """
    spark = films.sparkSession
    numbered = films.select(F.monotonically_increasing_id().alias("film"), F.col("actors._id").alias("cast"))
    casts = numbered.select("film", F.explode("cast").alias("actor"))
    credits = _written(casts.where(F.col("actor").isNotNull()).distinct(), "credits")
    actors = _written(credits.select("actor").distinct(), "actors")
    levels = fresh_path(spark, "separation")

    def level(n: int) -> DataFrame:
        return spark.read.schema("actor string").parquet(f"{levels}/separation={n}")

    actors.where(F.col("actor") == start).write.parquet(f"{levels}/separation=0")
    last = 0
    while not level(last).isEmpty():
        seen = credits.join(level(last), "actor", "left_semi").select("film").distinct()
        reached = credits.join(seen, "film", "left_semi").select("actor").distinct()
        for known in range(max(last - 1, 0), last + 1):
            reached = reached.join(level(known), "actor", "left_anti")
        last += 1
        reached.write.parquet(f"{levels}/separation={last}")
    found = spark.read.schema("actor string, separation int").parquet(levels)
    return actors.join(found, "actor", "left").select(F.col("actor").alias("idActeur"), "separation")


# ---- runs over Parquet tables under a root folder ---------------------------------------


def film_search_index_at(spark: SparkSession, root: str) -> DataFrame:
    return film_search_index(read_table(spark, root, "films"))


def artist_separation_at(spark: SparkSession, root: str, start: str = "nm000000017") -> DataFrame:
    return artist_separation(read_table(spark, root, "films"), start)
