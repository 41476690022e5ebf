"""Film catalogue analyses over nested ``films`` records and ``artists``.

A film has a ``director`` map (``_id`` or, in some records, ``id``) and an ``actors`` list
of ``(_id, role)``. Most analyses look at US films only: ``country`` equal to 'USA'
exactly. Repeated film rows count each time.

Nested outputs (films per year or director, cast lists, filmographies) gather a group's
rows into one array. The array is the requested output, so its size is that of the group;
everything before the gathering -- filters, flattening, joins -- runs row by row in
parallel, and arrays are built per key after a partial-aggregation-friendly shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corbel import schemas
from corbel.operators.relational import cogroup, nest
from corbel.sources.tables import read_table

FILM_COLUMNS = [f.name for f in schemas.FILMS.fields]


def director_id():
    """The director's id: ``director['_id']``, or ``director['id']`` when ``_id`` is absent."""
    director = F.col("director")
    return F.when(F.map_contains_key(director, "_id"), director.getItem("_id")).otherwise(director.getItem("id"))


def films_in_country(films: DataFrame, country: str = "USA") -> DataFrame:
    """Film rows whose country equals ``country`` exactly, all columns."""
    return films.where(F.col("country") == country).select(*FILM_COLUMNS)


def us_films(films: DataFrame) -> DataFrame:
    return films_in_country(films, "USA")


def films_by_year(films: DataFrame) -> DataFrame:
    """US films nested by release year (NULL year is one group)."""
    return nest(us_films(films), F.col("year"), "year", "films", FILM_COLUMNS)


def films_by_director(films: DataFrame) -> DataFrame:
    """US films nested by director id (NULL is one group)."""
    return nest(us_films(films), director_id(), "director_id", "films", FILM_COLUMNS)


def film_roles(films: DataFrame) -> DataFrame:
    """One row per acting credit of a US film; a NULL or empty cast gives none."""
    return (
        us_films(films)
        .select(F.col("id").alias("idFilm"), F.inline("actors"))
        .select("idFilm", F.col("_id").alias("idActeur"), "role")
    )


def film_cast_details(films: DataFrame, artists: DataFrame) -> DataFrame:
    """Acting credits of US films joined to the artists table (unknown ids drop out)."""
    people = artists.select(F.col("id").alias("idActeur"), "first_name", "last_name", "birth_date")
    return film_roles(films).join(people, "idActeur").select(
        "idFilm", "idActeur", "first_name", "last_name", "birth_date", "role"
    )


FILM_CAST_DETAILS_SQL = """
SELECT f.id AS idFilm, f.actor._id AS idActeur, p.first_name, p.last_name, p.birth_date, f.actor.role AS role
FROM (SELECT id, unnest(actors) AS actor FROM films WHERE country = 'USA') f
JOIN artists p ON p.id = f.actor._id
"""


FILM_ROLES_SQL = """
SELECT f.id AS idFilm, f.actor._id AS idActeur, f.actor.role AS role
FROM (SELECT id, unnest(actors) AS actor FROM films WHERE country = 'USA') f
"""


def films_with_cast(films: DataFrame, artists: DataFrame) -> DataFrame:
    """Each US film row with the detailed cast rows of its id (an empty list when none)."""
    cast = nest(
        film_cast_details(films, artists),
        F.col("idFilm"),
        "idFilm",
        "actors",
        ["idActeur", "first_name", "last_name", "birth_date", "role"],
    )
    film_rows = us_films(films).select(F.col("id").alias("idFilm"), F.struct(*FILM_COLUMNS).alias("film"))
    empty = F.array().cast(cast.schema["actors"].dataType)
    return film_rows.join(cast, "idFilm", "left").select("idFilm", "film", F.coalesce("actors", empty).alias("actors"))


def films_played(films: DataFrame, artists: DataFrame) -> DataFrame:
    """Acting credits of known artists: ``idArtiste, idFilm, role``."""
    return film_cast_details(films, artists).select(F.col("idActeur").alias("idArtiste"), "idFilm", "role")


FILMS_PLAYED_SQL = """
SELECT f.actor._id AS idArtiste, f.id AS idFilm, f.actor.role AS role
FROM (SELECT id, unnest(actors) AS actor FROM films WHERE country = 'USA') f
JOIN artists p ON p.id = f.actor._id
"""


def films_directed(films: DataFrame) -> DataFrame:
    """Directing credits of US films: ``idArtiste`` (possibly NULL), ``idFilm``, ``title``."""
    return us_films(films).select(director_id().alias("idArtiste"), F.col("id").alias("idFilm"), "title")


FILMS_DIRECTED_SQL = """
SELECT CASE WHEN map_contains(director, '_id') THEN director['_id'] ELSE director['id'] END AS idArtiste,
       id AS idFilm, title
FROM films WHERE country = 'USA'
"""


def artist_filmography(films: DataFrame, artists: DataFrame) -> DataFrame:
    """Every artist and every credited id with the US films played and directed.

    A cogroup of artists by id, acting credits and directing credits by artist id: one
    row per id found in any input. Names come from one artists row of the id (the
    smallest (first_name, last_name) pair), NULL when the id has no artists row. Lists are
    empty, never NULL. NULL ids are grouped per input, so each input with NULL ids adds
    one row with a NULL id.
    """
    names = artists.groupBy(F.col("id").alias("idArtiste")).agg(
        F.min(F.struct("first_name", "last_name")).alias("name")
    )
    played = nest(films_played(films, artists), F.col("idArtiste"), "idArtiste", "filmsJoues", ["idFilm", "role"])
    directed = nest(films_directed(films), F.col("idArtiste"), "idArtiste", "filmsDiriges", ["idFilm", "title"])
    return cogroup("idArtiste", names, played, directed).select(
        "idArtiste",
        F.col("name.first_name").alias("first_name"),
        F.col("name.last_name").alias("last_name"),
        "filmsJoues",
        "filmsDiriges",
    )


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store one JSON object per row; refuses an existing folder by default."""
    df.write.mode(mode).json(path)


def _with_either_id(schema: T.StructType) -> T.StructType:
    """``schema`` plus a top-level ``_id``, for files that name the record id either way."""
    return T.StructType([*schema.fields, T.StructField("_id", T.StringType())])


def _read_json(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool) -> DataFrame:
    raw = spark.read.schema(_with_either_id(schema)).option("multiLine", multi_line).json(path)
    return raw.select(
        *[F.coalesce("id", "_id").alias("id") if f.name == "id" else F.col(f.name) for f in schema.fields]
    )


def read_films_json(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read film records with the declared nested schema (never inferred).

    The record id is read from ``id``, or from ``_id`` when a file names it that way.
    """
    return _read_json(spark, path, schemas.FILMS, multi_line)


def read_artists_json(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read artist records with the declared schema; ``id`` or ``_id`` gives the id."""
    return _read_json(spark, path, schemas.ARTISTS, multi_line)


def artist_filmography_job(spark: SparkSession, films_path: str, artists_path: str, output_path: str) -> DataFrame:
    """The film job: read both JSON inputs with their schemas, store filmographies as JSON lines."""
    result = artist_filmography(read_films_json(spark, films_path), read_artists_json(spark, artists_path))
    write_json_lines(result, output_path)
    return result


# ---- runs over Parquet tables under a root folder ---------------------------------------


def films_in_country_at(spark: SparkSession, root: str) -> DataFrame:
    return films_in_country(read_table(spark, root, "films"))


def films_by_year_at(spark: SparkSession, root: str) -> DataFrame:
    return films_by_year(read_table(spark, root, "films"))


def films_by_director_at(spark: SparkSession, root: str) -> DataFrame:
    return films_by_director(read_table(spark, root, "films"))


def film_roles_at(spark: SparkSession, root: str) -> DataFrame:
    return film_roles(read_table(spark, root, "films"))


def film_cast_details_at(spark: SparkSession, root: str) -> DataFrame:
    return film_cast_details(read_table(spark, root, "films"), read_table(spark, root, "artists"))


def films_with_cast_at(spark: SparkSession, root: str) -> DataFrame:
    return films_with_cast(read_table(spark, root, "films"), read_table(spark, root, "artists"))


def films_played_at(spark: SparkSession, root: str) -> DataFrame:
    return films_played(read_table(spark, root, "films"), read_table(spark, root, "artists"))


def films_directed_at(spark: SparkSession, root: str) -> DataFrame:
    return films_directed(read_table(spark, root, "films"))


def artist_filmography_at(spark: SparkSession, root: str) -> DataFrame:
    return artist_filmography(read_table(spark, root, "films"), read_table(spark, root, "artists"))
