"""Raw rating, user and movie files of a delivery.

``.dat`` files are headerless lines with fields joined by ``::``; ``.csv``
files are comma-separated with a header.  Columns are taken by position.
Movie files are in Latin-1, the others in UTF-8.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATINGS = "user_id bigint, movie_id bigint, rating float, ts bigint"
USERS = "user_id bigint, gender string, age int, occupation int, zip_code string"
MOVIES = "movie_id bigint, title string, genres string"


def read_delivered(spark: SparkSession, path: str, schema: str, encoding: str = "UTF-8") -> DataFrame:
    """Read a ``.dat`` or ``.csv`` file, or a folder so named, as typed rows; empty text is null.

    Text of ``.dat`` files comes back exactly as stored: quotes, backslashes
    and outer spaces have no meaning there.  Other suffixes are a ValueError.
    """
    kind = path.rstrip("/").rpartition(".")[2].lower()
    if kind == "dat":
        return spark.read.csv(path, schema, sep="::", encoding=encoding, quote="", escape="", header=False)
    if kind == "csv":
        return spark.read.csv(path, schema, encoding=encoding, escape='"', header=True)
    raise ValueError(f"neither a .dat nor a .csv file: {path}")


def import_delivery(spark: SparkSession, ratings: str, users: str, movies: str, target: str) -> DataFrame:
    """Write the three files as typed tables under ``target``; return every rating with its user and movie."""
    tables = {}
    for name, path, schema, encoding in (("ratings", ratings, RATINGS, "UTF-8"), ("users", users, USERS, "UTF-8"),
                                         ("movies", movies, MOVIES, "ISO-8859-1")):
        read_delivered(spark, path, schema, encoding).write.mode("errorifexists").parquet(f"{target}/{name}")
        tables[name] = spark.read.parquet(f"{target}/{name}")
    return tables["ratings"].join(tables["users"], "user_id", "left").join(tables["movies"], "movie_id", "left").select(
        "user_id", "movie_id", "rating", "ts", "gender", "age", "occupation", "zip_code", "title", "genres")
