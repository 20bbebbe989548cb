"""Cleaning of the movie catalogue and the user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.functions.text import NO_GENRES, genre_tokens, strip

AGE_GROUPS = [1, 18, 25, 35, 45, 50, 56]  # the profile form's age-group codes


def _title_case(token: F.Column) -> F.Column:
    """Lower-case, then upper-case the first letter and each letter after a hyphen."""
    parts = F.split(F.lower(token), "-", -1)
    return F.array_join(F.transform(parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, F.lit(2), F.length(p)))), "-")


def clean_catalogue(movies: DataFrame) -> DataFrame:
    """Trimmed title, release year from a final '(dddd)', and a clean genre list."""
    title = strip("title")
    year = F.regexp_extract(title, r"\((\d{4})\)$", 1)
    tokens = F.filter(genre_tokens("genres"), lambda t: F.lower(t) != NO_GENRES)
    return movies.select(
        "movie_id", title.alias("title"),
        F.when(year != "", year.cast("int")).alias("year"),
        F.array_distinct(F.transform(tokens, _title_case)).alias("genres"))


def clean_viewers(viewers: DataFrame) -> DataFrame:
    """Gender M, F or unknown; known age groups; occupations 0..20; five-digit postal codes."""
    g = F.upper(F.trim(F.col("gender")))
    z = F.trim(F.col("zip_code"))
    return viewers.select(
        "user_id",
        F.when(g.isin("M", "F"), g).otherwise(F.lit("unknown")).alias("gender"),
        F.when(F.col("age").isin(AGE_GROUPS), F.col("age")).alias("age"),
        F.when(F.col("occupation").between(0, 20), F.col("occupation")).alias("occupation"),
        F.when(z.rlike("^[0-9]{5}"), F.substring(z, 1, 5)).alias("zip5"))
