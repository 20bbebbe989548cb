"""Shared inputs of the jobs: the interaction table and its SQL twin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcast.operators.interactions import interactions
from reelcast.sources.tables import read_table


def load_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid rating events of the ratings table in ``folder``."""
    return interactions(read_table(spark, folder, "ratings", "user_id", "movie_id", "rating", "ts"))


# The same definitions in SQL, for the SQL statements that check the jobs over the raw tables.
INTERACTIONS_CTE = """inter AS (
  SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings
  WHERE rating IN (1, 2, 3, 4, 5) AND ts IS NOT NULL)"""

NUMBERED_CTE = INTERACTIONS_CTE + """,
numbered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ts, movie_id, rating) AS seq,
         COUNT(*) OVER (PARTITION BY user_id) AS n
  FROM inter),
split AS (
  SELECT *, CASE WHEN seq <= n - 1 THEN 'train' ELSE 'test' END AS split FROM numbered)"""
