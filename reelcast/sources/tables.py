"""Readers of the service's raw tables.

Every table is one Parquet data set ``<folder>/<name>.parquet``.  Readers
select only the columns a job needs so that column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "ratings", "rating_lines", "movies", "viewers", "feature_records", "rec_requests",
    "recall_lists", "ranked_lists", "model_replies", "train_log", "movie_vectors",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Read one raw table; ``columns`` narrows the scan."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df
