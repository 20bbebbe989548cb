"""Streaming jobs run over the given tables: each table is read as the stream's input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcast.plans.common import INTERACTIONS_CTE
from reelcast.session import scratch_path
from reelcast.sources.tables import table_path
from reelcast.streaming import ingest


def ratings_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the ratings table as a stream into clean events and a quarantine; return the events."""
    root = scratch_path(spark, "ratings-stream")
    ingest.run_to_end(ingest.start_ratings_ingest(
        spark, table_path(folder, "ratings") + "*", f"{root}/out", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out/events")


def request_stream_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the request table as a stream, one row per request; return the responses."""
    root = scratch_path(spark, "request-stream")
    ingest.run_to_end(ingest.start_request_validation(
        spark, table_path(folder, "rec_requests") + "*", f"{root}/out", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out").select("request_id", "user_id", "top_k", "valid", "reason")


RATINGS_STREAM_INGEST_SQL = f"WITH {INTERACTIONS_CTE} SELECT user_id, movie_id, rating, ts FROM inter"

REQUEST_STREAM_VALIDATION_SQL = """WITH r AS (SELECT DISTINCT request_id, user_id, COALESCE(top_k, 10) AS top_k FROM rec_requests)
SELECT request_id, user_id, top_k::INTEGER AS top_k,
  COALESCE(user_id > 0, FALSE) AND top_k BETWEEN 1 AND 50 AS valid,
  CASE WHEN NOT COALESCE(user_id > 0, FALSE) THEN 'user_id' WHEN NOT top_k BETWEEN 1 AND 50 THEN 'top_k' END AS reason FROM r"""
