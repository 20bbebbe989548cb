"""Rating events: validation, de-duplication and current ratings.

An *interaction* is a ratings row whose rating is one of 1..5 and whose ``ts``
is set; rows equal in (user_id, movie_id, rating, ts) are one event (replayed
deliveries).  Almost every job starts from this table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_KEY = ["user_id", "movie_id", "rating", "ts"]
VALID_RATINGS = [1.0, 2.0, 3.0, 4.0, 5.0]


def is_valid_rating(col: str = "rating"):
    return F.col(col).isin(VALID_RATINGS)


def valid_rows(ratings: DataFrame) -> DataFrame:
    """Rows with a rating in 1..5 and a timestamp, duplicates kept."""
    return ratings.where(is_valid_rating() & F.col("ts").isNotNull())


def interactions(ratings: DataFrame) -> DataFrame:
    """Distinct valid rating events ``(user_id, movie_id, rating, ts)``.

    The de-duplication is a hash aggregate with a map-side partial step, so a
    hot user or movie does not concentrate in one task.
    """
    return valid_rows(ratings).select(*EVENT_KEY).distinct()


def clean_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ratings into one clean row per event and a quarantine.

    The clean row keeps the earliest ``received_at`` of the event's copies and
    that copy's source (ties: the smallest source, null last).  The quarantine
    holds every invalid input row with a reason, 'rating' before 'ts'.
    """
    reason = (F.when(~is_valid_rating() | F.col("rating").isNull(), F.lit("rating"))
              .when(F.col("ts").isNull(), F.lit("ts")))
    tagged = ratings.withColumn("reason", reason)
    quarantine = tagged.where(F.col("reason").isNotNull())
    pick = F.min(F.struct(
        F.col("received_at"),
        F.col("source").isNull().alias("source_null"),
        F.col("source")))
    clean = (tagged.where(F.col("reason").isNull())
             .groupBy(*EVENT_KEY).agg(pick.alias("first"))
             .select(*EVENT_KEY, F.col("first.received_at").alias("received_at"),
                     F.col("first.source").alias("source")))
    return clean, quarantine


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Current rating of every (user, movie) pair over valid rows.

    The latest ``ts`` wins; ties go to the later ``received_at``, then the
    higher rating.  ``n_events`` counts distinct (rating, ts) pairs.  The
    result is the one-pass form of :func:`merge_latest_ratings`.
    """
    return present_latest_ratings(merge_latest_ratings(None, valid_rows(ratings)))


def _summaries(batch: DataFrame) -> DataFrame:
    best = F.max(F.struct("ts", "received_at", "rating"))
    return (batch.groupBy("user_id", "movie_id")
            .agg(best.alias("best"), F.min("ts").alias("first_ts"),
                 F.collect_set(F.struct("rating", "ts")).alias("events")))


def merge_latest_ratings(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of valid rating rows into the current-ratings state.

    The state keeps, per pair, the winning (ts, received_at, rating), the
    first ts and the set of distinct (rating, ts) events, so merging is
    associative, commutative and idempotent: any batching, any order and any
    replay give the same table.  The cost grows with the number of events, also
    where a pair has very many of them.
    """
    rows = batch.select("user_id", "movie_id", "rating", "ts", "received_at")
    if current is not None:
        # back to one row per event: hashing rows stays linear where comparing a pair's events with each other doesn't
        known = current.select("user_id", "movie_id", "best", F.explode("events").alias("event"))
        won = (F.col("event.ts") == F.col("best.ts")) & (F.col("event.rating") == F.col("best.rating"))
        rows = known.select("user_id", "movie_id", "event.rating", "event.ts",
                            F.when(won, F.col("best.received_at")).alias("received_at")).unionByName(rows)
    return _summaries(rows)


def present_latest_ratings(state: DataFrame) -> DataFrame:
    return state.select(
        "user_id", "movie_id", F.col("best.rating").alias("rating"), F.col("best.ts").alias("ts"),
        "first_ts", F.size("events").cast("long").alias("n_events"))
