"""Time-ordered splits of each user's interactions.

A user's interactions are ordered by (ts, movie_id, rating), which is total on
distinct events.  Numbering uses :func:`rank_within`, so a user holding a large
share of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.functions.ranking import rank_within

USER_ORDER = ["ts", "movie_id", "rating"]


def number_interactions(inter: DataFrame, seq_col: str = "seq", count_col: str = "n") -> DataFrame:
    """Add seq = 1..n per user in time order and the user's total n."""
    return rank_within(inter, ["user_id"], USER_ORDER, rank_col=seq_col, count_col=count_col)


def split_leave_last(inter: DataFrame, n_test: int = 1) -> DataFrame:
    """'train' if seq <= n - n_test, else 'test'; a user with at most n_test rows is all test."""
    numbered = number_interactions(inter)
    return (numbered.withColumn("split", F.when(F.col("seq") <= F.col("n") - n_test, "train")
                                .otherwise("test"))
            .withColumn("seq", F.col("seq").cast("int")))


def split_ratio(inter: DataFrame, test_ratio: float = 0.2) -> DataFrame:
    """'train' if seq <= n * (1 - test_ratio), in double precision, else 'test'."""
    keep = F.col("n").cast("double") * F.lit(float(1.0 - float(test_ratio)))
    return (number_interactions(inter)
            .withColumn("split", F.when(F.col("seq").cast("double") <= keep, "train").otherwise("test")))


def split_three_way(numbered: DataFrame, val_ratio: float = 0.1, test_ratio: float = 0.1,
                    seq_col: str = "sample_seq", count_col: str = "n_samples") -> DataFrame:
    """Assign 'train', 'validation' or 'test' to a user's numbered samples.

    nt = max(1, ceil(n * test_ratio)), nv = max(1, ceil(n * val_ratio)); the
    last nt samples are test, the nv before them validation; if n <= nt + nv
    every sample is train.
    """
    n = F.col(count_col).cast("double")
    nt = F.greatest(F.lit(1), F.ceil(n * F.lit(float(test_ratio))))
    nv = F.greatest(F.lit(1), F.ceil(n * F.lit(float(val_ratio))))
    seq = F.col(seq_col)
    total = F.col(count_col)
    split = (F.when(total <= nt + nv, "train")
             .when(seq > total - nt, "test")
             .when(seq > total - nt - nv, "validation")
             .otherwise("train"))
    return numbered.withColumn("split", split)


def last_interactions(inter: DataFrame) -> DataFrame:
    """Each user's last interaction (by ts, movie_id, rating) and the user's count n.

    One grouped maximum with a map-side partial step: a hot user costs one
    partial row per task, not a sorted partition.
    """
    return (inter.groupBy("user_id")
            .agg(F.max(F.struct(*USER_ORDER)).alias("_last"), F.count(F.lit(1)).alias("n"))
            .select("user_id", F.col("_last.movie_id").alias("movie_id"), F.col("_last.rating").alias("rating"),
                    F.col("_last.ts").alias("ts"), "n"))


def leave_last_parts(inter: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(train, test) of the leave-last split without numbering rows.

    Test is each user's last interaction; train is every other interaction,
    found with an anti-join on the event key.  Equal to
    :func:`split_leave_last` with ``n_test = 1`` for distinct interactions.
    """
    last = last_interactions(inter)
    test = last.select("user_id", "movie_id", "rating", "ts")
    train = inter.join(test, ["user_id", "movie_id", "rating", "ts"], "left_anti")
    return train, test


def truth_of_last(inter: DataFrame) -> DataFrame:
    """Ground truth of the leave-last split by aggregation: the last movie of users with a training row."""
    return last_interactions(inter).where(F.col("n") >= 2).select("user_id", "movie_id")


def single_interaction_users(inter: DataFrame) -> DataFrame:
    """Cold users of the leave-last split: users whose only interaction is held out."""
    return last_interactions(inter).where(F.col("n") == 1).select("user_id")


def ground_truth(split: DataFrame) -> DataFrame:
    """Distinct held-out movies of test users that also have training rows."""
    train_users = split.where(F.col("split") == "train").select("user_id").distinct()
    return (split.where(F.col("split") == "test")
            .join(train_users, "user_id", "left_semi")
            .select("user_id", "movie_id").distinct())


def cold_users(split: DataFrame) -> DataFrame:
    """Test users without any training row."""
    train_users = split.where(F.col("split") == "train").select("user_id")
    return (split.where(F.col("split") == "test").select("user_id").distinct()
            .join(train_users, "user_id", "left_anti"))


def split_summary(split: DataFrame) -> DataFrame:
    """Rows, share of all rows, users and movies per split."""
    per_split = split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("movie_id").alias("movies"))
    total = per_split.agg(F.sum("rows").alias("total"))
    return (per_split.crossJoin(F.broadcast(total))
            .select("split", "rows", (F.col("rows") / F.col("total")).alias("share"), "users", "movies"))
