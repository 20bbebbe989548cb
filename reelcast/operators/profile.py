"""Profiles of the interaction data: size, activity, popularity and the long tail.

Distributions are reduced to counts of counts (how many users have activity
a, how many movies have popularity n) before any ordering or percentile, so
the ordered part is bounded by the number of distinct counts, not by rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcast.functions.ranking import rank_within


def interaction_stats(inter: DataFrame) -> DataFrame:
    """Rows, users, movies, density, sparsity, mean activity and value ranges; without rows the shares and means are null."""
    base = inter.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("user_id").alias("n_users"),
        F.countDistinct("movie_id").alias("n_movies"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"),
        F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"))
    density = F.try_divide("n_rows", F.col("n_users").cast("double") * F.col("n_movies"))
    return base.select(
        "n_rows", "n_users", "n_movies", density.alias("density"), (1 - density).alias("sparsity"),
        F.try_divide("n_rows", "n_users").alias("rows_per_user"),
        F.try_divide("n_rows", "n_movies").alias("rows_per_movie"),
        "min_rating", "max_rating", "min_ts", "max_ts")


def user_activity(inter: DataFrame) -> DataFrame:
    return inter.groupBy("user_id").agg(F.count(F.lit(1)).alias("activity"))


def movie_counts(inter: DataFrame) -> DataFrame:
    return inter.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))


def _levels(df: DataFrame, value: str) -> DataFrame:
    return df.groupBy(F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("c"))


def activity_summary(inter: DataFrame, thresholds=(20, 50)) -> DataFrame:
    """Mean and median activity over users and the share of users below each threshold."""
    levels = _levels(user_activity(inter), "activity")
    total = F.sum("c")
    shares = [(F.sum(F.when(F.col("v") < t, F.col("c")).otherwise(0)) / total).alias(f"share_below_{t}")
              for t in thresholds]
    return levels.agg((F.sum(F.col("v") * F.col("c")) / total).alias("mean_activity"),
                      F.expr("percentile(v, 0.5, c)").alias("median_activity"), *shares)


def activity_histogram(inter: DataFrame, bins: int = 80) -> DataFrame:
    """Users per equal-width activity bin, the last bin closed; empty bins included."""
    levels = _levels(user_activity(inter), "activity")
    rng = levels.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.lit(bins), F.floor((F.col("v") - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))) + 1)).cast("int")
    counts = (levels.crossJoin(F.broadcast(rng))  # one row
              .groupBy(b.alias("bin")).agg(F.sum("c").alias("users")))
    grid = rng.select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select(F.col("bin").cast("int"),
                    (F.col("lo") + (F.col("bin") - 1) * width).cast("double").alias("lower"),
                    (F.col("lo") + F.col("bin") * width).cast("double").alias("upper"),
                    F.coalesce("users", F.lit(0)).cast("long").alias("users")))


def activity_density(inter: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of activity on an even grid from min to max.

    Bandwidth h = s * n^(-1/5) with s the sample deviation over users.  Each
    distinct activity value contributes its user count times the kernel at
    every grid point; densities are null when h is 0 or undefined.
    """
    levels = _levels(user_activity(inter), "activity")
    stats = levels.agg(
        F.sum("c").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"),
        F.sum(F.col("c") * F.col("v")).alias("s1"), F.sum(F.col("c") * F.col("v") * F.col("v")).alias("s2"))
    n = F.col("n").cast("double")
    var = F.try_divide(F.col("s2") - F.try_divide(F.col("s1") * F.col("s1"), n), n - 1)
    stats = stats.select("n", "lo", "hi", F.when(var.isNotNull(), F.sqrt(F.greatest(var, F.lit(0.0))) * F.pow(n, -0.2)).alias("h"))
    step = F.when(F.lit(points) > 1, (F.col("hi") - F.col("lo")) / F.lit(points - 1)).otherwise(F.lit(0.0))
    grid_x = F.col("lo") + F.col("point") * step
    contrib = (levels.crossJoin(F.broadcast(stats))  # one row
               .select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
               .select("point", "n", "h", grid_x.alias("x"),
                       (F.col("c") * F.exp(-0.5 * F.pow(F.try_divide(grid_x - F.col("v"), F.col("h")), 2))).alias("k")))
    dens = F.try_divide(F.sum("k"), F.first("n") * F.first("h") * F.lit((2 * 3.141592653589793) ** 0.5))
    out = contrib.groupBy("point").agg(F.first("x").alias("x"), F.first("h").alias("h"), dens.alias("density"))
    return out.select(F.col("point").cast("int"), F.col("x").cast("double"),
                      F.when(F.col("h") > 0, F.col("density")).alias("density"))


def popularity_curve(inter: DataFrame, movies: DataFrame) -> DataFrame:
    """Per rated movie: count, rank (count desc, id asc), cumulative share and title.

    The cumulative sum at rank r is the total of all movies with a higher
    count plus (r - their number) * own count, so only the table of distinct
    counts needs a running sum.
    """
    counts = movie_counts(inter)
    ranked = rank_within(counts, [], [F.desc("n"), F.asc("movie_id")], rank_col="rank")
    levels = _levels(counts, "n")
    # one row per distinct count value: at most about sqrt(2 * rows) of them, so one ordered task suffices
    w = Window.orderBy(F.desc("v")).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select(
        F.col("v").alias("n"),
        F.coalesce(F.sum(F.col("v") * F.col("c")).over(w), F.lit(0)).alias("s_higher"),
        F.coalesce(F.sum("c").over(w), F.lit(0)).alias("m_higher"))
    total = counts.agg(F.sum("n").alias("total"))
    cum = F.col("s_higher") + (F.col("rank") - F.col("m_higher")) * F.col("n")
    return (ranked.join(levels, "n").crossJoin(F.broadcast(total))  # one row
            .join(movies.select("movie_id", "title"), "movie_id", "left")
            .select("movie_id", "n", "rank", (cum / F.col("total")).alias("cum_share"), "title"))


def head_share(inter: DataFrame, fractions=(0.1, 0.2, 0.3)) -> DataFrame:
    """Share of interactions taken by the top floor(N * p) movies, per fraction p."""
    counts = movie_counts(inter)
    ranked = rank_within(counts, [], [F.desc("n"), F.asc("movie_id")], rank_col="rank", count_col="n_movies")
    heads = [F.sum(F.when(F.col("rank") <= F.floor(F.col("n_movies") * F.lit(float(p))), F.col("n"))
                   .otherwise(0)).alias(f"h{i}") for i, p in enumerate(fractions)]
    agg = ranked.agg(F.first("n_movies").alias("n_movies"), F.sum("n").alias("total"), *heads)
    rows = []
    for i, p in enumerate(fractions):
        head_items = F.floor(F.col("n_movies") * F.lit(float(p))).cast("long")
        rows.append(agg.select(
            F.lit(float(p)).alias("fraction"), head_items.alias("head_items"),
            (F.col(f"h{i}") / F.col("total")).alias("head_share"),
            (F.col("n_movies") - head_items).cast("long").alias("tail_items"),
            (1 - F.col(f"h{i}") / F.col("total")).alias("tail_share")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def popular_items(inter: DataFrame, movies: DataFrame, n: int = 5) -> DataFrame:
    """The n most and n least rated movies (ties by id), with titles."""
    counts = movie_counts(inter)
    most = counts.orderBy(F.desc("n"), F.asc("movie_id")).limit(n).withColumn("direction", F.lit("most"))
    least = counts.orderBy(F.asc("n"), F.asc("movie_id")).limit(n).withColumn("direction", F.lit("least"))
    both = most.unionByName(least)
    order = F.when(F.col("direction") == "most", -F.col("n")).otherwise(F.col("n"))
    w = Window.partitionBy("direction").orderBy(order, "movie_id")  # at most n rows per direction
    return (both.withColumn("rank", F.row_number().over(w).cast("int"))
            .join(movies.select("movie_id", "title"), "movie_id", "left")
            .select("direction", "rank", "movie_id", "n", "title"))
