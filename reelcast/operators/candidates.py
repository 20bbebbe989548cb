"""Candidate lists of the retrieval channels and their evaluation.

Channels write one row per run: ``(channel, user_id, items, generated_at)``.
Only the latest run of a (channel, user) counts: the latest ``generated_at``,
ties the longer list, then the lexicographically smaller list.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcast.functions.ranking import rank_within
from reelcast.session import scratch_path

CHANNEL_PRIORITY = ["als", "semantic", "popular"]  # merge tie-break order


def latest_runs(recall_lists: DataFrame) -> DataFrame:
    """One row per (channel, user_id): the run that counts, with its raw items."""
    order = F.struct(
        (-F.unix_micros(F.col("generated_at").cast("timestamp"))).alias("t"),
        (-F.size("items")).alias("len"),
        F.col("items").alias("items"))
    return (recall_lists.groupBy("channel", "user_id").agg(F.min(order).alias("run"))
            .select("channel", "user_id", F.col("run.items").alias("items")))


def clean_items(items: str | F.Column = "items", k: int | None = 50) -> F.Column:
    """Nulls dropped, later repeats dropped, order kept, cut to the first k."""
    c = F.col(items) if isinstance(items, str) else items
    out = F.array_distinct(F.filter(c, lambda x: x.isNotNull()))
    return F.slice(out, 1, k) if k else out


def clean_lists(recall_lists: DataFrame, k: int = 50) -> DataFrame:
    return latest_runs(recall_lists).select("channel", "user_id", clean_items("items", k).alias("items"))


def long_form(recall_lists: DataFrame) -> DataFrame:
    """One row per non-null element of the latest runs; rank is the stored 1-based position."""
    return (latest_runs(recall_lists)
            .select("channel", "user_id", F.posexplode("items").alias("pos", "movie_id"))
            .where(F.col("movie_id").isNotNull())
            .select("channel", "user_id", (F.col("pos") + 1).cast("int").alias("rank"), "movie_id"))


def exposures(lists: DataFrame) -> DataFrame:
    """(channel, movie_id, exposure): the number of a channel's lists holding the movie."""
    return (lists.select("channel", F.explode("items").alias("movie_id"))
            .groupBy("channel", "movie_id").agg(F.count(F.lit(1)).alias("exposure")))


def recall_at_k(lists: DataFrame, truth: DataFrame, k: int = 50) -> DataFrame:
    """Mean per-user recall of each channel over users having truth and a list.

    Users without a list are skipped; a channel without such users scores 0.
    """
    truth_sets = truth.groupBy("user_id").agg(F.collect_set("movie_id").alias("truth"))
    per_user = (lists.join(truth_sets, "user_id")
                .select("channel",
                        (F.size(F.array_intersect(F.slice("items", 1, k), F.col("truth")))
                         / F.size("truth")).alias("recall")))
    scored = per_user.groupBy("channel").agg(F.avg("recall").alias("recall"),
                                             F.count(F.lit(1)).alias("n_users"))
    channels = lists.select("channel").distinct()
    return (channels.join(scored, "channel", "left")
            .select("channel", F.coalesce("recall", F.lit(0.0)).alias("recall"),
                    F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users")))


def coverage(lists: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct recommended catalogue movies over the catalogue size, per channel."""
    catalogue = movies.select("movie_id")
    size = catalogue.agg(F.count(F.lit(1)).alias("n_catalogue"))
    covered = (lists.select("channel", F.explode("items").alias("movie_id")).distinct()
               .join(catalogue.distinct(), "movie_id", "left_semi")
               .groupBy("channel").agg(F.count(F.lit(1)).alias("n_recommended")))
    out = (lists.select("channel").distinct().join(covered, "channel", "left")
           .crossJoin(F.broadcast(size))  # one row
           .withColumn("n_recommended", F.coalesce("n_recommended", F.lit(0)).cast("long"))
           .withColumn("coverage", F.col("n_recommended") / F.col("n_catalogue")))
    return out.select("channel", "n_recommended", "coverage",
                      (1 - F.col("coverage")).alias("zero_exposure"))


def exposure_gini(lists: DataFrame) -> DataFrame:
    """Gini of exposure counts per channel, over movies exposed at least once.

    Sorted ascending, y_1..y_n: 2 * sum(i * y_i) / (n * sum y) - (n + 1) / n.
    Equal exposures form a block whose positions p+1..p+c sum to
    c*p + c(c+1)/2, so only counts of counts are ordered.
    """
    exp = exposures(lists)
    levels = exp.groupBy("channel", "exposure").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("channel").orderBy("exposure").rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.withColumn("p", F.coalesce(F.sum("c").over(w), F.lit(0)))
    contrib = F.col("exposure") * (F.col("c") * F.col("p") + F.col("c") * (F.col("c") + 1) / 2)
    agg = levels.groupBy("channel").agg(
        F.sum(contrib).alias("s_iy"), F.sum(F.col("c") * F.col("exposure")).alias("s_y"),
        F.sum("c").alias("n"))
    gini = (2 * F.col("s_iy") / (F.col("n") * F.col("s_y")) - (F.col("n") + 1) / F.col("n"))
    scored = agg.select("channel", gini.alias("gini"), F.col("n").cast("long").alias("n_items"))
    return (lists.select("channel").distinct().join(scored, "channel", "left")
            .select("channel", F.coalesce("gini", F.lit(0.0)).alias("gini"),
                    F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items")))


def compare_channels(lists: DataFrame, movies: DataFrame, baseline: str = "popular") -> DataFrame:
    """Coverage and Gini per channel with differences from the baseline, in points."""
    both = (coverage(lists, movies).select("channel", "coverage")
            .join(exposure_gini(lists).select("channel", "gini"), "channel"))
    base = both.where(F.col("channel") == baseline).select(
        F.col("coverage").alias("b_cov"), F.col("gini").alias("b_gini"))
    return (both.join(F.broadcast(base), how="left", on=F.lit(True))  # at most one row
            .select("channel", "coverage", "gini",
                    (100 * (F.col("coverage") - F.col("b_cov"))).alias("coverage_delta_pts"),
                    (100 * (F.col("gini") - F.col("b_gini"))).alias("gini_delta_pts")))


def user_alignment(recall_lists: DataFrame, a: str = "als", b: str = "semantic") -> DataFrame:
    """Users in both channels, only in a, only in b, and whether the sets agree."""
    users = recall_lists.where(F.col("channel").isin(a, b)).select("channel", "user_id").distinct()
    flags = users.groupBy("user_id").agg(
        F.max((F.col("channel") == a).cast("int")).alias("in_a"),
        F.max((F.col("channel") == b).cast("int")).alias("in_b"))
    return flags.agg(
        F.count_if((F.col("in_a") == 1) & (F.col("in_b") == 1)).alias("both"),
        F.count_if((F.col("in_a") == 1) & (F.col("in_b") == 0)).alias("only_als"),
        F.count_if((F.col("in_a") == 0) & (F.col("in_b") == 1)).alias("only_semantic"),
    ).withColumn("aligned", (F.col("only_als") == 0) & (F.col("only_semantic") == 0))


def _channel_item_flags(lists: DataFrame, a: str, b: str) -> DataFrame:
    items = (lists.where(F.col("channel").isin(a, b))
             .select("channel", F.explode("items").alias("movie_id")).distinct())
    return items.groupBy("movie_id").agg(
        F.max((F.col("channel") == a).cast("int")).alias("in_a"),
        F.max((F.col("channel") == b).cast("int")).alias("in_b"))


def item_overlap(lists: DataFrame, a: str = "als", b: str = "semantic") -> DataFrame:
    """Movies recommended by both channels and by only one, with the Jaccard index."""
    flags = _channel_item_flags(lists, a, b)
    out = flags.agg(
        F.count_if((F.col("in_a") == 1) & (F.col("in_b") == 1)).alias("shared"),
        F.count_if((F.col("in_a") == 1) & (F.col("in_b") == 0)).alias("only_als"),
        F.count_if((F.col("in_a") == 0) & (F.col("in_b") == 1)).alias("only_semantic"))
    union = F.col("shared") + F.col("only_als") + F.col("only_semantic")
    return out.withColumn("jaccard", F.when(union > 0, F.col("shared") / union).otherwise(F.lit(0.0)))


def exclusive_items(lists: DataFrame, movies: DataFrame, n: int = 15,
                    a: str = "als", b: str = "semantic") -> DataFrame:
    """The n lowest movie ids that only channel a recommends, with titles."""
    only_a = (_channel_item_flags(lists, a, b)
              .where((F.col("in_a") == 1) & (F.col("in_b") == 0))
              .select("movie_id").orderBy("movie_id").limit(n))  # a top-n report
    titled = only_a.join(movies.select("movie_id", "title"), "movie_id", "left")
    ranked = titled.withColumn("rank", F.row_number().over(Window.orderBy("movie_id")).cast("int"))  # n rows
    title = F.coalesce(F.col("title"), F.format_string("Unknown (%d)", F.col("movie_id")))
    return ranked.select("rank", "movie_id", title.alias("title"))


def exposure_curve(lists: DataFrame) -> DataFrame:
    """Per channel, each exposed movie's exposure and its rank (most exposed first)."""
    exp = exposures(lists)
    return rank_within(exp, ["channel"], [F.desc("exposure"), F.asc("movie_id")], rank_col="rank")


def merge_candidates(recall_lists: DataFrame, k: int = 100,
                     priority: Sequence[str] = tuple(CHANNEL_PRIORITY)) -> DataFrame:
    """Up to k distinct movies per user over all channels' latest lists.

    A movie's best entry is its lowest 1-based position over channels (a
    repeat inside a list keeps its first position; nulls keep their place),
    ties by channel priority.  Order: (best position, priority, movie_id).
    """
    prio = F.array_position(F.array(*[F.lit(c) for c in priority]), F.col("channel"))
    prio = F.when(prio == 0, F.lit(len(priority) + 1)).otherwise(prio)
    entries = (long_form(recall_lists)
               .groupBy("channel", "user_id", "movie_id").agg(F.min("rank").alias("pos"))
               .withColumn("prio", prio))
    best = (entries.groupBy("user_id", "movie_id")
            .agg(F.min(F.struct("pos", "prio", "channel")).alias("b"))
            .select("user_id", "movie_id", "b.*"))
    # a user's entries are bounded by the channels' list lengths
    w = Window.partitionBy("user_id").orderBy("pos", "prio", "movie_id")
    return (best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "channel",
                    F.col("pos").cast("int").alias("channel_rank")))


def exclude_seen(lists: DataFrame, seen: DataFrame, k: int = 50) -> DataFrame:
    """Drop movies the user has seen, then keep the first k (rank renumbered).

    ``lists``: (user_id, items) already cleaned of nulls and repeats, uncut.
    ``seen``: distinct (user_id, movie_id).
    """
    exploded = lists.select("user_id", F.posexplode("items").alias("pos", "movie_id"))
    kept = exploded.join(seen, ["user_id", "movie_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy("pos")  # bounded by the list length
    return (kept.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int").alias("rank"), "movie_id"))


def by_viewers(seen: DataFrame) -> DataFrame:
    """Movies by falling number of viewers, ties by id: movie_id and ``place`` from 1.  ``seen``: distinct (user_id, movie_id)."""
    viewers = seen.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    return rank_within(viewers, [], [F.desc("n"), F.asc("movie_id")], rank_col="place").select("movie_id", "place")


def popular_unseen(users: DataFrame, seen: DataFrame, k: int = 50, ranked: DataFrame | None = None) -> DataFrame:
    """The first ``k`` movies of ``ranked`` that each of ``users`` has not rated: user_id, movie_id, place.

    ``ranked`` has movie_id and ``place``, by default those of `by_viewers`.
    Each user's free places are looked up among the first 2k; only users who
    have seen too many of these look further, so no place gathers all users.
    """
    spark = users.sparkSession
    root = scratch_path(spark, "popular-unseen")
    (by_viewers(seen) if ranked is None else ranked).select("movie_id", F.col("place").cast("long").alias("place")).write.parquet(f"{root}/ranked")
    ranked = spark.read.parquet(f"{root}/ranked")
    users.select("user_id").distinct().write.parquet(f"{root}/open-0")
    seen.join(users.select("user_id").distinct(), "user_id", "left_semi").join(ranked, "movie_id").select("user_id", "place").write.parquet(f"{root}/taken")
    waiting, taken = spark.read.parquet(f"{root}/open-0"), spark.read.parquet(f"{root}/taken")
    found, depth, total = [], 2 * k, ranked.count()
    while True:
        places = F.sequence(F.lit(1).cast("long"), F.lit(min(depth, total)).cast("long")) if total else F.array().cast("array<bigint>")
        mine = taken.where(F.col("place") <= depth).groupBy("user_id").agg(F.collect_set("place").alias("places"))  # up to ``depth``
        free = F.slice(F.array_except(places, F.coalesce("places", F.array().cast("array<bigint>"))), 1, k)
        waiting.join(mine, "user_id", "left").select("user_id", free.alias("free")).write.parquet(f"{root}/free-{depth}")
        looked = spark.read.parquet(f"{root}/free-{depth}")
        last = depth >= total
        first = ranked.where(F.col("place") <= depth)
        chosen = looked.where(F.lit(last) | (F.size("free") == k)).select("user_id", F.explode("free").alias("place"))
        found.append(chosen.join(F.broadcast(first) if depth <= 1_000_000 else first, "place").select("user_id", "movie_id", "place"))
        waiting = looked.where(F.size("free") < k).select("user_id")
        if last or not waiting.limit(1).count():
            return reduce(DataFrame.union, found)
        depth *= 8


def fusion_gain(lists: DataFrame, truth: DataFrame) -> DataFrame:
    """Held-out movies that each channel finds, that it alone finds, and that all find together.

    ``lists``: (channel, user_id, items), one row a channel and user.
    ``truth``: one held-out (user_id, movie_id) a user.  Users with a held-out
    movie and a list of any channel, even an empty one, are counted.
    """
    n_users = truth.join(lists.select("user_id"), "user_id", "left_semi").agg(F.count(F.lit(1)).alias("n_users"))
    hits = (lists.join(truth, "user_id").where(F.array_contains("items", F.col("movie_id")))
            .groupBy("user_id").agg(F.collect_set("channel").alias("found_by")))  # a few channels
    fused = hits.agg(F.count(F.lit(1)).alias("fused_hits"))
    per_channel = (hits.select(F.explode("found_by").alias("channel"), F.size("found_by").alias("n"))
                   .groupBy("channel").agg(F.count(F.lit(1)).alias("hits"), F.count_if(F.col("n") == 1).alias("only_hits")))
    share = lambda c: F.coalesce(F.try_divide(F.col(c), F.col("n_users")), F.lit(0.0))
    return (lists.select("channel").distinct().join(per_channel, "channel", "left").fillna(0, ["hits", "only_hits"])
            .crossJoin(F.broadcast(n_users)).crossJoin(F.broadcast(fused))  # one row each
            .select("channel", "n_users", "hits", "only_hits", "fused_hits",
                    share("hits").alias("recall"), share("fused_hits").alias("fused_recall")))


def ndcg_at_k(lists: DataFrame, truth: DataFrame, k: int = 50) -> DataFrame:
    """Mean NDCG@k of each channel over users having truth and a list.

    A hit at 1-based position p adds 1 / log2(p + 1); the ideal places all
    truth movies first, min(|truth|, k) of them.  Users without a list are
    skipped; a channel without such users scores 0.
    """
    sizes = truth.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_truth"))
    scored = lists.join(sizes, "user_id")
    hits = (scored.select("channel", "user_id", F.posexplode(F.slice("items", 1, k)).alias("p", "movie_id"))
            .join(truth.select("user_id", "movie_id").distinct(), ["user_id", "movie_id"])
            .groupBy("channel", "user_id").agg(F.sum(1.0 / F.log2(F.col("p") + 2.0)).alias("dcg")))
    ideal = F.aggregate(F.sequence(F.lit(1), F.least(F.col("n_truth"), F.lit(k)).cast("int")), F.lit(0.0),
                        lambda acc, i: acc + 1.0 / F.log2(i + 1.0))
    per_user = (scored.select("channel", "user_id", ideal.alias("idcg"))
                .join(hits, ["channel", "user_id"], "left")
                .select("channel", (F.coalesce("dcg", F.lit(0.0)) / F.col("idcg")).alias("ndcg")))
    per_channel = per_user.groupBy("channel").agg(F.avg("ndcg").alias("ndcg"), F.count(F.lit(1)).alias("n_users"))
    return (lists.select("channel").distinct().join(per_channel, "channel", "left")
            .select("channel", F.coalesce("ndcg", F.lit(0.0)).alias("ndcg"),
                    F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users")))
