"""Cases off the common path: carried columns, plans without reuse, missing baselines, equal users, long replies."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelcast.functions.ranking import rank_within
from reelcast.operators import  profile, rerank, training_log
from reelcast.sources import catalogue


def test_ranks_hold_with_more_columns_and_without_exchange_reuse(spark):
    rows = spark.range(60_000).select((F.col("id") % 3).alias("user"), F.xxhash64("id").alias("at"), F.md5(F.col("id").cast("string")).alias("more"))
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = rank_within(rows, ["user"], ["at"], count_col="n")
        found = ranked.groupBy("user").agg(F.min("rank"), F.max("rank"), F.countDistinct("rank"), F.min("n"), F.max("n")).collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert {tuple(r) for r in found} == {(u, 1, 20_000, 20_000, 20_000, 20_000) for u in range(3)}


def test_stability_without_the_baseline_run_has_null_ratios(spark):
    log = spark.sql("SELECT 'fm' AS run, CAST(id AS INT) AS step, 'grad_norm' AS metric, CAST(id AS DOUBLE) AS value, timestamp_seconds(id) AS logged_at FROM range(9)")
    (row,) = training_log.stability(log).collect()
    assert row["max"] == 8 and row["std_ratio"] is None and row["peak_ratio"] is None


def test_density_of_equally_active_users_is_null(spark):
    inter = spark.sql("SELECT id AS user_id, 1L AS movie_id, 5 AS rating, 0L AS ts FROM range(4)")
    assert {r["density"] for r in profile.activity_density(inter, 5).collect()} == {None}


def test_a_reply_of_any_length_is_read(spark):
    reply = "[" + ", ".join(map(str, range(1, 20_001))) + "]"
    (found,) = spark.createDataFrame([(reply,)], "reply string").select(F.regexp_extract_all("reply", F.lit(rerank.BRACKET_LIST), 0)).first()
    assert found == [reply]


def test_users_on_a_bin_edge_fall_into_the_upper_bin(spark):
    """With activities from 1 to 89, someone 33 above the least stands on the lower edge of bin 31."""
    inter = spark.sql("SELECT u AS user_id, id AS movie_id, 5 AS rating, 0L AS ts FROM (SELECT explode(array(1L, 34L, 89L)) AS u) JOIN range(89) ON id < u")
    assert {r["bin"] for r in profile.activity_histogram(inter).where("users > 0").collect()} == {1, 31, 80}


def test_titles_and_genres_lose_all_white_space_around_them(spark):
    (movie,) = catalogue.clean_catalogue(spark.createDataFrame([(1, "\t Heat (1995)\r\n", "\tdrama | Crime\n")], "movie_id long, title string, genres string")).collect()
    assert (movie["title"], movie["year"], movie["genres"]) == ("Heat (1995)", 1995, ["Drama", "Crime"])


def test_no_speed_up_without_the_second_run(spark):
    log = spark.sql("SELECT 'din_full' AS run, CAST(id AS INT) AS step, 'loss' AS metric, 9.0D - id AS value, timestamp_seconds(id) AS logged_at FROM range(9)")
    (row,) = training_log.convergence(log).collect()
    assert row["speedup"] is None
