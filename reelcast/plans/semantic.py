"""The semantic channel: movie and user texts, their encoding and cosine search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.operators import candidates as cand
from reelcast.operators import encoding
from reelcast.operators import splits
from reelcast.operators import vectors as vec
from reelcast.plans.channels import write_candidate_lists
from reelcast.plans.common import NUMBERED_CTE, load_interactions
from reelcast.plans.splitting import snapshot_or_build
from reelcast.session import scratch_path
from reelcast.sources.tables import read_table

TOP_K = 50


def _movies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movies", "movie_id", "title", "genres")


def _train(spark: SparkSession, folder: str) -> DataFrame:
    train, _ = splits.leave_last_parts(load_interactions(spark, folder))
    return train


def item_text(spark: SparkSession, folder: str) -> DataFrame:
    """The encoder text of every catalogue movie."""
    return encoding.item_text(_movies(spark, folder))


def user_text(spark: SparkSession, folder: str) -> DataFrame:
    """The encoder query text of every user: the last fifty training movies."""
    return encoding.user_text(_train(spark, folder), _movies(spark, folder))


def embed_texts(spark: SparkSession, folder: str, make_encoder=None) -> DataFrame:
    """Movie and user texts encoded to 128 floats, tagged with their side."""
    items = encoding.embed(item_text(spark, folder), "movie_id", make_encoder).select(
        F.lit("movie").alias("side"), F.col("movie_id").alias("id"), "vector")
    users = encoding.embed(user_text(spark, folder), "user_id", make_encoder).select(
        F.lit("user").alias("side"), F.col("user_id").alias("id"), "vector")
    return items.unionByName(users)


def semantic_candidates(spark: SparkSession, folder: str, make_encoder=None, k: int = TOP_K,
                        snapshot_path: str | None = None) -> DataFrame:
    """Fifty movies per user by cosine of encoded texts; lists and recall are written beside them.

    Users need both a history and a held-out movie.  Seen movies are not
    removed, as the channel ranks the whole catalogue.  The split is that of
    the snapshot in ``snapshot_path``, which other channels can share; it is
    built if it is missing.
    """
    root = scratch_path(spark, "semantic")
    snapshot = snapshot_or_build(spark, folder, snapshot_path or f"{root}/snapshot")
    train, movies = snapshot["train"], snapshot["movies"]
    truth = snapshot["test"].select("user_id", "movie_id").join(train.select("user_id").distinct(), "user_id", "left_semi")
    users = encoding.user_text(train, movies).join(truth.select("user_id").distinct(), "user_id", "left_semi")
    item_vecs = vec.unit_vectors(encoding.embed(encoding.item_text(movies), "movie_id", make_encoder))
    user_vecs = vec.unit_vectors(encoding.embed(users, "user_id", make_encoder), "user_id")
    item_vecs.write.mode("errorifexists").parquet(f"{root}/item_vectors")
    user_vecs.write.mode("errorifexists").parquet(f"{root}/user_vectors")
    items = spark.read.parquet(f"{root}/item_vectors").select(F.col("movie_id").alias("iid"), "vector")
    queries = spark.read.parquet(f"{root}/user_vectors").select(F.col("user_id").alias("qid"), "vector")
    top = vec.block_top_k(queries, items, k, exclude_self=False)
    top.write.mode("errorifexists").parquet(f"{root}/candidates")
    found = spark.read.parquet(f"{root}/candidates").select(
        F.col("qid").alias("user_id"), "rank", F.col("iid").alias("movie_id"), "score")
    lists = (found.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("rank", "movie_id"))).alias("r"))
             .select(F.lit("semantic").alias("channel"), "user_id", F.col("r.movie_id").alias("items")))
    write_candidate_lists(lists, f"{root}/lists")
    cand.recall_at_k(lists, truth, k).write.mode("errorifexists").json(f"{root}/recall")
    return found


ITEM_TEXT_SQL = """SELECT movie_id, 'Represent this movie for retrieval:' || ' title=' || COALESCE(trim(title), '')
  || ' genre=' || COALESCE(genres, '') AS text FROM movies"""

USER_TEXT_SQL = f"""WITH {NUMBERED_CTE},
t AS (SELECT user_id, movie_id, seq, n - 1 AS m FROM numbered WHERE seq <= n - 1),
r AS (SELECT t.user_id, t.seq, 'title=' || COALESCE(trim(m.title), '') || ' genre=' || COALESCE(m.genres, '') AS piece
  FROM t JOIN movies m USING (movie_id) WHERE t.seq > t.m - 50)
SELECT user_id, string_agg(piece, ' | ' ORDER BY seq) AS text, COUNT(*)::INTEGER AS n_items FROM r GROUP BY user_id"""
