"""The ALS channel: implicit matrix factorisation on the shared split, fifty unseen movies per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.operators import candidates as cand
from reelcast.operators import splits
from reelcast.operators import vectors as vec
from reelcast.plans.channels import write_candidate_lists
from reelcast.plans.splitting import interaction_matrix_of, snapshot_or_build
from reelcast.session import scratch_path

RANK = 64
REG = 0.01
ITERATIONS = 15
ALPHA = 40.0
SEED = 42
TOP_K = 50


def fit_als(matrix: DataFrame, rank: int = RANK, reg: float = REG, iterations: int = ITERATIONS,
            alpha: float = ALPHA, seed: int = SEED):
    """Implicit-feedback ALS on the long-form matrix (user_idx, item_idx, value).

    A checkpoint lets Spark drop the shuffles of all iterations before it, so there is one in each.
    """
    from pyspark.ml.recommendation import ALS

    als = ALS(rank=rank, regParam=reg, maxIter=iterations, alpha=alpha, seed=seed, implicitPrefs=True,
              userCol="user_idx", itemCol="item_idx", ratingCol="value", nonnegative=False,
              coldStartStrategy="drop", checkpointInterval=1)
    return als.fit(matrix)


def als_candidates(train: DataFrame, users: DataFrame, root: str, k: int = TOP_K, **params) -> DataFrame:
    """Top ``k`` training movies by factor product that each user has not rated in training.

    ``users`` (user_id) limits the query users; they must have training rows.
    Output: user_id, rank, movie_id, score.
    """
    spark = train.sparkSession
    matrix = interaction_matrix_of(train)
    matrix.write.mode("errorifexists").parquet(f"{root}/matrix")
    matrix = spark.read.parquet(f"{root}/matrix")
    model = fit_als(matrix.select("user_idx", "item_idx", "value"), **params)
    user_ids = matrix.select("user_idx", "user_id").distinct()
    item_ids = matrix.select("item_idx", "movie_id").distinct()
    uf = (model.userFactors.join(user_ids, F.col("id") == F.col("user_idx"))
          .join(users.select("user_id").distinct(), "user_id", "left_semi")
          .select(F.col("user_id").alias("qid"), F.col("features").alias("vector")))
    itf = (model.itemFactors.join(item_ids, F.col("id") == F.col("item_idx"))
           .select(F.col("movie_id").alias("iid"), F.col("features").alias("vector")))
    uf.write.mode("errorifexists").parquet(f"{root}/user_factors")
    itf.write.mode("errorifexists").parquet(f"{root}/item_factors")
    seen = matrix.select(F.col("user_id").alias("qid"), F.col("movie_id").alias("iid"))
    top = vec.top_k_unseen(spark.read.parquet(f"{root}/user_factors"),
                           spark.read.parquet(f"{root}/item_factors"), seen, k, f"{root}/search")
    return top.select(F.col("qid").alias("user_id"), "rank", F.col("iid").alias("movie_id"), "score")


def als_recall_job(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """Split snapshot, ALS fit on training counts, fifty unseen movies per test user, lists and recall.

    The snapshot is saved before fitting so that every channel scores on the
    same split; the lists are written as JSON per user and recall at ``k``
    beside them.
    """
    root = scratch_path(spark, "als")
    snap = snapshot_or_build(spark, folder, f"{root}/snapshot")
    train, test = snap["train"], snap["test"]
    labelled = (train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test"))))
    truth = splits.ground_truth(labelled)
    found = als_candidates(train, truth.select("user_id").distinct(), f"{root}/model", k)
    found.write.mode("errorifexists").parquet(f"{root}/candidates")
    found = spark.read.parquet(f"{root}/candidates")
    lists = (found.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("rank", "movie_id"))).alias("r"))
             .select(F.lit("als").alias("channel"), "user_id", F.col("r.movie_id").alias("items")))
    write_candidate_lists(lists, f"{root}/lists")
    cand.recall_at_k(lists, truth, k).write.mode("errorifexists").json(f"{root}/recall")
    return found
