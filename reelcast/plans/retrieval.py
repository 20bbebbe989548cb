"""Vector retrieval jobs over the movie embeddings: unit vectors, exact and IVF search."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.operators import vectors as vec
from reelcast.session import scratch_path
from reelcast.sources.tables import read_table

NLIST = 100
NPROBE = 10
TOP_K = 10


def _unit(spark: SparkSession, folder: str) -> DataFrame:
    return vec.unit_vectors(read_table(spark, folder, "movie_vectors", "movie_id", "vector"))


def normalize_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every movie vector scaled to unit length; zero vectors and nulls unchanged."""
    return vec.l2_normalize(read_table(spark, folder, "movie_vectors", "movie_id", "vector"))


def similar_movies_exact(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar movies to every movie by cosine, by exhaustive block search."""
    unit = _unit(spark, folder)
    top = vec.block_top_k(unit.select(F.col("movie_id").alias("qid"), "vector"),
                          unit.select(F.col("movie_id").alias("iid"), "vector"), TOP_K)
    return top.select(F.col("qid").alias("movie_id"), "rank", F.col("iid").alias("neighbor_id"), "score")


def ivf_index(spark: SparkSession, unit: DataFrame, nlist: int = NLIST, seed: int = 42) -> tuple[str, np.ndarray]:
    """Fit centroids, write them and the vectors partitioned by list; return the folder and centroids."""
    centres = vec.fit_centroids(unit, nlist, seed)
    root = scratch_path(spark, "ivf")
    spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centres)],
                          "list_id int, centroid array<double>").write.mode("errorifexists").parquet(f"{root}/centroids")
    assigned = (vec.nearest_lists(unit, centres, 1).select("movie_id", "list_id", "sim")
                .join(unit, "movie_id"))
    assigned.write.partitionBy("list_id").mode("errorifexists").parquet(f"{root}/lists")
    return root, centres


def build_ivf_index(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster unit movie vectors into inverted lists; each vector's list and similarity."""
    root, _ = ivf_index(spark, _unit(spark, folder))
    return spark.read.parquet(f"{root}/lists").select("movie_id", F.col("list_id").cast("int"), "sim")


def ivf_search_with(spark: SparkSession, root: str, centres: np.ndarray, queries: DataFrame,
                    nprobe: int = NPROBE, k: int = TOP_K) -> DataFrame:
    """Top ``k`` neighbours of each query among the vectors of its ``nprobe`` nearest lists."""
    lists = spark.read.parquet(f"{root}/lists").select(F.col("movie_id").alias("iid"), "list_id", "vector")
    probes = (vec.nearest_lists(queries, centres, nprobe).select("movie_id", "list_id")
              .join(queries, "movie_id").select(F.col("movie_id").alias("qid"), "list_id", "vector"))
    top = vec.block_top_k(probes, lists, k, group_col="list_id")
    return top.select(F.col("qid").alias("movie_id"), "rank", F.col("iid").alias("neighbor_id"), "score")


def ivf_search(spark: SparkSession, folder: str) -> DataFrame:
    """For each movie, the ten most similar movies within its ten best inverted lists."""
    unit = _unit(spark, folder)
    root, centres = ivf_index(spark, unit)
    queries = spark.read.parquet(f"{root}/lists").select("movie_id", "vector")
    return ivf_search_with(spark, root, centres, queries)


_UNIT_CTE = """unit AS (
  SELECT movie_id, list_transform(vector, lambda x: x::DOUBLE / sqrt(list_sum(list_transform(vector, lambda y: y::DOUBLE * y)))) AS v
  FROM movie_vectors WHERE vector IS NOT NULL AND list_sum(list_transform(vector, lambda y: y::DOUBLE * y)) > 0)"""

NORMALIZE_VECTORS_SQL = """SELECT movie_id, CASE WHEN vector IS NULL THEN NULL
  WHEN list_sum(list_transform(vector, lambda y: y::DOUBLE * y)) = 0 THEN vector
  ELSE list_transform(vector, lambda x: (x::DOUBLE / sqrt(list_sum(list_transform(vector, lambda y: y::DOUBLE * y))))::FLOAT) END AS vector
FROM movie_vectors"""

SIMILAR_MOVIES_EXACT_SQL = f"""WITH {_UNIT_CTE},
p AS (SELECT a.movie_id, b.movie_id AS neighbor_id, list_inner_product(a.v, b.v) AS score
  FROM unit a JOIN unit b ON a.movie_id <> b.movie_id),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY movie_id ORDER BY round(score, 12) DESC, neighbor_id) AS rank FROM p)
SELECT movie_id, rank::INTEGER AS rank, neighbor_id, score FROM r WHERE rank <= 10"""
