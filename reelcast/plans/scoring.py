"""Ranking-model jobs over ranked lists and movie vectors: FM terms, Dice and score metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.operators import metrics, models
from reelcast.operators.interactions import valid_rows
from reelcast.sources.tables import read_table

FM_FACTORS = 16


def latest_user_ratings(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """The latest valid rating of each (user_id, movie_id) in ``pairs``.

    Latest is the largest ts, ties the later received_at, then the higher
    rating.  Ratings are narrowed to the wanted pairs before they are grouped.
    """
    rows = valid_rows(ratings).join(pairs.select("user_id", "movie_id").distinct(),
                                    ["user_id", "movie_id"], "left_semi")
    return rows.groupBy("user_id", "movie_id").agg(
        F.max_by("rating", F.struct("ts", "received_at", "rating")).alias("rating"))


def liked_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked-list rows with label 1 when the user's latest rating of the movie exceeds 3."""
    lists = read_table(spark, folder, "ranked_lists", "list_id", "rank", "user_id", "movie_id", "score")
    ratings = read_table(spark, folder, "ratings", "user_id", "movie_id", "rating", "ts", "received_at")
    latest = latest_user_ratings(ratings, lists)
    return (lists.join(latest, ["user_id", "movie_id"], "left")
            .withColumn("label", F.coalesce((F.col("rating") > 3).cast("int"), F.lit(0))))


def ranked_list_auc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC of fine-rank scores against whether the user liked the movie."""
    return metrics.roc_auc(liked_labels(spark, folder), order_keys=("list_id", "rank"))


def ranked_list_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cross-entropy of fine-rank scores read as like probabilities."""
    return metrics.log_loss(liked_labels(spark, folder))


def fm_pairwise_term(spark: SparkSession, folder: str) -> DataFrame:
    """Second-order FM interaction of each ranked list with the first 16 vector elements as factors."""
    lists = read_table(spark, folder, "ranked_lists", "list_id", "movie_id")
    vectors = read_table(spark, folder, "movie_vectors", "movie_id", "vector")
    rows = lists.join(vectors, "movie_id", "left")
    return models.fm_pairwise(rows, "list_id", "vector", FM_FACTORS)


def dice_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Dice activation of movie vectors with table-wide per-dimension statistics (alpha 0)."""
    vectors = read_table(spark, folder, "movie_vectors", "movie_id", "vector")
    means, variances = models.dimension_stats(vectors, "vector")
    return models.dice(vectors, "vector", means, variances, alpha=0.0, eps=1e-8)


_LABELS_CTE = """latest AS (
  SELECT user_id, movie_id, arg_max(rating, (ts, received_at, rating)) AS rating FROM ratings
  WHERE rating IN (1, 2, 3, 4, 5) AND ts IS NOT NULL GROUP BY user_id, movie_id),
lab AS (SELECT l.list_id, l.rank, l.score, COALESCE((r.rating > 3)::INTEGER, 0) AS label
  FROM ranked_lists l LEFT JOIN latest r USING (user_id, movie_id) WHERE l.score IS NOT NULL)"""

RANKED_LIST_AUC_SQL = f"""WITH {_LABELS_CTE},
pairs AS (SELECT SUM(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS u
  FROM lab p JOIN lab n ON p.label = 1 AND n.label = 0),
c AS (SELECT SUM(label)::BIGINT AS n_pos, (COUNT(*) - SUM(label))::BIGINT AS n_neg FROM lab)
SELECT CASE WHEN n_pos > 0 AND n_neg > 0 THEN u / (n_pos * n_neg) END AS auc, COALESCE(n_pos, 0) AS n_pos,
  COALESCE(n_neg, 0) AS n_neg FROM c, pairs"""

RANKED_LIST_LOG_LOSS_SQL = f"""WITH {_LABELS_CTE}
SELECT AVG(-(label * ln(LEAST(GREATEST(score, 1e-7), 1 - 1e-7))
  + (1 - label) * ln(1 - LEAST(GREATEST(score, 1e-7), 1 - 1e-7)))) AS log_loss, COUNT(*) AS n FROM lab"""

FM_PAIRWISE_TERM_SQL = """WITH f AS (
  SELECT l.list_id, v.vector[1:16] AS f FROM ranked_lists l JOIN movie_vectors v USING (movie_id) WHERE v.vector IS NOT NULL),
cells AS (SELECT list_id, d, SUM(f[d]::DOUBLE) AS s, SUM(f[d]::DOUBLE * f[d]) AS q
  FROM f, range(1, 17) t(d) WHERE d <= len(f) GROUP BY list_id, d),
terms AS (SELECT list_id, 0.5 * SUM(s * s - q) AS term FROM cells GROUP BY list_id),
counts AS (SELECT list_id, COUNT(*)::INTEGER AS n FROM f GROUP BY list_id)
SELECT g.list_id, COALESCE(t.term, 0.0) AS term, COALESCE(c.n, 0)::INTEGER AS n_factored
FROM (SELECT DISTINCT list_id FROM ranked_lists) g LEFT JOIN terms t USING (list_id) LEFT JOIN counts c USING (list_id)"""

DICE_TRANSFORM_SQL = """WITH e AS (SELECT movie_id, vector, unnest(vector) AS x, generate_subscripts(vector, 1) AS d
  FROM movie_vectors WHERE vector IS NOT NULL),
s AS (SELECT d, AVG(x::DOUBLE) AS m, VAR_POP(x::DOUBLE) AS v FROM e GROUP BY d),
y AS (SELECT e.movie_id, e.d, (x::DOUBLE / (1 + exp(-(x::DOUBLE - s.m) / sqrt(s.v + 1e-8))))::FLOAT AS y
  FROM e JOIN s USING (d))
SELECT m.movie_id, CASE WHEN m.vector IS NULL THEN NULL ELSE (SELECT list(y ORDER BY d) FROM y WHERE y.movie_id = m.movie_id) END AS vector
FROM movie_vectors m"""
