"""Rerank jobs over fine-ranked lists and language-model replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcast.operators import generation
from reelcast.operators import rerank as rr
from reelcast.session import scratch_path
from reelcast.sources.tables import read_table


def _lists(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ranked_lists").dropDuplicates(["list_id", "rank"])


def _replies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_replies", "reply_id", "list_id", "reply", "received_at")


def category_profile(spark: SparkSession, folder: str) -> DataFrame:
    return rr.category_profile(_lists(spark, folder), 10)


def score_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rr.score_summary(_lists(spark, folder), 5)


def build_rerank_prompts(spark: SparkSession, folder: str) -> DataFrame:
    return rr.build_prompts(_lists(spark, folder))


def generate_replies(spark: SparkSession, folder: str, make_backend=None) -> DataFrame:
    """Replies of a text backend to every list's rerank prompt, with token counts; written, read back."""
    prompts = rr.build_prompts(_lists(spark, folder))
    path = scratch_path(spark, "replies")
    generation.generate(prompts, "list_id", make_backend).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def parse_rankings(spark: SparkSession, folder: str) -> DataFrame:
    return rr.parse_rankings(_replies(spark, folder))


def validate_rankings(spark: SparkSession, folder: str) -> DataFrame:
    return (rr.validate_rankings(rr.parse_rankings(_replies(spark, folder)), _lists(spark, folder))
            .select("reply_id", "list_id", "n", "valid", "reason"))


def apply_rankings(spark: SparkSession, folder: str) -> DataFrame:
    return rr.apply_rankings(_lists(spark, folder), _replies(spark, folder))


def interleave_categories(spark: SparkSession, folder: str) -> DataFrame:
    return rr.interleave_categories(_lists(spark, folder))


def scatter_categories(spark: SparkSession, folder: str) -> DataFrame:
    return rr.scatter_categories(_lists(spark, folder), 10, 2)


def rerank_lists(spark: SparkSession, folder: str) -> DataFrame:
    return rr.rerank(_lists(spark, folder), _replies(spark, folder), 10)


def category_diversity(spark: SparkSession, folder: str) -> DataFrame:
    return rr.category_diversity(_lists(spark, folder), 10)


def intra_list_distance(spark: SparkSession, folder: str) -> DataFrame:
    return rr.intra_list_distance(_lists(spark, folder), 10)


def diversity_report(spark: SparkSession, folder: str) -> DataFrame:
    return rr.diversity_report(_lists(spark, folder), 10)


CATEGORIES_CTE = """rl AS (SELECT DISTINCT * FROM ranked_lists),
cats AS (SELECT *, CASE WHEN category IS NULL OR trim(category) = '' THEN 'unknown' ELSE lower(trim(category)) END AS cat,
  CASE WHEN parent_category IS NULL THEN
    (CASE WHEN category IS NULL OR trim(category) = '' THEN 'unknown' ELSE lower(trim(category)) END)
  ELSE lower(trim(parent_category)) END AS parent FROM rl)"""

PARSE_CTE = """parsed AS (
  SELECT reply_id, list_id, received_at,
    regexp_extract_all(translate(reply, '０１２３４５６７８９　', '0123456789 '), '\\[\\s*\\d+(?:\\s*,\\s*\\d+)*\\s*\\]') AS found
  FROM model_replies),
pos AS (SELECT reply_id, list_id, received_at,
  CASE WHEN len(found) > 0 THEN list_transform(regexp_extract_all(found[-1], '\\d+'), lambda s: TRY_CAST(s AS INTEGER)) END AS positions
  FROM parsed)"""

VALID_CTE = CATEGORIES_CTE + ",\n" + PARSE_CTE + """,
sizes AS (SELECT list_id, COUNT(*) AS n FROM rl GROUP BY list_id),
checked AS (SELECT p.*, COALESCE(s.n, 0)::INTEGER AS n,
  (p.positions IS NOT NULL AND len(p.positions) = COALESCE(s.n, 0) AND COALESCE(s.n, 0) >= 1
   AND COALESCE(list_sort(p.positions) = range(1, COALESCE(s.n, 0) + 1)::INTEGER[], FALSE)) AS valid
  FROM pos p LEFT JOIN sizes s USING (list_id))"""

CATEGORY_PROFILE_SQL = f"""WITH {CATEGORIES_CTE}
SELECT list_id, cat AS category, COUNT(*)::INTEGER AS count, list_sort(list((rank - 1)::INTEGER)) AS positions
FROM cats WHERE rank BETWEEN 1 AND 10 GROUP BY list_id, cat"""

SCORE_SUMMARY_SQL = """WITH rl AS (SELECT DISTINCT * FROM ranked_lists),
s AS (SELECT list_id, score, ROW_NUMBER() OVER (PARTITION BY list_id ORDER BY score DESC) AS r FROM rl WHERE score IS NOT NULL),
a AS (SELECT list_id, MAX(score) AS max_score, AVG(score) FILTER (WHERE r <= 5) AS top5_mean, MIN(score) AS min_score,
  STDDEV_POP(score) AS std_score, COUNT(*) AS n_scored FROM s GROUP BY list_id)
SELECT l.list_id, max_score, top5_mean, min_score, std_score, COALESCE(n_scored, 0)::BIGINT AS n_scored
FROM (SELECT DISTINCT list_id FROM rl) l LEFT JOIN a USING (list_id)"""

PARSE_RANKINGS_SQL = f"""WITH {PARSE_CTE} SELECT reply_id, list_id, positions FROM pos"""

VALIDATE_RANKINGS_SQL = f"""WITH {VALID_CTE}
SELECT reply_id, list_id, n, valid,
  CASE WHEN valid THEN NULL WHEN positions IS NULL THEN 'unparsed' WHEN len(positions) <> n THEN 'length' ELSE 'values' END AS reason
FROM checked"""

APPLY_RANKINGS_SQL = f"""WITH {VALID_CTE},
chosen AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY list_id ORDER BY received_at DESC, reply_id DESC) AS r
  FROM checked WHERE valid) WHERE r = 1),
o AS (SELECT list_id, UNNEST(positions) AS source_rank, generate_subscripts(positions, 1) AS j FROM chosen)
SELECT o.list_id, o.j::INTEGER AS rank, rl.movie_id, rl.category, rl.score, o.source_rank::INTEGER AS source_rank
FROM o JOIN rl ON rl.list_id = o.list_id AND rl.rank = o.source_rank"""

INTERLEAVE_CATEGORIES_SQL = f"""WITH {CATEGORIES_CTE},
g AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY list_id, cat ORDER BY rank) AS p, COUNT(*) OVER (PARTITION BY list_id, cat) AS sz,
  MIN(rank) OVER (PARTITION BY list_id, cat) AS f FROM cats)
SELECT list_id, ROW_NUMBER() OVER (PARTITION BY list_id ORDER BY p, sz DESC, f)::INTEGER AS rank, movie_id, cat AS category,
  rank::INTEGER AS source_rank FROM g"""

_DIVERSITY_CTE = CATEGORIES_CTE + """,
t AS (SELECT * FROM cats WHERE rank BETWEEN 1 AND 10),
pairs AS (SELECT a.list_id, CASE WHEN a.cat = b.cat THEN 0.0 WHEN a.parent = b.parent THEN 0.5 ELSE 1.0 END AS d
  FROM t a JOIN t b ON a.list_id = b.list_id AND a.rank < b.rank),
ild AS (SELECT list_id, AVG(d) AS ild, COUNT(*) AS n_pairs FROM pairs GROUP BY list_id)"""

CATEGORY_DIVERSITY_SQL = f"""WITH {_DIVERSITY_CTE}
SELECT list_id, COUNT(DISTINCT cat)::INTEGER AS n_categories, COUNT(DISTINCT cat) / 10.0 AS diversity FROM t GROUP BY list_id"""

INTRA_LIST_DISTANCE_SQL = f"""WITH {_DIVERSITY_CTE}
SELECT l.list_id, COALESCE(ild, 0.0) AS ild, COALESCE(n_pairs, 0)::INTEGER AS n_pairs
FROM (SELECT DISTINCT list_id FROM t) l LEFT JOIN ild USING (list_id)"""
